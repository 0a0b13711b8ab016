-- Date dimension: one row per distinct invoice timestamp (fractions compared).
SELECT createDate                                    AS FullDate,
       strftime(createDate, '%Y%m%d%H%M%S')          AS DateSK,
       CAST(isodow(createDate) AS INTEGER)           AS DayNumberOfWeek,
       dayname(createDate)                           AS DayNameOfWeek,
       monthname(createDate)                         AS MonthName,
       CAST(month(createDate) AS INTEGER)            AS MonthNumberOfYear,
       CAST(quarter(createDate) AS INTEGER)          AS CalendarQuarter,
       CAST(year(createDate) AS INTEGER)             AS CalendarYear
FROM (SELECT DISTINCT createDate FROM invoice) d
