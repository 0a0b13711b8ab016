-- Distinct whole-second date keys as numbers.
SELECT DISTINCT CAST(strftime(createDate, '%Y%m%d%H%M%S') AS BIGINT) AS DateSK FROM invoice
