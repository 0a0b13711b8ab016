-- Whole-second date keys shared by several distinct invoice timestamps.
SELECT CAST(strftime(createDate, '%Y%m%d%H%M%S') AS BIGINT) AS DateSK,
       count(*) AS timestamps, min(createDate) AS first_timestamp, max(createDate) AS last_timestamp
FROM (SELECT DISTINCT createDate FROM invoice) d
GROUP BY 1 HAVING count(*) > 1
