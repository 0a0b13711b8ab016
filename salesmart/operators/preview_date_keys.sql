-- The five smallest distinct date keys.
SELECT DISTINCT CAST(strftime(createDate, '%Y%m%d%H%M%S') AS BIGINT) AS DateSK
FROM invoice ORDER BY DateSK LIMIT 5
