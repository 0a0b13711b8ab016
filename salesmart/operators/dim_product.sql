-- Product dimension: the products renamed plus the movie-ticket member (-1).
SELECT CAST(-1 AS BIGINT) AS ProductID_OLTP, 'Vé xem phim' AS Name
UNION ALL
SELECT id AS ProductID_OLTP, name AS Name FROM product
