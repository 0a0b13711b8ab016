-- DimProduct as stored, with the movie-ticket member.
SELECT CAST(-1 AS INTEGER) AS ProductID_OLTP, 'Vé xem phim' AS Name
UNION ALL
SELECT CAST(id AS INTEGER), name FROM product
