-- DimCinema after two appends: every cinema twice, ids as 32-bit integers.
SELECT CAST(id AS INTEGER) AS CinemaID_OLTP, name AS Name FROM cinema
UNION ALL
SELECT CAST(id AS INTEGER), name FROM cinema
