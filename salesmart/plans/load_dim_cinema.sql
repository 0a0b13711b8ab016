-- DimCinema as stored.
SELECT CAST(id AS INTEGER) AS CinemaID_OLTP, name AS Name FROM cinema
