-- DimMovie as stored.
SELECT CAST(id AS INTEGER) AS MovieID_OLTP, title AS Title, genre AS Genre FROM movie
