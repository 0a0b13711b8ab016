-- Movie dimension: the movie table renamed, values as stored.
SELECT id AS MovieID_OLTP, title AS Title, genre AS Genre FROM movie
