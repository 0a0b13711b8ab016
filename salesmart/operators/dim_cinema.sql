-- Cinema dimension: the cinema table renamed, values as stored.
SELECT id AS CinemaID_OLTP, name AS Name FROM cinema
