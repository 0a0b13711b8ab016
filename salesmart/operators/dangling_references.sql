-- Per reference between source tables: referring rows, null keys and keys matching no row.
SELECT 'ticket' AS table_name, 'showtime_id' AS column_name, 'showtime' AS target_table,
       count(*) AS rows, count(*) FILTER (WHERE showtime_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE showtime_id IS NOT NULL AND showtime_id NOT IN (SELECT id FROM showtime)) AS dangling
FROM ticket
UNION ALL
SELECT 'ticket', 'invoice_id', 'invoice', count(*), count(*) FILTER (WHERE invoice_id IS NULL),
       count(*) FILTER (WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoice))
FROM ticket
UNION ALL
SELECT 'showtime', 'movie_id', 'movie', count(*), count(*) FILTER (WHERE movie_id IS NULL),
       count(*) FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM movie))
FROM showtime
UNION ALL
SELECT 'showtime', 'room_id', 'room', count(*), count(*) FILTER (WHERE room_id IS NULL),
       count(*) FILTER (WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT id FROM room))
FROM showtime
UNION ALL
SELECT 'room', 'cinema_id', 'cinema', count(*), count(*) FILTER (WHERE cinema_id IS NULL),
       count(*) FILTER (WHERE cinema_id IS NOT NULL AND cinema_id NOT IN (SELECT id FROM cinema))
FROM room
UNION ALL
SELECT 'productusage', 'invoice_id', 'invoice', count(*), count(*) FILTER (WHERE invoice_id IS NULL),
       count(*) FILTER (WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoice))
FROM productusage
UNION ALL
SELECT 'productusage', 'product_id', 'product', count(*), count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product))
FROM productusage
