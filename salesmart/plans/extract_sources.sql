-- Row count and first-column sum of each of the eight source tables.
SELECT 'ticket' AS table_name, count(*) AS row_count, CAST(sum(id) AS DECIMAL(38,0)) AS key_sum FROM ticket
UNION ALL SELECT 'showtime', count(*), CAST(sum(id) AS DECIMAL(38,0)) FROM showtime
UNION ALL SELECT 'movie', count(*), CAST(sum(id) AS DECIMAL(38,0)) FROM movie
UNION ALL SELECT 'room', count(*), CAST(sum(id) AS DECIMAL(38,0)) FROM room
UNION ALL SELECT 'cinema', count(*), CAST(sum(id) AS DECIMAL(38,0)) FROM cinema
UNION ALL SELECT 'invoice', count(*), CAST(sum(id) AS DECIMAL(38,0)) FROM invoice
UNION ALL SELECT 'product', count(*), CAST(sum(id) AS DECIMAL(38,0)) FROM product
UNION ALL SELECT 'productusage', count(*), CAST(sum(invoice_id) AS DECIMAL(38,0)) FROM productusage
