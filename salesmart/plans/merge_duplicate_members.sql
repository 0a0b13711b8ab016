-- Movies and products that share a name but for case, white space and composition, with their fact rows.
WITH named AS (
  SELECT 'dim_movie' AS table_name, id, title AS name FROM movie
  UNION ALL SELECT 'dim_product', id, name FROM product
), keyed AS (
  SELECT *, NULLIF(trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')), '') AS same FROM named
), member AS (
  SELECT table_name, MIN(id) AS oltp_id, list_sort(list(id)) AS merged_ids, arg_min(COALESCE(name, '<null>'), id) AS name
  FROM keyed GROUP BY table_name, same, CASE WHEN same IS NULL THEN id END
), sold AS (
  SELECT s.movie_id, u.product_id
  FROM ticket t
  JOIN showtime s ON t.showtime_id = s.id
  JOIN movie m    ON s.movie_id = m.id
  JOIN room r     ON s.room_id = r.id
  JOIN cinema c   ON r.cinema_id = c.id
  JOIN invoice i  ON t.invoice_id = i.id
  JOIN productusage u ON u.invoice_id = i.id
  JOIN product p  ON u.product_id = p.id
), counted AS (
  SELECT 'dim_movie' AS table_name, movie_id AS id, COUNT(*) AS n FROM sold GROUP BY ALL
  UNION ALL SELECT 'dim_product', product_id, COUNT(*) FROM sold GROUP BY ALL
)
SELECT m.table_name, oltp_id, merged_ids, NULLIF(name, '<null>') AS name,
       CAST(COALESCE((SELECT SUM(n) FROM counted c WHERE c.table_name = m.table_name AND list_contains(m.merged_ids, c.id)), 0) AS BIGINT) AS fact_rows
FROM member m
