-- Ticket takings and concession spending by month, cinema and movie, with all subtotals.
WITH ticket_sale AS (
  SELECT i.id AS invoice_id, i.createDate, r.cinema_id, s.movie_id, t.price
  FROM ticket t
  JOIN showtime s ON t.showtime_id = s.id
  JOIN movie m    ON s.movie_id = m.id
  JOIN room r     ON s.room_id = r.id
  JOIN cinema c   ON r.cinema_id = c.id
  JOIN invoice i  ON t.invoice_id = i.id
), spent AS (
  SELECT i.id AS invoice_id, i.createDate, COALESCE(SUM(p.price * u.quantity), 0) AS amount
  FROM productusage u JOIN invoice i ON u.invoice_id = i.id JOIN product p ON u.product_id = p.id
  GROUP BY i.id, i.createDate
), sale AS (
  SELECT t.createDate, t.cinema_id, t.movie_id, 1 AS n, COALESCE(t.price, 0) AS paid,
         CAST(COALESCE(s.amount, 0) AS DOUBLE) / COUNT(*) OVER (PARTITION BY t.invoice_id) AS extra
  FROM ticket_sale t LEFT JOIN spent s ON s.invoice_id = t.invoice_id
  UNION ALL
  SELECT createDate, NULL, NULL, 0, 0, CAST(amount AS DOUBLE) FROM spent
  WHERE invoice_id NOT IN (SELECT invoice_id FROM ticket_sale)
), keyed AS (
  SELECT CAST(year(createDate) * 100 + month(createDate) AS INTEGER) AS month, cinema_id AS CinemaSK, movie_id AS MovieSK, n, paid, extra
  FROM sale
)
SELECT GROUPING(month) = 0 AS by_month, GROUPING(CinemaSK) = 0 AS by_cinema, GROUPING(MovieSK) = 0 AS by_movie,
       month, CinemaSK, MovieSK, CAST(SUM(n) AS BIGINT) AS tickets, CAST(SUM(paid) AS DECIMAL(20,2)) AS ticket_revenue,
       SUM(extra) AS concession_revenue, SUM(extra) / NULLIF(SUM(n), 0) AS spend_per_ticket
FROM keyed GROUP BY CUBE (month, CinemaSK, MovieSK)
