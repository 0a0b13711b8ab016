-- Each movie's takings and position per week, its position the week before and its takings so far.
WITH week AS (
  SELECT CAST(date_trunc('week', i.createDate) AS DATE) AS week_start, m.id AS MovieSK, m.title AS Title,
         COUNT(*) AS tickets, CAST(SUM(COALESCE(t.price, 0)) AS DECIMAL(20,2)) AS revenue
  FROM ticket t
  JOIN showtime s ON t.showtime_id = s.id
  JOIN movie m    ON s.movie_id = m.id
  JOIN room r     ON s.room_id = r.id
  JOIN cinema c   ON r.cinema_id = c.id
  JOIN invoice i  ON t.invoice_id = i.id
  GROUP BY ALL
), placed AS (
  SELECT w.*, CAST(1 + (SELECT COUNT(*) FROM week o WHERE o.week_start = w.week_start AND o.revenue > w.revenue) AS INTEGER) AS position
  FROM week w
)
SELECT p.week_start, p.MovieSK, p.Title, p.tickets, p.revenue, p.position, b.position AS last_position,
       (SELECT CAST(COUNT(*) AS INTEGER) FROM week e WHERE e.MovieSK = p.MovieSK AND e.week_start <= p.week_start) AS weeks,
       (SELECT CAST(SUM(e.revenue) AS DECIMAL(20,2)) FROM week e WHERE e.MovieSK = p.MovieSK AND e.week_start <= p.week_start) AS revenue_to_date
FROM placed p LEFT JOIN placed b ON b.MovieSK = p.MovieSK AND b.week_start = p.week_start - 7
