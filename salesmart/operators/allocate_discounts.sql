-- Every sale with its part of the invoice's discount, in proportion to revenue.
WITH sale AS (
  SELECT t.invoice_id, t.id AS ticket_id, s.movie_id, r.cinema_id, CAST(-1 AS BIGINT) AS product_id,
         CAST(t.price AS DECIMAL(20,2)) AS revenue, i.totalDiscount
  FROM ticket t
  JOIN showtime s ON t.showtime_id = s.id
  JOIN movie m    ON s.movie_id = m.id
  JOIN room r     ON s.room_id = r.id
  JOIN cinema c   ON r.cinema_id = c.id
  JOIN invoice i  ON t.invoice_id = i.id
  UNION ALL
  SELECT u.invoice_id, NULL, NULL, NULL, u.product_id, CAST(p.price * u.quantity AS DECIMAL(20,2)), i.totalDiscount
  FROM productusage u
  JOIN invoice i ON u.invoice_id = i.id
  JOIN product p ON u.product_id = p.id
)
SELECT invoice_id AS InvoiceID_OLTP, ticket_id AS ItemID_OLTP, movie_id AS MovieSK, cinema_id AS CinemaSK,
       product_id AS ProductSK, revenue AS LineRevenue_Gross,
       CAST(totalDiscount AS DOUBLE) * CAST(revenue AS DOUBLE)
         / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY invoice_id) AS DOUBLE), 0) AS DiscountShare
FROM sale
