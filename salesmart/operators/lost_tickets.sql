-- Tickets without a fact row and the first join step that drops them.
WITH fact AS (
  SELECT t.invoice_id AS InvoiceID_OLTP, t.id AS ItemID_OLTP,
         strftime(i.createDate, '%Y%m%d%H%M%S') AS InvoiceDateSK,
         s.movie_id AS MovieSK, r.cinema_id AS CinemaSK, u.product_id AS ProductSK,
         CAST(1 AS INTEGER) AS QuantitySold, t.price AS ItemPrice, t.price AS LineRevenue_Gross,
         i.totalDiscount AS InvoiceTotalDiscount_OLTP, i.totalAmount AS InvoiceFinalAmount_OLTP,
         i.createDate AS createDate
  FROM ticket t
  JOIN showtime s     ON t.showtime_id = s.id
  JOIN movie m        ON s.movie_id = m.id
  JOIN room r         ON s.room_id = r.id
  JOIN cinema c       ON r.cinema_id = c.id
  JOIN invoice i      ON t.invoice_id = i.id
  JOIN productusage u ON u.invoice_id = t.invoice_id
  JOIN product p      ON u.product_id = p.id
)
SELECT t.id AS ticket_id,
       CASE WHEN s.id IS NULL THEN 'showtime'
            WHEN m.id IS NULL THEN 'movie'
            WHEN r.id IS NULL THEN 'room'
            WHEN c.id IS NULL THEN 'cinema'
            WHEN i.id IS NULL THEN 'invoice'
            WHEN NOT EXISTS (SELECT 1 FROM productusage u WHERE u.invoice_id = t.invoice_id) THEN 'productusage'
            ELSE 'product' END AS lost_at
FROM ticket t
LEFT JOIN showtime s ON t.showtime_id = s.id
LEFT JOIN movie m    ON s.movie_id = m.id
LEFT JOIN room r     ON s.room_id = r.id
LEFT JOIN cinema c   ON r.cinema_id = c.id
LEFT JOIN invoice i  ON t.invoice_id = i.id
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.ItemID_OLTP = t.id)
