-- Per invoice with fact rows: kept tickets, matched lines and fact rows.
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
),
kept AS (SELECT t.invoice_id, count(*) AS tickets
         FROM ticket t
JOIN showtime s ON t.showtime_id = s.id
JOIN movie m    ON s.movie_id = m.id
JOIN room r     ON s.room_id = r.id
JOIN cinema c   ON r.cinema_id = c.id
         JOIN invoice i ON t.invoice_id = i.id
         GROUP BY t.invoice_id),
lines AS (SELECT u.invoice_id, count(*) AS usage_rows
          FROM productusage u JOIN product p ON u.product_id = p.id GROUP BY u.invoice_id),
per_fact AS (SELECT InvoiceID_OLTP AS invoice_id, count(*) AS fact_rows FROM fact GROUP BY 1)
SELECT k.invoice_id, k.tickets, l.usage_rows, f.fact_rows
FROM per_fact f JOIN kept k ON k.invoice_id = f.invoice_id JOIN lines l ON l.invoice_id = f.invoice_id
