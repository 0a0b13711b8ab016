-- The stored sales fact with the month of its invoice date.
SELECT *, CAST(InvoiceDateSK // 100000000 AS INTEGER) AS InvoiceMonth
FROM (
  SELECT CAST(t.invoice_id AS INTEGER)                              AS InvoiceID_OLTP,
         CAST(t.id AS INTEGER)                                      AS ItemID_OLTP,
         CAST(strftime(i.createDate, '%Y%m%d%H%M%S') AS BIGINT)     AS InvoiceDateSK,
         CAST(s.movie_id AS INTEGER)                                AS MovieSK,
         CAST(r.cinema_id AS INTEGER)                               AS CinemaSK,
         CAST(u.product_id AS INTEGER)                              AS ProductSK,
         CAST(1 AS INTEGER)                                         AS QuantitySold,
         CAST(t.price AS DECIMAL(10,2))                             AS ItemPrice,
         CAST(t.price AS DECIMAL(10,2))                             AS LineRevenue_Gross,
         CAST(i.totalDiscount AS DECIMAL(10,2))                     AS InvoiceTotalDiscount_OLTP,
         CAST(i.totalAmount AS DECIMAL(10,2))                       AS InvoiceFinalAmount_OLTP
  FROM ticket t
  JOIN showtime s     ON t.showtime_id = s.id
  JOIN movie m        ON s.movie_id = m.id
  JOIN room r         ON s.room_id = r.id
  JOIN cinema c       ON r.cinema_id = c.id
  JOIN invoice i      ON t.invoice_id = i.id
  JOIN productusage u ON u.invoice_id = t.invoice_id
  JOIN product p      ON u.product_id = p.id
) fact
