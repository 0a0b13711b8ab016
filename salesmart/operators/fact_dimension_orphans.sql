-- Fact keys with no row in their dimension.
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
SELECT DISTINCT 'dim_date' AS dimension, InvoiceDateSK AS key_value FROM fact
WHERE InvoiceDateSK NOT IN (SELECT strftime(createDate, '%Y%m%d%H%M%S') FROM invoice)
UNION
SELECT DISTINCT 'dim_movie', CAST(MovieSK AS VARCHAR) FROM fact WHERE MovieSK NOT IN (SELECT id FROM movie)
UNION
SELECT DISTINCT 'dim_cinema', CAST(CinemaSK AS VARCHAR) FROM fact WHERE CinemaSK NOT IN (SELECT id FROM cinema)
UNION
SELECT DISTINCT 'dim_product', CAST(ProductSK AS VARCHAR) FROM fact
WHERE ProductSK NOT IN (SELECT id FROM product UNION ALL SELECT -1)
