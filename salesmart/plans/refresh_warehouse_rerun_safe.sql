-- The warehouse after a stopped and a full merge refresh: as one refresh,
-- except one DimDate row per whole-second key and one -1 product.
WITH fact AS (
  SELECT t.invoice_id AS InvoiceID_OLTP, t.id AS ItemID_OLTP,
         strftime(i.createDate, '%Y%m%d%H%M%S') AS InvoiceDateSK,
         s.movie_id AS MovieSK, r.cinema_id AS CinemaSK, u.product_id AS ProductSK,
         CAST(1 AS INTEGER) AS QuantitySold, t.price AS ItemPrice, t.price AS LineRevenue_Gross,
         i.totalDiscount AS InvoiceTotalDiscount_OLTP, i.totalAmount AS InvoiceFinalAmount_OLTP
  FROM ticket t
  JOIN showtime s     ON t.showtime_id = s.id
  JOIN movie m        ON s.movie_id = m.id
  JOIN room r         ON s.room_id = r.id
  JOIN cinema c       ON r.cinema_id = c.id
  JOIN invoice i      ON t.invoice_id = i.id
  JOIN productusage u ON u.invoice_id = t.invoice_id
  JOIN product p      ON u.product_id = p.id
)
SELECT 'DimDate' AS table_name, count(*) AS row_count, CAST(sum(k) AS DECIMAL(38,0)) AS key_sum
FROM (SELECT DISTINCT CAST(strftime(createDate, '%Y%m%d%H%M%S') AS BIGINT) AS k FROM invoice) d
UNION ALL SELECT 'DimMovie', count(*), CAST(sum(id) AS DECIMAL(38,0)) FROM movie
UNION ALL SELECT 'DimCinema', count(*), CAST(sum(id) AS DECIMAL(38,0)) FROM cinema
UNION ALL SELECT 'DimProduct', count(*), CAST(sum(id) AS DECIMAL(38,0))
          FROM (SELECT id FROM product WHERE id <> -1 UNION ALL SELECT -1) p
UNION ALL SELECT 'FactSalesRevenue', count(*), CAST(sum(ItemID_OLTP) AS DECIMAL(38,0)) FROM fact
