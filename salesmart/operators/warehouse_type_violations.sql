-- Values the warehouse column types would reject: text over its length
-- limit in UTF-16 code units, ids outside 32 bits, money outside decimal(10,2).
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
dim_product AS (SELECT CAST(-1 AS BIGINT) AS ProductID_OLTP, 'Vé xem phim' AS Name
                UNION ALL SELECT id, name FROM product),
checks AS (
  SELECT 'dim_movie' AS table_name, 'MovieID_OLTP' AS column_name, id AS oltp_id,
         CASE WHEN id NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END AS problem FROM movie
  UNION ALL SELECT 'dim_movie', 'Title', id,
         CASE WHEN (length(title) + length(regexp_replace(title, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255 THEN 'too_long' END FROM movie
  UNION ALL SELECT 'dim_movie', 'Genre', id,
         CASE WHEN (length(genre) + length(regexp_replace(genre, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100 THEN 'too_long' END FROM movie
  UNION ALL SELECT 'dim_cinema', 'CinemaID_OLTP', id,
         CASE WHEN id NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END FROM cinema
  UNION ALL SELECT 'dim_cinema', 'Name', id,
         CASE WHEN (length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100 THEN 'too_long' END FROM cinema
  UNION ALL SELECT 'dim_product', 'ProductID_OLTP', ProductID_OLTP,
         CASE WHEN ProductID_OLTP NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END FROM dim_product
  UNION ALL SELECT 'dim_product', 'Name', ProductID_OLTP,
         CASE WHEN (length(Name) + length(regexp_replace(Name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100 THEN 'too_long' END FROM dim_product
  UNION ALL SELECT 'fact_sales_revenue', 'InvoiceID_OLTP', ItemID_OLTP,
         CASE WHEN InvoiceID_OLTP NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END FROM fact
  UNION ALL SELECT 'fact_sales_revenue', 'ItemID_OLTP', ItemID_OLTP,
         CASE WHEN ItemID_OLTP NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END FROM fact
  UNION ALL SELECT 'fact_sales_revenue', 'MovieSK', ItemID_OLTP,
         CASE WHEN MovieSK NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END FROM fact
  UNION ALL SELECT 'fact_sales_revenue', 'CinemaSK', ItemID_OLTP,
         CASE WHEN CinemaSK NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END FROM fact
  UNION ALL SELECT 'fact_sales_revenue', 'ProductSK', ItemID_OLTP,
         CASE WHEN ProductSK NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END FROM fact
  UNION ALL SELECT 'fact_sales_revenue', 'ItemPrice', ItemID_OLTP,
         CASE WHEN abs(ItemPrice) > 99999999.99 THEN 'out_of_range' END FROM fact
  UNION ALL SELECT 'fact_sales_revenue', 'LineRevenue_Gross', ItemID_OLTP,
         CASE WHEN abs(LineRevenue_Gross) > 99999999.99 THEN 'out_of_range' END FROM fact
  UNION ALL SELECT 'fact_sales_revenue', 'InvoiceTotalDiscount_OLTP', ItemID_OLTP,
         CASE WHEN abs(InvoiceTotalDiscount_OLTP) > 99999999.99 THEN 'out_of_range' END FROM fact
  UNION ALL SELECT 'fact_sales_revenue', 'InvoiceFinalAmount_OLTP', ItemID_OLTP,
         CASE WHEN abs(InvoiceFinalAmount_OLTP) > 99999999.99 THEN 'out_of_range' END FROM fact
)
SELECT DISTINCT table_name, column_name, oltp_id, problem FROM checks WHERE problem IS NOT NULL
