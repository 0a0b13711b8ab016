-- Ordered pairs of products on the same invoice, with share and lift.
WITH held AS (
  SELECT DISTINCT u.invoice_id, u.product_id
  FROM productusage u JOIN invoice i ON u.invoice_id = i.id JOIN product p ON u.product_id = p.id
  WHERE u.quantity > 0
), single AS (
  SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id
), pair AS (
  SELECT a.product_id AS ProductSK, b.product_id AS OtherProductSK, COUNT(*) AS baskets
  FROM held a JOIN held b ON a.invoice_id = b.invoice_id AND a.product_id <> b.product_id
  GROUP BY ALL
)
SELECT ProductSK, OtherProductSK, baskets, CAST(baskets AS DOUBLE) / a.n AS share,
       (CAST(baskets AS DOUBLE) / a.n) / (CAST(b.n AS DOUBLE) / (SELECT COUNT(DISTINCT invoice_id) FROM held)) AS lift
FROM pair JOIN single a ON a.product_id = ProductSK JOIN single b ON b.product_id = OtherProductSK
