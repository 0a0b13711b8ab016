-- Concession lines identical in every column that occur more than once.
SELECT invoice_id, product_id, quantity, count(*) AS copies
FROM productusage GROUP BY invoice_id, product_id, quantity HAVING count(*) > 1
