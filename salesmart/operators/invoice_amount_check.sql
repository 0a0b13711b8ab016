-- Invoices whose paid amount differs from tickets + lines - discount, or cannot be computed.
WITH t AS (SELECT invoice_id, sum(price) AS amount, count(*) - count(price) AS gaps
           FROM ticket WHERE invoice_id IS NOT NULL GROUP BY invoice_id),
     l AS (SELECT u.invoice_id, sum(p.price * u.quantity) AS amount,
                  count(*) - count(p.price * u.quantity) AS gaps
           FROM productusage u LEFT JOIN product p ON p.id = u.product_id
           WHERE u.invoice_id IS NOT NULL GROUP BY u.invoice_id),
     x AS (SELECT i.id AS invoice_id,
                  CAST(coalesce(t.amount, 0) AS DECIMAL(20,2)) AS ticket_amount,
                  CAST(coalesce(l.amount, 0) AS DECIMAL(20,2)) AS line_amount,
                  i.totalDiscount, i.totalAmount,
                  coalesce(t.gaps, 0) + coalesce(l.gaps, 0)
                    + CASE WHEN i.totalDiscount IS NULL THEN 1 ELSE 0 END
                    + CASE WHEN i.totalAmount IS NULL THEN 1 ELSE 0 END AS gaps
           FROM invoice i LEFT JOIN t ON t.invoice_id = i.id LEFT JOIN l ON l.invoice_id = i.id)
SELECT invoice_id, ticket_amount, line_amount, totalDiscount, totalAmount,
       CASE WHEN gaps = 0 THEN CAST(totalAmount - (ticket_amount + line_amount - totalDiscount)
                                    AS DECIMAL(20,2)) END AS difference,
       CASE WHEN gaps > 0 THEN 'incomplete' ELSE 'mismatch' END AS status
FROM x
WHERE gaps > 0 OR totalAmount - (ticket_amount + line_amount - totalDiscount) <> 0
