-- Invoices, amounts and discounts per day and payment method, over both deliveries.
SELECT CAST(createDate AS DATE) AS day, NULLIF(trim(replace(upper(paymentMethod), '-', ''), ' '), '') AS method,
       COUNT(*) AS invoices, CAST(SUM(totalAmount) AS DECIMAL(20,2)) AS amount, CAST(SUM(totalDiscount) AS DECIMAL(20,2)) AS discount
FROM (SELECT * FROM invoice UNION ALL SELECT * FROM invoice_new)
GROUP BY ALL
