-- Exported text invoices whose date and amounts can all be read.
WITH trimmed AS (
  SELECT id, trim(createDate, ' ') AS d, coalesce(trim(totalDiscount, ' '), '') AS discount,
         coalesce(trim(totalAmount, ' '), '') AS amount, paymentMethod
  FROM invoice_text
)
SELECT id, TRY_CAST(d AS TIMESTAMP) AS createDate, CAST(NULLIF(discount, '') AS DECIMAL(10,2)) AS totalDiscount,
       CAST(NULLIF(amount, '') AS DECIMAL(10,2)) AS totalAmount, paymentMethod
FROM trimmed
WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?')
  AND d NOT LIKE '0000%' AND d NOT LIKE '%24:__:__%' AND TRY_CAST(d AS TIMESTAMP) IS NOT NULL
  AND (discount = '' OR regexp_full_match(discount, '-?[0-9]{1,8}([.][0-9]{1,2})?'))
  AND (amount = '' OR regexp_full_match(amount, '-?[0-9]{1,8}([.][0-9]{1,2})?'))
