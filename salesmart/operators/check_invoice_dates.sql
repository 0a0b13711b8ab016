-- Invoices whose timestamp is missing.
SELECT id AS invoice_id FROM invoice WHERE createDate IS NULL
