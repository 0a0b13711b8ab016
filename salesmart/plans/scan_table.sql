-- The invoice table read whole.
SELECT * FROM invoice
