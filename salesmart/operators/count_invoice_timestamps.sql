-- Number of distinct invoice timestamps, fractions compared.
SELECT count(DISTINCT createDate) AS n FROM invoice
