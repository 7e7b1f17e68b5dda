-- Advances per document-number prefix.
SELECT split_part(codigoconsignacion, '-', 1) AS area, CAST(COUNT(*) AS BIGINT) AS total
FROM consignacion GROUP BY 1
