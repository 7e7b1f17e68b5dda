-- Distinct document-number prefixes of advances.
SELECT DISTINCT split_part(codigoconsignacion, '-', 1) AS area FROM consignacion
