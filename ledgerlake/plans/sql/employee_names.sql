-- Distinct raw names of the documents ledger lines point to.
SELECT DISTINCT COALESCE(c.nombreempleado, l.nombreempleado) AS empleado
FROM transaccionviaticos t
LEFT JOIN consignacion c ON c.codigoconsignacion = t.numerodocumento
LEFT JOIN legalizacion l ON l.codigolegalizacion = t.numerodocumento
WHERE TRIM(COALESCE(c.nombreempleado, l.nombreempleado)) <> ''
ORDER BY 1
