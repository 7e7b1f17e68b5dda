-- Payment selections that select no treasury row: padded, not payable or unknown.
WITH report AS (
    SELECT DISTINCT t.numerodocumento AS contrato
    FROM transaccionviaticos t
    JOIN consignacion c ON c.codigoconsignacion = t.numerodocumento
    WHERE t.tipodocumento = 'CONSIGNACION' AND UPPER(c.estado) LIKE '%CONTABILIZADO%'
)
SELECT s.contrato, s.selected_at, s.usuario,
       CASE WHEN EXISTS (SELECT 1 FROM report r WHERE TRIM(r.contrato) = TRIM(s.contrato)) THEN 'ESPACIOS'
            WHEN EXISTS (SELECT 1 FROM consignacion c WHERE c.codigoconsignacion = s.contrato) THEN 'NO PAGABLE'
            ELSE 'DESCONOCIDO' END AS motivo
FROM payment_selection s
WHERE s.contrato IS NULL OR NOT EXISTS (SELECT 1 FROM report r WHERE r.contrato = s.contrato)
