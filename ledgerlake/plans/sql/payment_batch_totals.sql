-- Rows, amount, tax and gross of the payment batch; zeros when nothing is selected.
SELECT COUNT(*) AS filas,
       CAST(COALESCE(SUM(ROUND(t.valor, 0)), 0) AS BIGINT) AS consignacion,
       CAST(COALESCE(SUM(ROUND(t.valor * 0.004, 0)), 0) AS BIGINT) AS imp_4x1000,
       CAST(COALESCE(SUM(ROUND(t.valor * 1.004, 0)), 0) AS BIGINT) AS total_consignacion
FROM transaccionviaticos t
JOIN consignacion c ON c.codigoconsignacion = t.numerodocumento
WHERE t.tipodocumento = 'CONSIGNACION' AND UPPER(c.estado) LIKE '%CONTABILIZADO%'
  AND t.numerodocumento IN (SELECT contrato FROM payment_selection)
