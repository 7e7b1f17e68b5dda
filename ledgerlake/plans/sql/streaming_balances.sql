-- Final balance table of the ledger stream: lines and signed sum per account.
SELECT empleado AS cedula, COUNT(*) AS lineas,
       CAST(COALESCE(SUM(CASE WHEN tipodocumento = 'CONSIGNACION' THEN valor
                              WHEN tipodocumento = 'LEGALIZACION' THEN -valor ELSE 0 END), 0) AS DECIMAL(38,2)) AS saldo
FROM transaccionviaticos
GROUP BY empleado
