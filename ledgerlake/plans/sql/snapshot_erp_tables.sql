-- Rows copied per ERP table by the snapshot: every row of each table.
SELECT 'consignacion' AS tabla, COUNT(*) AS filas FROM consignacion
UNION ALL
SELECT 'legalizacion' AS tabla, COUNT(*) AS filas FROM legalizacion
UNION ALL
SELECT 'linealegalizacion' AS tabla, COUNT(*) AS filas FROM linealegalizacion
UNION ALL
SELECT 'transaccionviaticos' AS tabla, COUNT(*) AS filas FROM transaccionviaticos
UNION ALL
SELECT 'otviaticos' AS tabla, COUNT(*) AS filas FROM otviaticos
UNION ALL
SELECT 'establecimiento' AS tabla, COUNT(*) AS filas FROM establecimiento
UNION ALL
SELECT 'contrato' AS tabla, COUNT(*) AS filas FROM contrato
UNION ALL
SELECT 'beneficio' AS tabla, COUNT(*) AS filas FROM beneficio
