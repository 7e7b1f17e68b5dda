-- Statement from the advance and report tables, amounts split by status.
WITH docs AS (
    SELECT codigo, fechaaplicacion, empleado AS cedula, nombreempleado AS empleado,
           codigoconsignacion AS radicado, valor AS amount, UPPER(TRIM(estado)) AS s,
           observaciones, TRUE AS adv
    FROM consignacion
    UNION ALL
    SELECT codigo, fechaaplicacion, empleado, nombreempleado, codigolegalizacion, valortotal,
           UPPER(TRIM(estado)), observaciones, FALSE
    FROM legalizacion
)
SELECT codigo, CAST(fechaaplicacion AS TIMESTAMP) AS fecha_aplicacion, cedula, empleado, radicado,
       CAST(CASE WHEN adv AND s = 'CONTABILIZADO' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS valor_consignacion_contabilizado,
       CAST(CASE WHEN NOT adv AND s = 'CONTABILIZADO' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS valor_legalizacion_contabilizado,
       CAST(CASE WHEN adv AND s = 'EN FIRME' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS valor_consignacion_firmadas,
       CAST(CASE WHEN NOT adv AND s = 'EN FIRME' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS valor_legalizacion_firmadas,
       CAST(CASE WHEN adv AND s = 'PENDIENTE' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS valor_consignacion_pendientes,
       CAST(CASE WHEN NOT adv AND s = 'PENDIENTE' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS valor_legalizacion_pendientes,
       CAST(SUM(CASE WHEN adv THEN amount ELSE -amount END)
            OVER (PARTITION BY cedula ORDER BY fechaaplicacion, codigo) AS DECIMAL(38,2)) AS saldo,
       observaciones
FROM docs
WHERE fechaaplicacion IS NOT NULL AND fechaaplicacion >= DATE '1900-01-01'
