-- Statement of posted advances and posted reports, collapsed per document.
WITH docs AS (
    SELECT MIN(codigo) AS codigo, fechaaplicacion, empleado AS cedula, MAX(nombreempleado) AS empleado,
           codigoconsignacion AS radicado, SUM(valor) AS amount, MAX(observaciones) AS observaciones, TRUE AS adv
    FROM consignacion WHERE UPPER(TRIM(estado)) = 'CONTABILIZADO'
    GROUP BY fechaaplicacion, empleado, codigoconsignacion
    UNION ALL
    SELECT MIN(codigo), fechaaplicacion, empleado, MAX(nombreempleado),
           codigolegalizacion, SUM(valortotal), MAX(observaciones), FALSE
    FROM legalizacion WHERE UPPER(TRIM(estado)) = 'CONTABILIZADO'
    GROUP BY fechaaplicacion, empleado, codigolegalizacion
), rows AS (
    SELECT *, CAST(CASE WHEN adv THEN amount ELSE 0 END AS DECIMAL(38,2)) AS vc,
              CAST(CASE WHEN NOT adv THEN amount ELSE 0 END AS DECIMAL(38,2)) AS vl
    FROM docs WHERE fechaaplicacion IS NOT NULL AND fechaaplicacion >= DATE '1900-01-01'
)
SELECT codigo, CAST(fechaaplicacion AS TIMESTAMP) AS fecha_aplicacion, cedula, empleado, radicado,
       vc AS valor_consignacion, vl AS valor_legalizacion,
       CAST(SUM(vc - vl) OVER (PARTITION BY cedula ORDER BY fechaaplicacion, codigo) AS DECIMAL(38,2)) AS saldo,
       observaciones
FROM rows
