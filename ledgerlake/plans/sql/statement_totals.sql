-- Report totals over the rows of the statement collapsed per document.
SELECT COUNT(*) AS filas,
       CAST(COALESCE(SUM(valor_consignacion), 0) AS DECIMAL(38,2)) AS total_consignacion,
       CAST(COALESCE(SUM(valor_legalizacion), 0) AS DECIMAL(38,2)) AS total_legalizacion
FROM (
WITH collapsed AS (
    SELECT fechaaplicacion, empleado, numerodocumento, tipodocumento,
           MIN(codigo) AS codigo, SUM(valor) AS valor
    FROM transaccionviaticos
    GROUP BY fechaaplicacion, empleado, numerodocumento, tipodocumento
), c AS (
    SELECT codigoconsignacion AS doc, MAX(nombreempleado) AS nombre, MAX(observaciones) AS obs
    FROM consignacion WHERE codigoconsignacion IS NOT NULL GROUP BY codigoconsignacion
), l AS (
    SELECT codigolegalizacion AS doc, MAX(nombreempleado) AS nombre, MAX(observaciones) AS obs
    FROM legalizacion WHERE codigolegalizacion IS NOT NULL GROUP BY codigolegalizacion
), rows AS (
    SELECT t.codigo, t.fechaaplicacion, t.empleado AS cedula,
           COALESCE(c.nombre, l.nombre) AS empleado, t.numerodocumento AS radicado,
           CAST(CASE WHEN t.tipodocumento = 'CONSIGNACION' THEN t.valor ELSE 0 END AS DECIMAL(38,2)) AS vc,
           CAST(CASE WHEN t.tipodocumento = 'LEGALIZACION' THEN t.valor ELSE 0 END AS DECIMAL(38,2)) AS vl,
           COALESCE(c.obs, l.obs) AS observaciones
    FROM collapsed t
    LEFT JOIN c ON c.doc = t.numerodocumento
    LEFT JOIN l ON l.doc = t.numerodocumento
    WHERE t.fechaaplicacion IS NOT NULL AND t.fechaaplicacion >= DATE '1900-01-01'
)
SELECT codigo, CAST(fechaaplicacion AS TIMESTAMP) AS fecha_aplicacion, cedula, empleado, radicado,
       vc AS valor_consignacion, vl AS valor_legalizacion,
       CAST(SUM(vc - vl) OVER (PARTITION BY cedula ORDER BY fechaaplicacion, codigo) AS DECIMAL(38,2)) AS saldo,
       observaciones
FROM rows
) s
