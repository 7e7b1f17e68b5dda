-- Document numbers on more than one advance or report row.
WITH d AS (
    SELECT codigoconsignacion AS radicado, 1 AS c, 0 AS l FROM consignacion
    UNION ALL
    SELECT codigolegalizacion, 0, 1 FROM legalizacion
)
SELECT radicado, CAST(SUM(c) AS BIGINT) AS n_consignacion, CAST(SUM(l) AS BIGINT) AS n_legalizacion
FROM d WHERE radicado IS NOT NULL GROUP BY radicado HAVING SUM(c) + SUM(l) > 1
