-- Unsettled advances at 2025-06-30 by age band, settlements paying off the oldest advances first.
WITH l AS (
    SELECT * FROM transaccionviaticos
    WHERE fechaaplicacion IS NOT NULL AND fechaaplicacion <= DATE '2025-06-30' AND valor IS NOT NULL
      AND tipodocumento IN ('CONSIGNACION', 'LEGALIZACION')
), a AS (
    SELECT empleado, fechaaplicacion, codigo, SUM(valor) AS a
    FROM l WHERE tipodocumento = 'CONSIGNACION'
    GROUP BY empleado, fechaaplicacion, codigo
), c AS (
    SELECT *, SUM(a) OVER (PARTITION BY empleado ORDER BY fechaaplicacion, codigo) AS cum FROM a
), t AS (
    SELECT empleado,
           COALESCE(SUM(CASE WHEN tipodocumento = 'CONSIGNACION' THEN valor END), 0) AS adv,
           COALESCE(SUM(CASE WHEN tipodocumento = 'LEGALIZACION' THEN valor END), 0) AS sett
    FROM l GROUP BY empleado
), p AS (
    SELECT c.empleado, DATE '2025-06-30' - c.fechaaplicacion AS age,
           GREATEST(LEAST(c.cum - t.sett, c.a), 0) AS o
    FROM c JOIN t ON c.empleado IS NOT DISTINCT FROM t.empleado
), b AS (
    SELECT empleado,
           SUM(CASE WHEN age <= 30 THEN o ELSE 0 END) AS b1,
           SUM(CASE WHEN age > 30 AND age <= 60 THEN o ELSE 0 END) AS b2,
           SUM(CASE WHEN age > 60 AND age <= 90 THEN o ELSE 0 END) AS b3,
           SUM(CASE WHEN age > 90 THEN o ELSE 0 END) AS b4
    FROM p GROUP BY empleado
)
SELECT t.empleado AS cedula,
       CAST(COALESCE(b.b1, 0) AS DECIMAL(38,2)) AS saldo_0_30,
       CAST(COALESCE(b.b2, 0) AS DECIMAL(38,2)) AS saldo_31_60,
       CAST(COALESCE(b.b3, 0) AS DECIMAL(38,2)) AS saldo_61_90,
       CAST(COALESCE(b.b4, 0) AS DECIMAL(38,2)) AS saldo_mas_90,
       CAST(t.adv - t.sett AS DECIMAL(38,2)) AS saldo
FROM t LEFT JOIN b ON t.empleado IS NOT DISTINCT FROM b.empleado
