WITH contrato_valido AS (
    SELECT trim(establecimiento, ' ') AS cedula, fechainicio AS desde,
           coalesce(CASE WHEN fecharetiro NOT IN (DATE '1900-01-01', DATE '1900-01-02', DATE '1990-01-01') THEN fecharetiro END,
                    fechavencimiento, DATE '9999-12-31') AS hasta
    FROM contrato
), dia_cubierto AS (  -- a period begins where no other contract covers the first day or the day before
    SELECT * FROM contrato_valido WHERE cedula <> '' AND desde <= hasta
), inicio AS (
    SELECT DISTINCT cedula, desde FROM dia_cubierto c
    WHERE NOT EXISTS (SELECT 1 FROM dia_cubierto o WHERE o.cedula = c.cedula AND o.desde < c.desde AND o.hasta >= c.desde - 1)
), periodo AS (
    SELECT i.cedula, i.desde, max(c.hasta) AS hasta, count(*) AS contratos
    FROM (SELECT *, lead(desde, 1, DATE '9999-12-31') OVER (PARTITION BY cedula ORDER BY desde) AS siguiente FROM inicio) i
    JOIN dia_cubierto c ON c.cedula = i.cedula AND c.desde >= i.desde AND c.desde < i.siguiente
    GROUP BY ALL
)
SELECT cedula, desde, nullif(hasta, DATE '9999-12-31') AS hasta, contratos,
       CAST(desde - lag(hasta) OVER (PARTITION BY cedula ORDER BY desde) - 1 AS INTEGER) AS dias_sin_contrato
FROM periodo
