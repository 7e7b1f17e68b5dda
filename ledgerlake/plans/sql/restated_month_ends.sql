WITH documento AS (
    SELECT empleado AS cedula, fecha, fechaaplicacion, coalesce(valor, 0) AS valor, estado FROM consignacion
    UNION ALL
    SELECT empleado, fecha, fechaaplicacion, -coalesce(valortotal, 0), estado FROM legalizacion
), valido AS (
    SELECT * FROM documento
    WHERE upper(trim(estado, ' ')) = 'CONTABILIZADO' AND cedula IS NOT NULL AND fecha IS NOT NULL AND fechaaplicacion >= DATE '1900-01-01'
), corte AS (
    SELECT DISTINCT cedula, last_day(CAST(mes AS DATE)) AS fecha_corte
    FROM valido, unnest(generate_series(date_trunc('month', fechaaplicacion), CAST(fecha AS TIMESTAMP), INTERVAL 1 MONTH)) AS m(mes)
    WHERE last_day(CAST(mes AS DATE)) < fecha
)
SELECT c.cedula, c.fecha_corte,
       coalesce(sum(v.valor) FILTER (v.fecha <= c.fecha_corte), 0) AS saldo_cierre,
       sum(v.valor) AS saldo_actual,
       count(*) FILTER (v.fecha > c.fecha_corte) AS documentos_tardios
FROM corte c JOIN valido v ON v.cedula = c.cedula AND v.fechaaplicacion <= c.fecha_corte
GROUP BY ALL
