WITH documento AS (
    SELECT empleado AS cedula, tipodocumento AS tipo, numerodocumento AS numero,
           min(fechaaplicacion) AS fecha, sum(coalesce(valor, 0)) AS valor
    FROM transaccionviaticos
    WHERE tipodocumento IN ('CONSIGNACION', 'LEGALIZACION') AND empleado IS NOT NULL AND numerodocumento IS NOT NULL
    GROUP BY ALL
    HAVING sum(coalesce(valor, 0)) > 0
), tramo AS (
    SELECT *, sum(valor) OVER (PARTITION BY cedula, tipo ORDER BY fecha NULLS LAST, numero) AS fin,
           sum(valor) OVER (PARTITION BY cedula, tipo) AS total
    FROM documento
), anticipo AS (SELECT *, fin - valor AS inicio FROM tramo WHERE tipo = 'CONSIGNACION'),
informe AS (SELECT *, fin - valor AS inicio FROM tramo WHERE tipo = 'LEGALIZACION'),
cuenta AS (
    SELECT cedula, coalesce(max(total) FILTER (tipo = 'CONSIGNACION'), 0) AS anticipado,
           coalesce(max(total) FILTER (tipo = 'LEGALIZACION'), 0) AS informado
    FROM tramo GROUP BY cedula
)
SELECT a.cedula, a.numero AS consignacion, a.fecha AS fecha_consignacion, i.numero AS legalizacion,
       i.fecha AS fecha_legalizacion, least(a.fin, i.fin) - greatest(a.inicio, i.inicio) AS valor
FROM anticipo a JOIN informe i ON a.cedula = i.cedula AND a.inicio < i.fin AND i.inicio < a.fin
UNION ALL
SELECT cedula, numero, fecha, NULL, NULL, fin - greatest(inicio, informado)
FROM anticipo JOIN cuenta USING (cedula) WHERE fin > informado
UNION ALL
SELECT cedula, NULL, NULL, numero, fecha, fin - greatest(inicio, anticipado)
FROM informe JOIN cuenta USING (cedula) WHERE fin > anticipado
