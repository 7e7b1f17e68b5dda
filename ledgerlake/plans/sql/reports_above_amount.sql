-- Expense reports whose rounded approved line total exceeds 500000.
SELECT l.codigo, l.codigolegalizacion AS radicado, l.empleado, l.nombreempleado, l.fechaaplicacion,
       CAST(ROUND(SUM(COALESCE(ln.valorconfactura, 0) + COALESCE(ln.valorsinfactura, 0)), 0) AS BIGINT) AS aprobado
FROM legalizacion l
JOIN linealegalizacion ln ON ln.legalizacion = l.codigo
GROUP BY l.codigo, l.codigolegalizacion, l.empleado, l.nombreempleado, l.fechaaplicacion
HAVING ROUND(SUM(COALESCE(ln.valorconfactura, 0) + COALESCE(ln.valorsinfactura, 0)), 0) > 500000
