-- Employee with the most advances this year.
SELECT empleado, MAX(nombreempleado) AS nombreempleado, CAST(COUNT(*) AS BIGINT) AS consignaciones
FROM consignacion WHERE year(fechaaplicacion) = year(current_date)
GROUP BY empleado ORDER BY consignaciones DESC, empleado ASC NULLS LAST LIMIT 1
