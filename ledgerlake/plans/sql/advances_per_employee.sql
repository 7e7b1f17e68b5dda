-- Posted advances per employee, largest first.
SELECT empleado, nombreempleado, CAST(SUM(valor) AS DECIMAL(38,2)) AS total_consignaciones
FROM consignacion WHERE UPPER(estado) LIKE '%CONTABILIZADO%'
GROUP BY empleado, nombreempleado ORDER BY 3 DESC
