-- Age in completed years today and birthday month of every employee.
SELECT codigo,
       CAST(date_part('year', age(current_date, fechanacimiento)) AS INTEGER) AS edad,
       strftime(fechanacimiento, '%b') AS mes_cumpleanos
FROM establecimiento
