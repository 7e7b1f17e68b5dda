-- Expense reports per year and Spanish month name.
SELECT CAST(year(fechaaplicacion) AS INTEGER) AS anio,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(fechaaplicacion)] AS mes,
       COUNT(*) AS total_legalizaciones
FROM legalizacion
GROUP BY 1, 2
