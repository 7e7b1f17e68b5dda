-- Earliest contract start per trimmed employee key.
SELECT TRIM(CAST(establecimiento AS VARCHAR)) AS cedula, MIN(fechainicio) AS primera_fecha_ingreso,
       COUNT(*) AS contratos
FROM contrato
GROUP BY 1
