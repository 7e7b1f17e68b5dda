-- Grain and derived status of the staff roster, keys compared as trimmed text.
WITH f AS (
    SELECT TRIM(CAST(establecimiento AS VARCHAR)) AS k, MIN(fechainicio) AS d FROM contrato GROUP BY 1
)
SELECT DISTINCT e.codigo,
       CAST(NULLIF(TRIM(e.nrocedula), '') AS DECIMAL(38,0)) AS cedula,
       CASE WHEN b.estado = 'Activo' THEN 'A'
            WHEN b.estado = 'Inactivo' THEN 'RET'
            WHEN b.estado IS NOT NULL AND b.estado <> '' THEN b.estado
            WHEN c.estado = 'Activo' THEN 'A'
            ELSE 'RET' END AS estado,
       TRIM(c.numerocontrato) AS numero_contrato,
       TRIM(b.contrato) AS numero_beneficio,
       f.d AS primera_fecha_ingreso,
       CASE WHEN c.fecharetiro IN (DATE '1900-01-01', DATE '1900-01-02', DATE '1990-01-01') THEN NULL
            ELSE c.fecharetiro END AS fecha_retiro
FROM establecimiento e
LEFT JOIN contrato c ON TRIM(CAST(c.establecimiento AS VARCHAR)) = TRIM(CAST(e.nrocedula AS VARCHAR))
LEFT JOIN beneficio b ON TRIM(CAST(b.contrato AS VARCHAR)) = TRIM(CAST(c.numerocontrato AS VARCHAR))
LEFT JOIN f ON f.k = TRIM(CAST(e.nrocedula AS VARCHAR))
