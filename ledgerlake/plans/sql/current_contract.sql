-- Latest active contract of every employee.
SELECT nrocedula, nombre, cargo, area, estado, ciudadcontratacion, viaticante, baseviaticos, centrocosto
FROM (
    SELECT e.nrocedula, e.nombre, c.cargo, c.area, c.estado, c.ciudadcontratacion, e.viaticante,
           e.baseviaticos, c.centrocosto,
           ROW_NUMBER() OVER (PARTITION BY e.nrocedula
                              ORDER BY c.fechainicio DESC NULLS LAST, c.numerocontrato COLLATE "C" DESC, e.codigo) AS rn
    FROM establecimiento e
    JOIN contrato c ON TRIM(c.establecimiento) = TRIM(e.nrocedula) AND c.estado = 'Activo'
)
WHERE rn = 1
