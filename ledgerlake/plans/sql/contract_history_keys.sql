-- Row grain of the contract history for the empty ID search, joined on raw keys.
SELECT DISTINCT e.codigo, e.nrocedula, c.numerocontrato, c.estado AS estado_contrato,
       b.estado AS estado_beneficio, b.fechainicio AS fecha_inicio_beneficio
FROM establecimiento e
JOIN contrato c ON c.establecimiento = e.nrocedula
JOIN beneficio b ON b.contrato = c.numerocontrato
WHERE lower(e.nrocedula) LIKE '%%'
