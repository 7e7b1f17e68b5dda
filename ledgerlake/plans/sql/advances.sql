-- Every advance as stored.
SELECT empleado AS cedula, nombreempleado AS empleado, codigoconsignacion AS contrato, valor AS consignacion
FROM consignacion
