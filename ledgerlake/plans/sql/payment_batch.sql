-- Treasury rows whose document number was selected for payment, flagged '1'.
SELECT CAST(year(t.fechaaplicacion) AS INTEGER) AS anio,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(t.fechaaplicacion)] AS mes,
       CAST(day(t.fechaaplicacion) AS INTEGER) AS dia,
       t.fechaaplicacion AS fecha,
       CAST(TRIM(t.empleado) AS BIGINT) AS cedula,
       COALESCE(UPPER(c.nombreempleado), '') AS empleado,
       t.numerodocumento AS contrato,
       CAST(ROUND(t.valor, 0) AS BIGINT) AS consignacion,
       CAST(ROUND(t.valor * 0.004, 0) AS BIGINT) AS imp_4x1000,
       CAST(ROUND(t.valor * 1.004, 0) AS BIGINT) AS total_consignacion,
       '1' AS viatico_a_pagar
FROM transaccionviaticos t
JOIN consignacion c ON c.codigoconsignacion = t.numerodocumento
WHERE t.tipodocumento = 'CONSIGNACION' AND UPPER(c.estado) LIKE '%CONTABILIZADO%'
  AND t.numerodocumento IN (SELECT contrato FROM payment_selection)
