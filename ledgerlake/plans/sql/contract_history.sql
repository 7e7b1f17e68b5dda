-- Contract and benefit history for the empty ID search (ages today).
SELECT DISTINCT e.codigo AS codigo,
       e.fecha AS fecha_de_registro,
       substring(e.hora, 1, 8) AS hora_de_registro,
       e.nrocedula AS numero_de_cedula,
       e.nombre AS nombre,
       e.fechanacimiento AS fecha_de_nacimiento,
       CAST(date_part('year', age(current_date, e.fechanacimiento)) AS INTEGER) AS edad,
       e.primerafechaingreso AS primera_fecha_ingreso,
       e.cargo AS cargo,
       e.empresa AS empresa,
       c.estado AS estado,
       e.centrocosto AS centro_de_costo,
       e.cuenta AS cuenta,
       e.tipo AS tipo,
       e.nomina AS nomina,
       e.regional AS regional,
       e.area AS area,
       e.jefe AS jefe,
       e.gerencia AS gerencia,
       e.ciudadcontratacion AS ciudad_de_contratacion,
       e.gradoalcanzado AS grado_alcanzado,
       e.tituloobtenido AS titulo_obtenido,
       e.tarjetaprofesional AS tarjeta_profesional,
       e.rh AS rh,
       e.cuentanomina AS cuenta_de_nomina,
       e.banco AS banco,
       e.riesgoarl AS riesgo_arl,
       e.sexo AS sexo,
       e.nrohijos AS numero_de_hijos,
       e.correocorporativo AS correo_corporativo,
       e.correopersonal AS correo_personal,
       e.arl AS arl,
       e.eps AS eps,
       e.afp AS afp,
       e.ccf AS ccf,
       e.afc AS afc,
       CASE WHEN e.viaticante THEN 'SI' ELSE 'NO' END AS viaticante,
       e.baseviaticos AS base_viaticos,
       e.tallacamisa AS talla_camisa,
       e.tallapantalon AS talla_pantalon,
       e.tallabotas AS talla_botas,
       e.examenmedico AS examen_de_ingreso,
       e.fechavencimientoexamenmedico AS fecha_vencimiento_examen_de_ingreso,
       e.certificadoalturas AS certificado_trabajo_en_alturas,
       e.fechavencimientoalturas AS fecha_vencimiento_trabajo_en_alturas,
       e.certificadoprimerosauxilios AS certificado_primeros_auxilios,
       e.fechavencimientoprimerosauxilios AS fecha_vencimiento_primeros_auxilios,
       c.tipo AS c_tipo,
       c.fechainicio AS c_fecha_inicio,
       c.fechainicioetapaproductiva AS c_fecha_inicio_etapa_productiva,
       c.fechavencimiento AS c_fecha_vencimiento,
       c.fecharetiro AS c_fecha_retiro,
       c.duracionmeses AS c_duracion_meses,
       c.estado AS c_estado,
       c.causaterminacion AS c_causa_terminacion,
       CASE WHEN c.pazysalvo THEN 'SI' ELSE 'NO' END AS c_paz_y_salvo,
       b.fechainicio AS b_fecha_inicio,
       b.fechafin AS b_fecha_fin,
       b.salario AS b_salario,
       b.moneda AS b_moneda,
       b.valormaximobono AS b_valor_maximo_bono,
       b.capacidadendeudamiento AS b_capacidad_endeudamiento,
       CASE WHEN b.autorizacionhorasextras THEN 'SI' ELSE 'NO' END AS b_autorizacion_horas_extras,
       b.auxilioalimentacionquincenal AS b_auxilio_alimentacion_quincenal,
       b.auxilioalimentacionmensual AS b_auxilio_alimentacion_mensual,
       b.baserodamiento AS b_base_rodamiento,
       CASE WHEN b.autorizacionrodamiento THEN 'SI' ELSE 'NO' END AS b_autorizacion_rodamiento,
       b.rodamiento AS b_rodamiento,
       b.auxiliovivienda AS b_auxilio_vivienda,
       b.periodicidadpago AS b_periodicidad_pago,
       b.estado AS b_estado
FROM establecimiento e
JOIN contrato c ON c.establecimiento = e.nrocedula
JOIN beneficio b ON b.contrato = c.numerocontrato
WHERE lower(e.nrocedula) LIKE '%%'
