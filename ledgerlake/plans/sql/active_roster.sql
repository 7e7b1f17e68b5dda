-- Staff roster rows whose derived status is active.
WITH f AS (
    SELECT TRIM(CAST(establecimiento AS VARCHAR)) AS k, MIN(fechainicio) AS d FROM contrato GROUP BY 1
), rows AS (
    SELECT DISTINCT CAST(NULLIF(TRIM(e.nrocedula), '') AS DECIMAL(38,0)) AS cedula,
       e.nombre AS nombre,
       CASE WHEN b.estado = 'Activo' THEN 'A' WHEN b.estado = 'Inactivo' THEN 'RET' WHEN b.estado IS NOT NULL AND b.estado <> '' THEN b.estado WHEN c.estado = 'Activo' THEN 'A' ELSE 'RET' END AS estado,
       c.empresa AS empresa,
       c.area AS area,
       c.cargo AS cargo_establecimiento,
       c.gerencia AS gerencia,
       c.jefe AS jefe_inmediato,
       c.regional AS regional_que_reporta,
       c.centrocosto AS centro_de_costo,
       CAST(NULLIF(TRIM(c.cuenta), '') AS DECIMAL(38,6)) AS cuenta,
       CAST(NULLIF(TRIM(c.tipocontable), '') AS DECIMAL(18,2)) AS tipo,
       c.nomina AS nomina,
       CAST(NULLIF(TRIM(c.riesgoarl), '') AS DECIMAL(38,6)) AS riesgo_arl,
       c.arl AS arl,
       e.correocorporativo AS correo_corporativo,
       CASE WHEN e.viaticante THEN 'SI' ELSE 'NO' END AS viaticante,
       CAST(COALESCE(e.baseviaticos, 0) AS DECIMAL(18,2)) AS base_viaticos,
       TRIM(c.numerocontrato) AS numero_contrato,
       c.estado AS estado_contrato,
       c.tipo AS tipo_de_contrato,
       c.ciudadcontratacion AS ciudad_contratacion,
       f.d AS primera_fecha_ingreso,
       c.fechainicio AS fecha_ultimo_ingreso,
       CASE WHEN c.fechainicioetapaproductiva IN (DATE '1900-01-01') THEN NULL ELSE c.fechainicioetapaproductiva END AS fecha_inicio_etapa_productiva,
       c.fechavencimiento AS fecha_vencimiento_contrato,
       CASE WHEN c.fecharetiro IN (DATE '1900-01-01', DATE '1900-01-02', DATE '1990-01-01') THEN NULL ELSE c.fecharetiro END AS fecha_retiro,
       CASE WHEN c.estado = 'Activo' AND UPPER(TRIM(COALESCE(c.empresa, ''))) = 'ACME' THEN CAST(c.fechavencimiento - INTERVAL 35 DAY AS DATE) END AS carta_de_prorroga,
       c.observaciones AS observaciones_contrato,
       TRIM(b.contrato) AS numero_beneficio,
       b.estado AS estado_beneficio,
       CAST(NULLIF(TRIM(b.salario), '') AS DECIMAL(18,2)) AS salario,
       b.auxiliolegaltransporte AS auxilio_legal_transporte,
       CAST(NULLIF(TRIM(b.auxilioalimentacionmensual), '') AS DECIMAL(18,2)) AS aux_alimentacion_mensual,
       CAST(NULLIF(TRIM(b.auxilioalimentacionquincenal), '') AS DECIMAL(18,2)) AS aux_alimentacion_quincenal,
       CAST(NULLIF(TRIM(b.auxiliovivienda), '') AS DECIMAL(18,2)) AS aux_vivienda,
       CAST(NULLIF(TRIM(b.rodamiento), '') AS DECIMAL(18,2)) AS rodamiento,
       CAST(NULLIF(TRIM(b.baserodamiento), '') AS DECIMAL(18,2)) AS base_rodamiento,
       CAST(NULLIF(TRIM(b.valormaximobono), '') AS DECIMAL(18,2)) AS valor_maximo_bono,
       CAST(NULLIF(TRIM(b.capacidadendeudamiento), '') AS DECIMAL(18,2)) AS capacidad_endeudamiento,
       CASE WHEN b.autorizacionrodamiento THEN 'SI' ELSE 'NO' END AS autorizan_rodamiento,
       CASE WHEN b.autorizacionhorasextras THEN 'SI' ELSE 'NO' END AS autorizan_horas_extras,
       b.observaciones AS observaciones_beneficio,
       c.banco AS banco,
       CAST(NULLIF(TRIM(c.cuentanomina), '') AS DECIMAL(38,6)) AS cta_de_nomina,
       c.eps AS eps,
       c.afp AS afp,
       c.ccf AS ccf,
       c.afc AS afc,
       e.examenmedico AS examen_de_ingreso,
       e.fechavencimientoexamenmedico AS fecha_vencimiento_examen_de_ingreso,
       e.certificadoalturas AS certificado_trabajo_en_alturas,
       e.fechavencimientoalturas AS fecha_vencimiento_trabajo_en_alturas,
       e.certificadoprimerosauxilios AS certificado_primeros_auxilios,
       e.fechavencimientoprimerosauxilios AS fecha_vencimiento_primeros_auxilios,
       c.archivo AS archivo_contrato,
       e.fechanacimiento AS fecha_nacimiento,
       strftime(e.fechanacimiento, '%b') AS mes_cumpleanos,
       e.sexo AS sexo,
       CAST(date_part('year', age(current_date, e.fechanacimiento)) AS INTEGER) AS edad,
       e.rh AS rh,
       CAST(NULLIF(TRIM(e.nrohijos), '') AS DECIMAL(18,2)) AS cuantos_hijos,
       e.correopersonal AS correo_personal,
       e.gradoalcanzado AS grado_alcanzado,
       e.tituloobtenido AS titulo_obtenido,
       e.tarjetaprofesional AS tarjeta_profesional,
       e.ciudadresidencia AS ciudad_de_residencia,
       e.direccionresidencia AS direccion_residencia,
       e.barrio AS barrio,
       e.telefono AS telefono,
       e.tallacamisa AS talla_camisa,
       e.tallapantalon AS talla_pantalon,
       e.tallabotas AS talla_botas,
       e.contactoemergencia AS contacto_emergencia,
       e.parentesco AS parentesco,
       e.telefonocontactoemergencia AS telefono_contacto_emergencia,
       e.archivo1 AS archivo_1,
       e.archivo2 AS archivo_2,
       e.archivo3 AS archivo_3,
       e.archivo4 AS archivo_4,
       e.codigo AS codigo,
       e.fecha AS fecha_de_registro,
       substring(e.hora, 1, 8) AS hora_de_registro
    FROM establecimiento e
    LEFT JOIN contrato c ON TRIM(CAST(c.establecimiento AS VARCHAR)) = TRIM(CAST(e.nrocedula AS VARCHAR))
    LEFT JOIN beneficio b ON TRIM(CAST(b.contrato AS VARCHAR)) = TRIM(CAST(c.numerocontrato AS VARCHAR))
    LEFT JOIN f ON f.k = TRIM(CAST(e.nrocedula AS VARCHAR))
)
SELECT * FROM rows WHERE estado = 'A'
