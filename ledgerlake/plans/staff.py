"""Staff master data: roster, current contracts, contract history and HR dates.

Inputs are the employees (``establecimiento``), their contracts (``contrato``,
none, one or several per employee) and the pay package of each contract
(``beneficio``). The roster joins them on keys compared as trimmed text, so
``007`` is not ``7`` and a blank key matches a blank key; the contract history
joins them on raw text.

Jobs return ASCII snake-case columns; :data:`ROSTER_LABELS` and
:data:`HISTORY_LABELS` hold the display labels the spreadsheets use, applied
with :func:`labelled` on export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    PLACEHOLDER_LEAVING_DATES,
    PLACEHOLDER_START_DATES,
    age_in_years,
    english_month_abbrev,
    null_placeholder_dates,
    numeric_text,
    time_to_seconds,
    yes_no,
)
from ledgerlake.operators.keys import latest_per_key
from ledgerlake.plans.ledger import as_date
from ledgerlake.sources.sinks import published
from ledgerlake.sources.tables import read_tables

ACTIVE = "Activo"
INACTIVE = "Inactivo"
DEFAULT_COMPANY = "ACME"
LONG_NUMBER = "decimal(38,6)"  # account numbers of up to 32 digits, rates with their fraction
DEFAULT_NOTICE_DAYS = 35

def _today(as_of: dt.date | str | None) -> Column:
    return F.lit(as_date(as_of)) if as_of is not None else F.current_date()


def _trimmed(c: str) -> Column:
    return F.trim(F.col(c).cast("string"))


def employment_status(benefit_status: str | Column, contract_status: str | Column) -> Column:
    """'A' or 'RET' from the benefit status, else from the contract status.

    Benefit 'Activo' gives 'A', 'Inactivo' gives 'RET', any other non-empty
    benefit status is returned as it is; without one, a contract 'Activo' gives
    'A' and anything else 'RET'. Case and spaces count.
    """
    b = F.col(benefit_status) if isinstance(benefit_status, str) else benefit_status
    c = F.col(contract_status) if isinstance(contract_status, str) else contract_status
    return (
        F.when(b == ACTIVE, F.lit("A"))
        .when(b == INACTIVE, F.lit("RET"))
        .when(b.isNotNull() & (b != ""), b)
        .when(c == ACTIVE, F.lit("A"))
        .otherwise(F.lit("RET"))
    )


def renewal_letter_date(
    status: Column, company: Column, expiry: Column, target_company: str = DEFAULT_COMPANY, days: int = DEFAULT_NOTICE_DAYS
) -> Column:
    """Expiry minus ``days`` for an 'Activo' contract of ``target_company`` (trimmed,
    case ignored); NULL otherwise."""
    of_company = F.upper(F.trim(F.coalesce(company, F.lit("")))) == F.lit(target_company.strip().upper())
    return F.when((status == ACTIVE) & of_company, F.date_sub(expiry, days))


def first_hire_dates(contracts: DataFrame) -> DataFrame:
    """Earliest contract start and number of contracts per trimmed employee key."""
    return contracts.groupBy(_trimmed("establecimiento").alias("cedula")).agg(
        F.min("fechainicio").alias("primera_fecha_ingreso"), F.count(F.lit(1)).alias("contratos")
    )


def _roster_joined(employees: DataFrame, contracts: DataFrame, benefits: DataFrame) -> DataFrame:
    """Employees left-joined to contracts and benefits on trimmed text keys, with the
    first-hire date of every contract of the same employee key."""
    e = employees.withColumn("__ekey", _trimmed("nrocedula"))
    c = contracts.select(
        *[F.col(x).alias(f"c_{x}") for x in contracts.columns],
        _trimmed("establecimiento").alias("__ckey"),
        _trimmed("numerocontrato").alias("__cnum"),
    )
    b = benefits.select(*[F.col(x).alias(f"b_{x}") for x in benefits.columns], _trimmed("contrato").alias("__bkey"))
    first = first_hire_dates(contracts).select(F.col("cedula").alias("__fkey"), "primera_fecha_ingreso")
    rows = e.join(c, e["__ekey"] == c["__ckey"], "left").join(b, F.col("__cnum") == b["__bkey"], "left")
    return rows.join(first, rows["__ekey"] == first["__fkey"], "left")


def roster_status(
    employees: DataFrame, contracts: DataFrame, benefits: DataFrame, active_only: bool = False
) -> DataFrame:
    """Grain of the roster: distinct (employee, contract, benefit, status, first hire, leaving date)."""
    rows = _roster_joined(employees, contracts, benefits).select(
        "codigo",
        numeric_text("nrocedula", "decimal(38,0)").alias("cedula"),
        employment_status("b_estado", "c_estado").alias("estado"),
        F.col("__cnum").alias("numero_contrato"),
        F.col("__bkey").alias("numero_beneficio"),
        "primera_fecha_ingreso",
        null_placeholder_dates("c_fecharetiro", PLACEHOLDER_LEAVING_DATES).alias("fecha_retiro"),
    )
    if active_only:
        rows = rows.where(F.col("estado") == "A")
    return rows.distinct()


# Roster columns: (name, display label). Order is the report's.
ROSTER_LABELS = (
    ("cedula", "CEDULA"),
    ("nombre", "NOMBRE"),
    ("estado", "ESTADO"),
    ("empresa", "EMPRESA"),
    ("area", "AREA"),
    ("cargo_establecimiento", "CARGO ESTABLECIMIENTO"),
    ("gerencia", "GERENCIA"),
    ("jefe_inmediato", "JEFE INMEDIATO"),
    ("regional_que_reporta", "REGIONAL QUE REPORTA"),
    ("centro_de_costo", "CENTRO DE COSTO"),
    ("cuenta", "CUENTA"),
    ("tipo", "TIPO"),
    ("nomina", "NOMINA"),
    ("riesgo_arl", "RIESGO ARL"),
    ("arl", "A.R.L"),
    ("correo_corporativo", "CORREO CORPORTIVO"),
    ("viaticante", "VIATICANTE"),
    ("base_viaticos", "BASE VIATICOS"),
    ("numero_contrato", "NUMERO CONTRATO"),
    ("estado_contrato", "ESTADO CONTRATO"),
    ("tipo_de_contrato", "TIPO DE CONTRATO"),
    ("ciudad_contratacion", "CIUDAD CONTRATACION"),
    ("primera_fecha_ingreso", "1A FECHA INGRESO"),
    ("fecha_ultimo_ingreso", "FECHA ULTIMO INGRESO"),
    ("fecha_inicio_etapa_productiva", "FECHA INICIO ETAPA PRODUCTIVA"),
    ("fecha_vencimiento_contrato", "FECHA VENCIMIENTO CONTRATO"),
    ("fecha_retiro", "FECHA RETIRO"),
    ("carta_de_prorroga", "CARTA DE PRORROGA"),
    ("observaciones_contrato", "OBSERVACIONES CONTRATO"),
    ("numero_beneficio", "NUMERO BENEFICIO"),
    ("estado_beneficio", "ESTADO BENEFICIO"),
    ("salario", "SALARIO AÑO 2025"),
    ("auxilio_legal_transporte", "AUXILIO LEGAL TRANSPORTE"),
    ("aux_alimentacion_mensual", "AUX ALIMENTACION MENSUAL"),
    ("aux_alimentacion_quincenal", "AUX ALIMENTACION (QUINCENAL)"),
    ("aux_vivienda", "AUX VIVIENDA "),
    ("rodamiento", "RODAMIENTO"),
    ("base_rodamiento", "BASE RODAMIENTO"),
    ("valor_maximo_bono", "VALOR MAXIMO BONO 40%"),
    ("capacidad_endeudamiento", "CAPACIDAD ENDEUDAMIENTO"),
    ("autorizan_rodamiento", "AUTORIZAN RODAMIENTO"),
    ("autorizan_horas_extras", "AUTORIZAN HORAS EXTRAS"),
    ("observaciones_beneficio", "OBSERVACIONES BENEFICIO"),
    ("banco", "BANCO"),
    ("cta_de_nomina", "CTA DE NOMINA"),
    ("eps", "E.P.S"),
    ("afp", "A.F.P"),
    ("ccf", "C.C.F"),
    ("afc", "A.F.C"),
    ("examen_de_ingreso", "EXAMEN DE INGRESO"),
    ("fecha_vencimiento_examen_de_ingreso", "FECHA VENCIMIENTO EXAMEN DE INGRESO"),
    ("certificado_trabajo_en_alturas", "CERTIFICADO TRABAJO EN ALTURAS"),
    ("fecha_vencimiento_trabajo_en_alturas", "FECHA VENCIMIENTO TRABAJO EN ALTURAS"),
    ("certificado_primeros_auxilios", "CERTIFICADO PRIMEROS AUXILIOS"),
    ("fecha_vencimiento_primeros_auxilios", "FECHA VENCIMIENTO PRIMEROS AUXILIOS"),
    ("archivo_contrato", "ARCHIVO CONTRATO"),
    ("fecha_nacimiento", "FECHA NACIMIENTO"),
    ("mes_cumpleanos", "MES CUMPLEAÑOS"),
    ("sexo", "SEXO"),
    ("edad", "EDAD"),
    ("rh", "RH"),
    ("cuantos_hijos", "CUANTOS HIJOS"),
    ("correo_personal", "CORREO PERSONAL"),
    ("grado_alcanzado", "GRADO ALCANZADO"),
    ("titulo_obtenido", "TITULO OBTENIDO"),
    ("tarjeta_profesional", "TARJETA PROFESIONAL"),
    ("ciudad_de_residencia", "CUIDAD DE RESIDENCIA"),
    ("direccion_residencia", "DIRECCION RESIDENCIA"),
    ("barrio", "BARRIO"),
    ("telefono", "TELEFONO"),
    ("talla_camisa", "TALLA CAMISA"),
    ("talla_pantalon", "TALLA PANTALON "),
    ("talla_botas", "TALLA BOTAS"),
    ("contacto_emergencia", "CONTACTO EMERGENCIA"),
    ("parentesco", "PARENTESCO"),
    ("telefono_contacto_emergencia", "TELEFONO CONTACTO EMERGENCIA"),
    ("archivo_1", "ARCHIVO 1"),
    ("archivo_2", "ARCHIVO 2"),
    ("archivo_3", "ARCHIVO 3"),
    ("archivo_4", "ARCHIVO 4"),
    ("codigo", "CODIGO"),
    ("fecha_de_registro", "FECHA DE REGISTRO"),
    ("hora_de_registro", "HORA DE REGISTRO"),
)


def _roster_columns(as_of: Column, company: str, days: int) -> dict[str, Column]:
    c, b = (lambda x: F.col(f"c_{x}")), (lambda x: F.col(f"b_{x}"))
    e = F.col
    return {
        "cedula": numeric_text("nrocedula", "decimal(38,0)"),
        "nombre": e("nombre"),
        "estado": employment_status("b_estado", "c_estado"),
        "empresa": c("empresa"),
        "area": c("area"),
        "cargo_establecimiento": c("cargo"),
        "gerencia": c("gerencia"),
        "jefe_inmediato": c("jefe"),
        "regional_que_reporta": c("regional"),
        "centro_de_costo": c("centrocosto"),
        "cuenta": numeric_text(c("cuenta"), LONG_NUMBER),
        "tipo": numeric_text(c("tipocontable")),
        "nomina": c("nomina"),
        "riesgo_arl": numeric_text(c("riesgoarl"), LONG_NUMBER),
        "arl": c("arl"),
        "correo_corporativo": e("correocorporativo"),
        "viaticante": yes_no("viaticante"),
        "base_viaticos": F.coalesce(e("baseviaticos"), F.lit(0)).cast("decimal(18,2)"),
        "numero_contrato": F.trim(c("numerocontrato")),
        "estado_contrato": c("estado"),
        "tipo_de_contrato": c("tipo"),
        "ciudad_contratacion": c("ciudadcontratacion"),
        "primera_fecha_ingreso": e("primera_fecha_ingreso"),
        "fecha_ultimo_ingreso": c("fechainicio"),
        "fecha_inicio_etapa_productiva": null_placeholder_dates(c("fechainicioetapaproductiva"), PLACEHOLDER_START_DATES),
        "fecha_vencimiento_contrato": c("fechavencimiento"),
        "fecha_retiro": null_placeholder_dates(c("fecharetiro"), PLACEHOLDER_LEAVING_DATES),
        "carta_de_prorroga": renewal_letter_date(c("estado"), c("empresa"), c("fechavencimiento"), company, days),
        "observaciones_contrato": c("observaciones"),
        "numero_beneficio": F.trim(b("contrato")),
        "estado_beneficio": b("estado"),
        "salario": numeric_text(b("salario")),
        "auxilio_legal_transporte": b("auxiliolegaltransporte"),
        "aux_alimentacion_mensual": numeric_text(b("auxilioalimentacionmensual")),
        "aux_alimentacion_quincenal": numeric_text(b("auxilioalimentacionquincenal")),
        "aux_vivienda": numeric_text(b("auxiliovivienda")),
        "rodamiento": numeric_text(b("rodamiento")),
        "base_rodamiento": numeric_text(b("baserodamiento")),
        "valor_maximo_bono": numeric_text(b("valormaximobono")),
        "capacidad_endeudamiento": numeric_text(b("capacidadendeudamiento")),
        "autorizan_rodamiento": yes_no(b("autorizacionrodamiento")),
        "autorizan_horas_extras": yes_no(b("autorizacionhorasextras")),
        "observaciones_beneficio": b("observaciones"),
        "banco": c("banco"),
        "cta_de_nomina": numeric_text(c("cuentanomina"), LONG_NUMBER),
        "eps": c("eps"),
        "afp": c("afp"),
        "ccf": c("ccf"),
        "afc": c("afc"),
        "examen_de_ingreso": e("examenmedico"),
        "fecha_vencimiento_examen_de_ingreso": e("fechavencimientoexamenmedico"),
        "certificado_trabajo_en_alturas": e("certificadoalturas"),
        "fecha_vencimiento_trabajo_en_alturas": e("fechavencimientoalturas"),
        "certificado_primeros_auxilios": e("certificadoprimerosauxilios"),
        "fecha_vencimiento_primeros_auxilios": e("fechavencimientoprimerosauxilios"),
        "archivo_contrato": c("archivo"),
        "fecha_nacimiento": e("fechanacimiento"),
        "mes_cumpleanos": english_month_abbrev("fechanacimiento"),
        "sexo": e("sexo"),
        "edad": age_in_years("fechanacimiento", as_of),
        "rh": e("rh"),
        "cuantos_hijos": numeric_text("nrohijos"),
        "correo_personal": e("correopersonal"),
        "grado_alcanzado": e("gradoalcanzado"),
        "titulo_obtenido": e("tituloobtenido"),
        "tarjeta_profesional": e("tarjetaprofesional"),
        "ciudad_de_residencia": e("ciudadresidencia"),
        "direccion_residencia": e("direccionresidencia"),
        "barrio": e("barrio"),
        "telefono": e("telefono"),
        "talla_camisa": e("tallacamisa"),
        "talla_pantalon": e("tallapantalon"),
        "talla_botas": e("tallabotas"),
        "contacto_emergencia": e("contactoemergencia"),
        "parentesco": e("parentesco"),
        "telefono_contacto_emergencia": e("telefonocontactoemergencia"),
        "archivo_1": e("archivo1"),
        "archivo_2": e("archivo2"),
        "archivo_3": e("archivo3"),
        "archivo_4": e("archivo4"),
        "codigo": e("codigo"),
        "fecha_de_registro": e("fecha"),
        "hora_de_registro": time_to_seconds("hora"),
    }


def roster(
    employees: DataFrame,
    contracts: DataFrame,
    benefits: DataFrame,
    active_only: bool = False,
    as_of: dt.date | str | None = None,
    company: str = DEFAULT_COMPANY,
    notice_days: int = DEFAULT_NOTICE_DAYS,
) -> DataFrame:
    """Full roster: one distinct row per employee x contract x benefit, 83 columns.

    Job attributes come from the contract; the first-hire date covers every
    contract of the employee key, also when ``active_only`` keeps only status
    'A'. Sorted by status, name, then contract start (latest first, NULL last).
    """
    cols = _roster_columns(_today(as_of), company, notice_days)
    rows = _roster_joined(employees, contracts, benefits).select(
        *[cols[name].alias(name) for name, _ in ROSTER_LABELS]
    )
    if active_only:
        rows = rows.where(F.col("estado") == "A")
    return rows.distinct().orderBy(
        F.asc_nulls_last("estado"), F.asc_nulls_last("nombre"), F.desc_nulls_last("fecha_ultimo_ingreso")
    )


def labelled(df: DataFrame, labels: tuple[tuple[str, str], ...]) -> DataFrame:
    """Rename columns to their display labels for a spreadsheet export."""
    names = dict(labels)
    return df.toDF(*[names.get(c, c) for c in df.columns])


def current_contract(
    employees: DataFrame, contracts: DataFrame, cedula: str | None = None, ids: DataFrame | None = None
) -> DataFrame:
    """Latest 'Activo' contract of each employee, of the one with ``cedula``, or of
    those whose trimmed ID is in the first column of ``ids``.

    Latest by start date (NULL counts as earliest), then contract number
    descending, then employee row code ascending. Employees without an active
    contract are absent.
    """
    e = employees
    if cedula is not None:
        e = e.where(_trimmed("nrocedula") == F.lit(str(cedula).strip()))
    if ids is not None:
        wanted = ids.select(F.trim(F.col(ids.columns[0]).cast("string")).alias("__id")).distinct()
        e = e.join(wanted, _trimmed("nrocedula") == wanted["__id"], "left_semi")
    e = e.select("codigo", "nrocedula", "nombre", "viaticante", "baseviaticos", _trimmed("nrocedula").alias("__k"))
    c = contracts.where(F.col("estado") == ACTIVE).select(
        _trimmed("establecimiento").alias("__ck"),
        "numerocontrato",
        "fechainicio",
        "cargo",
        "area",
        "estado",
        "ciudadcontratacion",
        "centrocosto",
    )
    pairs = e.join(c, e["__k"] == c["__ck"], "inner")
    keep = ["nombre", "cargo", "area", "estado", "ciudadcontratacion", "viaticante", "baseviaticos", "centrocosto"]
    best = latest_per_key(
        pairs,
        ["nrocedula"],
        [
            F.col("fechainicio").isNotNull(),
            F.col("fechainicio"),
            F.col("numerocontrato"),
            -F.col("codigo"),
        ],
        keep,
    )
    return best.select("nrocedula", *keep).orderBy("nrocedula")


HISTORY_LABELS = (
    ("codigo", "Codigo"),
    ("fecha_de_registro", "Fecha de Registro"),
    ("hora_de_registro", "Hora de Registro"),
    ("numero_de_cedula", "Numero de Cedula"),
    ("nombre", "Nombre"),
    ("fecha_de_nacimiento", "Fecha de Nacimiento"),
    ("edad", "Edad"),
    ("primera_fecha_ingreso", "Primera Fecha Ingreso "),
    ("cargo", "Cargo"),
    ("empresa", "Empresa"),
    ("estado", "Estado"),
    ("centro_de_costo", "Centro de Costo"),
    ("cuenta", "Cuenta"),
    ("tipo", "Tipo"),
    ("nomina", "Nomina"),
    ("regional", "Regional"),
    ("area", "Area"),
    ("jefe", "Jefe"),
    ("gerencia", "Gerencia"),
    ("ciudad_de_contratacion", "Ciudad de Contratacion"),
    ("grado_alcanzado", "Grado Alcanzado"),
    ("titulo_obtenido", "Titulo Obtenido"),
    ("tarjeta_profesional", "Tarjeta Profesional"),
    ("rh", "RH"),
    ("cuenta_de_nomina", "Cuenta de Nomina"),
    ("banco", "Banco"),
    ("riesgo_arl", "Riesgo ARL"),
    ("sexo", "Sexo"),
    ("numero_de_hijos", "Numero de Hijos"),
    ("correo_corporativo", "Correo Corporativo"),
    ("correo_personal", "Correo Personal"),
    ("arl", "ARL"),
    ("eps", "EPS"),
    ("afp", "AFP"),
    ("ccf", "CCF"),
    ("afc", "AFC"),
    ("viaticante", "Viaticante"),
    ("base_viaticos", "Base Viaticos"),
    ("talla_camisa", "Talla Camisa"),
    ("talla_pantalon", "Talla Pantalon"),
    ("talla_botas", "Talla Botas"),
    ("examen_de_ingreso", "Examen de Ingreso"),
    ("fecha_vencimiento_examen_de_ingreso", "Fecha Vencimiento Examen de Ingreso"),
    ("certificado_trabajo_en_alturas", "Certificado Trabajo en Alturas"),
    ("fecha_vencimiento_trabajo_en_alturas", "Fecha Vencimiento Trabajo en Alturas"),
    ("certificado_primeros_auxilios", "Certificado Primeros Auxilios"),
    ("fecha_vencimiento_primeros_auxilios", "Fecha Vencimiento Primeros Auxilios"),
    ("c_tipo", "C.tipo"),
    ("c_fecha_inicio", "C.fechaInicio"),
    ("c_fecha_inicio_etapa_productiva", "C.fechaInicioEtapaProductiva"),
    ("c_fecha_vencimiento", "C.fechaVencimiento"),
    ("c_fecha_retiro", "C.fechaRetiro"),
    ("c_duracion_meses", "C.duracionMeses"),
    ("c_estado", "C.estado"),
    ("c_causa_terminacion", "C.causaTerminacion"),
    ("c_paz_y_salvo", "C.pazYSalvo"),
    ("b_fecha_inicio", "B.fechaInicio"),
    ("b_fecha_fin", "B.fechaFin"),
    ("b_salario", "B.salario"),
    ("b_moneda", "B.moneda"),
    ("b_valor_maximo_bono", "B.valorMaximoBono"),
    ("b_capacidad_endeudamiento", "B.capacidadEndeudamiento"),
    ("b_autorizacion_horas_extras", "B.autorizacionHorasExtras"),
    ("b_auxilio_alimentacion_quincenal", "B.auxilioAlimentacionQuincenal"),
    ("b_auxilio_alimentacion_mensual", "B.auxilioAlimentacionMensual"),
    ("b_base_rodamiento", "B.baseRodamiento"),
    ("b_autorizacion_rodamiento", "B.autorizacionRodamiento"),
    ("b_rodamiento", "B.rodamiento"),
    ("b_auxilio_vivienda", "B.auxilioVivienda"),
    ("b_periodicidad_pago", "B.periodicidadPago"),
    ("b_estado", "B.estado"),
)


def _id_search(employees: DataFrame, pattern: str) -> DataFrame:
    """Employees whose lower-cased ID contains ``pattern`` ('%' and '_' are wildcards);
    a NULL ID never matches."""
    return employees.where(F.lower(F.col("nrocedula")).like(f"%{pattern.lower()}%"))


def _history_joined(employees: DataFrame, contracts: DataFrame, benefits: DataFrame, pattern: str) -> DataFrame:
    e = _id_search(employees, pattern)
    c = contracts.select(*[F.col(x).alias(f"c_{x}") for x in contracts.columns])
    b = benefits.select(*[F.col(x).alias(f"b_{x}") for x in benefits.columns])
    return e.join(c, e["nrocedula"] == c["c_establecimiento"], "inner").join(
        b, F.col("c_numerocontrato") == b["b_contrato"], "inner"
    )


def contract_history_keys(
    employees: DataFrame, contracts: DataFrame, benefits: DataFrame, pattern: str = ""
) -> DataFrame:
    """Grain of the contract history: distinct (employee, contract, statuses, benefit start)."""
    return (
        _history_joined(employees, contracts, benefits, pattern)
        .select(
            "codigo",
            "nrocedula",
            F.col("c_numerocontrato").alias("numerocontrato"),
            F.col("c_estado").alias("estado_contrato"),
            F.col("b_estado").alias("estado_beneficio"),
            F.col("b_fechainicio").alias("fecha_inicio_beneficio"),
        )
        .distinct()
    )


def contract_history(
    employees: DataFrame,
    contracts: DataFrame,
    benefits: DataFrame,
    pattern: str = "",
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Contract and benefit history of employees matching an ID search, 71 columns.

    Only employees with a contract and a benefit on raw-text keys. Job
    attributes come from the employee record; dates are not cleaned. Distinct
    rows, sorted by registration date.
    """
    today = _today(as_of)
    e = F.col
    cols = {
        "codigo": e("codigo"),
        "fecha_de_registro": e("fecha"),
        "hora_de_registro": time_to_seconds("hora"),
        "numero_de_cedula": e("nrocedula"),
        "nombre": e("nombre"),
        "fecha_de_nacimiento": e("fechanacimiento"),
        "edad": age_in_years("fechanacimiento", today),
        "primera_fecha_ingreso": e("primerafechaingreso"),
        "cargo": e("cargo"),
        "empresa": e("empresa"),
        "estado": e("c_estado"),
        "centro_de_costo": e("centrocosto"),
        "cuenta": e("cuenta"),
        "tipo": e("tipo"),
        "nomina": e("nomina"),
        "regional": e("regional"),
        "area": e("area"),
        "jefe": e("jefe"),
        "gerencia": e("gerencia"),
        "ciudad_de_contratacion": e("ciudadcontratacion"),
        "grado_alcanzado": e("gradoalcanzado"),
        "titulo_obtenido": e("tituloobtenido"),
        "tarjeta_profesional": e("tarjetaprofesional"),
        "rh": e("rh"),
        "cuenta_de_nomina": e("cuentanomina"),
        "banco": e("banco"),
        "riesgo_arl": e("riesgoarl"),
        "sexo": e("sexo"),
        "numero_de_hijos": e("nrohijos"),
        "correo_corporativo": e("correocorporativo"),
        "correo_personal": e("correopersonal"),
        "arl": e("arl"),
        "eps": e("eps"),
        "afp": e("afp"),
        "ccf": e("ccf"),
        "afc": e("afc"),
        "viaticante": yes_no("viaticante"),
        "base_viaticos": e("baseviaticos"),
        "talla_camisa": e("tallacamisa"),
        "talla_pantalon": e("tallapantalon"),
        "talla_botas": e("tallabotas"),
        "examen_de_ingreso": e("examenmedico"),
        "fecha_vencimiento_examen_de_ingreso": e("fechavencimientoexamenmedico"),
        "certificado_trabajo_en_alturas": e("certificadoalturas"),
        "fecha_vencimiento_trabajo_en_alturas": e("fechavencimientoalturas"),
        "certificado_primeros_auxilios": e("certificadoprimerosauxilios"),
        "fecha_vencimiento_primeros_auxilios": e("fechavencimientoprimerosauxilios"),
        "c_tipo": e("c_tipo"),
        "c_fecha_inicio": e("c_fechainicio"),
        "c_fecha_inicio_etapa_productiva": e("c_fechainicioetapaproductiva"),
        "c_fecha_vencimiento": e("c_fechavencimiento"),
        "c_fecha_retiro": e("c_fecharetiro"),
        "c_duracion_meses": e("c_duracionmeses"),
        "c_estado": e("c_estado"),
        "c_causa_terminacion": e("c_causaterminacion"),
        "c_paz_y_salvo": yes_no("c_pazysalvo"),
        "b_fecha_inicio": e("b_fechainicio"),
        "b_fecha_fin": e("b_fechafin"),
        "b_salario": e("b_salario"),
        "b_moneda": e("b_moneda"),
        "b_valor_maximo_bono": e("b_valormaximobono"),
        "b_capacidad_endeudamiento": e("b_capacidadendeudamiento"),
        "b_autorizacion_horas_extras": yes_no("b_autorizacionhorasextras"),
        "b_auxilio_alimentacion_quincenal": e("b_auxilioalimentacionquincenal"),
        "b_auxilio_alimentacion_mensual": e("b_auxilioalimentacionmensual"),
        "b_base_rodamiento": e("b_baserodamiento"),
        "b_autorizacion_rodamiento": yes_no("b_autorizacionrodamiento"),
        "b_rodamiento": e("b_rodamiento"),
        "b_auxilio_vivienda": e("b_auxiliovivienda"),
        "b_periodicidad_pago": e("b_periodicidadpago"),
        "b_estado": e("b_estado"),
    }
    rows = _history_joined(employees, contracts, benefits, pattern).select(
        *[cols[name].alias(name) for name, _ in HISTORY_LABELS]
    )
    return rows.distinct().orderBy(F.asc_nulls_last("fecha_de_registro"))


def renewal_notices(
    contracts: DataFrame, company: str = DEFAULT_COMPANY, days: int = DEFAULT_NOTICE_DAYS
) -> DataFrame:
    """Active contracts of ``company`` with the date their renewal letter is due."""
    letter = renewal_letter_date(F.col("estado"), F.col("empresa"), F.col("fechavencimiento"), company, days)
    of_company = F.upper(F.trim(F.coalesce(F.col("empresa"), F.lit("")))) == F.lit(company.strip().upper())
    return contracts.where((F.col("estado") == ACTIVE) & of_company).select(
        "numerocontrato", "establecimiento", "fechavencimiento", letter.alias("fecha_carta")
    )


def employee_ages(employees: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Completed years at ``as_of`` and birthday month of every employee row."""
    return employees.select(
        "codigo",
        age_in_years("fechanacimiento", _today(as_of)).alias("edad"),
        english_month_abbrev("fechanacimiento").alias("mes_cumpleanos"),
    )


def staff_numeric_fields(benefits: DataFrame) -> DataFrame:
    """Pay-package amounts of each benefit row read from numeric text."""
    return benefits.select(
        _trimmed("contrato").alias("contrato"),
        *[
            numeric_text(c).alias(c)
            for c in ("salario", "auxilioalimentacionmensual", "auxiliovivienda", "valormaximobono", "capacidadendeudamiento")
        ],
    )


# Runners: read the tables from a folder and run the job with its default parameters.

STAFF_TABLES = ("establecimiento", "contrato", "beneficio")


def _staff(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = read_tables(spark, source_dir, *STAFF_TABLES)
    return t["establecimiento"], t["contrato"], t["beneficio"]


def run_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the published roster, ages as of today."""
    return published(roster(*_staff(spark, source_dir)), "roster", ordered=True)


def run_active_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(roster(*_staff(spark, source_dir), active_only=True), "active_roster", ordered=True)


def run_roster_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(roster_status(*_staff(spark, source_dir)), "roster_status")


def run_current_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    e, c, _ = _staff(spark, source_dir)
    return current_contract(e, c)


def run_contract_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return contract_history(*_staff(spark, source_dir))


def run_contract_history_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return contract_history_keys(*_staff(spark, source_dir))


def run_first_hire_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_hire_dates(_staff(spark, source_dir)[1])


def run_renewal_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    return renewal_notices(_staff(spark, source_dir)[1])


def run_employee_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    return employee_ages(_staff(spark, source_dir)[0])


def run_staff_numeric_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_numeric_fields(_staff(spark, source_dir)[2])
