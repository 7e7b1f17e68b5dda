"""Declared schemas of the ERP source tables and typed readers.

Tables are always read with an explicit schema: types are never inferred, so
a wrong file fails loudly and the scan reads only the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


def _strings(names: str) -> list[tuple[str, T.DataType]]:
    return [(n, T.StringType()) for n in names.split()]


def _document_table(number_col: str, amount_col: str) -> T.StructType:
    return _fields(
        [
            ("codigo", T.LongType()),
            (number_col, T.StringType()),
            ("fecha", T.DateType()),
            ("hora", T.StringType()),
            ("fechaaplicacion", T.DateType()),
            ("empleado", T.StringType()),
            ("nombreempleado", T.StringType()),
            ("area", T.StringType()),
            (amount_col, MONEY),
            ("estado", T.StringType()),
            ("usuario", T.IntegerType()),
            ("observaciones", T.StringType()),
            ("anexo", T.IntegerType()),
            ("centrocosto", T.StringType()),
            ("cargo", T.StringType()),
            ("ciudad", T.StringType()),
        ]
    )


CONSIGNACION = _document_table("codigoconsignacion", "valor")
LEGALIZACION = _document_table("codigolegalizacion", "valortotal")

LINEALEGALIZACION = _fields(
    [
        ("legalizacion", T.LongType()),
        ("ot", T.StringType()),
        ("centrocosto", T.StringType()),
        ("subcentrocosto", T.StringType()),
        ("categoria", T.StringType()),
        ("valorconfactura", MONEY),
        ("valorsinfactura", MONEY),
        ("fecharealgasto", T.DateType()),
    ]
)

TRANSACCIONVIATICOS = _fields(
    [
        ("codigo", T.LongType()),
        ("fechaaplicacion", T.DateType()),
        ("empleado", T.StringType()),
        ("numerodocumento", T.StringType()),
        ("tipodocumento", T.StringType()),
        ("valor", MONEY),
    ]
)

OTVIATICOS = _fields(_strings("numero cliente ciudad"))

ESTABLECIMIENTO = _fields(
    [("codigo", T.LongType()), ("fecha", T.DateType())]
    + _strings("hora nrocedula nombre")
    + [("fechanacimiento", T.DateType())]
    + _strings("sexo rh correocorporativo correopersonal examenmedico")
    + [("fechavencimientoexamenmedico", T.DateType())]
    + _strings("certificadoalturas")
    + [("fechavencimientoalturas", T.DateType())]
    + _strings("certificadoprimerosauxilios")
    + [("fechavencimientoprimerosauxilios", T.DateType())]
    + _strings(
        "gradoalcanzado tituloobtenido tarjetaprofesional ciudadresidencia "
        "direccionresidencia barrio telefono tallacamisa tallapantalon tallabotas "
        "contactoemergencia parentesco telefonocontactoemergencia "
        "archivo1 archivo2 archivo3 archivo4"
    )
    + [
        ("primerafechaingreso", T.DateType()),
        ("viaticante", T.BooleanType()),
        ("baseviaticos", MONEY),
    ]
    + _strings(
        "nrohijos cargo empresa centrocosto cuenta tipo nomina regional area jefe "
        "gerencia ciudadcontratacion cuentanomina banco riesgoarl arl eps afp ccf afc"
    )
)

CONTRATO = _fields(
    _strings("numerocontrato establecimiento estado tipo empresa area cargo")
    + [
        ("fechainicio", T.DateType()),
        ("fechainicioetapaproductiva", T.DateType()),
        ("fechavencimiento", T.DateType()),
        ("fecharetiro", T.DateType()),
        ("duracionmeses", T.IntegerType()),
        ("pazysalvo", T.BooleanType()),
    ]
    + _strings(
        "cuenta tipocontable riesgoarl cuentanomina observaciones causaterminacion "
        "archivo gerencia jefe regional centrocosto nomina arl ciudadcontratacion "
        "banco eps afp ccf afc"
    )
)

BENEFICIO = _fields(
    _strings("contrato estado")
    + [
        ("fechainicio", T.DateType()),
        ("fechafin", T.DateType()),
        ("autorizacionrodamiento", T.BooleanType()),
        ("autorizacionhorasextras", T.BooleanType()),
    ]
    + _strings(
        "salario auxiliolegaltransporte auxilioalimentacionmensual "
        "auxilioalimentacionquincenal auxiliovivienda rodamiento baserodamiento "
        "valormaximobono capacidadendeudamiento observaciones moneda periodicidadpago"
    )
)

COST_SHEET_ROWS = _fields(
    [
        ("file", T.StringType()),
        ("sheet", T.StringType()),
        ("row_no", T.LongType()),
        ("cells", T.ArrayType(T.StringType(), True)),
    ]
)

QUERY_LOG = _fields(
    [
        ("id", T.LongType()),
        ("asked_at", T.TimestampNTZType()),
        ("usuario", T.StringType()),
        ("question", T.StringType()),
        ("sql", T.StringType()),
    ]
)

PAYMENT_SELECTION = _fields(
    [
        ("contrato", T.StringType()),
        ("selected_at", T.TimestampNTZType()),
        ("usuario", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "consignacion": CONSIGNACION,
    "legalizacion": LEGALIZACION,
    "linealegalizacion": LINEALEGALIZACION,
    "transaccionviaticos": TRANSACCIONVIATICOS,
    "otviaticos": OTVIATICOS,
    "establecimiento": ESTABLECIMIENTO,
    "contrato": CONTRATO,
    "beneficio": BENEFICIO,
    "cost_sheet_rows": COST_SHEET_ROWS,
    "query_log": QUERY_LOG,
    "payment_selection": PAYMENT_SELECTION,
}

# The eight ERP tables every report job starts from.
ERP_TABLES = (
    "consignacion",
    "legalizacion",
    "linealegalizacion",
    "transaccionviaticos",
    "otviaticos",
    "establecimiento",
    "contrato",
    "beneficio",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}


def schema_mismatches(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between a file's schema and the declared one (names and types)."""
    problems = []
    have = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    extra = set(have) - {f.name for f in declared.fields}
    problems.extend(f"undeclared column {name}" for name in sorted(extra))
    return problems


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    partition_column: str = "codigo",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one ERP table straight from its database, in parallel ranges of a numeric
    column when bounds are given, and shape it to the declared schema.

    ``DataFrame.to`` reorders the columns and casts them to the declared types,
    failing on a column that is missing or cannot be cast, as the Parquet
    readers do.
    """
    if lower_bound is not None and upper_bound is not None:
        df = spark.read.jdbc(
            url,
            name,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions")),
            properties=properties,
        )
    else:
        df = spark.read.jdbc(url, name, properties=properties)
    return df.to(SCHEMAS[name])
