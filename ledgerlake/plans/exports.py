"""CSV exports for spreadsheets: five labelled finance reports, refreshed together, the account statement and the staff roster."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import plain_number
from ledgerlake.plans import expenses, ledger, staff, treasury
from ledgerlake.session import output_path
from ledgerlake.sources.sinks import stored
from ledgerlake.sources.tables import read_tables
from ledgerlake.sources.versions import latest_version, mark_complete, new_version

# Labels that are not the column's name in upper case with spaces.
LABELS = {
    "anio": "AÑO",
    "semana_del_anio": "SEMANA DEL AÑO",
    "ot_cc": "OT-CC",
    "imp_4x1000": "IMP 4 X 1000",
    "viatico_a_pagar": "VIATICO A PAGAR?",
}
# Only fields that need quotes get them, so that an empty field is nothing at all. Lines end with a
# line feed; other line breaks are part of a text.
CSV_OPTIONS = {
    "header": "true", "escape": '"', "nullValue": "", "emptyValue": "", "multiLine": "true", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# The tables behind the finance exports, with the columns that the exports read.
SOURCES = {
    "transaccionviaticos": ("fechaaplicacion", "empleado", "numerodocumento", "tipodocumento", "valor"),
    "consignacion": ("codigoconsignacion", "nombreempleado", "estado"),
    "linealegalizacion": ("legalizacion", "ot", "centrocosto", "subcentrocosto", "categoria", "valorconfactura", "valorsinfactura", "fecharealgasto"),
    "legalizacion": ("codigo", "codigolegalizacion", "fechaaplicacion", "empleado", "nombreempleado", "estado"),
    "otviaticos": ("numero", "cliente", "ciudad"),
}


def label(column: str) -> str:
    return LABELS.get(column, column.upper().replace("_", " "))


def _text(column: str, kind: str) -> Column:
    text = F.date_format(column, "dd/MM/yyyy") if kind == "date" else F.col(column).cast("string")
    return F.nullif(text, F.lit("")).alias(label(column))


def _manifest(spark: SparkSession, folder: str, report: str, labels: list[str]) -> DataFrame:
    """Per column of a written export: rows, filled fields, different texts, smallest and largest text."""
    names = [f"c{i}" for i in range(len(labels))]
    rows = spark.read.options(**CSV_OPTIONS).schema(", ".join(f"{n} string" for n in names)).csv(folder)
    fields = rows.select(F.posexplode(F.array(*[F.coalesce(n, F.lit("")) for n in names])).alias("at", "texto"))
    filled = F.col("texto") != ""
    texts = fields.groupBy("at", "texto").agg(F.count("*").alias("n"))  # a frequent text is one row from here on
    found = texts.groupBy("at").agg(
        F.sum("n").alias("filas"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("llenas"), F.count_if(filled).alias("distintas"),
        F.min(F.when(filled, F.col("texto"))).alias("minimo"), F.max(F.when(filled, F.col("texto"))).alias("maximo"))
    columns = spark.createDataFrame(list(enumerate(labels)), "at int, etiqueta string")
    return columns.join(found, "at", "left").select(
        F.lit(report).alias("reporte"), (F.col("at") + 1).alias("posicion"), "etiqueta",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("filas", "llenas", "distintas")], "minimo", "maximo")


def finance_exports(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the exports as CSV with display labels and return a manifest of their columns.

    The columns they need are copied first, so that all exports come from one state.
    They land in one new version under ``root``, marked complete after the last
    one: together they replace the previous exports, or none does. NULL and empty
    text are empty fields, dates dd/mm/yyyy, all other text is unchanged.
    """
    t = {name: stored(tables[name].select(*columns), name) for name, columns in SOURCES.items()}
    spark = t["otviaticos"].sparkSession
    posted = stored(expenses.posted_work_order_lines(t["linealegalizacion"], t["legalizacion"]), "posted_lines")  # two exports read it
    reports = {
        "treasury_report": treasury.treasury_report(t["transaccionviaticos"], t["consignacion"]),
        "expense_detail": expenses.expense_detail(t["linealegalizacion"], t["legalizacion"], t["otviaticos"]),
        "allocation_export": expenses.allocation_export(t["linealegalizacion"], t["legalizacion"]),
        "work_order_costs": expenses.work_order_costs(posted),
        "work_order_summary": expenses.work_order_summary(posted),
    }
    version, manifest = new_version(root), None
    for name, rows in reports.items():
        rows.select(*[_text(column, kind) for column, kind in rows.dtypes]).write.options(**CSV_OPTIONS).csv(f"{version}/{name}")
        part = _manifest(spark, f"{version}/{name}", name, [label(c) for c in rows.columns])
        manifest = part if manifest is None else manifest.unionByName(part)
    mark_complete(spark, version)
    return manifest


def export_statement(statement_rows: DataFrame, root: str) -> None:
    """Replace the CSV export at ``root`` with the formatted statement, under display labels.

    IDs that are numbers are written as such, without leading zeros; other IDs and all text stay as they are.
    NULL and empty text are both written as an empty field.
    """
    text = ledger.formatted_statement(statement_rows).withColumn("cedula", F.coalesce(plain_number("cedula"), "cedula"))
    _write_text(text.toDF(*map(label, text.columns)), root)


def _write_text(text: DataFrame, root: str) -> None:
    version = new_version(root)
    text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns]).write.options(**CSV_OPTIONS).csv(f"{version}/data")
    mark_complete(text.sparkSession, version)


def read_statement_export(spark: SparkSession, root: str) -> DataFrame:
    """The newest statement export as its files hold it, with plain column names; empty fields are NULL."""
    return _read_text(spark, root, ledger.STATEMENT_COLUMNS)


def _read_text(spark: SparkSession, root: str, columns: Iterable[str]) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing is exported at {root}")
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(f"{version}/data")


def export_roster(roster_rows: DataFrame, root: str) -> None:
    """Replace the CSV export at ``root`` with the staff roster, under the labels of the HR spreadsheet.

    Dates are dd/mm/yyyy. NULL and empty text are both written as an empty field.
    """
    text = roster_rows.select(*[(F.date_format(c, "dd/MM/yyyy") if kind == "date" else F.col(c).cast("string")).alias(c) for c, kind in roster_rows.dtypes])
    _write_text(staff.labelled(text, staff.ROSTER_LABELS), root)


def read_roster_export(spark: SparkSession, root: str) -> DataFrame:
    """The newest roster export as its files hold it, with plain column names; empty fields are NULL."""
    return _read_text(spark, root, [name for name, _ in staff.ROSTER_LABELS])


def run_roster_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the lake's roster export and return what its files hold."""
    root = output_path(spark, "reports", "roster_csv")
    export_roster(staff.run_roster(spark, source_dir), root)
    return read_roster_export(spark, root)


def run_statement_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the lake's statement export and return what its files hold."""
    root = output_path(spark, "reports", "statement_csv")
    export_statement(ledger.run_statement(spark, source_dir), root)
    return read_statement_export(spark, root)


def run_finance_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the lake's finance exports."""
    return finance_exports(read_tables(spark, source_dir, *SOURCES), output_path(spark, "reports", "finance_exports"))
