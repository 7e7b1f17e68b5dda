"""Controls over the ledger: documents that do not add up, open balances of people
who left, and a lasting register of documents."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ADVANCE, PLACEHOLDER_LEAVING_DATES, SETTLEMENT, null_placeholder_dates
from ledgerlake.plans.ledger import BIG_MONEY, as_date
from ledgerlake.plans.staff import ACTIVE
from ledgerlake.session import output_path
from ledgerlake.sources.sinks import write_counted
from ledgerlake.sources.tables import read_tables
from ledgerlake.sources.versions import complete_versions, mark_complete, new_version
from ledgerlake.streaming.balances import balance_updates

DEFAULT_REGISTER_CUT = dt.date(2026, 1, 1)


def document_reconciliation(advances: DataFrame, reports: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Advances and expense reports whose amount is not that of the ledger or, for reports, of their expense lines.

    One row per document kind and number, with the three sums. A NULL amount
    counts as 0; a sum over no rows is NULL and differs from every amount.
    Repeated rows and lines count each time.
    """
    def amounts(rows: DataFrame, kind: Column, number: str, value: Column, name: str) -> DataFrame:
        return rows.where(F.col(number).isNotNull()).select(
            kind.alias("tipo"), F.col(number).alias("documento"),
            *[(F.coalesce(value, F.lit(0)) if c == name else F.lit(None)).cast(BIG_MONEY).alias(c)
              for c in ("valor_documento", "valor_libro", "valor_detalle")])

    amount = F.coalesce("valorconfactura", F.lit(0)) + F.coalesce("valorsinfactura", F.lit(0))
    per_report = lines.groupBy("legalizacion").agg(F.sum(amount).alias("detalle"))
    detail = reports.select("codigo", "codigolegalizacion").join(per_report, F.col("codigo") == F.col("legalizacion"))
    posted = ledger.where(F.col("tipodocumento").isin(ADVANCE, SETTLEMENT))
    parts = (
        amounts(advances, F.lit(ADVANCE), "codigoconsignacion", F.col("valor"), "valor_documento"),
        amounts(reports, F.lit(SETTLEMENT), "codigolegalizacion", F.col("valortotal"), "valor_documento"),
        amounts(posted, F.col("tipodocumento"), "numerodocumento", F.col("valor"), "valor_libro"),
        amounts(detail, F.lit(SETTLEMENT), "codigolegalizacion", F.col("detalle"), "valor_detalle"),
    )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    sums = rows.groupBy("tipo", "documento").agg(
        *[F.sum(c).cast(BIG_MONEY).alias(c) for c in ("valor_documento", "valor_libro", "valor_detalle")])
    document = F.col("valor_documento")
    return sums.where(~F.col("valor_libro").eqNullSafe(document)
                      | ((F.col("tipo") == SETTLEMENT) & ~F.col("valor_detalle").eqNullSafe(document)))


def leaver_balances(employees: DataFrame, contracts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Open travel-advance balance of every employee who has contracts but no active one.

    IDs compare as trimmed text. Each table is summed up per ID before the join,
    so repeated employee rows multiply nothing. Positive: the employee owes.
    """
    def by_id(rows: DataFrame, column: str) -> DataFrame:
        return rows.withColumn("cedula", F.trim(F.col(column))).where(F.col("cedula") != "").groupBy("cedula")

    names = by_id(employees, "nrocedula").agg(F.max("nombre").alias("nombre"))
    left = by_id(contracts, "establecimiento").agg(
        F.count("*").alias("contratos"),
        F.max(null_placeholder_dates("fecharetiro", PLACEHOLDER_LEAVING_DATES)).alias("fecha_retiro"),
        F.count_if(F.col("estado") == ACTIVE).alias("activos"),
    ).where("activos = 0")
    accounts = balance_updates(ledger).withColumnRenamed("cedula", "cuenta")
    open_ = by_id(accounts, "cuenta").agg(F.sum("saldo").cast(BIG_MONEY).alias("saldo")).where("saldo != 0")
    return names.join(left, "cedula").join(open_, "cedula").select("cedula", "nombre", "contratos", "fecha_retiro", "saldo")


def read_register(spark: SparkSession, root: str) -> DataFrame | None:
    """All documents that complete runs have stored, or None before the first."""
    runs = complete_versions(spark, root)
    return spark.read.parquet(*[f"{run}/data" for run in runs]) if runs else None


def append_documents(advances: DataFrame, reports: DataFrame, root: str, before: dt.date | str | None = None) -> int:
    """Append the advances and expense reports that the register at ``root`` lacks; return how many.

    A document is known by its kind and code. With ``before`` only documents
    registered before that date are taken. Stored rows are never rewritten, each
    run adds its own files, and a run that stops midway adds nothing. ``carga``
    numbers the runs that added rows.
    """
    spark = advances.sparkSession
    columns = ("fecha", "fechaaplicacion", "empleado", "nombreempleado")
    kinds = ((advances, ADVANCE, "codigoconsignacion", "valor"), (reports, SETTLEMENT, "codigolegalizacion", "valortotal"))
    found = [rows.select(F.lit(kind).alias("tipo"), "codigo", F.col(number).alias("documento"), *columns,
                         F.col(value).alias("valor"), "estado", "observaciones") for rows, kind, number, value in kinds]
    new = found[0].unionByName(found[1])
    if before is not None:
        new = new.where(F.col("fecha") < F.lit(as_date(before)))
    stored = read_register(spark, root)
    if stored is not None:
        new = new.join(stored.select("tipo", "codigo"), ["tipo", "codigo"], "left_anti")
    version = new_version(root)
    added = write_counted(new.withColumn("carga", F.lit(len(complete_versions(spark, root)) + 1)), f"{version}/data")
    if added:
        mark_complete(spark, version)
    return added


# Runners: read the tables from a folder and run the job with its default parameters.


def _tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    tables = read_tables(spark, source_dir, *names)
    return [tables[name] for name in names]


def run_document_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return document_reconciliation(*_tables(spark, source_dir, "consignacion", "legalizacion", "linealegalizacion", "transaccionviaticos"))


def run_leaver_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaver_balances(*_tables(spark, source_dir, "establecimiento", "contrato", "transaccionviaticos"))


def run_append_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the lake's register of these tables up to date: older documents first, then all; return the register."""
    root = output_path(spark, "document_register", hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16])
    documents = _tables(spark, source_dir, "consignacion", "legalizacion")
    append_documents(*documents, root, before=DEFAULT_REGISTER_CUT)
    append_documents(*documents, root)
    append_documents(*documents, root)
    return read_register(spark, root)
