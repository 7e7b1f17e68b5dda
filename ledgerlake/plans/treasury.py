"""Treasury payment lists: posted advances to transfer, with the transaction tax.

A payment row pairs a ledger line of kind exactly ``CONSIGNACION`` with every
advance row of the same document number whose upper-cased status contains
``CONTABILIZADO`` (so ``NO CONTABILIZADO`` passes, as the treasury has always
listed it). Amount, tax and gross are each rounded half away from zero to
whole units.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ADVANCE, integer_text, month_name_es, posted_substring, whole_units
from ledgerlake.operators.totals import report_totals
from ledgerlake.plans.ledger import as_date
from ledgerlake.sources.sinks import publish, published
from ledgerlake.sources.tables import read_tables

# Tax on financial transactions: 4 per 1000.
DEFAULT_TAX_RATE = Decimal("0.004")

FLAG = "viatico_a_pagar"


def treasury_report(
    ledger: DataFrame, advances: DataFrame, rate: Decimal | str = DEFAULT_TAX_RATE, tax: bool = True
) -> DataFrame:
    """Posted advance payments, newest first; without ``tax`` only the first eight columns."""
    lines = ledger.where(F.col("tipodocumento") == F.lit(ADVANCE)).select(
        "fechaaplicacion", "empleado", "numerodocumento", "valor"
    )
    posted = advances.where(posted_substring("estado")).select(
        F.col("codigoconsignacion").alias("__doc"), F.col("nombreempleado").alias("__name")
    )
    rows = lines.join(posted, lines["numerodocumento"] == posted["__doc"], "inner")
    d, v, r = F.col("fechaaplicacion"), F.col("valor"), F.lit(Decimal(str(rate)))
    cols = [
        F.year(d).alias("anio"),
        month_name_es(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        d.alias("fecha"),
        integer_text("empleado").alias("cedula"),
        F.coalesce(F.upper("__name"), F.lit("")).alias("empleado"),
        F.col("numerodocumento").alias("contrato"),
        whole_units(v).alias("consignacion"),
    ]
    if tax:
        cols += [
            whole_units(v * r).alias("imp_4x1000"),
            whole_units(v * (F.lit(Decimal(1)) + r)).alias("total_consignacion"),
            F.lit(None).cast("string").alias(FLAG),
        ]
    return rows.orderBy(F.desc_nulls_first("fechaaplicacion")).select(*cols)  # sorted while there are few columns to move


def payment_batch(report: DataFrame, selection: DataFrame) -> DataFrame:
    """The report rows whose document number was selected for payment, flagged '1'.

    Selected numbers compare as exact text and are de-duplicated before the
    semi join, so marking a document twice selects it once. Flags already on
    ``report`` are replaced.
    """
    chosen = selection.select(F.col("contrato").alias("__sel")).where(F.col("__sel").isNotNull()).distinct()
    kept = report.join(chosen, report["contrato"] == chosen["__sel"], "left_semi")
    return kept.withColumn(FLAG, F.lit("1"))


def selection_issues(report: DataFrame, selection: DataFrame, advances: DataFrame) -> DataFrame:
    """Selection rows that select no payment row, with the reason.

    A selected number must equal a report row's document number exactly.
    ``motivo``: 'ESPACIOS' when it matches one only after trimming spaces;
    'NO PAGABLE' when it is the number of an advance that is not in the payment
    list (not posted, or without a ledger line of kind CONSIGNACION);
    'DESCONOCIDO' otherwise, NULL numbers included. One row per selection row,
    repeats kept, so the treasurer sees every mark that paid nothing.
    """
    numbers = report.select(F.col("contrato").alias("__n")).where(F.col("__n").isNotNull()).distinct()
    trimmed = numbers.select(F.trim("__n").alias("__t")).distinct()
    known = advances.select(F.col("codigoconsignacion").alias("__k")).where(F.col("__k").isNotNull()).distinct()
    missed = selection.join(numbers, selection["contrato"] == numbers["__n"], "left_anti")
    tagged = missed.join(trimmed, F.trim(missed["contrato"]) == trimmed["__t"], "left").join(
        known, missed["contrato"] == known["__k"], "left"
    )
    return tagged.select(
        "contrato",
        "selected_at",
        "usuario",
        F.when(F.col("__t").isNotNull(), F.lit("ESPACIOS"))
        .when(F.col("__k").isNotNull(), F.lit("NO PAGABLE"))
        .otherwise(F.lit("DESCONOCIDO"))
        .alias("motivo"),
    )


def payment_batch_totals(batch: DataFrame) -> DataFrame:
    """Rows, amount, tax and gross over a payment batch; zeros when it is empty."""
    return treasury_totals(batch)


def treasury_totals(
    report: DataFrame, date_from: dt.date | str | None = None, date_to: dt.date | str | None = None
) -> DataFrame:
    """One row: rows, amount, tax and gross over the report rows in [date_from, date_to]."""
    rows = report
    if date_from is not None:
        rows = rows.where(F.col("fecha") >= F.lit(as_date(date_from)))
    if date_to is not None:
        rows = rows.where(F.col("fecha") <= F.lit(as_date(date_to)))
    return report_totals(
        rows,
        {
            "consignacion": ("consignacion", "bigint"),
            "imp_4x1000": ("imp_4x1000", "bigint"),
            "total_consignacion": ("total_consignacion", "bigint"),
        },
    )


def publish_treasury_report(report: DataFrame, path: str) -> tuple[int, DataFrame]:
    """Replace the published report and return its row count and totals."""
    written = publish(report, path)
    return written, treasury_totals(report)


# Runners: read the tables from a folder and run the job with its default parameters.


def _report(spark: SparkSession, source_dir: str, tax: bool = True) -> DataFrame:
    t = read_tables(spark, source_dir, "transaccionviaticos", "consignacion")
    return treasury_report(t["transaccionviaticos"], t["consignacion"], tax=tax)


def run_treasury_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(_report(spark, source_dir), "treasury_report", ordered=True)


def run_treasury_report_simple(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(_report(spark, source_dir, tax=False), "treasury_report_simple", ordered=True)


def run_payment_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    selection = read_tables(spark, source_dir, "payment_selection")["payment_selection"]
    return payment_batch(_report(spark, source_dir), selection)


def run_selection_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, "payment_selection", "consignacion")
    return selection_issues(_report(spark, source_dir), t["payment_selection"], t["consignacion"])


def run_payment_batch_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_batch_totals(run_payment_batch(spark, source_dir))


def run_treasury_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return treasury_totals(_report(spark, source_dir))
