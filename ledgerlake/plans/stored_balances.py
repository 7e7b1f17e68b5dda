"""Account balances at month ends from stored sums, so that a run reads only ledger lines it has not seen.

Lines are numbered in posting order. Each run sums the lines after the last number read, by
account, document and month of application, and adds these sums to the stored ones. A line posted
late for an earlier month lands in that month, so every later balance from the stored sums includes it.
Documents are looked up when a balance is asked for: a name or a repeated number that
came after the line counts as well.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import signed_movement
from ledgerlake.plans.ledger import BIG_MONEY, DEFAULT_CUT, LEDGER_TABLES, account_balances, as_date, document_index, times_documents
from ledgerlake.session import output_path
from ledgerlake.sources.sinks import write_counted
from ledgerlake.sources.tables import read_tables
from ledgerlake.sources.versions import complete_versions, mark_complete, new_version


def read_sums(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored sums, or None before the first run."""
    runs = complete_versions(spark, root)
    return spark.read.parquet(*[f"{run}/data" for run in runs]) if runs else None


def unread_lines(ledger: DataFrame, sums: DataFrame | None) -> DataFrame:
    """Lines with an application date and a number above the highest one in ``sums``."""
    last = None if sums is None else sums.agg(F.max("ultimo_codigo")).first()[0]
    dated = ledger.where(F.col("fechaaplicacion").isNotNull())
    return dated if last is None else dated.where(F.col("codigo") > F.lit(last))


def store_new_lines(ledger: DataFrame, root: str) -> int:
    """Add the sums of all lines that earlier runs have not read; return the number of sums added.

    Rows that share a line number must arrive together. A run that stops midway adds nothing.
    """
    spark = ledger.sparkSession
    stored = read_sums(spark, root)
    sums = unread_lines(ledger, stored).groupBy("empleado", "numerodocumento", F.last_day("fechaaplicacion").alias("mes")).agg(
        F.sum(signed_movement("tipodocumento", "valor")).cast(BIG_MONEY).alias("movimiento"), F.max("codigo").alias("ultimo_codigo"))
    version = new_version(root)
    added = write_counted(sums, f"{version}/data")
    if added or stored is None:
        mark_complete(spark, version)
    return added


def balances_from_stored(sums: DataFrame, advances: DataFrame, reports: DataFrame, month: dt.date | str) -> DataFrame:
    """Balance of every account at the end of ``month`` (any day of it), over all stored lines."""
    upto = sums.where(F.col("mes") <= F.last_day(F.lit(as_date(month))))
    by_document = upto.groupBy("empleado", "numerodocumento").agg(F.sum("movimiento").alias("__mov"))
    return account_balances(times_documents(by_document, document_index(advances, reports), []))


def run_balances_from_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the lake's sums of this ledger up to date and take the balances at the default cut-off."""
    tables = read_tables(spark, source_dir, *LEDGER_TABLES)
    root = output_path(spark, "ledger_sums", hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16])
    store_new_lines(tables["transaccionviaticos"], root)
    return balances_from_stored(read_sums(spark, root), tables["consignacion"], tables["legalizacion"], DEFAULT_CUT)
