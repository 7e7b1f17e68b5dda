"""Employment over time: continuous periods, and a history of staff kept up from successive snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import PLACEHOLDER_LEAVING_DATES, null_placeholder_dates
from ledgerlake.plans.ledger import as_date
from ledgerlake.sources.sinks import stored
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versions import complete_versions, mark_complete, new_version

NO_END = dt.date(9999, 12, 31)
JOB_COLUMNS = ("cargo", "area", "centrocosto")


def contract_spans(contracts: DataFrame) -> DataFrame:
    """Contracts with ``cedula``, the trimmed employee ID, and the first and last day they cover.

    A contract ends when the employee left, else when it expires; ``hasta`` is NULL if it
    is open. Contracts without start or employee, or that end before they start, are left out.
    """
    end = F.coalesce(null_placeholder_dates("fecharetiro", PLACEHOLDER_LEAVING_DATES), "fechavencimiento")
    spans = contracts.withColumns({"cedula": F.trim("establecimiento"), "desde": F.col("fechainicio"), "hasta": end})
    return spans.where((F.col("cedula") != "") & F.col("desde").isNotNull() & (F.col("hasta").isNull() | (F.col("hasta") >= F.col("desde"))))


def employment_periods(contracts: DataFrame) -> DataFrame:
    """Continuous employment periods, with the days without a contract before each.

    Contracts that overlap, or follow each other without a day between, form one
    period. ``hasta`` is NULL while a contract of the period is open.
    """
    spans = contract_spans(contracts).select("cedula", "desde", F.coalesce("hasta", F.lit(NO_END)).alias("hasta"))
    in_order = Window.partitionBy("cedula").orderBy("desde", "hasta")
    covered = F.max("hasta").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("nuevo", F.coalesce(F.col("desde") > F.date_add(covered, 1), F.lit(True)).cast("int"))
    periods = (
        starts.withColumn("periodo", F.sum("nuevo").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("cedula", "periodo").agg(F.min("desde").alias("desde"), F.max("hasta").alias("hasta"), F.count("*").alias("contratos"))
    )
    previous = F.lag("hasta").over(Window.partitionBy("cedula").orderBy("periodo"))
    return periods.select("cedula", "desde", F.nullif("hasta", F.lit(NO_END)).alias("hasta"), "contratos",
                          (F.date_diff("desde", previous) - 1).alias("dias_sin_contrato"))


# A history of staff, as versions under one folder. Each version holds all rows that are
# still valid, and the rows that its snapshot ended; ended rows are never written again.


def merge_snapshot(snapshot: DataFrame, day: dt.date | str, root: str) -> int:
    """Merge the staff of ``day`` (cedula and its job columns) into the history at ``root``; return the rows that began or ended.

    An employee whose values differ, or who is missing, gets an end; new values begin a new row. A snapshot
    without changes writes nothing. Snapshots come in order of their days. Should one hold an employee
    twice, the greatest values count; rows without an ID are left out.
    """
    spark, day = snapshot.sparkSession, as_date(day)
    versions = complete_versions(spark, root)
    values = F.struct(*JOB_COLUMNS)
    now = snapshot.where(F.col("cedula").isNotNull()).groupBy("cedula").agg(F.max(values).alias("ahora"))
    if versions:
        valid = spark.read.parquet(f"{versions[-1]}/valid")
        last = valid.agg(F.max("desde")).first()[0]
        ended = spark.read.parquet(f"{versions[-1]}/ended").agg(F.max("hasta")).first()[0]
        if day < max(d for d in (last, ended, dt.date.min) if d):
            raise ValueError(f"the history at {root} already holds changes after {day}")
        before = valid.select("cedula", "desde", values.alias("antes"))
        both = before.join(now, "cedula", "full_outer")
    else:
        both = now.select("cedula", F.lit(None).cast("date").alias("desde"), F.lit(None).cast(now.schema["ahora"].dataType).alias("antes"), "ahora")
    compared = stored(both.withColumn("igual", F.col("antes").eqNullSafe(F.col("ahora"))), "staff-changes")
    changed = compared.where("NOT igual").agg(F.count("antes").alias("ended"), F.count("ahora").alias("begun")).first()
    if changed.ended + changed.begun == 0:
        return 0
    version = new_version(root)
    compared.where("ahora IS NOT NULL").select(
        "cedula", "ahora.*", F.when(F.col("igual"), F.col("desde")).otherwise(F.lit(day)).alias("desde")).write.parquet(f"{version}/valid")
    compared.where("antes IS NOT NULL AND NOT igual").select(
        "cedula", "antes.*", "desde", F.lit(day).alias("hasta")).where("desde < hasta").write.parquet(f"{version}/ended")
    mark_complete(spark, version)
    return changed.ended + changed.begun


def read_staff_history(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the history at ``root``: values valid from ``desde`` until before ``hasta``, NULL while they still are."""
    versions = complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no snapshot has been merged at {root}")
    columns = ("cedula", *JOB_COLUMNS, "desde", "hasta")
    ended = spark.read.parquet(*[f"{version}/ended" for version in versions]).select(*columns)
    valid = spark.read.parquet(f"{versions[-1]}/valid")
    return ended.unionByName(valid.withColumn("hasta", F.lit(None).cast("date")).select(*columns))


def staff_on(history: DataFrame, day: dt.date | str) -> DataFrame:
    """The staff of any past day, as the last snapshot up to then showed it."""
    at = F.lit(as_date(day))
    return history.where((F.col("desde") <= at) & (F.col("hasta").isNull() | (F.col("hasta") > at))).select("cedula", *JOB_COLUMNS)


def run_employment_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return employment_periods(read_table(spark, source_dir, "contrato"))
