"""Profile of the money columns after every newly loaded cost workbook.

Each load is read once and leaves a small summary: counts, extremes and a quantile
sketch. Sketches merge, so the profile of everything loaded so far comes from the summaries,
and a new load never makes the earlier ones be read again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans.orders import MONEY_COLUMNS, PRIMARY_SHEET, money_by_file
from ledgerlake.session import output_path
from ledgerlake.sources.sinks import write_counted
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versions import complete_versions, mark_complete, new_version

SKETCH_SIZE = 2000  # keeps the rank of a quantile well within 1% of the values


def read_load_summaries(spark: SparkSession, root: str) -> DataFrame | None:
    """One row per load and money column, or None before the first load."""
    runs = complete_versions(spark, root)
    return spark.read.parquet(*[f"{run}/data" for run in runs]) if runs else None


def summarise_loads(rows: DataFrame, root: str) -> int:
    """Summarise the workbooks in ``rows`` (worksheet rows) that the summaries at ``root`` lack; return how many rows were stored.

    A workbook without data rows gets a summary too. A run that stops midway adds nothing.
    """
    spark = rows.sparkSession
    primary, done = rows.where(F.col("sheet") == PRIMARY_SHEET), read_load_summaries(spark, root)
    if done is not None:
        primary = primary.join(done.select(F.col("archivo").alias("file")).distinct(), "file", "left_anti")
    found = money_by_file(primary).groupBy("archivo", "columna").agg(
        F.count("valor").alias("valores"), F.count_if(F.col("valor").isNull()).alias("nulos"), F.min("valor").alias("minimo"),
        F.max("valor").alias("maximo"), F.kll_sketch_agg_double("valor", F.lit(SKETCH_SIZE)).alias("resumen"))
    loads = primary.select(F.col("file").alias("archivo")).distinct().withColumn("columna", F.explode(F.array(*map(F.lit, MONEY_COLUMNS))))
    summaries = loads.join(found, ["archivo", "columna"], "left").fillna(0, ["valores", "nulos"])
    version = new_version(root)
    stored = write_counted(summaries, f"{version}/data")
    if stored or done is None:
        mark_complete(spark, version)
    return stored


def cost_load_profiles(summaries: DataFrame) -> DataFrame:
    """For each load and money column: the profile of that load and all before it, in the order of their paths.

    Counts and extremes are exact, quartiles are values whose rank is within 1% of the right one.
    """
    so_far = Window.partitionBy("columna").orderBy("archivo").rowsBetween(Window.unboundedPreceding, 0)
    totals = summaries.select(
        "archivo", "columna", F.sum("valores").over(so_far).alias("valores"), F.sum("nulos").over(so_far).alias("nulos"),
        F.min("minimo").over(so_far).alias("minimo"), F.max("maximo").over(so_far).alias("maximo"),
        F.kll_merge_agg_double("resumen").over(so_far).alias("resumen"))
    quartiles = F.when(F.col("valores") > 0, F.kll_sketch_get_quantile_double("resumen", F.array(*map(F.lit, (0.25, 0.5, 0.75)))))
    return totals.withColumn("q", quartiles).select(
        "archivo", "columna", "valores", "nulos", "minimo", "maximo", *[F.get("q", F.lit(i)).alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def run_cost_load_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the workbooks that are new since the last run and return all profiles."""
    root = output_path(spark, "cost_loads", hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16])
    summarise_loads(read_table(spark, source_dir, "cost_sheet_rows"), root)
    return cost_load_profiles(read_load_summaries(spark, root))
