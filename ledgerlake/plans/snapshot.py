"""Snapshot of the ERP source tables in the lake, the input of every report job.

Each run writes all eight tables into a new version folder and marks the
version complete only after every table has been written. Readers take the
newest complete version, so a failed or stopped run leaves the previous
snapshot of every table in use, and a rerun produces the same content in a
fresh version. Schemas are checked against the declared ones before anything
is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import lake_dir
from ledgerlake.sources.sinks import write_counted
from ledgerlake.sources.tables import ERP_TABLES, SCHEMAS, read_table, schema_mismatches, table_path
from ledgerlake.sources.versions import latest_version, mark_complete, new_version

def validate_sources(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = ERP_TABLES) -> None:
    """Fail, before writing anything, when a source file's columns differ from the declared schema."""
    problems = []
    for name in tables:
        found = spark.read.parquet(table_path(source_dir, name)).schema
        problems += [f"{name}: {p}" for p in schema_mismatches(found, SCHEMAS[name])]
    if problems:
        raise ValueError("source tables do not match their declared schemas: " + "; ".join(problems))


def snapshot_erp_tables(
    spark: SparkSession,
    source_dir: str | None,
    snapshot_root: str,
    tables: tuple[str, ...] = ERP_TABLES,
    reader: Callable[[SparkSession, str], DataFrame] | None = None,
) -> DataFrame:
    """Copy the tables, typed and whole, into a new complete version under ``snapshot_root``.

    Tables come from ``<source_dir>/<name>.parquet`` (schemas checked first), or
    from ``reader(spark, name)`` when given, for example
    :func:`~ledgerlake.sources.tables.read_jdbc_table` with the database's
    connection bound in. Returns (tabla, filas) with the rows each write produced.
    """
    if reader is None:
        validate_sources(spark, source_dir, tables)

        def reader(s: SparkSession, name: str) -> DataFrame:
            return read_table(s, source_dir, name)

    version = new_version(snapshot_root)
    counts = []
    for name in tables:
        counts.append((name, write_counted(reader(spark, name), f"{version}/{name}")))
    spark.createDataFrame(counts, "tabla string, filas bigint").coalesce(1).write.parquet(f"{version}/_counts")
    mark_complete(spark, version)
    return spark.read.parquet(f"{version}/_counts")


def read_snapshot_table(spark: SparkSession, snapshot_root: str, name: str) -> DataFrame:
    """One table of the newest complete snapshot, with its declared schema."""
    version = latest_version(spark, snapshot_root)
    if version is None:
        raise FileNotFoundError(f"no complete snapshot under {snapshot_root}")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{version}/{name}")


def run_snapshot_erp_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot_erp_tables(spark, source_dir, f"{lake_dir(spark)}/snapshots")
