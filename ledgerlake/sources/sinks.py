"""Writers for published reports.

A published report is a fixed folder with one subfolder per version. Readers
take the newest complete version, so a new one replaces the old one at once and
a write that stops midway replaces nothing. Rows are counted while they are
written, not by a second job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir, output_path, run_id
from ledgerlake.sources.versions import latest_version, mark_complete, new_version

CSV_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": ""}
POSITION = "_position"  # keeps the order of a sorted report


def write_counted(
    df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None, mode: str = "errorifexists"
) -> int:
    """Write ``df`` and return the number of rows written."""
    observation = Observation("written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode(mode).format(fmt).options(**(options or {})).save(path)
    return int(observation.get["rows"])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors and gives the planner real sizes.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/stored/{name}-{run_id()}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, root: str, ordered: bool = False) -> int:
    """Replace the report at ``root`` with ``df``; return the number of rows written.

    With ``ordered`` readers get the rows in the order ``df`` is sorted in.
    """
    version = new_version(root)
    rows = df.withColumn(POSITION, F.monotonically_increasing_id()) if ordered else df
    written = write_counted(rows, f"{version}/data")
    mark_complete(df.sparkSession, version)
    return written


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest complete version of the report at ``root``."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {root}")
    rows = spark.read.parquet(f"{version}/data")
    return rows.orderBy(POSITION).drop(POSITION) if POSITION in rows.columns else rows


def published(df: DataFrame, name: str, ordered: bool = False) -> DataFrame:
    """Publish ``df`` as the lake's report ``name``, replacing the previous one, and return the published rows."""
    root = output_path(df.sparkSession, "reports", name)
    publish(df, root, ordered)
    return read_published(df.sparkSession, root)


def publish_csv(df: DataFrame, root: str) -> int:
    """Replace the CSV export at ``root``: with a header, NULL and empty text both written as an empty field."""
    version = new_version(root)
    written = write_counted(df, f"{version}/data", "csv", CSV_OPTIONS)
    mark_complete(df.sparkSession, version)
    return written


def append(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Add ``df``'s rows to the table at ``path`` (created when absent); return the rows added."""
    return write_counted(df, path, fmt, mode="append")
