"""Steps that several corpus jobs share: stored intermediate tables and distributed numbering."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir, run_id

ROWS_PER_BUCKET = 50_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


_made: list[str] = []  # tables that this process has stored, in order


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors and gives the planner real sizes.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/corpus/{name}-{run_id()}"
    df.write.parquet(path)
    _made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_so_far() -> int:
    return len(_made)


def settled(df: DataFrame, name: str, since: int) -> DataFrame:
    """Store a result and delete the tables stored since ``stored_so_far`` gave ``since``, which nothing else reads."""
    result, spark = stored(df, name), df.sparkSession
    for path in _made[since:-1]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    del _made[since:-1]
    return result


def row_pieces(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes``, or a single larger row."""
    for batch in batches:
        step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def with_start(df: DataFrame, group: str, value: str, order: list[str], rows: int,
               out: str = "start", tie: str | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Lay the rows of each ``group`` end to end and add where each row starts.

    ``out`` is the sum of ``value`` over the rows before this one. The order is
    pseudorandom but fixed by ``order``; rows equal in it follow ``tie``. ``rows``
    is the row count of ``df``; it sets how many hash buckets a group is cut
    into, so that a group holding most rows is still numbered by many tasks.
    ``group`` must not be NULL.
    """
    buckets = max(1, -(-rows // rows_per_bucket))
    keyed = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        keyed.groupBy(group, "__bucket").agg(F.sum(value).alias("__sum"))
        .select(group, "__bucket", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    )
    inside = (Window.partitionBy(group, "__bucket").orderBy(*order, *[tie] * bool(tie))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (
        keyed.withColumn("__within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(before, [group, "__bucket"])
        .withColumn(out, (F.col("__before") + F.col("__within")).cast("long"))
        .drop("__bucket", "__before", "__within")
    )
