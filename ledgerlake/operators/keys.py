"""Per-key helpers: the latest row of a key and sequence keys within a document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir


def latest_per_key(df: DataFrame, key: Sequence[str], rank: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``rank`` tuple.

    Done as ``max(struct(rank..., keep...))`` so the choice is a plain
    aggregate with map-side partial aggregation: a key holding a large share
    of the rows is reduced before the shuffle instead of sorted in one task.
    NULL rank fields count as the smallest values.
    """
    packed = F.struct(*[r.alias(f"__r{i}") for i, r in enumerate(rank)], *[F.col(k) for k in keep])
    return df.groupBy(*key).agg(F.max(packed).alias("__best")).select(
        *key, *[F.col(f"__best.{k}").alias(k) for k in keep if k not in key]
    )


def row_numbers(
    df: DataFrame, partition: str, order_by: Sequence[Column], out: str, partitions: int | None = None
) -> DataFrame:
    """``out`` = 1, 2, ... over the rows of each ``partition`` value in ``order_by`` order,
    like ``row_number()`` over a window, without putting one value's rows in one task.
    NULL is a value like any other.

    Rows are range-partitioned on (partition, order_by), so one value's rows are
    spread over consecutive Spark partitions in order and sorted there. A small
    table says where each value starts in a partition and how many of its rows
    come before. The place of every row is fixed by a checkpoint in the session's
    checkpoint folder. ``order_by`` must order the rows of a value totally (ties would be
    numbered in an unspecified order, as with a window).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample of the input, so two reads of a shuffled input
    # could place rows differently; a reliable checkpoint fixes each row's partition
    # once for both the numbering and the counts.
    ensure_checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(n, F.col(partition).asc_nulls_first(), *order_by)
        .sortWithinPartitions(F.col(partition).asc_nulls_first(), *order_by)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__at", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ranged.groupBy(partition, "__pid").agg(F.count(F.lit(1)).alias("__pc"), F.min("__at").alias("__first"))
    earlier = Window.partitionBy(partition).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(partition).alias("__value"),
        F.col("__pid").alias("__part"),
        (F.coalesce(F.sum("__pc").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__off"),
    )
    return (
        ranged.join(offsets, (F.col("__pid") == F.col("__part")) & F.col(partition).eqNullSafe(F.col("__value")))
        .withColumn(out, (F.col("__off") + F.col("__at")).cast("long"))
        .drop("__pid", "__at", "__off", "__value", "__part")
    )


def sequence_key(
    df: DataFrame,
    document: str,
    order_by: Sequence[Column],
    out: str,
    sep: str = "-",
) -> DataFrame:
    """``out`` = document || sep || n, n numbering the rows of one document from 1.

    Rows without a document get NULL. Numbering is done in one pass by
    :func:`row_numbers`, so a document with a large share of the rows is still
    numbered by many tasks.
    """
    numbered = row_numbers(df, document, order_by, "__n")
    return numbered.withColumn(out, F.concat(F.col(document), F.lit(sep), F.col("__n").cast("string"))).drop("__n")
