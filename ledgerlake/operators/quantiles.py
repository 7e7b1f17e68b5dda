"""Column profiles: exact interpolated quantiles without gathering a column in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    tiebreak: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Per ``group``, the ``probs`` quantiles of ``value`` by linear interpolation
    between the closest ranks (position p x (n - 1) from 0), NULLs ignored.

    Returns (group, q0, q1, ...). The values are range-partitioned on
    (group, value, tiebreak hash), each partition numbers its rows, and a
    small table of per-partition counts turns those into global ranks; only
    the 2 x len(probs) rows at the needed ranks are kept. No group is ever
    sorted or collected in a single task, even when one value repeats a lot.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.where(F.col(value).isNotNull()).select(
        group, value, F.xxhash64(*tiebreak).alias("__tb")
    )

    # Range bounds come from a sample of the input; a reliable checkpoint fixes each
    # row's partition once for both the per-partition counts and the local ranks.
    ensure_checkpoint_dir(spark)
    ranged = (
        vals.repartitionByRange(n_parts, group, value, "__tb").withColumn("__pid", F.spark_partition_id()).checkpoint()
    )
    counts = ranged.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    part_counts = ranged.groupBy(group, "__pid").agg(F.count(F.lit(1)).alias("__pc"))
    earlier = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_counts.select(
        group, "__pid", F.coalesce(F.sum("__pc").over(earlier), F.lit(0)).alias("__off")
    )
    local = Window.partitionBy(group, "__pid").orderBy(value, "__tb")
    ranked = (
        ranged.withColumn("__local", F.row_number().over(local) - 1)
        .join(offsets, [group, "__pid"])
        .select(group, value, (F.col("__off") + F.col("__local")).alias("__rank"))
    )

    wanted = counts.select(
        group,
        "__n",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
        ).alias("__q"),
    ).select(
        group,
        F.col("__q.qi").alias("__qi"),
        (F.col("__q.p") * (F.col("__n") - 1)).alias("__pos"),
    )
    wanted = wanted.select(
        group,
        "__qi",
        "__pos",
        F.floor("__pos").cast("long").alias("__lo"),
        F.ceil("__pos").cast("long").alias("__hi"),
    )
    needed = wanted.select(group, "__qi", F.explode(F.array("__lo", "__hi")).alias("__rank")).distinct()

    picked = ranked.join(needed, [group, "__rank"])
    lo_hi = (
        wanted.join(picked, [group, "__qi"])
        .groupBy(group, "__qi", "__pos", "__lo")
        .agg(
            F.max(F.when(F.col("__rank") == F.col("__lo"), F.col(value))).alias("__vlo"),
            F.max(F.when(F.col("__rank") == F.col("__hi"), F.col(value))).alias("__vhi"),
        )
        .select(
            group,
            "__qi",
            (F.col("__vlo") + (F.col("__vhi") - F.col("__vlo")) * (F.col("__pos") - F.col("__lo"))).alias("__q"),
        )
    )
    return lo_hi.groupBy(group).pivot("__qi", list(range(len(probs)))).agg(F.first("__q")).select(
        group, *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))]
    )
