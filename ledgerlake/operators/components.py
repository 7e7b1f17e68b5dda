"""Groups of rows connected by links, also through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``nodo`` and ``grupo``, the smallest value connected with it, for every value in ``links`` (columns ``a`` and ``b``).

    Links are rewired round by round until each value hangs on the smallest of its group: first
    all larger neighbours of a value move to its smallest neighbour, then the smaller ones do.
    Both are aggregates and joins, so that no value's neighbours are ever gathered. The number of
    rounds grows with the logarithm of the longest chain.
    """
    def smallest_of(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("menor"))

    def tidy(pairs: DataFrame) -> DataFrame:
        return stored(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = tidy(links)
    before, now = None, state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest_of(both).withColumn("menor", F.least("a", "menor"))
        large = tidy(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("menor").alias("b")))
        small = large.join(smallest_of(large), "a")
        links = tidy(small.select(F.col("b").alias("a"), F.col("menor").alias("b")).unionByName(small.select("a", F.col("menor").alias("b"))))
        before, now = now, state(links)
    roots = links.select(F.col("b").alias("nodo"), F.col("b").alias("grupo")).distinct()
    return links.select(F.col("a").alias("nodo"), F.col("b").alias("grupo")).unionByName(roots)
