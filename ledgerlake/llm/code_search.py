"""Exact nearest neighbours among binary codes, by lookups in several indexes.

A vector becomes 64 bits. The bits are cut into segments, each with an index of
its own. If two codes differ in few bits, they differ in very few in at least
one segment. So a query looks up all segment values within a small radius and
measures the full distance of what it finds. After radius r in each of m
segments, every code within m * (r + 1) - 1 bits has been seen. The radius grows
until that covers the query's k-th neighbour.

The search is exact for codes. Vectors whose codes are near need not be each
other's nearest vectors, since 64 bits keep little of a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

BITS = 64
NEIGHBOURS = 10
REGION_CODES = 4096
GROUP_ROWS = 50_000
CHUNK = 256


def binary_codes(vectors: DataFrame) -> DataFrame:
    """vec_id and code: on which side of 64 random planes through the origin a vector lies.

    Missing elements count as 0, as do those that a shorter vector lacks; a NULL
    or empty vector has no code and no row.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v, np.float64) for v in batch["embedding"].to_pylist()]
            longest = max(map(len, rows), default=0)
            dense = np.zeros((len(rows), longest))
            for row, vector in zip(dense, rows, strict=True):
                row[: len(vector)] = np.nan_to_num(vector)
            planes = np.random.default_rng(11).standard_normal((longest, BITS))  # a longer draw begins with the shorter
            codes = np.packbits(dense @ planes > 0, axis=1).view(np.int64).ravel() if rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(codes)], ["vec_id", "code"])

    given = vectors.where("vec_id is not null and size(embedding) > 0")
    return given.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        encode, "vec_id long, code long")


def masks(bits: int, radius: int) -> np.ndarray:
    """All numbers of ``bits`` bits with at most ``radius`` of them set."""
    return np.array([sum(1 << b for b in chosen) for n in range(min(radius, bits) + 1) for chosen in combinations(range(bits), n)], np.int64)


def nearest_in_group(queries: np.ndarray, left: np.ndarray, codes: pd.DataFrame, shift: int, bits: int, covered: int, most: int) -> pd.DataFrame:
    """Up to ``most`` codes within ``covered`` bits of each query, looked up by the segment's ``bits`` bits from ``shift`` on.

    ``left`` is the radius each query may still spend there.
    """
    low = np.uint64((1 << bits) - 1)
    value = ((codes["code"].to_numpy(np.int64).view(np.uint64) >> np.uint64(shift)) & low).astype(np.int64)
    order = np.argsort(value, kind="stable")
    held, first = codes["code"].to_numpy(np.int64)[order], codes["first_id"].to_numpy(np.int64)[order]
    ids, bounds = codes["ids"].to_numpy(np.int64)[order], np.searchsorted(value[order], np.arange((1 << bits) + 1))
    found = []
    for radius in np.unique(left):
        flips, mine = masks(bits, int(radius)), queries[left == radius]
        for at in range(0, len(mine), CHUNK):
            part = mine[at: at + CHUNK]
            near = (((part.view(np.uint64) >> np.uint64(shift)) & low).astype(np.int64)[:, None] ^ flips).ravel()
            n = bounds[near + 1] - bounds[near]
            spot = np.repeat(bounds[near] - np.append(0, n.cumsum()[:-1]), n) + np.arange(n.sum())
            query = np.repeat(np.repeat(part, len(flips)), n)
            distance = np.bitwise_count((query ^ held[spot]).view(np.uint64)).astype(np.int32)
            ok = distance <= covered
            query, spot, distance = query[ok], spot[ok], distance[ok]
            sort = np.lexsort((first[spot], distance, query))
            query, spot, distance = query[sort], spot[sort], distance[sort]
            begins = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.empty(0, np.int64)
            rank = np.arange(len(query)) - np.repeat(begins, np.diff(np.append(begins, len(query))))
            query, spot, distance = query[rank < most], spot[rank < most], distance[rank < most]
            found.append(pd.DataFrame({"query": query, "code": held[spot], "first_id": first[spot], "ids": ids[spot], "distance": distance}))
    return pd.concat(found)


def _in_parts(rows: DataFrame, other: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Spread segment regions with very many ``rows`` over parts; ``other`` goes to each of them."""
    heavy = rows.groupBy("segment", "region").count().where(F.col("count") > GROUP_ROWS)
    parts = heavy.select("segment", "region", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts"))
    of = F.coalesce("parts", F.lit(1))  # ``parts`` has at most a row for every GROUP_ROWS rows, so it can be broadcast
    spread = rows.join(F.broadcast(parts), ["segment", "region"], "left").withColumn(name, F.pmod(F.xxhash64("code"), of).cast("int"))
    every = other.join(F.broadcast(parts), ["segment", "region"], "left").withColumn(name, F.explode(F.sequence(F.lit(0), of - 1)))
    return spread.drop("parts"), every.drop("parts")


def _search_round(queries: DataFrame, index: DataFrame, widths: list[int], region_bits: int, radius: int, most: int) -> DataFrame:
    """What queries find with ``radius`` in every segment: query, code, first_id, ids and distance, nearest first, at most ``most`` codes each."""
    covered = len(widths) * (radius + 1) - 1
    shifts = [sum(widths[:i]) for i in range(len(widths))]

    def regions(code: Column) -> Column:
        """(segment, region): the upper bits of each segment's value."""
        return F.array(*[F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned(code, shift + width - region_bits)
                                  .bitwiseAND((1 << region_bits) - 1).alias("region"))
                         for i, (shift, width) in enumerate(zip(shifts, widths, strict=True))])

    flips = masks(region_bits, radius)
    spent = F.array(*[F.struct(F.lit(int(m)).alias("flip"), F.lit(int(m).bit_count()).alias("cost")) for m in flips])
    asked = (queries.select("code", F.explode(regions(F.col("code"))).alias("at")).select("code", "at.*", F.explode(spent).alias("s"))
             .select("code", "segment", F.col("region").bitwiseXOR(F.col("s.flip")).alias("region"), (radius - F.col("s.cost")).alias("left")))
    held = index.select("code", "first_id", F.size("ids").alias("ids"), F.explode(regions(F.col("code"))).alias("at")).select("code", "first_id", "ids", "at.*")
    held, asked = _in_parts(held, asked, "held_part")
    asked, held = _in_parts(asked, held, "asked_part")

    def look_up(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query", "code", "first_id", "ids", "distance")})
        segment = int(key[0])
        return nearest_in_group(asked["code"].to_numpy(np.int64), asked["left"].to_numpy(np.int64), held, shifts[segment],
                                widths[segment] - region_bits, covered, most)

    keys = ["segment", "region", "held_part", "asked_part"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        look_up, "query long, code long, first_id long, ids int, distance int")
    nearest = Window.partitionBy("query").orderBy("distance", "first_id")
    return found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= most)


def nearest_codes(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows with the fewest different bits for every row where ``is_query`` holds.

    Returns query_id, rank (from 1), neighbour_id and distance. A row is no
    neighbour of itself; ties go to the smaller id. With fewer than ``k`` other
    rows all are returned. Rows without a vector neither ask nor answer. Rows
    that share a vec_id count once, with the smallest of their codes. The result
    is exact for the codes, whatever the data.
    """
    coded = stored(binary_codes(vectors).groupBy("vec_id").agg(F.min("code").alias("code")), "binary-codes")
    by_id = Window.partitionBy("code").orderBy("vec_id")
    index = stored(  # equal codes once, with the ids that can be among the nearest
        coded.withColumn("rank", F.row_number().over(by_id)).where(F.col("rank") <= k + 1)
        .groupBy("code").agg(F.min("vec_id").alias("first_id"), F.collect_list("vec_id").alias("ids")), "code-index")
    asking = coded.where(F.coalesce(is_query, F.lit(False)))
    waiting = stored(asking.select("code").distinct(), "waiting-queries")

    codes = index.count()
    value_bits = max(8, min(32, round(np.log2(max(codes, 2)))))
    segments = max(2, round(BITS / value_bits))
    widths = [BITS * (i + 1) // segments - BITS * i // segments for i in range(segments)]
    region_bits = int(np.clip(np.ceil(np.log2(max(codes / REGION_CODES, 1))), max(min(widths) - 16, 1), min(widths)))
    answers = []
    for radius in range(max(widths) + 1):
        found = stored(_search_round(waiting, index, widths, region_bits, radius, k + 1), "found-codes")
        enough = found.groupBy("query").agg(F.sum("ids").alias("ids")).where(F.col("ids") > k).select("query")
        if radius == max(widths):
            enough = found.select("query").distinct()
        answers.append(found.join(enough, "query"))
        waiting = stored(waiting.join(enough, waiting["code"] == enough["query"], "left_anti"), "waiting-queries")
        if waiting.isEmpty():
            break

    nearest = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    rows = (reduce(DataFrame.unionByName, answers).select("query", "code", "distance")
            .join(index.select("code", F.explode("ids").alias("neighbour_id")), "code").drop("code"))
    return (asking.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query")).join(rows, "query")
            .where("query_id != neighbour_id").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", "distance"))


def run_nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors whose codes differ least from that of every twentieth vector."""
    return nearest_codes(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
