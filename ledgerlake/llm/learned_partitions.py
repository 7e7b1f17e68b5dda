"""Approximate nearest neighbours through partitions that a small classifier has learned.

A bounded sample of the vectors gets a graph of nearest neighbours, which is
cut into parts of about equal size so that neighbours mostly share a part. A softmax
classifier then learns which parts the neighbours of a vector lie in. It
places every vector in its most probable part and sends a query to as many of
the most probable parts as hold the wanted share of neighbours, measured on
vectors that the classifier has not learned from. What a query finds there is ranked by exact cosine.

Where vectors form groups, few parts are searched. Vectors without any structure leave
no choice but to search most parts, and the classifier's even probabilities lead to that.

Equal vectors are searched once, as one, so that thousands of copies cost no more than
one vector. Parts with many vectors or queries are cut into blocks that are compared pair
by pair, so no task holds more than a block of each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

NEIGHBOURS = 5
RECALL = 0.97  # share of a query's neighbours that the searched parts should hold
SAMPLE_VECTORS = 10_000
GRAPH_NEIGHBOURS = 10
MOST_PARTS = 160
SLACK = 1.1  # a part may exceed the mean size by this factor
STEPS = 150
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000
CHUNK = 256


@dataclass(frozen=True)
class Router:
    """Softmax weights over parts, the last row being the bias, and the probability that a query's parts must reach."""

    weights: np.ndarray
    reach: float

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = _unit(vectors) @ self.weights[:-1] + self.weights[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def searched(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, which parts to search: the most probable ones until they reach the wanted probability."""
        return _more_probable(self.probabilities(vectors)) < self.reach


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _more_probable(probabilities: np.ndarray) -> np.ndarray:
    """For each part, the total probability of all parts ahead of it."""
    order = np.argsort(-probabilities, axis=1, kind="stable")
    ahead = np.cumsum(np.take_along_axis(probabilities, order, 1), axis=1) - np.take_along_axis(probabilities, order, 1)
    result = np.empty_like(ahead)
    np.put_along_axis(result, order, ahead, 1)
    return result


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` nearest other vectors of each row."""
    unit, graph = _unit(vectors), []
    for at in range(0, len(unit), CHUNK):
        near = unit[at: at + CHUNK] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        graph.append(np.argpartition(-near, k - 1, axis=1)[:, :k].copy())  # a view would keep the whole block
    return np.concatenate(graph)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 8) -> np.ndarray:
    """A part for each vector so that most graph neighbours share one and none exceeds the mean size by more than a tenth.

    It starts from equal slices along random directions. Then vectors move, those
    that gain most first, to the part that holds most of their neighbours, as long as there is room.
    """
    random = np.random.default_rng(5)
    part = np.zeros(len(vectors), np.int64)

    def halve(rows: np.ndarray, first: int, count: int) -> None:
        if count == 1:
            part[rows] = first
            return
        rows = rows[np.argsort(vectors[rows] @ random.standard_normal(vectors.shape[1]), kind="stable")]
        cut = len(rows) * (count // 2) // count
        halve(rows[:cut], first, count // 2)
        halve(rows[cut:], first + count // 2, count - count // 2)

    halve(np.arange(len(vectors)), 0, parts)
    room = int(np.ceil(SLACK * len(vectors) / parts)) - np.bincount(part, minlength=parts)
    for _ in range(sweeps):
        held = np.zeros((len(vectors), parts), np.int32)
        np.add.at(held, (np.arange(len(vectors))[:, None], part[graph]), 1)
        np.add.at(held, (graph, part[:, None]), 1)  # a neighbour either way round
        wanted = held.argmax(axis=1)
        gain = held.max(axis=1) - held[np.arange(len(vectors)), part]
        for row in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)]:
            if room[wanted[row]] > 0:
                room[part[row]] += 1
                room[wanted[row]] -= 1
                part[row] = wanted[row]
    return part


def train_router(vectors: np.ndarray, parts: int, recall: float = RECALL) -> Router:
    """Learn the parts of a sample of distinct vectors; every fifth one is only used to set how many parts to search."""
    if parts < 2 or len(vectors) <= 5 * GRAPH_NEIGHBOURS:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1.0)
    graph = neighbour_graph(vectors, GRAPH_NEIGHBOURS)
    part = balanced_parts(vectors, graph, parts)
    share = np.zeros((len(vectors), parts))
    np.add.at(share, (np.arange(len(vectors))[:, None], np.column_stack([part, part[graph]])), 1 / (GRAPH_NEIGHBOURS + 1))
    held_out = np.arange(len(vectors)) % 5 == 0
    inputs, wanted = np.column_stack([_unit(vectors), np.ones(len(vectors))])[~held_out], share[~held_out]

    weights = np.zeros((vectors.shape[1] + 1, parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):  # Adam on the whole sample
        slope = inputs.T @ (Router(weights, 1.0).probabilities(inputs[:, :-1]) - wanted) / len(inputs)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    router = Router(weights, 1.0)
    placed = router.probabilities(vectors).argmax(axis=1)
    ahead = _more_probable(router.probabilities(vectors[held_out]))
    needed = np.take_along_axis(ahead, placed[graph[held_out][:, :NEIGHBOURS]], 1)
    return Router(weights, float(np.nextafter(np.quantile(needed, recall, method="higher"), 2)))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def _best_in_block(k: int):
    """Compare a block of queries with a block of vectors: the ``k`` nearest of each query, and what ties with the last one."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        wanted, known = queries["query"].to_numpy(), vectors["vector"].to_numpy()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(wanted) and len(known):
            left, right = _matrix(queries["embedding"]), _matrix(vectors["embedding"])
            lengths = np.linalg.norm(right, axis=1)
            for at in range(0, len(left), CHUNK):
                part = left[at: at + CHUNK]
                near = part @ right.T / lengths
                last = np.partition(near, max(0, near.shape[1] - k), axis=1)[:, [max(0, near.shape[1] - k)]]
                row, column = np.nonzero(near >= last - 1e-9 * np.abs(last))
                # Each pair is measured again by itself, so that its score does not depend on the block.
                exact = np.einsum("ij,ij->i", part[row], right[column])
                exact /= np.linalg.norm(part, axis=1)[row] * lengths[column]
                found.append((wanted[at + row], known[column], exact))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.array([], t) for t in ("i8", "i8", "f8")]
        return pa.table(columns, ["query", "vector", "score"])

    return search


def _usable(vectors: DataFrame) -> DataFrame:
    """One row per vec_id with a finite vector other than zero, of the length that most vectors have."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    one = good.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    usual = one.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return one.where(F.size("embedding") == (usual.n if usual else 0))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest other vectors found for each row that ``is_query`` selects by its vec_id.

    Nearness is the cosine; ties go to the smaller vec_id. NULL and zero vectors, vectors with a NULL or
    infinite component or NaN, and vectors of another length than most take no part, nor do rows
    without vec_id. Of several rows with one vec_id the greatest vector counts. Other
    columns are not read. The classifier learns from a sample of at most ``SAMPLE_VECTORS`` vectors.
    """
    spark = vectors.sparkSession
    key = F.md5(F.array_join(F.transform("embedding", lambda x: x.cast("string")), " ").cast("binary"))
    rows = stored(_usable(vectors).select("vec_id", "embedding", key.alias("key"), is_query.alias("is_query")), "vectors")

    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("key").orderBy("vec_id")
    ids = rows.select("key", "vec_id", F.row_number().over(copies).alias("copy")).where(F.col("copy") <= k + 1).drop("copy")
    distinct = rows.groupBy("key").agg(F.min("vec_id").alias("vector"), F.max("is_query").alias("is_query")).join(
        rows.select(F.col("vec_id").alias("vector"), "embedding"), "vector")
    count = distinct.count()
    parts = min(MOST_PARTS, int(np.ceil(np.sqrt(count) / 10)))
    sample = distinct.orderBy("key").select("embedding").limit(SAMPLE_VECTORS).toArrow()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = train_router(_matrix(sample["embedding"]), parts, recall)

    def route(batches):
        for batch in batches:
            points = _matrix(batch["embedding"])
            own = router.probabilities(points).argmax(axis=1)
            searched = [np.flatnonzero(row) if asked else [] for row, asked in zip(router.searched(points), batch["is_query"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["vector"], batch["embedding"], pa.array(own), pa.array(searched, pa.list_(pa.int64()))],
                ["vector", "embedding", "part", "searched"])

    routed = stored(distinct.select("vector", "embedding", "is_query").mapInArrow(
        route, "vector long, embedding array<double>, part long, searched array<long>"), "routed-vectors")
    asked = routed.select(F.col("vector").alias("query"), "embedding", F.explode("searched").alias("part"))

    # Blocks per part: one small row for each of at most MOST_PARTS parts.
    sizes = (routed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("vector_blocks"))
             .join(asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "part"))

    def in_blocks(points: DataFrame, own: str, other: str, name: str) -> DataFrame:
        """Points with the block they lie in, once for each block of the other side."""
        return points.join(F.broadcast(sizes), "part").withColumn(own, F.pmod(F.xxhash64(name), F.col(f"{own}s"))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))).select(
            *[F.col(c).alias(c) for c in ("part", "vector_block", "query_block", name, "embedding")])  # both sides stem from one table

    pair = ["part", "vector_block", "query_block"]
    found = in_blocks(asked, "query_block", "vector_block", "query").groupBy(*pair).cogroup(
        in_blocks(routed, "vector_block", "query_block", "vector").groupBy(*pair)
    ).applyInArrow(_best_in_block(k + 1), "query long, vector long, score double")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vector")
    best = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).drop("place")

    names = distinct.select("key", "vector")
    with_ids = best.join(names.join(ids, "key").select("vector", "vec_id"), "vector")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    candidates = with_ids.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k + 1)
    lists = candidates.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "key").join(names, "key")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return queries.join(lists, F.col("vector") == F.col("query")).select("query_id", F.posexplode(others).alias("place", "near")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "near.vec_id", "near.score")


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
