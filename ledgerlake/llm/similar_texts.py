"""Exact similarity join of documents on their word shingles, grouped by prefix.

Shingles are put in one order for all documents, rare ones first. Two sets that
are similar enough must then share a shingle near their starts, so only these
prefixes meet in a shuffle. Documents with the same size and prefix form one
group and send their prefix once; group pairs that sizes and positions rule out
are dropped; the rest are expanded to their members and verified on full sets.

A group of near copies would yield all its pairs. So each shared shingle first
proposes one pair per document, with the document that has it nearest its start.
These links join most near copies into components, and only documents of
different components are then compared in full: no link between components is
lost, and none inside a component is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerlake.llm.common import read_documents, row_pieces, settled, stored, stored_so_far

WORDS = 5
PERCENT = 80
COUNT_CELLS = 1 << 22
BLOCK_CELLS = 1 << 16
RANKS_PER_DOUBLING = 6
PART_ROWS = 100_000
BROADCAST_IDS = 2_000_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                    0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``words`` words (ASCII white space
    between them, A-Z lower-cased); of the whole text if it has fewer; none without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < words:
        return np.array([xxh3_64_intdigest(b" ".join([b"", *tokens]))], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    runs = len(tokens) - words + 1
    mixed = np.zeros(runs, np.uint64)
    for k in range(words):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * FACTORS[k % len(FACTORS)] + hashes[k: k + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * FACTORS[0]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def prefix_length(size: int, percent: int = PERCENT) -> int:
    """How many first shingles must include one of any set that is ``percent`` similar."""
    return size - -(-size * percent // 100) + 1


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and the positions of a shared shingle leave room for enough overlap."""
    n_a, n_b, at_a, at_b = (F.col(f"{x}.{c}") for c in ("n", "at") for x in (a, b))
    return (1 + F.least(n_a - at_a, n_b - at_b)) * (100 + percent) >= (n_a + n_b) * percent


def shingle_counts(docs: DataFrame, words: int, cells: int) -> np.ndarray:
    """Number of documents per hash cell of shingles, over all documents; as large as ``cells``, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.uint32)
        for batch in row_pieces(batches):
            sets = [shingle_set(text, words) for text in batch["text"].to_pylist()]
            found = np.concatenate(sets) & np.uint64(cells - 1)
            total += np.bincount(found.astype(np.int64), minlength=cells).astype(np.uint32)
        packer = zstandard.ZstdCompressor(level=1)
        for block in range(0, cells, BLOCK_CELLS):
            counts = packer.compress(total[block: block + BLOCK_CELLS].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([counts], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                part = np.frombuffer(zstandard.decompress(counts), np.uint32)
                totals[block] = totals.get(block, np.zeros(len(part), np.uint64)) + part
        for block, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])

    schema = "block long, counts binary"
    summed = docs.select(F.col("text").cast("string")).mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    out = np.zeros(cells, np.uint64)
    for row in summed.toLocalIterator():
        part = np.frombuffer(row["counts"], np.uint64)
        out[row["block"]: row["block"] + len(part)] = part
    return out


def signatures(docs: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """doc_id, n (set size), set_key, prefix_key and prefix (its first shingles, rare ones first) of each row."""
    ranks = np.empty(len(counts), np.uint8)
    for at in range(0, len(counts), BLOCK_CELLS):
        ranks[at: at + BLOCK_CELLS] = np.minimum(np.log2(counts[at: at + BLOCK_CELLS] + np.uint64(1)) * RANKS_PER_DOUBLING, 255)
    rank_of = docs.sparkSession.sparkContext.broadcast(ranks)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = rank_of.value
        for batch in row_pieces(batches):
            sizes, set_keys, prefix_keys, prefixes = [], [], [], []
            for text in batch["text"].to_pylist():
                found = shingle_set(text, words)
                rank = ranks[(found & np.uint64(len(ranks) - 1)).astype(np.int64)].astype(np.uint64)
                ordered = np.sort((rank << np.uint64(56)) | (found >> np.uint64(8)))
                prefix = ordered[: prefix_length(len(found), percent)] if len(found) else ordered
                sizes.append(len(found))
                set_keys.append(xxh3_128_digest(found.tobytes()))
                prefix_keys.append(xxh3_128_digest(prefix.tobytes()))
                prefixes.append(prefix.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(set_keys, pa.binary()), pa.array(prefix_keys, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64()))], ["doc_id", "n", "set_key", "prefix_key", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n long, set_key binary, prefix_key binary, prefix array<long>")


def verified_links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose full shingle sets are similar enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_pieces(batches):
            found = [shingle_set(text, words).view(np.int64) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    pairs = stored(pairs, "similar-candidates")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "similar-candidate-ids")
    few = ids.count() <= BROADCAST_IDS
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        F.broadcast(ids) if few else ids.hint("shuffle_hash"), "doc_id", "left_semi")
    full = stored(texts.mapInArrow(sets, "doc_id long, shingles array<long>"), "similar-candidate-sets")
    both = (pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return stored(both.where(shared * 100 >= union * percent).select("a", "b"), "similar-links")


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id that links reach) of every id in ``links`` (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest of them.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = stored(edges, "component-edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = stored(edges, "component-edges")  # read three times below, so that its plan would be repeated
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(edges, "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
        before = now


def _first_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """For each shared shingle, its holders with the one that has it nearest the start."""
    near = Window.partitionBy("token", "part").orderBy("at", "doc_id")
    held = shared.withColumn("y", F.first(F.struct("doc_id", "n", "at")).over(near)).withColumn("x", F.struct("doc_id", "n", "at"))
    # Very frequent shingles are held in parts; the first documents of the parts meet as well.
    firsts = (held.where("parts > 1 and x = y").withColumn("y", F.first("x").over(Window.partitionBy("token").orderBy("at", "doc_id"))))
    return (held.unionByName(firsts).where(F.col("x.doc_id") != F.col("y.doc_id")).where(_may_be_similar("x", "y", percent))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def _pairs_between(shared: DataFrame, percent: int) -> DataFrame:
    """All pairs of holders of a shared shingle that lie in different components."""
    mixed = shared.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = stored(shared.join(mixed.select("token"), "token").select("token", "component", F.struct("doc_id", "n", "at").alias("x")),
                  "similar-mixed-shingles")
    right = left.select(F.col("token").alias("same"), F.col("component").alias("other"), F.col("x").alias("y"))
    apart = (F.col("token") == F.col("same")) & (F.col("component") < F.col("other"))
    return (left.join(right, apart & _may_be_similar("x", "y", percent))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def link_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, cells: int = COUNT_CELLS) -> DataFrame:
    """Link documents whose shingle sets have 100 * intersection >= ``percent`` * union.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links, for every row of ``docs``. NULL, empty and blank texts have no shingles
    and link with nothing; rows without a doc_id get no component and link
    nothing. Rows that share a doc_id are compared by their own texts. Other
    columns are ignored.
    """
    since = stored_so_far()
    counts = shingle_counts(docs, words, cells)
    signed = stored(signatures(docs, counts, words, percent), "shingle-signatures")
    linked = signed.where("n > 0 and doc_id is not null")
    sets = linked.groupBy("n", "set_key", "prefix_key").agg(F.min("doc_id").alias("unit"))
    sets = stored(sets, "shingle-sets")
    groups = sets.groupBy("n", "prefix_key").agg(F.min("unit").alias("group"), F.count("*").alias("sets"))
    units = stored(sets.join(groups, ["n", "prefix_key"]).select("unit", "n", "set_key", "group"), "shingle-units")

    parts = max(int(counts.max()) // PART_ROWS, 1)
    heavy = int(RANKS_PER_DOUBLING * np.log2(PART_ROWS))  # rank of a shingle that is held in parts
    senders = groups.select(F.col("group").alias("doc_id"), "n", "prefix_key", "sets")
    tokens = (
        linked.join(senders.hint("shuffle_hash"), ["doc_id", "n", "prefix_key"])
        .select("doc_id", "n", "sets", F.posexplode("prefix").alias("at", "token")).withColumn("at", F.col("at") + 1)
        .withColumn("parts", F.when(F.shiftrightunsigned("token", 56) >= heavy, parts).otherwise(1))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    )
    in_part = Window.partitionBy("token", "part").orderBy("at", "doc_id")
    met = ((F.row_number().over(in_part) > 1) | F.lead("token").over(in_part).isNotNull()
           | (F.col("parts") > 1) | (F.col("sets") > 1))
    shared = stored(tokens.withColumn("met", met).where("met").drop("met", "sets"), "shared-shingles")

    inside = units.where("unit != `group`").select(F.col("group").alias("a"), F.col("unit").alias("b"))
    links = verified_links(docs, _first_pairs(shared, percent).unionByName(inside).distinct(), words, percent)
    known = components(links)
    members = (units.select(F.col("group").alias("doc_id"), "unit").join(known.withColumnRenamed("id", "unit"), "unit", "left")
               .withColumn("component", F.coalesce("component", "unit")))
    all_shared = shared.join(members, "doc_id").withColumn("doc_id", F.col("unit"))
    more = verified_links(docs, _pairs_between(all_shared, percent), words, percent)
    final = components(links.unionByName(more)).withColumnRenamed("id", "unit")

    component = units.join(final, "unit", "left").select("n", "set_key", F.coalesce("component", "unit").alias("component_id"))
    rows = signed.select("doc_id", "n", "set_key")
    found = rows.where("n > 0 and doc_id is not null").join(component, ["n", "set_key"])
    alone = rows.where("n = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    result = found.unionByName(alone).select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return settled(result, "similar-texts", since)


def keep_one_of_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Drop every document that links lead from to a smaller doc_id, so that one of each group stays.

    Texts without words and rows without a doc_id stay; rows that share a doc_id stay or go together.
    """
    found = link_similar(docs, words, percent).where("component_id < doc_id").select("doc_id").distinct()
    gone = stored(found, "similar-dropped")
    few = gone.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(gone) if few else gone.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def run_link_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle set size and component of similar texts for every document."""
    return link_similar(read_documents(spark, folder))
