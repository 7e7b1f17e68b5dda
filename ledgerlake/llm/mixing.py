"""Mix sources to target weights, repeating small sources and thinning out large ones.

The words of a source's documents, laid end to end, form blocks of a fixed
length. Every output shard draws how many blocks it takes from each source; the
draws of a source, numbered through all shards, go through a pseudorandom
permutation of its block numbers. So a block is taken again only after all
others of its source, and a rerun takes the same blocks.

The mix comes in two forms: as blocks in their output shards, ready for training,
or as documents, each with all that any shard takes of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_documents, row_pieces, stored, with_start

BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
WORD = re.compile(r"[^ \x09-\x0D]+")


@dataclass(frozen=True)
class Source:
    number: int
    name: str | None
    size: int
    target: float

    def blocks(self, block_words: int) -> int:
        return -(-self.size // block_words)

    def draws(self, block_words: int) -> int:
        return round(self.target / self.size * self.blocks(block_words)) if self.size else 0


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most_repeats: float) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``most_repeats`` times its size, and
    what is cut off is shared again by weight among the others."""
    given: dict[int, float] = {}
    while True:
        open_ = [i for i in range(len(sizes)) if i not in given]
        left, weight = total - sum(given.values()), sum(weights[i] for i in open_)
        shares = {i: left * weights[i] / weight for i in open_}
        over = {i: float(most_repeats * sizes[i]) for i, share in shares.items() if share > most_repeats * sizes[i]}
        if not over:
            return [(given | shares)[i] for i in range(len(sizes))]
        given |= over


def draw_shards(draws: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks per output shard and source: multinomial by what is left of each source, so that all draws are used up."""
    left, random, out = np.array(draws, np.int64), np.random.default_rng(seed), []
    for shards_left in range(shards, 0, -1):
        size, counts = -(-left.sum() // shards_left), np.zeros_like(left)
        while (missing := size - counts.sum()) > 0:
            rest = left - counts
            counts = np.minimum(counts + random.multinomial(missing, rest / rest.sum()), left)
        out.append(counts)
        left = left - counts
    return np.array(out)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of range(size) takes each index; ``key`` picks the permutation.

    Four Feistel rounds over the next even number of bits, repeated while out of range.
    """
    half = np.maximum((np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2, 1).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + key[todo].astype(np.uint64) * np.uint64(4) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def drawn_blocks(spark: SparkSession, sources: list[Source], block_words: int, shards: int, seed: int) -> DataFrame:
    """Every slot of the mix: shard, slot (its number there), source_no, block (its index in the source), copy (times it was taken before)."""
    counts = draw_shards([s.draws(block_words) for s in sources], shards, seed)
    ends = counts.ravel().cumsum()
    earlier = (counts.cumsum(0) - counts).ravel()
    blocks = np.array([s.blocks(block_words) for s in sources])
    lookup = spark.sparkContext.broadcast((ends, earlier, blocks))  # output shards x sources

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, earlier, blocks = lookup.value
        for batch in batches:
            slot = batch["id"].to_numpy()
            cell = np.searchsorted(ends, slot, "right")
            shard, source = np.divmod(cell, len(blocks))
            draw = earlier[cell] + slot - (ends[cell] - np.diff(ends, prepend=0)[cell])
            copy, index = np.divmod(draw, blocks[source])
            block = permuted(index, blocks[source], source + seed)
            inside = slot - np.append(0, ends)[shard * len(blocks)]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (shard, inside, source, block, copy)],
                                             ["shard", "slot", "source_no", "block", "copy"])

    total = int(ends[-1]) if len(ends) else 0
    return spark.range(total).mapInArrow(slots, "shard long, slot long, source_no long, block long, copy long")


def _sized(docs: DataFrame) -> DataFrame:
    """row, doc_id, source and size (words) of every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_pieces(batches):
            sizes = [len((text or "").encode().split()) for text in batch["text"].to_pylist()]  # ASCII white space
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["source"], pa.array(sizes, pa.int64())],
                                             ["row", "doc_id", "source", "size"])

    return docs.select("row", F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string")
                       ).mapInArrow(count, "row long, doc_id long, source string, size long")


def _placed(sized: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> tuple[DataFrame, list[Source]]:
    """The documents with source_no, source_size, target and their start in the source's words; the sources by code point, NULL last."""
    spark = sized.sparkSession
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # one row a source
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most_repeats) if found else []
    sources = [Source(i, r["source"], r["size"], t) for i, (r, t) in enumerate(zip(found, wanted, strict=True))]
    table = spark.createDataFrame([(s.number, s.name, s.size, s.target) for s in sources],
                                  "source_no long, __name string, source_size long, target double")
    numbered = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("__name"))).drop("__name")
    return with_start(numbered, "source_no", "size", ["doc_id", "size"], sum(r["n"] for r in found), tie="row"), sources


def _taken_parts(placed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """The words [begin, end) of each document (row) in every taken block, joined by block index, with the block's shard, slot and copy.

    ``start`` is where the document starts in its source.
    """
    first, last = (F.floor(F.col(c) / block_words) for c in ("start", "__last"))
    parts = (
        placed.where("size > 0").withColumn("__last", F.col("start") + F.col("size") - 1)
        .select("row", "source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
        .withColumn("begin", F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)))
        .withColumn("end", F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")))
    )
    return parts.join(slots, ["source_no", "block"]).select("row", "shard", "slot", "copy", "start", "begin", "end")


def mixed_amounts(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS,
                  block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 1) -> DataFrame:
    """How many words the mix takes from each document, without moving any text.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    ``share`` times all words, none more than ``most_repeats`` times its own.
    Returns doc_id, size, source_size, target (its source's), taken (repeats
    counted) and shards (output shards that hold any of it), one row per row of ``docs``. NULL and empty texts have size 0. What
    a source gives differs from its target by a block at most.
    """
    sized = stored(_sized(docs.withColumn("row", F.monotonically_increasing_id())), "document-sizes")
    placed, sources = _placed(sized, weights, share, most_repeats)
    placed = stored(placed, "placed-documents")
    slots = drawn_blocks(docs.sparkSession, sources, block_words, shards, seed)
    by_shard = _taken_parts(placed, slots, block_words).groupBy("row", "shard").agg(F.sum(F.col("end") - F.col("begin")).alias("taken"))
    taken = by_shard.groupBy("row").agg(F.sum("taken").alias("taken"), F.count("*").alias("shards"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("taken", "shards")])


def word_spans(text: str, wanted: set[int]) -> tuple[int, dict[int, tuple[int, int]]]:
    """How many words a text has, and where the wanted ones begin and end. No others are kept, however long the text is."""
    count, spans = 0, {}
    for count, word in enumerate(WORD.finditer(text), 1):
        if count - 1 in wanted:
            spans[count - 1] = word.span()
    return count, spans


def cut_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """The words [begin, end) of each range with the white space between them; ranges are joined by a line break."""
    ranges = sorted(ranges)
    merged = [list(ranges[0])]
    for begin, end in ranges[1:]:
        if begin == merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([begin, end])
    count, spans = word_spans(text, {at for begin, end in merged for at in (begin, end - 1)})
    if merged == [[0, count]]:
        return text
    return "\n".join(text[spans[begin][0]: spans[end - 1][1]] for begin, end in merged)


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS,
                  block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 1) -> DataFrame:
    """The mix itself: the columns of ``docs``, with a row for each copy of a document that is taken in full or in part.

    Parameters and amounts are those of ``mixed_amounts``. A document that the
    mix leaves out has no row, one that it repeats has several with its doc_id.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "mix-input")
    placed, sources = _placed(stored(_sized(rows.withColumn("row", F.col("__row"))), "document-sizes"), weights, share, most_repeats)
    slots = drawn_blocks(docs.sparkSession, sources, block_words, shards, seed)
    ranges = (_taken_parts(placed, slots, block_words).groupBy(F.col("row").alias("__part_row"), F.col("copy").alias("__copy"))
              .agg(F.collect_list(F.struct("begin", "end")).alias("__ranges")))
    joined = rows.join(ranges.hint("shuffle_hash"), F.col("__row") == F.col("__part_row"))
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_pieces(batches):
            texts = [cut_words(text, [(r["begin"], r["end"]) for r in ranges])
                     for text, ranges in zip(batch["text"].to_pylist(), batch["__ranges"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in columns], columns)

    return joined.select(*columns, "__ranges").mapInArrow(cut, docs.schema)


def mixed_blocks(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS,
                 block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 1) -> DataFrame:
    """The mix as blocks in their output shards: shard, slot (from 0 in each shard), source_no and text.

    Parameters and amounts are those of ``mixed_amounts``. A block has
    ``block_words`` words, the last of a source may have fewer. The parts of
    different documents in a block are joined by a line break.
    """
    rows = stored(docs.select("doc_id", "source", "text").withColumn("row", F.monotonically_increasing_id()), "mix-input")
    placed, sources = _placed(stored(_sized(rows), "document-sizes"), weights, share, most_repeats)
    slots = drawn_blocks(docs.sparkSession, sources, block_words, shards, seed)
    ranges = (_taken_parts(placed, slots, block_words).groupBy("row")
              .agg(F.first("start").alias("start"), F.collect_list(F.struct("shard", "slot", "begin", "end")).alias("ranges")))
    joined = rows.select("row", F.col("text").cast("string")).join(ranges.hint("shuffle_hash"), "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_pieces(batches):
            found = []
            for text, start, ranges in zip(*(batch[c].to_pylist() for c in ("text", "start", "ranges")), strict=True):
                _, spans = word_spans(text, {at for r in ranges for at in (r["begin"], r["end"] - 1)})
                found += [(r["shard"], r["slot"], start + r["begin"], text[spans[r["begin"]][0]: spans[r["end"] - 1][1]]) for r in ranges]
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 3, pa.string()), strict=True)],
                                             ["shard", "slot", "place", "part"])

    parts = joined.select("text", "start", "ranges").mapInArrow(cut, "shard long, slot long, place long, part string")
    texts = parts.groupBy("shard", "slot").agg(F.array_sort(F.collect_list(F.struct("place", "part"))).alias("parts"))  # a word each at least
    return texts.join(slots.select("shard", "slot", "source_no"), ["shard", "slot"]).select(
        "shard", "slot", "source_no", F.array_join("parts.part", "\n").alias("text"))


def write_mix(docs: DataFrame, folder: str, **settings: float | Sequence[float]) -> None:
    """Write ``mixed_blocks`` as Parquet, a folder for each output shard, in the order of their slots."""
    mixed_blocks(docs, **settings).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def run_mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixed_amounts(read_documents(spark, folder))
