"""Drop lines that repeat across documents, with an index that can also forget documents.

The index has two parts. An exact table counts how many documents hold each
line. Cuckoo filters, one per shard of the line keys, remember in two bytes a
key which lines are held by enough documents to be dropped. Adding and deleting
documents changes the counts, and keys that cross the threshold enter or leave
their filter, so deleting a batch restores the index it was added to.

When documents are cleaned the filters are small enough to visit every task and
keep the many unrepeated lines out of the shuffle; the exact table then decides.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerlake.llm.common import read_documents, row_pieces, stored

SPACES = " \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCS = 5
SHARD_KEYS = 1_000_000
BROADCAST_BYTES = 64 << 20


class CuckooFilter:
    """Approximate set of 64-bit keys: no false negatives, few false positives, deletion.

    Each bucket holds four 16-bit fingerprints. A key may lie in two buckets,
    each reachable from the other through the fingerprint alone.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def for_keys(cls, count: int) -> CuckooFilter:
        buckets = 1 << max(3, int(np.ceil(np.log2(max(count, 1) / 3))))
        return cls(np.zeros((buckets, 4), np.uint16))

    def _other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return bucket ^ (print_.astype(np.int64) * 0x5BD1E995 & (len(self.cells) - 1))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        return prints, (keys & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first = self._places(keys)
        second = self._other(first, prints)
        return ((self.cells[first] == prints[:, None]) | (self.cells[second] == prints[:, None])).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys, each once. False if they do not fit; the filter must then be rebuilt larger."""
        prints, buckets = self._places(keys)
        for turn in range(1000):
            if not len(prints):
                return True
            # One key a bucket and turn: into a free cell, else it pushes out a cell's fingerprint.
            _, now = np.unique(buckets, return_index=True)
            cells = self.cells[buckets[now]]
            free = cells == 0
            cell = np.where(free.any(1), free.argmax(1), turn % 4)
            pushed = cells[np.arange(len(now)), cell]
            self.cells[buckets[now], cell] = prints[now]
            out = pushed > 0
            moved = self._other(buckets[now][out], pushed[out])
            prints = np.concatenate([np.delete(prints, now), pushed[out]])
            buckets = np.concatenate([np.delete(buckets, now), moved])
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted, each once."""
        prints, first = self._places(keys)
        for fingerprint, bucket, other in zip(prints, first, self._other(first, prints), strict=True):
            at = bucket if (self.cells[bucket] == fingerprint).any() else other
            self.cells[at, (self.cells[at] == fingerprint).argmax()] = 0


@dataclass(frozen=True)
class LineIndex:
    """counts: key, n_docs. filters: shard, cells (of the keys in ``min_docs`` documents or more)."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def line_keys(text: str | None, min_chars: int) -> set[bytes]:
    """Keys of a text's long lines: stripped of ASCII white space, A-Z lower-cased, hashed to 128 bits."""
    lines = (line.strip(SPACES) for line in (text or "").split("\n"))
    return {xxh3_128_digest(line.encode().lower()) for line in lines if len(line) >= min_chars}


def _as_numbers(keys: list[bytes]) -> np.ndarray:
    """The first 64 bits of each key."""
    return np.frombuffer(b"".join(keys), "<u8")[::2]


def references(docs: DataFrame, min_chars: int, filters: dict[int, np.ndarray] | None = None,
               shards: int = 1) -> DataFrame:
    """doc_id and key of each different long line of each document.

    With ``filters``, only of lines that their shard's filter holds.
    """
    held = None if filters is None else docs.sparkSession.sparkContext.broadcast(filters)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_pieces(batches):
            ids, keys = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found = line_keys(text, min_chars)
                ids += [doc_id] * len(found)
                keys += found
            if held is not None and keys:
                shard = np.fromiter(map(zlib.crc32, keys), np.int64, len(keys)) % shards
                numbers, maybe = _as_numbers(keys), np.zeros(len(keys), bool)
                for number, cells in held.value.items():
                    mine = np.flatnonzero(shard == number)
                    maybe[mine] = CuckooFilter(cells).contains(numbers[mine])
                ids = [x for x, hit in zip(ids, maybe, strict=True) if hit]
                keys = [x for x, hit in zip(keys, maybe, strict=True) if hit]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        extract, "doc_id long, key binary")


def _shard(shards: int) -> Column:
    return (F.crc32("key") % shards).cast("int")


def _changed_filters(index: LineIndex, changes: DataFrame) -> DataFrame:
    """The filters after ``changes``: key, shard, entered (true: insert, false: delete). Cells are NULL where keys did not fit."""

    def change(group: tuple, old: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        entered = changed["entered"].to_numpy(bool)
        new, gone = (_as_numbers(changed["key"][mask].tolist()) for mask in (entered, ~entered))
        if len(old):
            cells = np.frombuffer(old["cells"][0], np.uint16).reshape(-1, 4).copy()
            current = CuckooFilter(cells)
            current.delete(gone)
        else:
            current = CuckooFilter.for_keys(len(new))
        return pd.DataFrame({"shard": [group[0]], "cells": [current.cells.tobytes() if current.insert(new) else None]})

    return (index.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
            .applyInPandas(change, "shard int, cells binary"))


def _built_filters(keys: DataFrame) -> DataFrame:
    """New filters for key, shard, large enough for all keys."""

    def build(group: tuple, held: pd.DataFrame) -> pd.DataFrame:
        numbers, size = _as_numbers(held["key"].tolist()), len(held)
        while not (current := CuckooFilter.for_keys(size)).insert(numbers):
            size *= 2
        return pd.DataFrame({"shard": [group[0]], "cells": [current.cells.tobytes()]})

    return keys.groupBy("shard").applyInPandas(build, "shard int, cells binary")


def _update(index: LineIndex, docs: DataFrame, sign: int) -> LineIndex:
    batch = references(docs, index.min_chars).groupBy("key").agg((F.count("*") * sign).alias("change"))
    merged = stored(
        index.counts.select("key", "n_docs", F.lit(0).cast("long").alias("change"))
        .unionByName(batch.select("key", F.col("change").alias("n_docs"), "change"))
        .groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.sum("change").alias("change")),
        "line-counts",
    )
    before, now = F.col("n_docs") - F.col("change") >= index.min_docs, F.col("n_docs") >= index.min_docs
    crossed = merged.where(before != now).select("key", now.alias("entered"))
    shards = index.shards or max(1, -(-crossed.count() // SHARD_KEYS))
    filters = stored(_changed_filters(index, crossed.withColumn("shard", _shard(shards))), "line-filters")
    full = [r["shard"] for r in filters.where("cells is null").select("shard").collect()]
    if full:  # the exact counts have all keys that larger filters must hold
        held = merged.where(now).select("key")
        needed = -(-held.count() // SHARD_KEYS)
        if needed > shards:
            shards = needed
            filters = stored(_built_filters(held.withColumn("shard", _shard(shards))), "line-filters")
        else:
            larger = _built_filters(held.withColumn("shard", _shard(shards)).where(F.col("shard").isin(full)))
            filters = stored(filters.where("cells is not null").unionByName(larger), "line-filters")
    counts = merged.where("n_docs > 0").select("key", "n_docs")
    return LineIndex(counts, filters, shards, index.min_docs, index.min_chars)


def empty_index(spark: SparkSession, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, shards: int = 0) -> LineIndex:
    """An index of no documents. ``shards`` 0: set by the first documents added, a million keys a shard.

    Filters that fill up are replaced by larger ones, and by more once they would hold over a million keys each.
    """
    return LineIndex(spark.createDataFrame([], "key binary, n_docs long"),
                     spark.createDataFrame([], "shard int, cells binary"), shards, min_docs, min_chars)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    return _update(index, docs, 1)


def delete_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """Forget documents that were added before, with the texts they had then."""
    return _update(index, docs, -1)


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Drop long lines found in ``min_docs`` indexed documents or more, except in the largest doc_id of ``docs`` holding them.

    ``docs`` must be in the index. Returns all its columns, the text without the
    dropped lines, and n_lines (before dropping) and n_dropped, which replace
    columns of these names. A NULL or empty text is one empty line and comes back
    empty. Rows that share a doc_id count one by one but are kept or dropped
    together; rows without a doc_id count too, and keep all their lines.
    """
    held = index.filters.agg(F.sum(F.length("cells"))).first()[0] or 0
    filters = None
    if held <= BROADCAST_BYTES:  # beyond, every line goes to the exact table
        filters = {r["shard"]: np.frombuffer(r["cells"], np.uint16).reshape(-1, 4) for r in index.filters.collect()}
    maybe = stored(references(docs.where("doc_id is not null"), index.min_chars, filters, index.shards), "line-references")
    repeated = index.counts.where(F.col("n_docs") >= index.min_docs).select("key")
    keepers = maybe.groupBy("key").agg(F.max("doc_id").alias("keeper")).join(repeated, "key")
    drops = (maybe.join(keepers, "key").where("doc_id < keeper")
             .groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("key").alias("__drop")))

    kept_columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*kept_columns).join(drops.hint("shuffle_hash"), F.col("doc_id") == F.col("__doc"), "left").drop("__doc")
    schema = docs.select(*kept_columns).withColumn("text", F.lit("")).schema.add("n_lines", "long").add("n_dropped", "long")
    min_chars = index.min_chars

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_pieces(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch["text"].to_pylist(), batch["__drop"].to_pylist(), strict=True):
                lines = (text or "").split("\n")
                n_lines.append(len(lines))
                if drop:
                    drop = set(drop)
                    lines = [line for line in lines if not (len(line) >= min_chars and line_keys(line, min_chars) & drop)]
                texts.append("\n".join(lines))
                n_dropped.append(n_lines[-1] - len(lines))
            columns = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in kept_columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines), pa.array(n_dropped)],
                                             [*kept_columns, "n_lines", "n_dropped"])

    return joined.mapInArrow(clean, schema)


def deduplicate_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``drop_repeated_lines`` against an index of ``docs`` alone."""
    return drop_repeated_lines(docs, add_documents(empty_index(docs.sparkSession, min_docs, min_chars), docs))


def run_deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, how many were dropped as repeated, and a digest of the text that is left."""
    cleaned = deduplicate_lines(read_documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
