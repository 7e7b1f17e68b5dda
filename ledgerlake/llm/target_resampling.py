"""Draw the documents whose words and word pairs are most like those of a target corpus.

Every feature (a run of one or two words) falls into one of 10,000 hash buckets.
Both corpora are counted by bucket. A bucket's gain is the log ratio of its
shares in the target and in the documents; a document weighs as much as its
features gain on average. Random noise that depends only on the document's id is
added to the weights, and the highest sums are drawn. With this noise that equals drawing without
replacement in proportion to the weights' exponentials.

Texts are taken apart a batch at a time: they are joined with a separator that no word holds,
one regular expression finds all words, and the offsets of the documents tell
which words belong together, so that no pair spans two documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_documents, row_pieces, stored

BUCKETS = 10_000
LONGEST = 2  # words in a feature
GAIN_UNITS = 1000
LEAST_WORDS = 20
SHARE_PERCENT = 25
SEED = 7
PIECE_BYTES = 4 << 20

SEPARATOR = b"\0"
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in UTF-8, after lower-casing A-Z


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all features of a batch of texts: the text each belongs to and its bucket; also each text's number of words."""
    raw = [(text or b"").lower() for text in texts.cast(pa.binary()).to_pylist()]
    offsets = np.cumsum([0, *(len(text) + len(SEPARATOR) for text in raw)])
    found = [(match.start(), match.group()) for match in WORD.finditer(SEPARATOR.join(raw))]
    words = [word for _, word in found]
    document = np.searchsorted(offsets, np.array([start for start, _ in found], np.int64), side="right") - 1
    hashes = [crc32(word) for word in words]
    owners, buckets = [document], [np.array(hashes, np.int64) % BUCKETS]
    for size in range(2, LONGEST + 1):
        # The checksum of a longer feature goes on from that of its beginning.
        hashes = [crc32(b" " + word, start) for word, start in zip(words[size - 1:], hashes, strict=False)]
        within = document[: len(hashes)] == document[size - 1:]
        owners.append(document[: len(hashes)][within])
        buckets.append((np.array(hashes, np.int64) % BUCKETS)[within])
    return np.concatenate(owners), np.concatenate(buckets), np.bincount(document, minlength=len(raw))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in row_pieces(batches, PIECE_BYTES):
            total += np.bincount(features(batch["text"])[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    summed = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in summed.collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target share to corpus share, in thousandths, rounded down; one is added to every count."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(GAIN_UNITS * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of a document's features rounded down (0 without features)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_pieces(batches, PIECE_BYTES):
            owners, buckets, n_words = features(batch["text"])
            n_features = np.bincount(owners, minlength=batch.num_rows)
            total = np.bincount(owners, weights=gain[buckets], minlength=batch.num_rows).astype(np.int64)
            columns = [n_words, n_features, total // np.maximum(n_features, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def rank_by_target(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, seed: int = SEED) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank; the rank is NULL for documents that are not drawn.

    Of the documents with at least 20 words, ``share_percent`` are drawn, rounded down:
    those with the highest scores, ties going to the smaller doc_id. A NULL text has no
    words. Each of several equal rows counts as a document; a NULL doc_id gets the noise of
    an empty id. Columns other than doc_id and text are not read.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weigh(docs, gain).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= LEAST_WORDS).alias("eligible")),
        "target-scores")

    # Scores are whole numbers of a narrow range, so counts by score stay small however many documents there are.
    per_score = scored.where("eligible").groupBy("eligible", "score").agg(F.count("*").alias("n"))
    take = (per_score.agg(F.sum("n")).first()[0] or 0) * share_percent // 100
    higher = Window.partitionBy("eligible").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = per_score.select("eligible", "score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("ahead"))
    # The noise spreads equal weights over thousands of scores, so no score holds more than a small share of the documents.
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id"))
    return scored.join(F.broadcast(ahead), ["eligible", "score"], "left").withColumn("place", place).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= take, F.col("place")).cast("long").alias("rank"))


def resample(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, seed: int = SEED) -> DataFrame:
    """The drawn documents themselves, with all their columns. Rows without doc_id are never drawn."""
    drawn = rank_by_target(docs, target, share_percent, seed).where("rank IS NOT NULL")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def run_rank_by_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, ranked by likeness to the benchmark's texts."""
    return rank_by_target(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))
