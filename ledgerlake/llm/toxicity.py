"""Score documents for toxicity by how much better a toxic dictionary compresses their windows.

There are two zstandard dictionaries: one trained on ordinary text, and one of all
words that set toxic documents apart. Every window of a text is compressed with the
ordinary dictionary alone and with the toxic one behind it. Where the second is
shorter, a slower and more exact compressor measures the gain again on windows
around the place that hold such a word whole. A text's largest gain gives its score through thresholds
calibrated on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ledgerlake.llm.common import read_documents, row_pieces

WINDOW_WORDS = 8
SAMPLE_DOCS = 4_000
THRESHOLD = 0.7
TOP_GAIN = 8
ORDINARY_BYTES = 3_000
WORD = re.compile(rb"[^\x00-@\[-`{-\x7f]+")
FAST = dict(window_log=16, hash_log=15, chain_log=16, search_log=6, min_match=4, target_length=32, strategy=zstandard.STRATEGY_LAZY2)
EXACT = dict(window_log=16, hash_log=15, chain_log=16, search_log=6, min_match=3, target_length=999, strategy=zstandard.STRATEGY_BTULTRA)


@dataclass(frozen=True)
class ToxicityModel:
    """ordinary, toxic: dictionary contents. scores: the score for each largest gain in bytes, from 0 on."""

    ordinary: bytes
    toxic: bytes
    scores: tuple[float, ...]


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def telling_words(toxic: list[str], ordinary: list[str], least: float = 10) -> list[bytes]:
    """Words that set toxic documents apart, the most telling last.

    They occur at least ``least`` times as often in toxic documents as in ordinary
    ones, and so clearly that fewer than one word in all is expected to do so by
    chance. Each word is judged by itself, so that the words of a language with
    few documents count beside those of one with many. Toxic documents where a
    word has the same neighbours, as in copies, count once for it.
    """
    counts = [Counter(word for text in texts for word in set(WORD.findall(text.encode().lower()))) for texts in (toxic, ordinary)]
    n, m = len(toxic), len(ordinary)

    def clear(a: int, b: int) -> bool:
        """Is a word in ``a`` toxic and ``b`` ordinary documents telling?"""
        if a * m < least * (b + 1) * n:
            return False
        both = (a + b) / (n + m)
        ratio = _fit(a, n, a / n) + _fit(b, m, b / m) - _fit(a, n, both) - _fit(b, m, both)
        # Twice the log ratio follows a squared normal variable where a word tells nothing.
        return len(counts[0]) * math.erfc(math.sqrt(max(ratio, 0))) / 2 < 1

    places = {word: set() for word, a in counts[0].items() if clear(a, counts[1][word])}
    for text in toxic:
        words = WORD.findall(text.encode().lower())
        for before, word, after in zip([b"", *words[:-1]], words, [*words[1:], b""], strict=True):
            if word in places:
                places[word].add((before, after))
    found = {word: min(len(near), counts[0][word]) for word, near in places.items()}
    return sorted((word for word, a in found.items() if clear(a, counts[1][word])), key=lambda word: (found[word], word))


def _fit(k: int, of: int, p: float) -> float:
    """Log-likelihood of ``k`` hits in ``of`` trials of probability ``p``."""
    return (k * math.log(p) if k else 0) + ((of - k) * math.log(1 - p) if of > k else 0)


def _trained(samples: list[bytes], size: int) -> bytes:
    """Content of a dictionary trained on the samples; their end if they are too few to train on."""
    try:
        return zstandard.train_dictionary(2 * size, samples).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@functools.lru_cache(maxsize=2)
def _compressors(ordinary: bytes, toxic: bytes) -> list[zstandard.ZstdCompressor]:
    """Fast and exact ones, each without and with the toxic dictionary."""
    out = []
    for settings in (FAST, EXACT):
        for content in (ordinary, ordinary + toxic):
            parameters = zstandard.ZstdCompressionParameters(**settings)
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=parameters)
            out.append(zstandard.ZstdCompressor(dict_data=words, compression_params=parameters))
    return out


@functools.lru_cache(maxsize=2)
def _words_in(toxic: bytes) -> frozenset[bytes]:
    """The words of a dictionary. Parts of them also occur in ordinary words, and are no sign of toxicity."""
    return frozenset(toxic.split())


def largest_gain(text: str | None, ordinary: bytes, toxic: bytes) -> int:
    """Most bytes that the toxic dictionary saves on any window of the text with a word of it, at most ``TOP_GAIN``."""
    if not toxic:
        return 0
    fast, fast_toxic, exact, exact_toxic = (c.compress for c in _compressors(ordinary, toxic))
    words, best, telling = text_words(text), 0, _words_in(toxic)
    for at in range(0, len(words), WINDOW_WORDS):
        window = b" %b " % b" ".join(words[at: at + WINDOW_WORDS])
        if len(fast(window)) > len(fast_toxic(window)):
            for start in range(max(at - WINDOW_WORDS // 2, 0), at + WINDOW_WORDS, 2):
                near = b" %b " % b" ".join(words[start: start + WINDOW_WORDS])
                if not telling.isdisjoint(WORD.findall(near)):
                    best = max(best, len(exact(near)) - len(exact_toxic(near)))
            if best >= TOP_GAIN:
                return TOP_GAIN
    return best


def train(rows: list[tuple[str | None, int]]) -> ToxicityModel:
    """A model from (text, label) rows: two thirds train the dictionaries, a third calibrates the thresholds.

    Without rows of both labels every text scores the share of label 1.
    """
    toxic, ordinary = ([text or "" for i, (text, label) in enumerate(rows) if i % 3 and label == wanted] for wanted in (1, 0))
    telling = telling_words(toxic, ordinary) if toxic and ordinary else []
    usual = [b" ".join(words[at: at + WINDOW_WORDS]) for words in map(text_words, ordinary) for at in range(0, len(words), WINDOW_WORDS)]
    toxic_content = b" %b " % b" ".join(telling) if telling else b""
    ordinary_content = _trained(usual, ORDINARY_BYTES)
    seen = Counter((largest_gain(text, ordinary_content, toxic_content), label) for text, label in rows[::3])
    share = sum(label for _, label in rows) / max(len(rows), 1)
    # The share of label 1 among texts that gain at least so much, never falling.
    scores: list[float] = []
    for gain in range(TOP_GAIN + 1):
        found = [sum(n for (g, label), n in seen.items() if label == wanted and (g >= gain if gain else g == 0)) for wanted in (0, 1)]
        scores.append(max((found[1] + share) / (sum(found) + 1), scores[-1] if scores else 0.0))
    return ToxicityModel(ordinary_content, toxic_content, tuple(scores))


def sampled(docs: DataFrame, labels: DataFrame, may_learn: Column, most: int = SAMPLE_DOCS) -> list[tuple[str | None, int]]:
    """Up to ``most`` labelled texts of each label, chosen by a hash of doc_id, in that order."""
    known = labels.where(may_learn & F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(  # at most 2 x ``most`` rows
        F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    found = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text").collect()
    return [(r["text"], r["toxic"]) for r in found]


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from ``threshold`` on) to every row, replacing columns of these names.

    The whole text counts; a NULL, empty or very short one scores as a text without any gain.
    """
    columns = [c for c in docs.columns if c not in ("score", "predicted")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in row_pieces(batches):
            scores = [model.scores[largest_gain(text, model.ordinary, model.toxic)] for text in batch["text"].to_pylist()]
            predicted = pa.array([int(s >= threshold) for s in scores], pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(scores, pa.float64()), predicted],
                                             [*columns, "score", "predicted"])

    kept = docs.select(*columns)
    added = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
    return kept.mapInArrow(score, StructType([*kept.schema, *added]))


def fold(folds: int) -> Column:
    """The part of the table a document belongs to when some are held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on labelled documents, leaving a third of the table out for measuring."""
    return train(sampled(docs, labels, fold(3) != 1))


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with a third of them held out of training."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = train_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")
