"""Tell the language of documents with high-dimensional random vectors.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: each is rotated by its place, and the three are multiplied.
A text is the sum of its vectors, a language the sum of its texts', and a text
gets the language at the smallest angle.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerlake.llm.common import read_documents, row_pieces

DIMENSIONS = 1024
SYMBOLS = 128
SAMPLE_DOCS = 2_000
BLOCK = 8192
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """names of the languages and, row by row, their vectors scaled to length 1."""

    names: tuple[str, ...]
    vectors: np.ndarray


@functools.lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Symbol of every code point: 0 for what is no letter, 1 to 26 for a to z; other letters share the rest."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    table[letters] = 27 + letters * 2_654_435_761 % 2**32 % (SYMBOLS - 27)
    table[ord("a"): ord("z") + 1] = range(1, 27)
    return table


@functools.lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, ...]:
    """The letters' vectors, rotated for the first, second and third place."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return tuple(np.roll(base, turns, 1) for turns in (2, 1, 0))


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One row per text, scaled to length 1; zeros for a text without letters."""
    codes, owners = [], []
    for i, text in enumerate(texts):
        symbols = _symbols()[np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32)].astype(np.int32)
        symbols = symbols[(symbols > 0) | (np.roll(symbols, 1) > 0) | (np.arange(len(symbols)) == 0)]  # one gap between words
        grams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        codes.append(grams[symbols[1:-1] > 0])
        owners.append(np.full(len(codes[-1]), i, np.int64))
    code, owner = np.concatenate(codes), np.concatenate(owners)
    seen = np.zeros(SYMBOLS**3, bool)
    seen[code] = True
    used = np.flatnonzero(seen)
    place = np.zeros(SYMBOLS**3, np.int32)
    place[used] = np.arange(len(used))
    at, out = place[code], np.zeros((len(texts), DIMENSIONS), np.float32)
    first, second, third = _letters()
    for start in range(0, len(used), BLOCK):  # bounds memory for texts in many letters
        gram = used[start: start + BLOCK]
        bound = first[gram // SYMBOLS**2] * second[gram // SYMBOLS % SYMBOLS] * third[gram % SYMBOLS]
        here = (at >= start) & (at < start + BLOCK)
        counts = np.bincount(owner[here] * len(gram) + at[here] - start, minlength=len(texts) * len(gram))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ bound
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def train(docs: DataFrame, may_learn: Column, most: int = SAMPLE_DOCS) -> LanguageModel:
    """Sum up about ``most`` texts of each language, those with the lowest hashes of doc_id, where ``may_learn`` holds."""
    known = docs.where(may_learn & F.col("lang").isNotNull()).select("lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("at"))
    shares = known.groupBy("lang").agg((F.lit(float(most << 30)) / F.count("*")).alias("below"))  # a row per language
    sample = known.join(F.broadcast(shares), "lang").where("at < below").select("lang", F.col("text").cast("string"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in row_pieces(batches, 2 << 20):
            vectors = text_vectors(batch["text"].to_pylist())
            for lang, vector in zip(batch["lang"].to_pylist(), vectors, strict=True):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                         ["lang", "vector"])

    sums: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(add, "lang string, vector binary").toLocalIterator():  # bounded by the sample
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.frombuffer(row["vector"])
    names = tuple(sorted(name for name, vector in sums.items() if vector.any()))
    vectors = np.array([sums[name] / np.linalg.norm(sums[name]) for name in names], np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(names, vectors)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (the cosine, at least 0) to every row, replacing columns of these names.

    The whole text counts, nothing else. A NULL text and one without letters are
    ``und`` with score 0, as is every text for a model without languages. Of
    languages equally near the first by name wins.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in row_pieces(batches, 2 << 20):
            vectors = text_vectors(batch["text"].to_pylist())
            if model.names:
                near = vectors @ model.vectors.T
                best = near.argmax(1)
                known = vectors.any(1)
                names = [model.names[i] if ok else UNKNOWN for i, ok in zip(best, known, strict=True)]
                scores = np.where(known, near[np.arange(len(best)), best].clip(0, 1), 0.0).astype(np.float64)
            else:
                names, scores = [UNKNOWN] * len(vectors), np.zeros(len(vectors))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(names), pa.array(scores)],
                                             [*columns, "lang_pred", "score"])

    kept = docs.select(*columns)
    return kept.mapInArrow(predict, StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without a third of them."""
    docs = read_documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs, ~held_out)
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
