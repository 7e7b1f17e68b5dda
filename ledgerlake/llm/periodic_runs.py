"""Find stretches of text that repeat themselves word for word, and cut them down to one period.

A run is a stretch of words with period q (words q apart are the same) that no
neighbouring word extends, at least three periods and 24 words long. Scraped
menus, tables gone wrong and looping generators leave such runs.

Periods of up to 15 words are too short for sampling: the text is compared with
itself at each such lag. Longer periods are looked for scale by scale. At a scale
for periods of p to 1.5p words, the text is hashed in pieces of about 1.5p words, and
pieces with the least hash of some small window are kept. Inside a run the
windows repeat at the distance of its period, so the same pieces are kept again one period
later. Each pair of equal pieces is a seed that is extended word by word. A piece is
at least as long as the period, so inside a run the next equal piece is never
nearer than that, and every run has a seed. The result is exact.

Many documents are searched at once: their words lie end to end, parted by
marks that occur once each, so that nothing repeats across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import row_pieces

LEAST_WORDS = 24
LEAST_PERIODS = 3
LAST_SHORT_PERIOD = 15
PIECE_BYTES = 4 << 20

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
ADDED = {"runs": T.ArrayType(RUN), "collapsed_text": T.StringType()}

Run = tuple[int, int, int]  # start, length, period


def _least_length(period: int) -> int:
    return max(LEAST_WORDS, LEAST_PERIODS * period)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One pseudorandom 64-bit value for each pair of values."""
    value = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def _over_windows(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    best, covered = values, 1
    while 2 * covered <= width:
        best = pick(best[:-covered], best[covered:])
        covered *= 2
    rest = width - covered
    return pick(best[: len(best) - rest], best[rest:]) if rest else best


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the least of some window of ``width`` positions that holds them."""
    least = np.pad(_over_windows(hashes, width, np.minimum), width - 1)
    return np.flatnonzero(hashes == _over_windows(least, width, np.maximum))


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements are the same."""
    at, step = 0, 64
    while at < len(left):
        differing = np.flatnonzero(left[at: at + step] != right[at: at + step])
        if differing.size:
            return at + int(differing[0])
        at, step = at + step, 2 * step
    return len(left)


def _short_runs(words: np.ndarray, period: int) -> Iterator[Run]:
    """Stretches that agree with themselves ``period`` words later, by comparing all words."""
    breaks = np.concatenate([[-1], np.flatnonzero(words[period:] != words[:-period]), [len(words) - period]])
    agreeing = np.diff(breaks) - 1
    for i in np.flatnonzero(agreeing >= _least_length(period) - period):
        yield int(breaks[i]) + 1, int(agreeing[i]) + period, period


def _extended(words: np.ndarray, places: np.ndarray, lags: np.ndarray) -> Iterator[Run]:
    """The longest stretch around each seed whose words agree with those one lag later."""
    lag, end = 0, 0
    for at, seed_lag in sorted(zip(places.tolist(), lags.tolist(), strict=True), key=lambda seed: seed[::-1]):
        if seed_lag == lag and at < end:
            continue  # inside the stretch of the seed before
        lag = seed_lag
        end = at + _agreeing(words[at: len(words) - lag], words[at + lag:])
        start = at - _agreeing(words[:at][::-1], words[lag: at + lag][::-1])
        if end - start + lag >= _least_length(lag):
            yield start, end - start + lag, lag


def _periodic(words: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> Iterator[Run]:
    """Runs of documents that lie end to end, longest first; ``ends`` counts the words up to each one's end mark.

    A run also comes with multiples of its period where these are short enough.
    """
    def long_enough(period: int) -> np.ndarray:
        count = int(np.searchsorted(-lengths, -_least_length(period), side="right"))
        return words[: ends[count - 1] if count else 0]

    for period in range(1, LAST_SHORT_PERIOD + 1):
        if len(part := long_enough(period)):
            yield from _short_runs(part, period)
    first, block = LAST_SHORT_PERIOD + 1, 1
    names = _mixed(words.astype(np.uint64), words.astype(np.uint64))  # of blocks of ``block`` words
    while len(part := long_enough(first)):
        after = first + first // 2
        size = after - 1
        names = names[: len(part) - block + 1]
        while 2 * block <= size:
            names = _mixed(names[:-block], names[block:])
            block *= 2
        rest = size - block
        hashes = _mixed(names[: len(names) - rest], names[rest:])
        places = _minimizers(hashes, 2 * first - size + 1)
        order = places[np.argsort(hashes[places], kind="stable")]
        lags = np.diff(order)
        seeds = (hashes[order[1:]] == hashes[order[:-1]]) & (lags >= first) & (lags < after)
        yield from _extended(part, order[:-1][seeds], lags[seeds])
        first = after


def find_runs(documents: list[list[bytes]]) -> list[list[Run]]:
    """(start, length, period) of every run of each document, by start, then period; each with its smallest period."""
    found: list[list[Run]] = [[] for _ in documents]
    lengths = np.array([len(words) for words in documents], np.int64)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] >= LEAST_WORDS]
    if not len(order):
        return found
    numbers, distinct = pd.factorize(np.array([word for i in order for word in documents[i]], object))
    ends = np.cumsum(lengths[order] + 1)
    words = np.empty(ends[-1], np.int64)
    marks = ends - 1
    words[marks] = len(distinct) + np.arange(len(order))
    is_word = np.ones(len(words), bool)
    is_word[marks] = False
    words[is_word] = numbers

    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in _periodic(words, ends, lengths[order]):
        smallest[start, length] = min(period, smallest.get((start, length), period))
    for (start, length), period in smallest.items():
        document = int(np.searchsorted(ends, start, side="right"))
        found[order[document]].append((start - int(ends[document] - lengths[order[document]] - 1), length, period))
    for runs in found:
        runs.sort(key=lambda run: (run[0], run[2]))
    return found


def _without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    """The words outside runs and those of each run's first period, joined by one space."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period: start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed_text``, in which only the first period of each run is left.

    Words are what spaces, tabs and line breaks part; the collapsed text joins them
    by one space. A word that lies in several runs goes if it lies behind the first
    period of any. A NULL, empty or blank text has no runs and collapses to
    an empty text. Repeated rows are treated alike, and other columns stay, except that
    input columns named ``runs`` and ``collapsed_text`` are replaced.
    """
    docs = docs.drop(*ADDED)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_pieces(batches, PIECE_BYTES):
            documents = [(text or b"").split() for text in batch["text"].cast(pa.binary()).to_pylist()]
            runs = find_runs(documents)
            texts = [_without_repeats(*document) for document in zip(documents, runs, strict=True)]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))
            named = [[dict(zip(RUN.names, run, strict=True)) for run in found] for found in runs]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(named, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                [*batch.schema.names, *ADDED])

    schema = T.StructType(docs.schema.fields + [T.StructField(name, kind) for name, kind in ADDED.items()])
    return docs.mapInArrow(collapse, schema)


def describe_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run that repeats most often, and digests of all runs and the collapsed text.

    The run that repeats most often has the greatest length for its period; the
    first one wins a tie. Its columns are NULL where there is no run.
    """
    none = F.lit(None).cast(RUN)
    most = F.aggregate("runs", none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], F.concat(run["period"], F.lit("\n"))))
    return collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "most.start", "most.length", "most.period",
             F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
