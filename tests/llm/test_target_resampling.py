"""Likeness to a target corpus, against a plain count of words and word pairs."""

import hashlib
import math
import re
import zlib
from collections import Counter

from ledgerlake.llm.target_resampling import rank_by_target, resample
from tests.llm.rows import SCHEMA, documents


def plain_features(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def plain_ranks(rows, target, percent):
    """(doc_id, features, weight, score, rank) of every row."""
    taken = [(i, *plain_features(text)) for i, text in rows]
    s, t = Counter(b for _, _, found in taken for b in found), Counter(b for text in target for b in plain_features(text)[1])
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in s}
    out, candidates = [], []
    for i, words, found in taken:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        candidates += [out[-1]] * (len(words) >= 20)
    candidates.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    for place, row in enumerate(candidates[: len(candidates) * percent // 100], 1):
        row[4] = place
    return Counter(map(tuple, out))


def test_ranks(spark):
    docs = documents(spark)
    target = ["The WATER over the stone, and light; under water", None, "", "ß größe 42"]
    wanted = spark.createDataFrame([(i, text) for i, text in enumerate(target)], "item_id long, text string")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for percent in (25, 100):
        assert Counter(map(tuple, rank_by_target(docs, wanted, percent).collect())) == plain_ranks(rows, target, percent)


def test_drawn_documents_resemble_the_target(spark):
    rows = [(i, " ".join(f"{'sea' if i % 4 == 0 else 'land'}{(i * 7 + k) % 50}" for k in range(40)), "kept") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    target = spark.createDataFrame([(" ".join(f"sea{k}" for k in range(50)),)] * 20, "text string")
    drawn = resample(docs, target).collect()
    assert len(drawn) == 100 and set(drawn) <= set(docs.collect())
    assert sum(r.doc_id % 4 == 0 for r in drawn) > 80


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert rank_by_target(none, none).count() == 0
    assert resample(documents(spark), none).count() > 0
