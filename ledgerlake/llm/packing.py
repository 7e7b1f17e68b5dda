"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are tokenised and cut into pieces once; from then on only small rows
(one per piece) move. The histogram of piece lengths, at most one entry per
possible length, is packed shortest pack first into patterns, and the patterns
are joined back to the pieces by each piece's rank within its length.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.common import read_documents, row_pieces, stored, with_start

SEQUENCE_TOKENS = 2048
END_ID = 1
CACHED_CHUNKS = 250_000
# White space and a word of Latin letters, if white space or ASCII punctuation follows; else all up to white space.
CHUNK = re.compile(r"[ \n\t\r]*(?:[A-Za-zÀ-ÖØ-öø-ɏ]+(?![^ \n\t\r!-/:-@\[-`{-~])|[^ \n\t\r]+)|[ \n\t\r]+")


class _OddSpace(Exception):
    """A chunk ends in white space other than the four that chunks are cut at."""


class ChunkEncoder(dict):
    """Token ids of text as little-endian 32-bit bytes, remembered per word.

    A byte-level BPE never merges across the end of a word, so a text's ids are
    those of its chunks (white space and a word, or punctuation) in a row.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if chunk[-1] not in " \n\t\r" and chunk[-1].isspace():
            raise _OddSpace
        ids = self.older.get(chunk) or self._ids(chunk)
        if len(chunk) <= 64:
            if len(self) >= CACHED_CHUNKS:  # what is used again comes back from the older half
                self.older = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):  # the tokenizer takes these out before it splits words
            return self._ids(text)
        try:
            return b"".join(map(self.__getitem__, CHUNK.findall(text)))
        except _OddSpace:
            return self._ids(text)


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json)


def cut_ends(tokens: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full sequences, then the rest."""
    return [(start, min(longest, tokens - start)) for start in range(0, tokens, longest)]


def cut_finer(start: int, length: int, longest: int) -> list[tuple[int, int]]:
    """A piece cut into a half, a quarter and an eighth of a sequence where they fit, and what remains."""
    parts, end = [], start + length
    for part in (longest // 2, longest // 4, longest // 8):
        if 0 < part <= end - start:
            parts.append((start, part))
            start += part
    return parts + [(start, end - start)] * (start < end)


def token_pieces(docs: DataFrame, tokenizer_json: str, longest: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, and finer, the same
    piece cut finer. With ``keep_ids`` also its ids. A NULL text is empty: its end id alone."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(source.value)
        for batch in row_pieces(batches, 2 << 20):  # ids take several times the memory of their text
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encoder.encode(text or "") + end

                def described(start: int, length: int) -> dict[str, int]:
                    return {"start": start, "length": length, "ids_crc32": zlib.crc32(ids[4 * start: 4 * (start + length)])}

                for start, length in cut_ends(len(ids) // 4, longest):
                    finer = [described(*part) for part in cut_finer(start, length, longest)] if length < longest else None
                    row = {"doc_id": doc_id, **described(start, length), "doc_tokens": len(ids) // 4, "finer": finer}
                    rows.append(row | ({"ids": np.frombuffer(ids, "<i4")[start: start + length]} if keep_ids else {}))
            yield pa.RecordBatch.from_pylist(rows, schema)

    numbers = [(name, pa.int64()) for name in ("start", "length", "ids_crc32")]
    schema = pa.schema([("doc_id", pa.int64()), *numbers, ("doc_tokens", pa.int64()), ("finer", pa.list_(pa.struct(numbers)))]
                       + [("ids", pa.list_(pa.int32()))] * keep_ids)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "finer array<struct<start:long,length:long,ids_crc32:long>>" + ", ids array<int>" * keep_ids)


def _cut_finer(pieces: DataFrame) -> DataFrame:
    """The pieces with those shorter than a sequence cut finer."""
    own = F.array(F.struct("start", "length", "ids_crc32"))
    cut = pieces.withColumn("__from", F.col("start")).withColumn("part", F.explode(F.coalesce("finer", own)))
    for name in ("start", "length", "ids_crc32"):
        cut = cut.withColumn(name, F.col("part")[name])
    if "ids" in pieces.columns:
        cut = cut.withColumn("ids", F.slice("ids", (F.col("start") - F.col("__from") + 1).cast("int"), F.col("length").cast("int")))
    return cut.drop("part", "__from")


def plan_packs(histogram: dict[int, int], longest: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in one sequence, number of such sequences) for a length histogram.

    Lengths are placed longest first, each into the shortest packs so far; a
    length that fits in none opens new packs, as many copies in each as fit.
    The work depends on the number of different lengths, not of pieces.
    """
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            if room >= length:
                pattern, packs = by_room[room].pop()
                used = min(left, packs)
                if packs > used:
                    by_room[room].append((pattern, packs - used))
                by_room[room - length].append((pattern + (length,), used))
                left -= used
            else:
                copies = min(longest // length, left)
                packs = left // copies
                by_room[longest - copies * length].append(((length,) * copies, packs))
                left -= packs * copies
    return [pack for packs in by_room.values() for pack in packs]


def padding(plan: list[tuple[tuple[int, ...], int]], longest: int) -> int:
    return sum((longest - sum(pattern)) * packs for pattern, packs in plan)


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, sequence of the first rank, offset) of every place in the patterns."""
    slots, taken, sequence = [], defaultdict(int), 0
    for pattern, packs in plan:
        offset = 0
        for length in pattern:
            first = taken[length]
            slots.append((length, first, first + packs, sequence, offset))
            taken[length] += packs
            offset += length
        sequence += packs
    return slots


def pack_documents(docs: DataFrame, tokenizer_json: str, longest: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, keep_ids: bool = False, most_padding: float = 0.01) -> DataFrame:
    """Pack all documents into sequences of at most ``longest`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids_crc32 (of its ids as unsigned little-endian 32-bit numbers),
    doc_tokens, sequence_id, offset (in the sequence), and with ``keep_ids`` its
    ids. Every document ends in ``end_id``, so an empty or NULL text is one
    token. Repeated rows are packed as often as they occur; other columns of
    ``docs`` are ignored; an empty table gives no rows.

    Documents' ends stay in one piece unless that pads more than
    ``most_padding`` of all tokens and cutting them finer pads less.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_json, longest, end_id, keep_ids), "token-pieces")

    def histogram(rows: DataFrame) -> dict[int, int]:
        return {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # at most ``longest`` rows

    counts = histogram(pieces)
    plan = plan_packs(counts, longest)
    if padding(plan, longest) > most_padding * sum(length * n for length, n in counts.items()):
        finer_counts = histogram(_cut_finer(pieces))
        finer_plan = plan_packs(finer_counts, longest)
        if padding(finer_plan, longest) < padding(plan, longest):
            pieces, counts, plan = _cut_finer(pieces), finer_counts, finer_plan

    kept = pieces.drop("finer").withColumn("__one", F.lit(1))
    ranked = with_start(kept, "length", "__one", ["doc_id", "start", "ids_crc32"], sum(counts.values()), "__rank")
    slots = spark.createDataFrame(_slots(plan), "length long, __first long, __end long, __sequence long, offset long")
    in_slot = (ranked["length"] == slots["length"]) & F.col("__rank").between(F.col("__first"), F.col("__end") - 1)
    return ranked.join(F.broadcast(slots), in_slot).select(  # a few slots per length: at most some thousand rows
        "doc_id", "start", ranked["length"], "ids_crc32", "doc_tokens",
        (F.col("__sequence") + F.col("__rank") - F.col("__first")).alias("sequence_id"), "offset",
        *["ids"] * keep_ids,
    )


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of at most 2048 tokens from the documents table."""
    return pack_documents(read_documents(spark, folder), tokenizer_file())
