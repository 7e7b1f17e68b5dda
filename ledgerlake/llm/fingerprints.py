"""Fingerprint versions of documents so that two fingerprints show what differs.

A text is cut into short paragraph pieces, and their digests are added up in the
cells of a table, each digest in three of them. Subtracting two tables cancels
the shared pieces; what remains is peeled off: a cell that holds a single digest
reveals it, and taking it out frees others. A table grows with its text and
folds to the size of a smaller one, so any two fingerprints can be compared
without their texts.
"""

from __future__ import annotations

import re
from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlake.llm.common import read_documents, row_pieces

LEAST_THIRD = 4
CELL_BYTES = 9
PIECE = re.compile(r"[^\n.!?]{1,200}[\n.!?]*|[\n.!?]+")
ROWS_PER_PART = 10_000
ODD = np.uint64(0x9E3779B97F4A7C15)
SEAL = np.uint64(0xFFFF)
MOST_ROUNDS = 200  # tables that can be emptied take a few dozen


def _mixed(x: np.ndarray, turn: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD + np.uint64(turn)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _keys(digests: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """One number for each digest and the text it belongs to."""
    return _mixed(digests, 5) + owners.astype(np.uint64) * ODD


def sealed(digests: np.ndarray) -> np.ndarray:
    """The upper 48 bits of each digest, closed by 16 bits that check them."""
    upper = digests & ~SEAL
    return upper | (_mixed(upper, 99) & SEAL)


def piece_digests(text: str | None) -> np.ndarray:
    """Different digests of a text's pieces: up to a line break or sentence end, 200 characters at most.

    A repeated piece gets another digest for each repetition.
    """
    pieces = PIECE.findall(text or "")
    if len(set(pieces)) < len(pieces):
        seen: Counter[str] = Counter()
        for i, piece in enumerate(pieces):
            seen[piece] += 1
            pieces[i] = piece if seen[piece] == 1 else f"{piece}\0{seen[piece]}"
    digests = np.sort(sealed(np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64, len(pieces))))
    return digests[np.diff(digests, prepend=~digests[:1]) != 0]


class Sketches:
    """The tables of many texts, one after the other: how many digests each cell holds, and their sum.

    ``third`` is a power of two for each text. Each third of its table has so many
    cells and takes every digest once.
    """

    def __init__(self, third: np.ndarray):
        self.third = third
        self.start = np.cumsum(3 * third) - 3 * third
        self.owner = np.repeat(np.arange(len(third)), 3 * third)
        self.count, self.total = np.zeros(len(self.owner), np.int8), np.zeros(len(self.owner), np.uint64)

    def cells_of(self, digests: np.ndarray, owners: np.ndarray) -> np.ndarray:
        third, start = self.third[owners], self.start[owners]
        return np.stack([start + turn * third + (_mixed(digests, turn).astype(np.int64) & (third - 1)) for turn in range(3)])

    def add(self, cells: np.ndarray, digests: np.ndarray, sign: np.ndarray) -> None:
        signed = digests * sign.astype(np.uint64)
        for at in cells:
            np.add.at(self.count, at, sign)
            np.add.at(self.total, at, signed)

    def sizes(self) -> np.ndarray:
        """How many digests each text has."""
        return np.bincount(self.owner, self.count, len(self.third)).astype(np.int64) // 3

    def folded(self, third: np.ndarray) -> Sketches:
        """The same texts in tables of ``third``, which are no larger."""
        out = Sketches(third)
        turn, place = np.divmod(np.arange(len(self.owner)) - self.start[self.owner], self.third[self.owner])
        to = out.start[self.owner] + turn * third[self.owner] + (place & (third[self.owner] - 1))
        np.add.at(out.count, to, self.count)
        np.add.at(out.total, to, self.total)
        return out

    def minus(self, other: Sketches) -> Sketches:
        third = np.minimum(self.third, other.third)
        out, taken = self.folded(third), other.folded(third)
        out.count -= taken.count
        out.total -= taken.total
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(digest, owner, sign) of everything that can be recovered; it is taken out of the tables.

        Now and then the sum of several digests passes for one. Taken out, it shows in its other cells, is put
        back from there and appears again, so the rounds are limited; ``left_over`` tells where that was the end.
        """
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int8))]
        look = np.arange(len(self.owner))
        for _ in range(MOST_ROUNDS):
            if not len(look):
                break
            at = look[np.abs(self.count[look]) == 1]
            digests = self.total[at] * self.count[at].astype(np.uint64)
            single = sealed(digests) == digests
            at, digests = at[single], digests[single]
            cells = self.cells_of(digests, self.owner[at])
            here = (cells == at).any(0)
            at, digests, cells = at[here], digests[here], cells[:, here]
            _, once = np.unique(cells[0] * 3 + 1 + _mixed(digests, 7).astype(np.int64), return_index=True)
            at, digests, cells = at[once], digests[once], cells[:, once]
            found.append((digests, self.owner[at], self.count[at]))
            self.add(cells, digests, -self.count[at])
            look = cells.ravel()
        digests, owners, signs = map(np.concatenate, zip(*found, strict=True))
        _, first, same = np.unique(_keys(digests, owners), return_index=True, return_inverse=True)
        if len(first) == len(digests):
            return digests, owners, signs
        net = np.bincount(same, signs).astype(np.int8)  # what was taken out and put back cancels
        first, net = first[net != 0], net[net != 0]
        return digests[first], owners[first], net

    def left_over(self) -> np.ndarray:
        """Whether each text's table still holds something."""
        return np.bincount(self.owner, (self.count != 0) | (self.total != 0), len(self.third)) > 0

    def written(self) -> list[str]:
        """Each table as text: the counts of its cells, then their sums."""
        ends = self.start + 3 * self.third
        return [b64encode(self.count[a:b].tobytes() + self.total[a:b].astype("<u8").tobytes()).decode()
                for a, b in zip(self.start, ends, strict=True)]


def read_sketches(written: list[str]) -> Sketches:
    """The tables that ``written`` gave."""
    tables = [b64decode(x) for x in written]
    out = Sketches(np.array([len(x) // CELL_BYTES // 3 for x in tables], np.int64))
    out.count = np.frombuffer(b"".join(x[: len(x) // CELL_BYTES] for x in tables), np.int8).copy()
    out.total = np.frombuffer(b"".join(x[len(x) // CELL_BYTES:] for x in tables), "<u8").astype(np.uint64)
    return out


def fingerprints(texts: list[np.ndarray]) -> list[str]:
    """A fingerprint for each text's digests: the smallest table from which all of them can be recovered.

    It starts from a third more cells than digests and doubles until that works.
    """
    out, todo = [""] * len(texts), np.arange(len(texts))
    wanted = np.array([len(t) for t in texts], np.int64) * 4 / 9
    third = 1 << np.ceil(np.log2(np.maximum(wanted, LEAST_THIRD))).astype(np.int64)
    while len(todo):
        made, owners = Sketches(third[todo]), np.repeat(np.arange(len(todo)), [len(texts[i]) for i in todo])
        digests = np.concatenate([texts[i] for i in todo])
        made.add(made.cells_of(digests, owners), digests, np.ones(len(digests), np.int8))
        for i, table in zip(todo, made.written(), strict=True):
            out[i] = table
        made.peel()
        todo = todo[made.left_over()]
        third[todo] *= 2
    return out


def differences(before: list[str], after: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What differs between pairs of fingerprints: (digest, pair, sign), 1 if only the first text has it, -1 if only the second.

    The tables are subtracted at the smaller one's size. Where that is too small
    for the difference, the larger, whole tables give all digests of both texts.
    """
    left = read_sketches(before).minus(read_sketches(after))
    digests, pairs, sign = left.peel()
    failed = left.left_over()
    again, good = np.flatnonzero(failed), ~failed[pairs]
    found = [(digests[good], pairs[good], sign[good])]
    if len(again):
        sides = [read_sketches([side[i] for i in again]).peel() for side in (before, after)]
        keys = [_keys(digests, pairs) for digests, pairs, _ in sides]
        for (digests, pairs, sign), own, other, factor in zip(sides, keys, keys[::-1], (1, -1), strict=True):
            alone = ~np.isin(own, other)
            found.append((digests[alone], again[pairs[alone]], sign[alone] * np.int8(factor)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def likeness(before: list[str], after: list[str]) -> np.ndarray:
    """Share of pieces that the texts of two fingerprints have in common, from 0 to 1; 1 for two empty texts."""
    sizes = read_sketches(before).sizes() + read_sketches(after).sizes()
    differing = np.bincount(differences(before, after)[1], minlength=len(before))
    return np.where(sizes, 1 - differing / np.maximum(sizes, 1), 1.0)


def edited_text(text: str, following: str) -> str:
    """The text with its last half replaced by as many first characters of the following one, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _in_order(docs: DataFrame) -> DataFrame:
    """The texts in ranges of doc_id, one per partition and sorted, each closed by the first text of the next range.

    That text has ``after``; the last range is closed by the very first text.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"))

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [np.min(batch["key"].to_numpy()) for batch in batches if batch.num_rows]
        yield pa.RecordBatch.from_arrays([pa.array([min(keys)] if keys else [], pa.int64())], ["key"])

    parts = max(1, -(-docs.count() // ROWS_PER_PART))
    ranges = keyed.select("key").repartitionByRange(parts, "key").mapInArrow(least, "key long")
    starts = np.array(sorted(r["key"] for r in ranges.collect()), np.int64)  # one number per range
    shared = docs.sparkSession.sparkContext.broadcast(starts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = shared.value
        for batch in batches:
            keys = batch["key"].to_numpy()
            part = np.searchsorted(starts, keys, "right") - 1
            first = np.flatnonzero(starts[part] == keys)
            rows = pa.array(np.concatenate([np.arange(len(keys)), first]))
            both = np.concatenate([part, (part[first] - 1) % len(starts)])
            after = np.repeat([False, True], [len(keys), len(first)])
            yield pa.RecordBatch.from_arrays([*(batch[c].take(rows) for c in ("doc_id", "text", "key")),
                                              pa.array(both.astype(np.int32)), pa.array(after)],
                                             ["doc_id", "text", "key", "part", "after"])

    placed = keyed.mapInArrow(place, "doc_id long, text string, key long, part int, after boolean")
    return placed.repartitionById(max(len(starts), 1), "part").sortWithinPartitions("after", "key", "text")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited version, in which the next document's beginning replaces the last half.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document's). Documents follow each other by doc_id, then by text; rows without
    a doc_id come first, and the first document follows the last. A NULL text is
    empty. Other columns are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, closed = [], [], False
        for batch in row_pieces(batches):
            if closed:
                continue
            after = batch["after"].to_pylist()
            end = after.index(True) + 1 if True in after else len(after)
            closed = True in after
            ids, texts = ids[-1:] + batch["doc_id"].to_pylist()[:end], texts[-1:] + batch["text"].to_pylist()[:end]
            if len(ids) < 2:
                continue  # a row waits for the one that follows it
            edited = [edited_text(a, b) for a, b in zip(texts, texts[1:], strict=False)]
            found = fingerprints([piece_digests(text) for text in texts])
            changed, own, following = fingerprints([piece_digests(text) for text in edited]), found[:-1], found[1:]
            columns = [pa.array(ids[:-1], pa.int64()), pa.array([len(text) for text in texts[:-1]], pa.int64()),
                       pa.array([sha256(text.encode()).hexdigest() for text in edited]), pa.array(own),
                       pa.array(changed), pa.array(likeness(own, changed)), pa.array(likeness(own, following))]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return _in_order(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def run_compare_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited version, and how alike they and the next document are."""
    return compare_versions(read_documents(spark, folder))
