"""Log-likelihood of whole documents under a gated recurrent language model.

The model reads a document word by word and predicts each word in two steps: a
class, then the word within its class. Frequent words have classes of their own,
trained with the network. All other words belong to classes by their endings;
inside these, a word's probability comes from its count in the whole corpus, so
every word has one. Scoring carries the state through the whole text, so a text is
never cut.

The network learns from every training document: a first sample gives common
weights, each partition of the corpus trains a copy of them on all its documents,
and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from types import EllipsisType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlake.llm.common import read_documents, row_pieces, stored

HIDDEN = 32
CLASSES, CLASS_WORDS = 64, 64
ENDINGS = 64
WINDOW = 32
START_STREAMS, STREAMS = 64, 512
BLOCK, SUMMED_TOGETHER, SCORED_TOGETHER = 1024, 32, 1 << 15
FREQUENT = 1 << 18
START_DOCS, START_TOKENS = 2_000, 600_000
PASS_TOKENS = 1_000_000
FLUSH_TOKENS = 4_000_000
END = xxh3_64_intdigest(b"\n")  # no word has white space


def endings(words: pa.Array) -> np.ndarray:
    """Class of each word by its last bytes before punctuation."""
    last = pc.binary_slice(pc.ascii_rtrim(words, ".,;:!?").cast(pa.binary()), -3).dictionary_encode()
    classes = [xxh3_64_intdigest(x) % ENDINGS for x in last.dictionary.to_pylist()]
    return np.array(classes, np.int32)[last.indices.to_numpy()]


@dataclass(frozen=True)
class Vocabulary:
    """Counts over all training documents.

    keys, counts, ranks: hash, count and place by frequency of the frequent
    words, sorted by hash. tokens, words: of the corpus. ending_log: log10 of the
    tokens, different words and one unseen word in each class of endings.
    """

    keys: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    tokens: int
    words: int
    ending_log: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(frequent?, index) of each hash."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, at


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and each text's number of words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, bounds = lists.flatten(), np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
    real = pc.not_equal(words, "")  # white space around a text leaves empty words
    before = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64))
    return words.filter(real), np.diff(before[bounds])


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint64, len(words))


def word_counts(docs: DataFrame) -> DataFrame:
    """key, ending and n of every different word of all documents, and of the end that closes each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def totals(words: list[pa.Array], ends: int) -> pa.RecordBatch:
            found, n = pc.value_counts(pa.chunked_array(words)).flatten()
            columns = (np.append(_hashes(found), np.uint64(END)).view(np.int64), np.append(endings(found), np.int32(0)), np.append(n, ends))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "ending", "n"])

        words, held, ends = [], 0, 0
        for batch in row_pieces(batches):
            words.append(words_of(batch["text"])[0])
            held += len(words[-1])
            ends += batch.num_rows
            if held >= FLUSH_TOKENS:
                yield totals(words, ends)
                words, held, ends = [], 0, 0
        if ends:
            yield totals(words, ends)

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "key long, ending int, n long")
    return found.groupBy("key", "ending").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, most: int = FREQUENT) -> Vocabulary:
    """Totals of all words, and the frequent ones themselves: at most ``most``, those above one count."""
    level = F.floor(F.log2("n") * 16).cast("int").alias("level")
    levels = counts.groupBy("ending", level).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()  # endings x some hundred
    least, held = 1 << 30, 0
    for current in sorted({r["level"] for r in levels}, reverse=True):
        held += sum(r["words"] for r in levels if r["level"] == current)
        if held > most:
            break
        least = current
    rows = counts.where(level >= least).toPandas().sort_values("key", ignore_index=True)
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.lexsort((keys, -rows["n"].to_numpy(np.int64)))
    ranks = np.empty(len(rows), np.int64)
    ranks[order] = np.arange(len(rows))
    by_hash = np.argsort(keys)
    own = rows[ranks < CLASSES * CLASS_WORDS]  # they have classes of their own
    sizes = np.ones(ENDINGS)
    for r in levels:
        sizes[r["ending"]] += r["n"] + r["words"]
    np.subtract.at(sizes, own["ending"].to_numpy(np.int64), own["n"].to_numpy(np.float64) + 1)
    return Vocabulary(keys[by_hash], rows["n"].to_numpy(np.int64)[by_hash], ranks[by_hash],
                      sum(r["n"] for r in levels), sum(r["words"] for r in levels), np.log10(np.maximum(sizes, 1)))


def symbols(classes: np.ndarray, found: np.ndarray, at: np.ndarray, known: Vocabulary) -> np.ndarray:
    """Network input of each word: its rank if it has a class of its own, else its class by ending."""
    own = CLASSES * CLASS_WORDS
    rank = np.where(found, known.ranks[at] if len(known.ranks) else 0, own)
    return np.where(rank < own, rank, own + classes)


Weights = dict[str, np.ndarray]


def initial_weights(known: Vocabulary, seed: int = 3) -> Weights:
    """Small random weights; the output starts from the words' frequencies.

    "input" and "state" hold one table each for the keep gate, the reset gate and the new state.
    The last row of "class" and of each word table is a bias.
    """
    random, own = np.random.default_rng(seed), CLASSES * CLASS_WORDS

    def small(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * 0.1).astype(np.float32)

    word = np.full(own, 0.1)
    word[known.ranks[known.ranks < own]] += known.counts[known.ranks < own]
    classes = np.append(word.reshape(CLASSES, CLASS_WORDS).sum(1), 10**known.ending_log)
    return {
        "input": np.stack(np.hsplit(small(own + ENDINGS, 3 * HIDDEN), 3)),
        "state": np.stack([*np.hsplit(small(HIDDEN, 2 * HIDDEN), 2), small(HIDDEN, HIDDEN)]),
        "class": np.vstack([small(HIDDEN, CLASSES + ENDINGS), np.log(classes / classes.sum()).astype(np.float32)]),
        "word": np.hstack([small(CLASSES, HIDDEN, CLASS_WORDS), np.log(word).astype(np.float32).reshape(CLASSES, 1, CLASS_WORDS)]),
    }


def step(w: Weights, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after reading a symbol, and what the backward pass needs."""
    given, seen = w["input"].take(symbol, 1), state @ w["state"]
    gates = given[:2]
    gates += seen[:2]
    np.exp(np.negative(gates, out=gates), out=gates)
    gates += 1
    keep, reset = np.reciprocal(gates, out=gates)
    new = reset * seen[2]
    new += given[2]
    np.tanh(new, out=new)
    after = state - new
    after *= keep
    after += new
    return after, keep, reset, seen[2], new


def _choose(states: np.ndarray, weights: np.ndarray, chosen: np.ndarray, share: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of the chosen column in each row, and ``share`` times the loss's gradient by column."""
    rows, logits = np.arange(len(states)), states @ weights
    if max(logits.max(), -logits.min()) > 60:  # else their exponentials fit single precision as they are
        logits -= logits.max(1, keepdims=True)
    out = logits[rows, chosen]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    out -= np.log(total)
    if share:
        logits *= (share / total)[:, None]
        logits[rows, chosen] -= share
    return out, logits


def predict(w: Weights, states: np.ndarray, symbol: np.ndarray, gradients: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each symbol after its state: class, then word if it has a class of its own.

    With ``gradients``, adds those of the mean loss to it and returns the states' as well.
    Rows are worked through by class, in blocks that fit a processor's cache.
    """
    own = CLASSES * CLASS_WORDS
    group = np.where(symbol < own, symbol // CLASS_WORDS, CLASSES + symbol - own).astype(np.uint8)
    order = np.argsort(group, kind="stable")
    group, word, sorted_states = group[order], symbol[order] % CLASS_WORDS, np.ones((len(order), HIDDEN + 1), states.dtype)
    sorted_states[:, :HIDDEN] = states.take(order, 0)
    logs, sorted_back, share = np.zeros(len(order), states.dtype), None, 0.0
    if gradients is not None:
        sorted_back, share = np.zeros_like(states), 1 / len(order)

    def add(first: int, last: int, name: str, chosen: np.ndarray, at: int | EllipsisType = ...) -> None:
        weights = w[name][at]
        for begin in range(first, last, BLOCK):
            rows = slice(begin, min(begin + BLOCK, last))
            found, wrong = _choose(sorted_states[rows], weights, chosen[rows], share)
            logs[rows] += found
            if gradients is not None:
                gradients[name][at] += sorted_states[rows].T @ wrong
                sorted_back[rows] += wrong @ weights[:HIDDEN].T

    add(0, len(order), "class", group)
    bounds = np.searchsorted(group, np.arange(CLASSES + 1))
    for k in np.flatnonzero(np.diff(bounds)):
        add(bounds[k], bounds[k + 1], "word", word, k)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return logs[place], None if gradients is None else sorted_back.take(place, 0)


def _sums(symbol: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of each symbol below ``size``, by matrix products over some neighbouring symbols at a time."""
    order = np.argsort(symbol.astype(np.uint16), kind="stable")
    symbol, rows, out = symbol[order], rows.take(order, 0), np.zeros((size, rows.shape[1]), rows.dtype)
    which = np.eye(SUMMED_TOGETHER, dtype=rows.dtype).take(symbol % SUMMED_TOGETHER, 0)
    bounds = np.searchsorted(symbol, np.arange(0, size + SUMMED_TOGETHER, SUMMED_TOGETHER))
    for k in np.flatnonzero(np.diff(bounds)):
        part, first = slice(bounds[k], bounds[k + 1]), k * SUMMED_TOGETHER
        out[first: first + SUMMED_TOGETHER] = which[part].T @ rows[part]
    return out


def loss_and_gradients(w: Weights, state: np.ndarray, window: np.ndarray, starts: np.ndarray) -> tuple[float, Weights, np.ndarray]:
    """Mean loss over a window (streams x steps), its gradients through the window's steps, and the state after it.

    Where ``starts`` holds, a document begins and the state is zero.
    """
    gradients, before, kept, state = {name: np.zeros_like(x) for name, x in w.items()}, [], [], state.copy()
    for t in range(window.shape[1]):
        state[starts[:, t]] = 0
        before.append(state)
        state, *parts = step(w, state, window[:, t])
        kept.append(parts)
    logs, back = predict(w, np.concatenate(before), window.T.ravel(), gradients)
    back, later, turned = back.reshape(len(before), len(window), HIDDEN), np.zeros_like(state), w["state"].transpose(0, 2, 1).copy()
    given = np.empty((len(before), len(window), 3, HIDDEN), state.dtype)
    for t in reversed(range(window.shape[1])):
        (keep, reset, seen, new), old = kept[t], before[t]
        d_new = later * (1 - keep) * (1 - new * new)
        d_keep = later * (old - new) * keep * (1 - keep)
        d_seen = d_new * reset
        d_reset = d_seen * seen * (1 - reset)
        later *= keep
        for k, d in enumerate((d_keep, d_reset, d_seen)):
            gradients["state"][k] += old.T @ d
            later += d @ turned[k]
            given[t, :, k] = d_new if k == 2 else d
        later += back[t]
        later[starts[:, t]] = 0
    by_symbol = _sums(window.T.ravel(), given.reshape(window.size, -1), w["input"].shape[1])
    gradients["input"][:] = by_symbol.reshape(-1, 3, HIDDEN).transpose(1, 0, 2)
    return float(-logs.mean()), gradients, state


class Trainer:
    """Trains weights in place by truncated backpropagation (Adam), on texts laid out in parallel streams."""

    def __init__(self, weights: Weights, streams: int):
        self.weights, self.streams, self.turn = weights, streams, 0
        self.mean, self.square = ({name: np.zeros_like(x) for name, x in weights.items()} for _ in range(2))

    def learn(self, texts: list[np.ndarray], rate: float, last_rate: float) -> None:
        """One pass over all symbols of the texts, with a rate that falls from ``rate`` to ``last_rate``."""
        flat = np.concatenate(texts) if texts else np.empty(0, np.int64)
        first = np.zeros(len(flat), bool)
        first[np.cumsum([0, *map(len, texts)])[:-1]] = True
        at = 0
        while at < len(flat):  # what does not fill all streams follows in fewer ones
            rest = len(flat) - at
            streams = max(min(self.streams, rest // WINDOW), 1)
            length = rest // streams // WINDOW * WINDOW or rest
            data, starts = (x[at: at + streams * length].reshape(streams, length) for x in (flat, first))
            state = np.zeros((streams, HIDDEN), np.float32)
            for step_at in range(0, length, WINDOW):
                window = data[:, step_at: step_at + WINDOW]
                _, gradients, state = loss_and_gradients(self.weights, state, window, starts[:, step_at: step_at + WINDOW])
                done = (at + step_at * streams) / len(flat)
                self._move(gradients, (rate + (last_rate - rate) * done) * window.size / (self.streams * WINDOW))
            at += streams * length

    def _move(self, gradients: Weights, rate: float) -> None:
        self.turn += 1
        now = float(rate * np.sqrt(1 - 0.99**self.turn) / (1 - 0.9**self.turn))
        for name, g in gradients.items():
            mean, square = self.mean[name], self.square[name]
            mean *= 0.9
            mean += 0.1 * g
            square *= 0.99
            g *= g
            g *= 0.01
            square += g
            np.sqrt(square, out=g)
            g += 1e-8
            np.divide(mean, g, out=g)
            g *= now
            self.weights[name] -= g


def log_likelihood(w: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each text's symbols, some steps of all texts at a time with the state carried on."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    begins, flat = np.cumsum(lengths) - lengths, np.concatenate([texts[i] for i in order] or [np.empty(0, np.int64)])
    out, state, at = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32), 0
    while active := int((lengths > at).sum()):  # the longest texts come first
        before, read, held = [], [], 0
        while active and held < SCORED_TOGETHER:
            state = state[:active]
            before.append(state)
            read.append(flat[begins[:active] + at])
            state, at, held = step(w, state, read[-1])[0], at + 1, held + active
            active = int(np.searchsorted(-lengths, -at))
        logs, _ = predict(w, np.concatenate(before), np.concatenate(read))
        out[order] += np.bincount(np.concatenate([np.arange(len(x)) for x in read]), logs, len(texts))
    return out


def _encoded(texts: pa.Array, known: Vocabulary) -> tuple[np.ndarray, ...]:
    """Each text's number of tokens; which word each token of all texts in a row is; hash, frequent?, index and symbol of these words."""
    found, sizes = words_of(texts)
    found, sizes = found.dictionary_encode(), sizes + 1
    words = found.dictionary
    token, ends = np.full(sizes.sum(), len(words)), np.zeros(sizes.sum(), bool)
    ends[np.cumsum(sizes) - 1] = True
    token[~ends] = found.indices
    keys = np.append(_hashes(words), np.uint64(END))
    frequent, at = known.look_up(keys)
    return sizes, token, keys, frequent, at, symbols(np.append(endings(words), 0), frequent, at, known)


def encoded(docs: DataFrame, may_learn: Column, known: Vocabulary) -> DataFrame:
    """Per row doc_id, learn, n_tokens, n_frequent, frequent_log and inside_log (of the words' counts), symbols, and hashes of rare words."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = shared.value, CLASSES * CLASS_WORDS
        for batch in row_pieces(batches):
            sizes, token, keys, frequent, at, symbol = _encoded(batch["text"], known)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            counted = np.log10(known.counts[at] + 1.0) * frequent if len(known.counts) else np.zeros(len(keys))
            inside = np.where(symbol >= own, counted - known.ending_log[np.maximum(symbol - own, 0)], 0)
            is_rare = ~frequent[token]
            rare = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(np.bincount(owner[is_rare], minlength=len(sizes)))).astype(np.int32)),
                pa.array(keys[token[is_rare]].view(np.int64)))
            parts = [part.tobytes() for part in np.split(symbol.astype(np.uint16)[token], np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["learn"], pa.array(sizes), pa.array(np.bincount(owner, frequent[token], len(sizes)).astype(np.int64)),
                 pa.array(np.bincount(owner, counted[token], len(sizes))), pa.array(np.bincount(owner, inside[token], len(sizes))),
                 pa.array(parts, pa.binary()), rare],
                ["doc_id", "learn", "n_tokens", "n_frequent", "frequent_log", "inside_log", "symbols", "rare"])

    schema = ("doc_id long, learn boolean, n_tokens long, n_frequent long, frequent_log double, inside_log double, "
              "symbols binary, rare array<long>")
    learn = F.coalesce(may_learn, F.lit(False)).alias("learn")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), learn).mapInArrow(encode, schema)


def _symbols(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16).astype(np.int64) for x in column.to_pylist()]


def starting_weights(texts: DataFrame, known: Vocabulary, n_docs: int) -> Weights:
    """Weights trained on the documents with the lowest hashes of doc_id, for all partitions to start from."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    below = place < int(min(START_DOCS / max(n_docs, 1), 1) * (1 << 30))
    sample, tokens = [], 0
    for row in texts.where(below).select("symbols").orderBy(place, "doc_id", "symbols").toLocalIterator():
        if tokens < START_TOKENS:
            sample.append(np.frombuffer(row["symbols"], np.uint16).astype(np.int64))
            tokens += len(sample[-1])
    weights = initial_weights(known)
    Trainer(weights, START_STREAMS).learn(sample, 0.01, 0.001)
    return weights


def train_on(texts: DataFrame, start: Weights) -> tuple[Weights, int]:
    """Train on the symbols of every row: each partition by itself, then the mean by tokens. Also returns the tokens learned from."""
    shared = texts.sparkSession.sparkContext.broadcast(start)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, waiting, held, tokens = Trainer({name: x.copy() for name, x in shared.value.items()}, STREAMS), [], 0, 0
        for batch in row_pieces(batches, PASS_TOKENS):
            waiting += _symbols(batch["symbols"])
            held = sum(map(len, waiting))
            if held >= PASS_TOKENS:
                trainer.learn(waiting, 0.01, 0.001)
                waiting, held, tokens = [], 0, tokens + held
        trainer.learn(waiting, 0.01, 0.001)
        tokens += held
        if tokens:
            flat = np.concatenate([x.ravel() for x in trainer.weights.values()])
            yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary()), pa.array([tokens])], ["weights", "tokens"])

    def total(one: tuple, other: tuple) -> tuple:
        return one[0] + other[0], one[1] + other[1]

    trained = texts.select("symbols").mapInArrow(learn, "weights binary, tokens long").rdd.map(
        lambda row: (np.frombuffer(row["weights"], np.float32).astype(np.float64) * row["tokens"], row["tokens"]))
    summed, tokens = trained.treeAggregate((0.0, 0), total, total, depth=3)
    if not tokens:
        return start, 0
    parts = np.split((summed / tokens).astype(np.float32), np.cumsum([x.size for x in start.values()])[:-1])
    return {name: part.reshape(x.shape) for (name, x), part in zip(start.items(), parts, strict=True)}, tokens


def score_documents(docs: DataFrame, may_learn: Column) -> DataFrame:
    """Score all whole texts with a model that learns from the rows where ``may_learn`` holds.

    Returns per row doc_id, n_tokens (words and one end), n_known (of them in the
    learned texts), train_tokens, base_score (log10 probability by word counts
    alone, plus one each) and score (the model's). NULL and blank texts are an end
    alone; other columns are ignored. Word counts and the network learn from all
    of these rows. How the table is partitioned changes the network slightly.
    """
    counts = stored(word_counts(docs.where(may_learn)), "word-counts")
    known = vocabulary(counts)
    n_docs = counts.where(F.col("key") == int(np.uint64(END).view(np.int64))).agg(F.sum("n")).first()[0] or 0
    texts = stored(encoded(docs, may_learn, known).withColumn("row", F.monotonically_increasing_id()), "encoded-documents")
    learned = texts.where("learn")
    shared = docs.sparkSession.sparkContext.broadcast(train_on(learned, starting_weights(learned, known, n_docs))[0])
    kept = ["row", "doc_id", "n_tokens", "n_frequent", "frequent_log"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_pieces(batches):
            model = log_likelihood(shared.value, _symbols(batch["symbols"])) / np.log(10) + batch["inside_log"].to_numpy()
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(model)], [*kept, "model_log"])

    scored = texts.select(*kept, "inside_log", "symbols").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_frequent long, frequent_log double, model_log double")
    # Words that are not frequent get their exact counts in a join; none of them is common enough to be hot.
    rare = (texts.select("row", F.explode("rare").alias("key")).join(counts.select("key", "n"), "key")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log")))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + rare_log - F.col("n_tokens") * float(np.log10(known.tokens + known.words + 1))).alias("base_score"),
        (F.col("model_log") + rare_log).alias("score"),
    )


def run_score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document, learned without a seventh of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_documents(read_documents(spark, folder).select("doc_id", "text"), ~held_out)
    return scored.withColumn("held_out", held_out)
