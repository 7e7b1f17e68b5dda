"""Every corpus operator on made-up documents, against plain versions of its rule."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import (
    code_search,
    fingerprints,
    languages,
    mixing,
    packing,
    placement,
    recurrent_lm,
    repeated_lines,
    similar_texts,
    toxicity,
)
from tests.llm.rows import LONG_LINE, SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.tokenizer_file()


def test_empty_table(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA)
    model = toxicity.train([])
    for result in (
        repeated_lines.deduplicate_lines(none), mixing.mixed_amounts(none), mixing.mix_documents(none), placement.place(none, ["a"]),
        fingerprints.compare_versions(none), languages.identify(none, languages.train(none, F.lit(True))),
        recurrent_lm.score_documents(none, F.lit(True)), packing.pack_documents(none, tokenizer), toxicity.score_toxicity(none, model),
        code_search.nearest_codes(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), F.lit(True)),
        similar_texts.link_similar(none),
    ):
        assert result.count() == 0


# Lines


def plain_line_dedup(rows, min_docs=5):
    """Texts by (doc_id, text) after dropping repeated lines."""
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    held = defaultdict(list)
    for doc_id, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            if len(line) >= 40:
                held[line].append(doc_id)
    keeper = {k: max((i for i in ids if i is not None), default=None) for k, ids in held.items() if len(ids) >= min_docs}
    return Counter((i, "\n".join(x for x in (t or "").split("\n") if i is None or keeper.get(key(x), i) in (i, None))) for i, t in rows)


def test_line_dedup(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    cleaned = repeated_lines.deduplicate_lines(docs)
    assert set(docs.columns) < set(cleaned.columns)
    got = cleaned.collect()
    assert Counter((r.doc_id, r.text) for r in got) == plain_line_dedup(rows)
    assert {r.n_dropped for r in got if r.text and LONG_LINE in r.text} == {0}
    assert sum(r.n_dropped for r in got) == 7


def test_line_index_forgets(docs):
    """Deleting a batch restores the index, its filters included."""
    first, second = docs.where("doc_id < 12"), docs.where("doc_id >= 12")
    one = repeated_lines.add_documents(repeated_lines.empty_index(docs.sparkSession, min_docs=3), first)
    both = repeated_lines.add_documents(one, second)
    back = repeated_lines.delete_documents(both, second)

    def counts(index):
        return {bytes(r.key): r.n_docs for r in index.counts.collect()}

    assert counts(back) == counts(one) != counts(both)
    assert Counter(r.text for r in repeated_lines.drop_repeated_lines(first, back).collect()) == Counter(
        r.text for r in repeated_lines.drop_repeated_lines(first, one).collect())


@pytest.mark.parametrize("shard_keys", [1_000_000, 150])
def test_line_index_grows(spark, monkeypatch, shard_keys):
    """Later batches may bring many more repeated lines than the first."""
    monkeypatch.setattr(repeated_lines, "SHARD_KEYS", shard_keys)

    def batch(first, lines):
        text = "\n".join(f"This made-up line has the number {first + i} and is repeated." for i in range(lines))
        return spark.createDataFrame([(first + i, text) for i in range(2)], "doc_id long, text string")

    index, batches = repeated_lines.empty_index(spark, min_docs=2), [batch(0, 3), batch(1000, 400), batch(2000, 20)]
    for docs in batches:
        index = repeated_lines.add_documents(index, docs)
    assert index.shards == (1 if shard_keys > 400 else 3)
    for docs, lines in zip(batches, (3, 400, 20), strict=True):
        assert [r.n_dropped for r in repeated_lines.drop_repeated_lines(docs, index).orderBy("doc_id").collect()] == [lines, 0]


def test_cuckoo_filter():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    held = repeated_lines.CuckooFilter.for_keys(10_000)
    assert held.insert(keys[:10_000]) and held.contains(keys[:10_000]).all()
    assert held.contains(keys[10_000:]).mean() < 0.01
    held.delete(keys[:5_000])
    assert held.contains(keys[5_000:10_000]).all() and held.contains(keys[:5_000]).mean() < 0.01


# Mixing


def test_mix(docs):
    rows = mixing.mixed_amounts(docs, block_words=16).collect()
    assert len(rows) == docs.count()
    by_source = defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source[r.source_size][0] += r.size
        by_source[r.source_size][1] += r.taken
        by_source[r.source_size][2] = r.target
    assert sum(t for _, _, t in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for size, (total, taken, target) in by_source.items():
        assert total == size and abs(taken - target) <= 16
    again = mixing.mixed_amounts(docs, block_words=16).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    mixed = mixing.mix_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.encode().split())
    taken = Counter()
    for r in rows:
        taken[r.doc_id] += r.taken
    assert +words == +taken


def test_mix_by_output_shard(docs, tmp_path):
    shards, block = 4, 16
    mixing.write_mix(docs, str(tmp_path / "mix"), block_words=block, shards=shards)
    rows = docs.sparkSession.read.parquet(str(tmp_path / "mix")).collect()
    by_shard, words = defaultdict(list), Counter()
    for r in rows:
        by_shard[r.shard].append(r.slot)
        found = r.text.encode().split()
        assert 0 < len(found) <= block
        words.update(found)
    assert sorted(by_shard) == list(range(shards))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    whole = Counter()
    for r in mixing.mix_documents(docs, block_words=block, shards=shards).collect():
        whole.update(r.text.encode().split())
    assert words == whole
    # each shard draws its own number of blocks from each source
    drawn = Counter((r.shard, r.source_no) for r in rows)
    assert len({tuple(drawn[shard, source] for source in range(3)) for shard in range(shards)}) > 1
    assert all(r.shards <= shards and (r.shards > 0) == (r.taken > 0) for r in mixing.mixed_amounts(docs, block_words=block, shards=shards).collect())


def test_mix_targets():
    assert mixing.targets([10, 10, 10], (5, 2, 1), 45, 2) == pytest.approx([20, 50 / 3, 25 / 3])
    assert mixing.targets([0, 10], (1, 1), 15, 2) == pytest.approx([0, 15])


def test_permutation_takes_every_block_once():
    for size in (1, 2, 5, 64, 1000):
        at = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 3))
        assert sorted(at) == list(range(size))


# Placement


def test_placement(docs):
    shards = [f"s{i}" for i in range(7)]
    table, fewer = placement.fill_table(shards, 997), placement.fill_table(shards[:-1], 997)
    share = Counter(table)
    assert max(share.values()) - min(share.values()) <= 1
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 6)
    assert moved < 0.15 * 997
    rows = placement.place(docs, shards, 997).collect()
    assert len(rows) == docs.count() and {r.shard for r in rows} <= set(shards)
    assert all(r.shard == shards[table[r.slot]] for r in rows)
    with pytest.raises(ValueError):
        placement.fill_table(shards, 10)


# Fingerprints


def test_versions(docs):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    got = {(r.doc_id, r.n_chars, r.edited_sha256): r for r in fingerprints.compare_versions(docs).collect()}
    from hashlib import sha256

    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        row = got[(doc_id, len(text), sha256(edited.encode()).hexdigest())]
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        assert (text != edited) or (row.near_edited == 1 and row.fingerprint == row.edited_fingerprint)
    assert next(r for k, r in got.items() if k[0] == 100).near_next == 1


def test_components_are_found_by_small_plans(spark, monkeypatch):
    read, store = [], similar_texts.stored

    def counted(df, name):
        read.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        return store(df, name)

    monkeypatch.setattr(similar_texts, "stored", counted)
    links = spark.createDataFrame([(n, n + 1) for n in range(1, 9)] + [(20, 30)], "a long, b long")
    found = {r.id: r.component for r in similar_texts.components(links).collect()}
    assert found == {n: 1 for n in range(1, 10)} | {20: 20, 30: 20}
    assert max(read) <= 4


def test_fingerprints_show_the_difference():
    random = np.random.default_rng(1)
    pools = [np.unique(fingerprints.sealed(random.integers(0, 2**63, n).astype(np.uint64))) for n in (0, 1, 3, 40, 900, 20_000)]
    before, after = [a for a in pools for _ in pools], [b for _ in pools for b in pools]
    after[-1] = np.append(after[-1][5:], fingerprints.sealed(np.array([1 << 40], np.uint64)))
    digests, pairs, sign = fingerprints.differences(fingerprints.fingerprints(before), fingerprints.fingerprints(after))
    for i, (a, b) in enumerate(zip(before, after, strict=True)):
        for side, only in ((1, set(a.tolist()) - set(b.tolist())), (-1, set(b.tolist()) - set(a.tolist()))):
            mine = digests[(pairs == i) & (sign == side)].tolist()
            assert len(mine) == len(only) and set(mine) == only


def test_a_sum_that_looks_like_a_digest_does_not_keep_fingerprints_busy():
    table = fingerprints.Sketches(np.array([4]))
    chance = fingerprints.sealed(np.array([1 << 40], np.uint64))
    at = table.cells_of(chance, np.array([0]))[0]
    table.count[at], table.total[at] = 1, chance  # its other cells know nothing of it
    assert not len(table.peel()[0])
    assert table.left_over().tolist() == [True]


def test_likeness_comes_from_the_fingerprints_alone(docs):
    rows = fingerprints.compare_versions(docs).collect()
    again = fingerprints.likeness([r.fingerprint for r in rows], [r.edited_fingerprint for r in rows])
    assert again.tolist() == [r.near_edited for r in rows]
    text = "One sentence here. Another one there. A third." * 3
    pieces = [fingerprints.piece_digests(t) for t in (text, text + " New end.", "", None)]
    a, longer, empty, none = fingerprints.fingerprints(pieces)
    n = len(pieces[0])
    assert fingerprints.likeness([a, a, a, empty], [a, longer, empty, none]).tolist() == pytest.approx([1, 2 * n / (2 * n + 1), 0, 1])


# Languages, toxicity, language model


def test_languages(docs):
    model = languages.train(docs, F.col("doc_id") % 3 != 1)
    assert model.names == ("de", "en")
    rows = languages.identify(docs, model).collect()
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id < 30 and r.doc_id % 3 == 1]
    assert all(r.lang_pred == r.lang for r in held_out)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {200, 201, 202, 205}
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity(spark):
    # made-up texts with a harmless stand-in for an insult
    random = np.random.default_rng(2)
    plain = [" ".join(random.choice("the of and thing over water under stone light house river cloud".split(), 80)) for _ in range(240)]
    rows = [(f"{text[:200]} blorbface {text[200:]} blorbface" if i % 3 == 0 else text, int(i % 3 == 0)) for i, text in enumerate(plain)]
    order = random.permutation(len(rows))
    model = toxicity.train([rows[i] for i in order if i < 180])
    tested = spark.createDataFrame([(*rows[i], "old") for i in range(180, 240)] + [(None, 0, ""), ("", 0, "")], "text string, label int, score string")
    scored = toxicity.score_toxicity(tested, model).collect()
    assert np.mean([r.predicted == r.label for r in scored]) > 0.95
    assert toxicity.score_toxicity(tested, toxicity.train([])).agg(F.max("predicted")).first()[0] == 0


def test_toxic_words_of_a_rarer_language():
    # made-up texts with harmless stand-ins for insults, one of them in a language with few documents
    random = np.random.default_rng(6)
    spoken = {"blorbface": "the of and thing over water under stone light house".split(), "quaxnudel": "der und nicht straße haus licht ein wasser stein".split()}
    rows = []
    for i in range(1200):
        insult = "quaxnudel" if i % 10 == 0 else "blorbface"
        words, toxic = list(random.choice(spoken[insult], 60)), int(random.random() < 0.3)
        rows.append((" ".join([*words[:30], *[insult] * toxic, *words[30:]]), toxic))
    model = toxicity.train(rows[:900])
    for rare in (True, False):
        found = [model.scores[toxicity.largest_gain(text, model.ordinary, model.toxic)] >= toxicity.THRESHOLD for text, _ in rows[900:]]
        assert all(f == label for i, (f, (_, label)) in enumerate(zip(found, rows[900:], strict=True)) if (i % 10 == 0) == rare)


def test_ordinary_dictionary_learns_whole_texts():
    random = np.random.default_rng(7)
    texts = [" ".join([*random.choice(["water", "stone", "light", "house"], 2000), *["afterwards", "the", "lighthouse", "keeper"] * 500]) for _ in range(30)]
    assert b"lighthouse keeper" in toxicity.train([(text, 0) for text in texts]).ordinary


def test_language_model(docs):
    rows = recurrent_lm.score_documents(docs, F.coalesce(F.col("doc_id") % 5 != 2, F.lit(False))).collect()
    tokens = [((i, t), (t or "").encode().lower().split() + [b"\n"]) for i, t in ((r.doc_id, r.text) for r in docs.collect())]
    counts = Counter(w for (i, _), words in tokens if i is not None and i % 5 != 2 for w in words)
    total, size = sum(counts.values()), len(counts)
    want = sorted((-1 if i is None else i, len(w), sum(x in counts for x in w), total,
                   round(sum(np.log10((counts[x] + 1) / (total + size + 1)) for x in w), 4)) for (i, _), w in tokens)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == want
    assert all(r.score < 0 for r in rows)


def test_language_model_learns_from_every_document(spark):
    """Every symbol of every partition trains the network, also beyond the sample it starts from."""
    known = recurrent_lm.Vocabulary(np.arange(5000, dtype=np.uint64), np.arange(5000, 0, -1), np.arange(5000), 10**6, 9000, np.full(64, 2.0))
    start = recurrent_lm.initial_weights(known)
    random = np.random.default_rng(8)
    texts = [random.integers(0, 50, size) for size in (1, 31, 33, 700, 4000, 90_000)] * 10
    rows = spark.createDataFrame([(bytearray(t.astype(np.uint16).tobytes()),) for t in texts], "symbols binary").repartition(4)
    weights, tokens = recurrent_lm.train_on(rows, start)
    assert tokens == sum(map(len, texts)) > recurrent_lm.START_TOKENS
    before, after = (recurrent_lm.log_likelihood(w, texts[:5]).sum() for w in (start, weights))
    assert after > before + 0.1 * abs(before)


def test_language_model_likelihood(monkeypatch):
    """Equals a plain reading of one symbol after another, and a long text among short ones takes few passes over the output tables."""
    own, random = recurrent_lm.CLASSES * recurrent_lm.CLASS_WORDS, np.random.default_rng(5)
    known = recurrent_lm.Vocabulary(np.arange(5000, dtype=np.uint64), np.arange(5000, 0, -1), np.arange(5000), 10**6, 9000, np.full(64, 2.0))
    w = {k: v + random.standard_normal(v.shape).astype(np.float32) * 0.3 for k, v in recurrent_lm.initial_weights(known).items()}
    texts = [random.integers(0, own + recurrent_lm.ENDINGS, size) for size in (1, 40, 0, 3000, 7, 40)]

    def chance(state, table, chosen):
        logits = np.append(state, 1) @ table.astype(float)
        return logits[chosen] - np.log(np.exp(logits).sum())

    want = []
    for text in texts:
        state, total = np.zeros(recurrent_lm.HIDDEN), 0.0
        for symbol in text:
            k, word = divmod(symbol, recurrent_lm.CLASS_WORDS)
            total += chance(state, w["class"], k) + chance(state, w["word"][k], word) if symbol < own else chance(state, w["class"], recurrent_lm.CLASSES + symbol - own)
            state = recurrent_lm.step(w, state[None], np.array([symbol]))[0][0]
        want.append(total)
    calls, predict = [], recurrent_lm.predict
    monkeypatch.setattr(recurrent_lm, "predict", lambda *given: calls.append(1) or predict(*given))
    assert recurrent_lm.log_likelihood(w, texts) == pytest.approx(want, rel=1e-4)
    assert len(calls) < 10


def test_language_model_hashes_each_word_once(monkeypatch):
    """The work on a word does not grow with how often a batch of texts repeats it."""
    known = recurrent_lm.Vocabulary(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), 0, 0, np.zeros(64))
    calls, digest = [], recurrent_lm.xxh3_64_intdigest
    monkeypatch.setattr(recurrent_lm, "xxh3_64_intdigest", lambda word: calls.append(word) or digest(word))
    recurrent_lm._encoded(pa.array(["One two\tone ", None, "TWO one"] * 50), known)
    assert sorted(calls) == [b"one", b"one", b"two", b"two"]  # once as a word, once as an ending


def test_language_model_gradients():
    known = recurrent_lm.Vocabulary(np.arange(5000, dtype=np.uint64), np.arange(5000, 0, -1), np.arange(5000), 10**6, 9000, np.full(64, 2.0))
    random = np.random.default_rng(0)
    w = {k: v.astype(np.float64) + random.standard_normal(v.shape) * 0.1 for k, v in recurrent_lm.initial_weights(known).items()}
    window, starts, state = random.integers(0, 4160, (3, 6)), np.zeros((3, 6), bool), np.zeros((3, recurrent_lm.HIDDEN))
    starts[1, 2] = True
    _, gradients, _ = recurrent_lm.loss_and_gradients(w, state, window, starts)
    for name, g in gradients.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        losses = []
        for change in (1e-5, -2e-5):
            w[name][at] += change
            losses.append(recurrent_lm.loss_and_gradients(w, state, window, starts)[0])
        w[name][at] += 1e-5
        assert g[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4)


# Packing


def test_packing(docs, tokenizer):
    rows = packing.pack_documents(docs, tokenizer, longest=64, keep_ids=True).collect()
    encoder = packing.ChunkEncoder(tokenizer)
    want = Counter((r.doc_id, len(encoder._ids(r.text or "")) // 4 + 1) for r in docs.collect())
    assert Counter((r.doc_id, r.doc_tokens) for r in rows if r.start == 0) == want
    sequences = defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    text = {r.doc_id: r.text for r in docs.collect()}[0]
    ids = [i for r in sorted((r for r in rows if r.doc_id == 0), key=lambda r: r.start) for i in r.ids]
    assert encoder.tokenizer.decode(ids[:-1]) == text and ids[-1] == packing.END_ID


def test_chunks_give_the_tokenizers_ids(tokenizer):
    encoder, random = packing.ChunkEncoder(tokenizer), np.random.default_rng(3)
    letters = list("aZé ñ \n\t\r .,!'s'tre__12²½  \x0b\x0c\x1c\x1f日本ßÿ×$€😀\xa0 ")
    for _ in range(5000):
        text = "".join(random.choice(letters, random.integers(0, 14)))
        assert encoder.encode(text) == encoder._ids(text), repr(text)


def test_special_strings_get_the_tokenizers_own_ids(tokenizer):
    plain, encoder = Tokenizer.from_str(tokenizer), packing.ChunkEncoder(tokenizer)
    special = plain.get_added_tokens_decoder()
    assert special
    for token in special.values():
        for text in (f"a {token.content} b", f"a{token.content}", token.content * 2, f"\n{token.content[:-1]} c"):
            ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
            assert ids == plain.encode(text, add_special_tokens=False).ids, text


def test_finer_cuts_when_whole_ends_do_not_fit(spark, tokenizer):
    docs = spark.createDataFrame([(i, "a " * 44) for i in range(50)], "doc_id long, text string")
    used = packing.pack_documents(docs, tokenizer, longest=64).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert used.agg(F.avg("n")).first()[0] > 0.9 * 64


# Searches and joins


def test_nearest_codes(spark):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((300, 16)).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300 + i, vectors[0]) for i in range(40)] + [(400, None), (401, []), (402, [1.0])]
    repeated = [(0, vectors[0]), *rows[:40], (1, vectors[2])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + repeated], "vec_id long, embedding array<double>, code string, rank int")
    got = defaultdict(list)
    for r in code_search.nearest_codes(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.neighbour_id))
    codes = {}
    for r in code_search.binary_codes(table).collect():
        codes[r.vec_id] = min(codes.get(r.vec_id, r.code), r.code)
    assert set(codes) == set(range(340)) | {402}
    for query in (i for i in codes if i % 20 == 0):
        assert got[query] == sorted((((codes[query] ^ c) & (2**64 - 1)).bit_count(), i) for i, c in codes.items() if i != query)[:5]


def test_similar_texts(spark, docs):
    # a group of near copies around one text, none of which need be similar to each other
    random = np.random.default_rng(5)
    base = [f"w{i}" for i in range(100)]
    near = [(1000 + i, " ".join("new%d" % random.integers(10**6) if at in random.choice(100, i % 6, replace=False) else w for at, w in enumerate(base)))
            for i in range(60)]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(near, "doc_id long, text string"))
    given = [(r.doc_id, r.text) for r in rows.collect()]
    sets = [set(similar_texts.shingle_set(text).tolist()) for _, text in given]
    root = list(range(len(given)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and None not in (given[i][0], given[j][0]) and 100 * len(a & b) >= 80 * len(a | b):
                root[max(find(i), find(j), key=lambda x: given[x][0])] = min(find(i), find(j), key=lambda x: given[x][0])
    want = Counter((doc_id, len(s), given[find(i)][0]) for i, ((doc_id, _), s) in enumerate(zip(given, sets, strict=True)))
    assert Counter(tuple(r) for r in similar_texts.link_similar(rows).collect()) == want
    kept = {r.doc_id for r in similar_texts.keep_one_of_similar(rows).collect()}
    assert kept == {component for _, _, component in want}
