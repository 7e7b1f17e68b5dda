"""Runs of repeated words against a search that compares all words at all lags."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.periodic_runs import RUN, collapse_runs, describe_runs, find_runs
from tests.llm.rows import SCHEMA, documents


def plain_runs(words):
    """(start, length, period) of every run, each with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start + period >= max(24, 3 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def made_up_text(random_, size, alphabet):
    """Random words, some stretches of which repeat three to six times, some only twice."""
    words = []
    while len(words) < size:
        piece = [random_.choice(alphabet) for _ in range(random_.randint(1, max(1, size // 3)))]
        times = random_.choice((1, 2, 3, 4, 6))
        words += (piece * times)[: max(1, len(piece) * times - random_.randint(0, len(piece) - 1))]
    return words


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 400), st.integers(1, 60))
def test_runs_match_plain_search(seed, size, letters):
    random_ = random.Random(seed)
    alphabet = [b"w%d" % i for i in range(letters)]
    texts = [made_up_text(random_, random_.randint(1, size), alphabet) for _ in range(3)]
    assert find_runs([*texts, [], texts[0]]) == [*map(plain_runs, texts), [], plain_runs(texts[0])]


def test_repeats_of_repeats():
    """The doubling sequence 0110 1001..., which defeats simple rolling hashes, three times over."""
    block = [b"ab"[bin(i).count("1") % 2: bin(i).count("1") % 2 + 1] for i in range(4096)]
    assert (0, 3 * 4096, 4096) in find_runs([block * 3])[0]


def test_collapse(spark):
    looping = "start " + "one two three " * 10 + "one two end"
    rows = [(1, looping), (2, None), (3, ""), (4, " \n\t "), (5, "few words"), (6, looping), (1, looping), (7, "x " * 100_000)]
    docs = spark.createDataFrame([(i, text, "old") for i, text in rows], "doc_id long, text string, runs string")
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows) and got[0].collapsed_text == "start one two three end"
    by_id = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed_text) for r in got}
    assert by_id[1] == by_id[6] == ([(1, 32, 3)], "start one two three end")
    assert by_id[2] == by_id[3] == by_id[4] == ([], "") and by_id[5] == ([], "few words")
    assert by_id[7] == ([(0, 100_000, 1)], "x")
    assert collapse_runs(docs).schema["runs"].dataType.elementType == RUN


def test_description(spark):
    """The run with most periods comes first, exactly compared; ties go to the earlier one."""
    text = " ".join(["a b c d e"] * 5 + ["gap"] + ["f g h i j"] * 5 + ["k l m n o p"] * 4)
    row = describe_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 0, 25, 5, 5000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None) and row[1].runs_sha256 == row[1].collapsed_sha256


def test_odd_documents(spark):
    docs = documents(spark)
    collapsed = collapse_runs(docs)
    assert collapsed.count() == docs.count() and set(docs.columns) < set(collapsed.columns)
    assert describe_runs(spark.createDataFrame([], SCHEMA)).count() == 0
