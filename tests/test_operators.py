"""Generic operators against their one-window or one-task forms."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.keys import latest_per_key, row_numbers, sequence_key


def _skewed(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    # made-up rows: one document holds most rows, a few NULL documents
    rows = []
    for i in range(n):
        doc = "HOT" if rnd.random() < 0.6 else (None if rnd.random() < 0.05 else f"D{rnd.randint(1, 40)}")
        rows.append((doc, i, rnd.randint(0, 5), rnd.choice([None, 1.5, -2.0, 3.25])))
    return spark.createDataFrame(rows, "doc string, code long, day long, amount double")


def test_row_numbers_match_window(spark):
    df = _skewed(spark).where(F.col("doc").isNotNull())
    got = row_numbers(df, "doc", [F.col("day"), F.col("code")], "n", partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("doc").orderBy("day", "code")).cast("long"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_sequence_key_keeps_null_documents(spark):
    df = _skewed(spark)
    got = sequence_key(df, "doc", [F.col("code")], "k")
    assert got.count() == df.count()
    assert got.where(F.col("doc").isNull() & F.col("k").isNotNull()).count() == 0
    hot = sorted(int(r.k.split("-")[1]) for r in got.where(F.col("doc") == "HOT").collect())
    assert hot == list(range(1, len(hot) + 1))


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", None, "z"), ("b", None, "w")], "k string, d int, v string"
    )
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("d")], ["v"]).collect()}
    assert got == {"a": "y", "b": "w"}
