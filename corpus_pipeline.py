"""Turn the documents table into packed training sequences.

Toxic documents go first, then lines that repeat across documents, then all but
one of each group of similar documents. What is left is mixed to the sources'
target weights and packed. Each stage is written as Parquet and read back, so
that a stage can be inspected and restarted on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_documents, stored
from ledgerlake.llm.mixing import mix_documents
from ledgerlake.llm.packing import pack_documents, tokenizer_file
from ledgerlake.llm.repeated_lines import deduplicate_lines
from ledgerlake.llm.similar_texts import keep_one_of_similar
from ledgerlake.llm.toxicity import score_toxicity, train_on


BATCH_BYTES = 4 << 20


def _small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python a few megabytes at a time: a batch is held several times over, in Spark and in Python."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _measured(docs: DataFrame) -> DataFrame:
    """n_chars follows a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not score as toxic; the labels beside the documents teach which are."""
    _small_batches(spark)
    model = train_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the long lines that five or more of them share."""
    _small_batches(spark)
    return _measured(deduplicate_lines(docs).select(*docs.columns))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    _small_batches(spark)
    return keep_one_of_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, cut or repeated as it takes them."""
    _small_batches(spark)
    return _measured(mix_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of every sequence with their token ids."""
    _small_batches(spark)
    return pack_documents(docs, tokenizer_file(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("similar documents", drop_similar),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn on the documents table."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
