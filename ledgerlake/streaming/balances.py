"""Account balances maintained continuously from a stream of ledger lines.

The ledger folder is read as a file stream: every new Parquet file of lines is
a micro-batch. The running state is one row per account (line count and
signed sum), kept by Spark's state store under the checkpoint, so its size
grows with the number of accounts, not with the number of lines. After each
micro-batch the balances are published as a new version, which makes a replayed
batch harmless and keeps the table readable throughout: a restart resumes from
the last committed batch and reaches the same table without losing or counting a
line twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.columns import signed_movement
from ledgerlake.session import output_path
from ledgerlake.sources.sinks import publish, read_published
from ledgerlake.sources.tables import TRANSACCIONVIATICOS

BIG_MONEY = "decimal(38,2)"


def balance_updates(lines: DataFrame) -> DataFrame:
    """Per account (exact text): lines seen and balance, +advances -settlements,
    other kinds and NULL amounts adding nothing. Works on a batch or a stream."""
    return lines.groupBy(F.col("empleado").alias("cedula")).agg(
        F.count(F.lit(1)).alias("lineas"),
        F.coalesce(F.sum(signed_movement("tipodocumento", "valor")), F.lit(0)).cast(BIG_MONEY).alias("saldo"),
    )


def ledger_stream(spark: SparkSession, ledger_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The ledger files at ``ledger_path`` (a folder or a glob) read as a stream with
    their declared schema."""
    reader = spark.readStream.schema(TRANSACCIONVIATICOS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(ledger_path)


def start_balance_stream(
    lines: DataFrame, table_path_out: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the balance table at ``table_path_out`` current as lines arrive.

    ``available_now`` processes what is there and stops; otherwise the query
    keeps running and picks up new files as they land.
    """

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        publish(batch, table_path_out)

    writer = (
        balance_updates(lines)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_table)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def table_glob(source_dir: str, name: str) -> str:
    """A glob matching the table ``<name>.parquet`` whether it is one file or a folder
    (a file stream needs a folder or a glob, never a bare file)."""
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def read_balances(spark: SparkSession, table_path_out: str) -> DataFrame:
    return read_published(spark, table_path_out)


def run_streaming_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the lake's balance table up to date with the ledger and return it.

    State and table belong to the ledger folder, so a later run reads only new files.
    """
    ledger = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    checkpoint = output_path(spark, "streaming_balances", ledger, "state")
    out = output_path(spark, "streaming_balances", ledger, "balances")
    query = start_balance_stream(
        ledger_stream(spark, table_glob(source_dir, "transaccionviaticos")), out, checkpoint, available_now=True
    )
    query.awaitTermination()
    return read_balances(spark, out)
