"""Posted advances for which no expense report came in time, found while both arrive as streams.

Advances and reports are file streams joined by account, a report answering every advance
whose period it falls in. An advance without one is written when its deadline has passed.

What has passed is told by closing marks, not by the documents: documents arrive in any order, so a late
date proves nothing. A mark for a day says that all documents up to that day have been
delivered. Both streams are unions of documents and marks; documents hold the watermark back by a
century, and a mark lies a century after its day, so the watermark stands at the last closed day.

The file sink and the checkpoint together write each advance once, also after a stop.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.columns import POSTED, posted_trimmed
from ledgerlake.plans.ledger import as_date
from ledgerlake.session import output_path
from ledgerlake.sources.sinks import append
from ledgerlake.sources.tables import SCHEMAS, read_tables
from ledgerlake.streaming.balances import table_glob

DEFAULT_DAYS = 30
CENTURY = 36_500
COLUMNS = ("codigo", "contrato", "cedula", "fecha", "vence", "valor")


def close_day(spark: SparkSession, marks: str, day: dt.date | str) -> None:
    """Mark that all advances and reports dated up to ``day`` have been delivered."""
    append(spark.createDataFrame([(as_date(day),)], "dia date"), marks)


def _with_marks(documents: DataFrame, marks: str) -> DataFrame:
    """Documents and closing marks as one stream with the event time ``momento``; marks have no ``cuenta``, which no document lacks."""
    closed = documents.sparkSession.readStream.schema("dia date").parquet(marks)
    mark = closed.select(F.date_add("dia", CENTURY + 1).cast("timestamp").alias("momento"), F.lit(POSTED).alias("estado"))
    return documents.unionByName(mark, allowMissingColumns=True).withWatermark("momento", f"{CENTURY} days")


def overdue_advances(advances: DataFrame, reports: DataFrame, marks: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Stream of posted advances whose account has no report dated from the advance to ``days`` later.

    ``advances`` and ``reports`` are streams. A report counts whatever its status; without account or date it
    answers nothing. The join key holds a span of days besides the account, so that a large account is
    spread over many tasks; each report goes to its own span and the one before. An account's reports of one
    day count as one, so that an advance meets at most one a day however many a large account has.
    """
    def key(account: Column, span: Column) -> Column:
        return F.concat_ws(":", span, account)

    def span(date: str) -> Column:
        return F.floor(F.unix_date(F.col(date).cast("date")) / (days + 1))

    given = advances.where("fecha IS NOT NULL").select(
        F.col("fecha").cast("timestamp").alias("momento"), "estado", "codigo", F.col("codigoconsignacion").alias("contrato"),
        F.col("empleado").alias("cedula"), "fecha", F.date_add("fecha", days).alias("vence"), "valor",
        key(F.coalesce(F.concat(F.lit("="), "empleado"), F.lit("none")), span("fecha")).alias("cuenta"))
    answers = reports.where("fecha IS NOT NULL AND empleado IS NOT NULL").select(
        F.col("fecha").cast("timestamp").alias("momento"), F.lit(POSTED).alias("estado"), F.concat(F.lit("="), "empleado").alias("cuenta"))
    # The marks' missing accounts become a text, since the join drops rows without one before they move the watermark.
    left, right = (
        _with_marks(stream, marks).withColumn("cuenta", F.coalesce("cuenta", F.lit(name)))
        for stream, name in ((given, "left mark"), (answers, "right mark")))
    left = left.where(posted_trimmed("estado")).alias("a")
    right = right.select("momento", "cuenta").dropDuplicates(["momento", "cuenta"]).select(
        "momento", F.explode(F.array(*[key(F.col("cuenta"), span("momento") - back) for back in (0, 1)])).alias("cuenta")).alias("r")
    in_time = F.expr(f"a.cuenta = r.cuenta AND r.momento >= a.momento AND r.momento <= a.momento + INTERVAL {days} DAYS")
    return left.join(right, in_time, "left_outer").where("r.cuenta IS NULL").select(*[f"a.{c}" for c in COLUMNS])


def start_overdue_stream(advances: DataFrame, reports: DataFrame, marks: str, out: str, checkpoint: str,
                         days: int = DEFAULT_DAYS, available_now: bool = False) -> StreamingQuery:
    """Write overdue advances to ``out`` as their deadlines pass; with ``available_now`` only for what is there."""
    writer = overdue_advances(advances, reports, marks, days).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_overdue(spark: SparkSession, out: str) -> DataFrame:
    """All advances found overdue so far."""
    return spark.read.parquet(out).where("codigo IS NOT NULL").select(*COLUMNS)  # closing marks leave empty rows


def run_overdue_advances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read both tables to their end, close the last deadline and return all overdue advances.

    State and results belong to the tables' folder: a later run goes on from there.
    """
    root = output_path(spark, "overdue_by_report_day", hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16])
    marks, out = f"{root}/marks", f"{root}/overdue"
    tables = read_tables(spark, source_dir, "consignacion", "legalizacion")
    streams = [spark.readStream.schema(SCHEMAS[name]).parquet(table_glob(source_dir, name)) for name in tables]
    last = tables["consignacion"].agg(F.max("fecha")).first()[0] or dt.date(1900, 1, 1)
    close_day(spark, marks, last + dt.timedelta(DEFAULT_DAYS + 1))
    start_overdue_stream(*streams, marks, out, f"{root}/state", available_now=True).awaitTermination()
    return read_overdue(spark, out)
