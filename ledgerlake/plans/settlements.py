"""Which expense report settles which travel advance, oldest first.

Advances and reports of an account are each laid end to end as intervals of
money. Where an advance's interval overlaps a report's, the report pays that part of it.
The overlaps come from one sort of all interval ends, never from comparing
advances with reports pair by pair. Accounts with many documents are cut
into blocks of money that are worked on apart and added up at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ADVANCE, SETTLEMENT
from ledgerlake.plans.ledger import BIG_MONEY
from ledgerlake.sources.tables import read_table

DOCUMENTS_PER_BLOCK = 50_000
AFTER_ALL_DATES = dt.date(9999, 12, 31)


def settlement_documents(ledger: DataFrame) -> DataFrame:
    """One row per account, kind and document number of the ledger: its total amount, where above 0, and earliest date."""
    known = F.col("tipodocumento").isin(ADVANCE, SETTLEMENT) & F.col("empleado").isNotNull() & F.col("numerodocumento").isNotNull()
    return (
        ledger.where(known)
        .groupBy(F.col("empleado").alias("cedula"), F.col("tipodocumento").alias("tipo"), F.col("numerodocumento").alias("documento"))
        .agg(F.sum("valor").cast(BIG_MONEY).alias("valor"), F.min("fechaaplicacion").alias("fecha"))
        .where("valor > 0")
    )


def _end_to_end(documents: DataFrame, per_day: DataFrame) -> DataFrame:
    """Add ``fin``, where each document's interval ends when an account's documents of one kind follow each other by
    date, then number. A day is sorted by itself, so that an account with many documents is spread over many tasks."""
    earlier = Window.partitionBy("cedula", "tipo").orderBy("dia").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select("cedula", "tipo", "dia", F.coalesce(F.sum("valor").over(earlier), F.lit(0)).alias("antes"))
    so_far = Window.partitionBy("cedula", "tipo", "dia").orderBy("documento").rowsBetween(Window.unboundedPreceding, 0)
    return (
        documents.withColumn("hasta_aqui", F.sum("valor").over(so_far)).join(before, ["cedula", "tipo", "dia"])
        .withColumn("fin", (F.col("antes") + F.col("hasta_aqui")).cast(BIG_MONEY)).drop("antes", "hasta_aqui")
    )


def advance_settlements(ledger: DataFrame, documents_per_block: int = DOCUMENTS_PER_BLOCK) -> DataFrame:
    """One row per advance and report of an account that meet, with the amount paid.

    Reports in their order pay off advances in their order, whatever the dates: by date
    (NULL last), then number. An advance's unpaid rest has no report, a report's unused rest no advance.
    Lines of other kinds, and without account or document number, are left out.
    """
    documents = settlement_documents(ledger).withColumn("dia", F.coalesce("fecha", F.lit(AFTER_ALL_DATES)))
    per_day = documents.groupBy("cedula", "tipo", "dia").agg(F.sum("valor").cast(BIG_MONEY).alias("valor"), F.count("*").alias("n"))
    # Only accounts with many documents are cut; the blocks are whole units of money wide.
    widths = (
        per_day.groupBy("cedula", "tipo").agg(F.sum("valor").alias("valor"), F.sum("n").alias("n"))
        .groupBy("cedula").agg(F.max("valor").alias("valor"), F.sum("n").alias("n")).where(F.col("n") > documents_per_block)
        .select("cedula", F.expr(f"cast(valor div ceil(n / {documents_per_block}) + 1 as decimal(20,0))").alias("ancho"))
    )
    laid = _end_to_end(documents, per_day).join(widths, "cedula", "left")
    pieces = laid.withColumn("bloque", F.explode(F.expr(
        "sequence(coalesce((fin - valor) div ancho, 0), coalesce((fin - 0.01) div ancho, 0))")))
    border = ((F.col("bloque") + 1) * F.col("ancho")).cast(BIG_MONEY)

    def document(kind: str) -> Column:
        return F.when(F.col("tipo") == kind, F.struct("documento", "fecha"))

    # From the last end backwards, each end knows the next advance and report that end at or after it.
    backwards = Window.partitionBy("cedula", "bloque").orderBy(F.desc("fin"), "tipo")
    until_here = backwards.rowsBetween(Window.unboundedPreceding, 0)
    ends = pieces.select(
        "cedula", "bloque", "tipo", F.least("fin", border).alias("fin"),
        F.coalesce(F.col("bloque") * F.col("ancho"), F.lit(0)).cast(BIG_MONEY).alias("inicio_bloque"),
        document(ADVANCE).alias("anticipo"), document(SETTLEMENT).alias("informe"))
    parts = ends.select(
        "cedula", F.last("anticipo", ignorenulls=True).over(until_here).alias("anticipo"),
        F.last("informe", ignorenulls=True).over(until_here).alias("informe"),
        (F.col("fin") - F.coalesce(F.lead("fin").over(backwards), "inicio_bloque")).alias("valor"))
    return parts.where("valor > 0").groupBy("cedula", "anticipo", "informe").agg(F.sum("valor").cast(BIG_MONEY).alias("valor")).select(
        "cedula", F.col("anticipo.documento").alias("consignacion"), F.col("anticipo.fecha").alias("fecha_consignacion"),
        F.col("informe.documento").alias("legalizacion"), F.col("informe.fecha").alias("fecha_legalizacion"), "valor")


def run_advance_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    return advance_settlements(read_table(spark, source_dir, "transaccionviaticos"))
