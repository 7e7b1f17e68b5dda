"""Month-end balances and what documents registered late have changed in them.

Posted documents are kept as a small table of sums by account, month of application and
month of registration. Each run reads only the documents registered since the last one and
adds its own sums; nothing stored is rewritten. A balance as closed counts what was registered by
then, the present one everything, and both come from the stored sums alone.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import EARLIEST_DATE, posted_trimmed
from ledgerlake.plans.ledger import BIG_MONEY, as_date
from ledgerlake.session import output_path
from ledgerlake.sources.sinks import write_counted
from ledgerlake.sources.tables import read_tables
from ledgerlake.sources.versions import complete_versions, mark_complete, new_version


def posted_documents(advances: DataFrame, reports: DataFrame) -> DataFrame:
    """Posted advances (+) and expense reports (-) with account, application date and registration date."""
    rows = advances.select("empleado", "fecha", "fechaaplicacion", "estado", "valor").unionByName(
        reports.select("empleado", "fecha", "fechaaplicacion", "estado", (-F.col("valortotal")).alias("valor")))
    return rows.where(posted_trimmed("estado") & F.col("empleado").isNotNull() & F.col("fecha").isNotNull()
                      & (F.col("fechaaplicacion") >= F.lit(EARLIEST_DATE)))


def read_movements(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored sums, or None before the first run."""
    runs = complete_versions(spark, root)
    return spark.read.parquet(*[f"{run}/data" for run in runs]) if runs else None


def register_movements(advances: DataFrame, reports: DataFrame, root: str, until: dt.date | str) -> int:
    """Add the documents registered up to and including ``until`` that earlier runs have not read; return the rows stored.

    ``until`` is the last day whose documents are all there. A run that stops midway adds nothing.
    """
    spark, until = advances.sparkSession, as_date(until)
    stored = read_movements(spark, root)
    read = None if stored is None else stored.agg(F.max("leido_hasta")).first()[0]
    new = posted_documents(advances, reports).where(F.col("fecha") <= F.lit(until))
    if read is not None:
        new = new.where(F.col("fecha") > F.lit(read))
    sums = new.groupBy(F.col("empleado").alias("cedula"), F.last_day("fechaaplicacion").alias("aplicado"), F.last_day("fecha").alias("registrado")).agg(
        F.coalesce(F.sum("valor"), F.lit(0)).cast(BIG_MONEY).alias("valor"), F.count("*").alias("documentos"))
    version = new_version(root)
    rows = write_counted(sums.withColumn("leido_hasta", F.lit(until)), f"{version}/data")
    if rows or stored is None:
        mark_complete(spark, version)
    return rows


def restated_month_ends(movements: DataFrame) -> DataFrame:
    """Accounts and month ends with documents that applied by then but were registered later.

    Balance as closed, present balance and number of late documents, even where the balances are equal.
    """
    late = F.col("registrado") > F.col("aplicado")
    zero = F.lit(0)

    def change(month, closed, present, documents):
        return F.struct(month.alias("mes"), closed.cast(BIG_MONEY).alias("cierre"), present.cast(BIG_MONEY).alias("actual"), documents.cast("long").alias("tardios"))

    changes = movements.select("cedula", F.explode(F.array(
        change(F.col("aplicado"), F.when(late, zero).otherwise(F.col("valor")), F.col("valor"), F.when(late, F.col("documentos")).otherwise(zero)),
        change(F.greatest("aplicado", "registrado"), F.when(late, F.col("valor")).otherwise(zero), zero, F.when(late, -F.col("documentos")).otherwise(zero)),
    )).alias("cambio")).groupBy("cedula", "cambio.mes").agg(*[F.sum(f"cambio.{c}").alias(c) for c in ("cierre", "actual", "tardios")])

    months = Window.partitionBy("cedula").orderBy("mes")
    totals = changes.select("cedula", "mes", F.lead("mes").over(months).alias("siguiente"), *[F.sum(c).over(months).alias(c) for c in ("cierre", "actual", "tardios")])
    # Balances stand until the next month with a change. Late documents always end in one, when they are registered.
    standing = F.sequence(F.trunc("mes", "month"), F.add_months(F.trunc("siguiente", "month"), -1), F.expr("INTERVAL 1 MONTH"))
    return totals.where("tardios > 0").select("cedula", F.explode(standing).alias("mes"), "cierre", "actual", "tardios").select(
        "cedula", F.last_day("mes").alias("fecha_corte"), F.col("cierre").cast(BIG_MONEY).alias("saldo_cierre"),
        F.col("actual").cast(BIG_MONEY).alias("saldo_actual"), F.col("tardios").alias("documentos_tardios"))


def run_restated_month_ends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the lake's sums of these tables up to date, year by year, and compare all month ends."""
    tables = read_tables(spark, source_dir, "consignacion", "legalizacion")
    advances, reports = tables["consignacion"], tables["legalizacion"]
    root = output_path(spark, "month_ends", hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16])
    span = posted_documents(advances, reports).agg(F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day")).first()
    first, last = span.first_day or EARLIEST_DATE, span.last_day or EARLIEST_DATE
    for until in [*(dt.date(year, 12, 31) for year in range(first.year, last.year)), last]:
        register_movements(advances, reports, root, until)
    return restated_month_ends(read_movements(spark, root))
