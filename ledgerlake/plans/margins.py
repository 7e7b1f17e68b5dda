"""Travel expense of work orders beside what the orders are worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import approved_amount, posted_exact
from ledgerlake.plans.ledger import BIG_MONEY
from ledgerlake.plans.orders import clean_orders
from ledgerlake.sources.tables import read_table, read_tables


def work_order_travel_share(orders: DataFrame, lines: DataFrame, reports: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Posted travel expense, contracted value and their ratio per work order of either side.

    Work orders compare as trimmed text, blank ones are left out. Repeated expense lines count each
    time; cleaned orders that repeat an order number and value count once. The ratio is NULL unless
    the contracted value is above 0.
    """
    def by_order(rows: DataFrame, column: str) -> DataFrame:
        return rows.withColumn("ot", F.trim(F.col(column))).where("ot <> ''")

    def total(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    per_report = by_order(lines, "ot").groupBy("legalizacion", "ot").agg(F.sum(approved_amount("valorconfactura", "valorsinfactura")).alias("gasto"))
    posted = reports.where(posted_exact("estado")).select("codigo")
    spent = per_report.join(posted, F.col("legalizacion") == F.col("codigo")).groupBy("ot").agg(F.sum("gasto").alias("gasto"))
    worth = by_order(orders, "ot_planta").select("ot", "orden", "vr_contratado").distinct().groupBy("ot").agg(F.sum("vr_contratado").alias("contratado"))
    clients = by_order(work_orders, "numero").groupBy("ot").agg(F.max("cliente").alias("cliente"))
    both = spent.select("ot", "gasto", F.lit(None).cast("double").alias("contratado")).unionByName(
        worth.select("ot", F.lit(None).cast(BIG_MONEY).alias("gasto"), "contratado"))
    summed = both.groupBy("ot").agg(total("gasto", BIG_MONEY), total("contratado", "double"))
    share = F.when(F.col("contratado") > 0, F.col("gasto").cast("double") / F.col("contratado"))
    return summed.join(clients, "ot", "left").select("ot", "cliente", "gasto", "contratado", share.alias("participacion"))


def run_work_order_travel_share(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, "linealegalizacion", "legalizacion", "otviaticos")
    return work_order_travel_share(clean_orders(read_table(spark, source_dir, "cost_sheet_rows")), *t.values())
