"""Expenses that one employee seems to have claimed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import approved_amount
from ledgerlake.plans.ledger import BIG_MONEY

DEFAULT_DAYS = 3


def expense_claims(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Expense lines above 0 with the report's number and employee; the date of expense, else the report's."""
    amounts = lines.select(F.col("legalizacion").alias("informe"), "fecharealgasto",
                           approved_amount("valorconfactura", "valorsinfactura").cast(BIG_MONEY).alias("valor")).where("valor > 0")
    heads = reports.select(F.col("codigo").alias("informe"), F.trim("empleado").alias("cedula"), "fechaaplicacion")
    return amounts.join(heads, "informe").select(
        "cedula", "informe", F.coalesce("fecharealgasto", "fechaaplicacion").alias("fecha"), "valor").where("cedula IS NOT NULL AND fecha IS NOT NULL")


def double_claims(claims: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Pairs of claims of one employee and amount in different reports, at most ``days`` apart.

    Claims equal in report, date and amount count once. Claims meet by employee, amount and span of
    days, so that a large account is spread over as many tasks as it has amounts and spans. The later
    claim of a pair goes to its own span and the one before, which finds each pair once.
    """
    distinct = claims.select("cedula", "informe", "fecha", "valor").distinct()
    span = F.floor(F.unix_date("fecha") / (days + 1))
    first = distinct.select("cedula", "valor", span.alias("tramo"), F.struct("fecha", "informe").alias("x"))
    second = distinct.select("cedula", "valor", F.explode(F.array(span, span - 1)).alias("tramo"), F.struct("fecha", "informe").alias("y"))
    pairs = first.join(second, ["cedula", "valor", "tramo"]).where(
        (F.col("x") < F.col("y")) & (F.col("x.informe") != F.col("y.informe")) & (F.date_diff("y.fecha", "x.fecha") <= days))
    in_order = F.col("x.informe") < F.col("y.informe")
    one, two = F.when(in_order, F.col("x")).otherwise(F.col("y")), F.when(in_order, F.col("y")).otherwise(F.col("x"))
    return pairs.select("cedula", "valor", one.alias("a"), two.alias("b")).select(
        "cedula", "valor", F.col("a.informe").alias("informe_1"), F.col("a.fecha").alias("fecha_1"),
        F.col("b.informe").alias("informe_2"), F.col("b.fecha").alias("fecha_2"))
