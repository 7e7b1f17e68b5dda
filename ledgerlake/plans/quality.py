"""ERP rows that reports silently drop or miscount, set aside for clerks to correct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ADVANCE, EARLIEST_DATE, SETTLEMENT, is_blank
from ledgerlake.session import output_path
from ledgerlake.sources.sinks import publish, read_published
from ledgerlake.sources.tables import ERP_TABLES, read_tables


def _known(rows: DataFrame, key: Column, *sources: Column, tables: tuple[DataFrame, ...], flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether ``key`` is one of the values in the tables' source columns; false where it is NULL.

    Rows without a key join on a text of their own, so that they do not gather in one task.
    """
    values = [table.select(source.cast("string").alias("__key")) for table, source in zip(tables, sources, strict=True)]
    known = values[0]
    for more in values[1:]:
        known = known.unionByName(more)
    known = known.where("__key IS NOT NULL").distinct().select(F.concat(F.lit("="), "__key").alias("__key"), F.lit(True).alias(flag))
    spread = F.concat(F.lit("-"), F.pmod(F.xxhash64(*rows.columns), F.lit(1000)).cast("string"))
    own = F.coalesce(F.concat(F.lit("="), key.cast("string")), spread)
    return rows.withColumn("__key", own).join(known, "__key", "left").drop("__key").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _broken(rows: DataFrame, table: str, columns: list[str], rules: dict[str, Column]) -> DataFrame:
    """One row per row of the table and rule that it breaks, with the row itself as JSON."""
    found = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))
    return rows.select(F.lit(table).alias("tabla"), F.explode(found).alias("regla"), F.to_json(F.struct(*columns)).alias("fila"))


def broken_rows(t: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, list[str]]]:
    """All rows that break a rule (tabla, regla, fila), and the rules of each table.

    Ledger: unknown document number, other kind, date missing or before 1900, no amount. Expense
    lines: unknown report, unknown work order, no amount. Contracts: unknown employee. Benefits: unknown
    contract. The last two compare trimmed texts, the others exact ones.
    """
    lines = _known(t["transaccionviaticos"], F.col("numerodocumento"), F.col("codigoconsignacion"), F.col("codigolegalizacion"),
                   tables=(t["consignacion"], t["legalizacion"]), flag="__document")
    expenses = _known(t["linealegalizacion"], F.col("legalizacion"), F.col("codigo"), tables=(t["legalizacion"],), flag="__report")
    expenses = _known(expenses, F.col("ot"), F.col("numero"), tables=(t["otviaticos"],), flag="__order")
    contracts = _known(t["contrato"], F.trim("establecimiento"), F.trim("nrocedula"), tables=(t["establecimiento"],), flag="__employee")
    benefits = _known(t["beneficio"], F.trim("contrato"), F.trim("numerocontrato"), tables=(t["contrato"],), flag="__contract")
    date = F.col("fechaaplicacion")
    checks = {
        "transaccionviaticos": (lines, {
            "DOCUMENTO": ~F.col("__document"), "TIPO": ~F.coalesce(F.col("tipodocumento").isin(ADVANCE, SETTLEMENT), F.lit(False)),
            "FECHA": date.isNull() | (date < F.lit(EARLIEST_DATE)), "VALOR": F.col("valor").isNull()}),
        "linealegalizacion": (expenses, {
            "INFORME": ~F.col("__report"), "OT": ~is_blank("ot") & ~F.col("__order"),
            "VALOR": F.col("valorconfactura").isNull() & F.col("valorsinfactura").isNull()}),
        "contrato": (contracts, {"EMPLEADO": is_blank("establecimiento") | ~F.col("__employee")}),
        "beneficio": (benefits, {"CONTRATO": is_blank("contrato") | ~F.col("__contract")}),
    }
    found = None
    for table, (rows, rules) in checks.items():
        part = _broken(rows, table, t[table].columns, rules)
        found = part if found is None else found.unionByName(part)
    return found, {table: list(rules) for table, (_, rules) in checks.items()}


def erp_quality_check(t: dict[str, DataFrame], quarantine: str) -> DataFrame:
    """Replace the quarantine table with all rows that break a rule; return rows and bad rows per table and rule.

    Rules that nothing breaks are listed too. The source tables are only read.
    """
    spark = t["contrato"].sparkSession
    found, rules = broken_rows(t)
    publish(found, quarantine)
    bad = read_published(spark, quarantine).groupBy("tabla", "regla").agg(F.count("*").alias("malas"))
    listed = spark.createDataFrame([(table, rule) for table in rules for rule in rules[table]], "tabla string, regla string")
    sizes = None
    for table in rules:
        size = t[table].agg(F.count("*").alias("filas")).select(F.lit(table).alias("tabla"), "filas")
        sizes = size if sizes is None else sizes.unionByName(size)
    return listed.join(sizes, "tabla").join(bad, ["tabla", "regla"], "left").select("tabla", "regla", "filas", F.coalesce("malas", F.lit(0)).alias("malas"))


def run_erp_quality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return erp_quality_check(read_tables(spark, source_dir, *ERP_TABLES), output_path(spark, "reports", "quarantine"))
