"""Expense reports and their lines: detail report, allocation export, work-order
cost loads and the canned questions about spend.

Inputs are the expense reports (``legalizacion``), their lines
(``linealegalizacion``, joined on ``legalizacion = codigo``) and the work
orders (``otviaticos``, a small dimension that does not grow with the data).

Line-level aggregates are summed per line group before the join to the report
header wherever the result is a sum, so the shuffle into the join carries one
row per (report, group) instead of every line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    approved_amount,
    area_of,
    charge_code,
    integer_text,
    is_blank,
    month_name_es,
    posted_exact,
    whole_units,
)
from ledgerlake.operators.keys import sequence_key
from ledgerlake.plans.ledger import as_date
from ledgerlake.session import ensure_checkpoint_dir, output_path
from ledgerlake.sources.sinks import publish, published
from ledgerlake.sources.tables import read_tables

BIG_MONEY = "decimal(38,2)"

# Default parameters of the canned questions.
DEFAULT_REPORT_AMOUNT = 500_000
DEFAULT_TOP_CATEGORIES = 5


def _lines_with_reports(lines: DataFrame, reports: DataFrame, header_cols: list[str]) -> DataFrame:
    """Inner join of expense lines to their report rows (any status)."""
    head = reports.select(F.col("codigo").alias("__codigo"), *header_cols)
    return lines.join(head, lines["legalizacion"] == head["__codigo"], "inner").drop("__codigo")


def expense_detail(lines: DataFrame, reports: DataFrame, work_orders: DataFrame) -> DataFrame:
    """One row per expense line with its report, employee, work order and dates.

    Amounts are rounded per line; the spend date falls back to the report's date;
    year, Spanish month and ISO week all come from that date (so 2024-12-30 is
    2024, Diciembre, week 1). The work order is matched untrimmed.
    """
    joined = _lines_with_reports(
        lines, reports, ["fechaaplicacion", "nombreempleado", "empleado", "codigolegalizacion"]
    )
    orders = work_orders.select(
        F.col("numero").alias("__numero"), F.col("cliente").alias("obra"), F.col("ciudad").alias("__ciudad")
    )
    # Sorted before the texts and amounts are derived, so that fewer columns are moved.
    rows = joined.join(orders, joined["ot"] == orders["__numero"], "left").orderBy(F.desc_nulls_first("fechaaplicacion"))
    spent = F.coalesce(F.col("fecharealgasto"), F.col("fechaaplicacion"))
    approved = whole_units(approved_amount("valorconfactura", "valorsinfactura"))
    return rows.select(
        F.col("fechaaplicacion").alias("fecha_entrega_reporte"),
        F.upper("nombreempleado").alias("nombre"),
        integer_text("empleado").alias("documento_de_identidad"),
        charge_code("ot", "centrocosto", blank_centre_gives_c=False).alias("ot_cc"),
        spent.alias("fecha_real_del_gasto"),
        F.year(spent).alias("anio"),
        month_name_es(spent).alias("mes"),
        F.weekofyear(spent).alias("semana_del_anio"),
        "obra",
        F.col("__ciudad").alias("ciudad"),
        F.col("centrocosto").alias("centro_de_costo"),
        F.col("subcentrocosto").alias("sub_centro"),
        F.col("categoria").alias("descripcion"),
        whole_units(F.coalesce("valorconfactura", F.lit(0))).alias("valor_total_factura"),
        whole_units(F.coalesce("valorsinfactura", F.lit(0))).alias("valor_sin_factura"),
        approved.alias("aprobado"),
        approved.alias("solicitado"),
        F.col("codigolegalizacion").alias("radicado"),
        area_of("codigolegalizacion").alias("area"),
        F.lit(0).cast("long").alias("diferencia"),
    )


def allocation_export(
    lines: DataFrame,
    reports: DataFrame,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    employee: str | None = None,
) -> DataFrame:
    """Approved expense per (report number, employee, date, charge code), any status,
    with ``llave`` = report number || '-' || n numbering the rows of one report.

    Unset date bounds keep NULL dates. A blank work order charges 'C' + cost
    centre ('C' alone when the centre is NULL). Sorted by date, report number,
    then the key as text.
    """
    head = reports
    d = F.col("fechaaplicacion")
    if date_from is not None:
        head = head.where(d >= F.lit(as_date(date_from)))
    if date_to is not None:
        head = head.where(d <= F.lit(as_date(date_to)))
    if employee is not None:
        head = head.where(F.col("empleado") == F.lit(employee))
    per_line_group = lines.groupBy(
        "legalizacion", charge_code("ot", "centrocosto", blank_centre_gives_c=True).alias("ot_cc")
    ).agg(F.sum(approved_amount("valorconfactura", "valorsinfactura")).alias("__v"))
    joined = _lines_with_reports(per_line_group, head, ["codigolegalizacion", "empleado", "fechaaplicacion"])
    grouped = joined.groupBy("codigolegalizacion", "empleado", "fechaaplicacion", "ot_cc").agg(
        whole_units(F.sum("__v")).alias("aprobado")
    )
    keyed = sequence_key(
        grouped,
        "codigolegalizacion",
        [F.col("ot_cc").asc_nulls_first(), F.col("fechaaplicacion").asc_nulls_last(), F.col("empleado").asc_nulls_first()],
        "llave",
    )
    return keyed.orderBy(
        F.asc_nulls_last("fechaaplicacion"), F.asc_nulls_last("codigolegalizacion"), F.asc_nulls_last("llave")
    ).select(
        F.col("codigolegalizacion").alias("radicado"),
        F.col("empleado").alias("documento_de_identidad"),
        "ot_cc",
        "aprobado",
        "llave",
    )


def posted_work_order_lines(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Line totals per (report, work order, centre, sub-centre) of posted reports.

    Keeps lines whose work order is not blank and whose report's upper-cased
    status is exactly CONTABILIZADO (no trimming). The shared input of both
    work-order reports.
    """
    per_group = (
        lines.where(~is_blank("ot"))
        .groupBy("legalizacion", "ot", "centrocosto", "subcentrocosto")
        .agg(F.sum(approved_amount("valorconfactura", "valorsinfactura")).alias("__v"))
    )
    posted = reports.where(posted_exact("estado"))
    return _lines_with_reports(per_group, posted, ["empleado", "nombreempleado", "codigolegalizacion"])


def work_order_costs(posted_lines: DataFrame) -> DataFrame:
    """Posted cost per (employee, work order, centre, sub-centre, report), rounded after summing."""
    keys = ["empleado", "ot", "centrocosto", "subcentrocosto", "codigolegalizacion"]
    return (
        posted_lines.groupBy(*keys)
        .agg(whole_units(F.sum("__v")).alias("valor_ot"))
        .orderBy(F.asc_nulls_last("codigolegalizacion"), F.asc_nulls_last("ot"))
        .select(
            integer_text("empleado").alias("documento_de_identidad"),
            F.col("ot").alias("ot_cc"),
            F.col("centrocosto").alias("centro_de_costo"),
            F.col("subcentrocosto").alias("sub_centro"),
            F.col("codigolegalizacion").alias("radicado"),
            "valor_ot",
        )
    )


def work_order_summary(posted_lines: DataFrame) -> DataFrame:
    """Posted expense per (raw name, employee, work order, centre, sub-centre, report)
    with ``llave`` = employee-work order-amount for reconciliation."""
    keys = ["nombreempleado", "empleado", "ot", "centrocosto", "subcentrocosto", "codigolegalizacion"]
    grouped = posted_lines.groupBy(*keys).agg(whole_units(F.sum("__v")).alias("aprobado"))
    return grouped.orderBy(F.asc_nulls_last("nombreempleado"), F.asc_nulls_last("codigolegalizacion")).select(
        F.upper("nombreempleado").alias("empleado"),
        "aprobado",
        F.col("ot").alias("ot_cc"),
        F.col("centrocosto").alias("cc"),
        F.col("subcentrocosto").alias("sub_centro"),
        integer_text("empleado").alias("cedula"),
        F.col("codigolegalizacion").alias("radicado"),
        F.concat(F.col("empleado"), F.lit("-"), F.col("ot"), F.lit("-"), F.col("aprobado").cast("string")).alias(
            "llave"
        ),
    )


def publish_work_order_reports(lines: DataFrame, reports: DataFrame, costs_path: str, summary_path: str) -> DataFrame:
    """Write both work-order reports from one read of the posted lines.

    The shared line totals are written once to the session's checkpoint folder
    and both reports read that copy, so they come from the same input even if
    the source tables change or an executor is lost between the two writes.
    Returns (reporte, filas) with the rows each write produced.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    shared = posted_work_order_lines(lines, reports).checkpoint()
    costs = publish(work_order_costs(shared), costs_path, ordered=True)
    summary = publish(work_order_summary(shared), summary_path, ordered=True)
    return spark.createDataFrame(
        [("work_order_costs", costs), ("work_order_summary", summary)], "reporte string, filas bigint"
    )


# Canned questions about expense reports and spend.


def reports_per_month(reports: DataFrame) -> DataFrame:
    """Reports per (year, Spanish month name); months sort as text, descending."""
    d = F.col("fechaaplicacion")
    return (
        reports.groupBy(F.year(d).alias("anio"), month_name_es(d).alias("mes"))
        .agg(F.count(F.lit(1)).alias("total_legalizaciones"))
        .orderBy(F.desc_nulls_first("anio"), F.desc_nulls_first("mes"))
    )


def spend_per_employee(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Spend per (employee, name as stored); a line with a NULL amount adds nothing."""
    per_report = lines.groupBy("legalizacion").agg(
        F.sum(F.col("valorconfactura") + F.col("valorsinfactura")).alias("__v")
    )
    joined = _lines_with_reports(per_report, reports, ["empleado", "nombreempleado"])
    return (
        joined.groupBy("empleado", "nombreempleado")
        .agg(F.sum("__v").cast(BIG_MONEY).alias("total_gastos"))
        .orderBy(F.desc_nulls_first("total_gastos"))
    )


def expense_lines_with_charge(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Each expense line with its report number, name, date, charge code and approved
    amount (NULL when either amount is NULL)."""
    joined = _lines_with_reports(lines, reports, ["codigolegalizacion", "nombreempleado", "fechaaplicacion"])
    return joined.select(
        F.col("codigolegalizacion").alias("radicado"),
        "nombreempleado",
        "fechaaplicacion",
        charge_code("ot", "centrocosto", blank_centre_gives_c=False).alias("ot_cc"),
        "categoria",
        (F.col("valorconfactura") + F.col("valorsinfactura")).alias("valor_aprobado"),
    ).orderBy(F.desc_nulls_first("fechaaplicacion"))


def reports_above_amount(reports: DataFrame, lines: DataFrame, amount: int = DEFAULT_REPORT_AMOUNT) -> DataFrame:
    """Report rows whose rounded approved line total exceeds ``amount``."""
    per_report = lines.groupBy("legalizacion").agg(
        whole_units(F.sum(approved_amount("valorconfactura", "valorsinfactura"))).alias("aprobado")
    ).where(F.col("aprobado") > F.lit(amount))
    joined = _lines_with_reports(
        per_report, reports, ["codigo", "codigolegalizacion", "empleado", "nombreempleado", "fechaaplicacion"]
    )
    return joined.select(
        "codigo",
        F.col("codigolegalizacion").alias("radicado"),
        "empleado",
        "nombreempleado",
        "fechaaplicacion",
        "aprobado",
    )


def top_spend_categories(lines: DataFrame, k: int = DEFAULT_TOP_CATEGORIES) -> DataFrame:
    """The ``k`` categories with the highest spend; ties by category, NULL last."""
    totals = lines.groupBy("categoria").agg(
        F.sum(approved_amount("valorconfactura", "valorsinfactura")).cast(BIG_MONEY).alias("total")
    )
    top = totals.orderBy(F.desc_nulls_last("total"), F.asc_nulls_last("categoria")).limit(k)
    # ``top`` holds at most k rows, so numbering them in one window is bounded.
    w = Window.orderBy(F.desc_nulls_last("total"), F.asc_nulls_last("categoria"))
    return top.select(F.row_number().over(w).cast("int").alias("posicion"), "categoria", "total")


# Runners: read the tables from a folder and run the job with its default parameters.


def _tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    t = read_tables(spark, source_dir, *names)
    return [t[n] for n in names]


def run_expense_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = _tables(spark, source_dir, "linealegalizacion", "legalizacion", "otviaticos")
    return published(expense_detail(*tables), "expense_detail", ordered=True)


def run_allocation_export(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = _tables(spark, source_dir, "linealegalizacion", "legalizacion")
    return published(allocation_export(*tables), "allocation_export", ordered=True)


def run_work_order_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = posted_work_order_lines(*_tables(spark, source_dir, "linealegalizacion", "legalizacion"))
    return published(work_order_costs(lines), "work_order_costs", ordered=True)


def run_work_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = posted_work_order_lines(*_tables(spark, source_dir, "linealegalizacion", "legalizacion"))
    return published(work_order_summary(lines), "work_order_summary", ordered=True)


def run_publish_work_order_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_work_order_reports(
        *_tables(spark, source_dir, "linealegalizacion", "legalizacion"),
        costs_path=output_path(spark, "reports", "work_order_costs"),
        summary_path=output_path(spark, "reports", "work_order_summary"),
    )


def run_reports_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports_per_month(*_tables(spark, source_dir, "legalizacion"))


def run_spend_per_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend_per_employee(*_tables(spark, source_dir, "legalizacion", "linealegalizacion"))


def run_expense_lines_with_charge(spark: SparkSession, source_dir: str) -> DataFrame:
    return expense_lines_with_charge(*_tables(spark, source_dir, "legalizacion", "linealegalizacion"))


def run_reports_above_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports_above_amount(*_tables(spark, source_dir, "legalizacion", "linealegalizacion"))


def run_top_spend_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_spend_categories(*_tables(spark, source_dir, "linealegalizacion"))
