"""Travel-advance ledger: account statements, balances and document lists.

Inputs are the ledger (``transaccionviaticos``: several signed postings per
document), the advances (``consignacion``) and the expense reports that settle
them (``legalizacion``). A ledger line names its document by number; the
employee's name and notes come from the advance with that number, else from
the report.

Filters of every statement: ``employee`` (exact ID), ``name`` (substring of the
name, case ignored, ``%`` and ``_`` are wildcards), ``date_from`` and
``date_to`` (whole days). Filters apply before the running balance, so a
statement that starts late starts from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    ADVANCE,
    EARLIEST_DATE,
    PENDING,
    POSTED,
    SETTLEMENT,
    SIGNED,
    area_of,
    at_midnight,
    dec,
    format_day,
    format_money,
    posted_substring,
    posted_trimmed,
    signed_movement,
)
from ledgerlake.operators.running import DEFAULT_CODE_BLOCK, running_total
from ledgerlake.operators.totals import report_totals
from ledgerlake.session import output_path
from ledgerlake.sources.sinks import publish_csv, published
from ledgerlake.sources.tables import read_tables

MONEY = "decimal(18,2)"
BIG_MONEY = "decimal(38,2)"
BEFORE_ALL_DATES = dt.date(1000, 1, 1)

STATEMENT_COLUMNS = (
    "codigo",
    "fecha_aplicacion",
    "cedula",
    "empleado",
    "radicado",
    "valor_consignacion",
    "valor_legalizacion",
    "saldo",
    "observaciones",
)


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def statement_filter(
    df: DataFrame,
    employee: str | None = None,
    name: str | None = None,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    date_col: str = "fechaaplicacion",
    employee_col: str = "cedula",
    name_col: str = "empleado",
) -> DataFrame:
    """Rows with a date in [date_from (default 1900-01-01), date_to + 1 day) and the optional
    employee and name filters. Unset filters add no predicate at all."""
    d = F.col(date_col)
    cond = d.isNotNull() & (d >= F.lit(as_date(date_from) or EARLIEST_DATE))
    if date_to is not None:
        cond = cond & (d < F.date_add(F.lit(as_date(date_to)), 1))
    if employee is not None:
        cond = cond & (F.col(employee_col) == F.lit(employee))
    if name is not None:
        cond = cond & F.col(name_col).ilike(f"%{name}%")
    return df.where(cond)


def _amount_if(cond: Column, amount: Column, dtype: str) -> Column:
    return F.when(cond, amount).otherwise(dec("0.00")).cast(dtype)


def _with_balance(rows: DataFrame, movement: Column, code_block: int) -> DataFrame:
    return running_total(
        rows.withColumn("__mov", movement),
        amount="__mov",
        account="cedula",
        order_date="fechaaplicacion",
        order_code="codigo",
        out="saldo",
        code_block=code_block,
    ).drop("__mov")


def _name_sources(advances: DataFrame, reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    adv = advances.select(
        F.col("codigoconsignacion").alias("__doc_c"),
        F.col("nombreempleado").alias("__name_c"),
        F.col("observaciones").alias("__obs_c"),
    )
    rep = reports.select(
        F.col("codigolegalizacion").alias("__doc_l"),
        F.col("nombreempleado").alias("__name_l"),
        F.col("observaciones").alias("__obs_l"),
    )
    return adv, rep


def _attach_names(ledger_rows: DataFrame, adv: DataFrame, rep: DataFrame) -> DataFrame:
    """Left-join lines to the advance and report lookups by document number.

    A line without a number matches nothing. Its join key is salted with its
    own line code (and a flag no lookup row carries), so however many such
    lines there are they spread over the join partitions instead of hashing to
    the one NULL lands on, and the input is still read in a single pass.
    """
    doc = F.col("numerodocumento")
    probe = ledger_rows.withColumn("__no_doc", doc.isNull())
    if "codigo" in ledger_rows.columns:
        probe = probe.withColumn("__key", F.coalesce(doc, F.col("codigo").cast("string")))
    else:
        probe = probe.withColumn("__key", doc)
    a = adv.withColumn("__no_doc_c", F.lit(False))
    r = rep.withColumn("__no_doc_l", F.lit(False))
    joined = probe.join(
        a, (F.col("__no_doc") == F.col("__no_doc_c")) & (F.col("__key") == F.col("__doc_c")), "left"
    ).join(r, (F.col("__no_doc") == F.col("__no_doc_l")) & (F.col("__key") == F.col("__doc_l")), "left")
    return (
        joined.drop("__no_doc", "__key", "__no_doc_c", "__no_doc_l")
        .withColumn("__name", F.coalesce("__name_c", "__name_l"))
        .withColumn("__obs", F.coalesce("__obs_c", "__obs_l"))
    )


def _ledger_statement_rows(named: DataFrame, amount_type: str) -> DataFrame:
    kind, value = F.col("tipodocumento"), F.col("valor")
    return named.select(
        F.col("codigo"),
        F.col("fechaaplicacion"),
        F.col("empleado").alias("cedula"),
        F.col("__name").alias("empleado"),
        F.col("numerodocumento").alias("radicado"),
        _amount_if(kind == ADVANCE, value, amount_type).alias("valor_consignacion"),
        _amount_if(kind == SETTLEMENT, value, amount_type).alias("valor_legalizacion"),
        F.col("__obs").alias("observaciones"),
    )


def _finish_statement(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fecha_aplicacion", at_midnight("fechaaplicacion")).select(*STATEMENT_COLUMNS)


def statement_by_line(
    ledger: DataFrame,
    advances: DataFrame,
    reports: DataFrame,
    employee: str | None = None,
    name: str | None = None,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    code_block: int = DEFAULT_CODE_BLOCK,
) -> DataFrame:
    """Statement with one row per ledger line and matching document row.

    Each line joins every advance and every report with its number, so a
    repeated document number repeats the line (and its amount).
    """
    adv, rep = _name_sources(advances, reports)
    lines = statement_filter(ledger, employee, None, date_from, date_to, employee_col="empleado")
    rows = _ledger_statement_rows(_attach_names(lines, adv, rep), MONEY)
    rows = statement_filter(rows, None, name, None, None)
    rows = _with_balance(rows, F.col("valor_consignacion") - F.col("valor_legalizacion"), code_block)
    return _finish_statement(rows)


def statement(
    ledger: DataFrame,
    advances: DataFrame,
    reports: DataFrame,
    employee: str | None = None,
    name: str | None = None,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    code_block: int = DEFAULT_CODE_BLOCK,
) -> DataFrame:
    """Statement with ledger lines collapsed per (date, employee, document, kind).

    The collapsed row keeps the smallest line code and sums the amounts.
    Documents are reduced to one row per number (largest name and largest
    notes, each on its own) before the join, so repeats never repeat a row.
    """
    lines = statement_filter(ledger, employee, None, date_from, date_to, employee_col="empleado")
    collapsed = lines.groupBy("fechaaplicacion", "empleado", "numerodocumento", "tipodocumento").agg(
        F.min("codigo").alias("codigo"), F.sum("valor").alias("valor")
    )
    adv = (
        advances.where(F.col("codigoconsignacion").isNotNull())
        .groupBy(F.col("codigoconsignacion").alias("__doc_c"))
        .agg(F.max("nombreempleado").alias("__name_c"), F.max("observaciones").alias("__obs_c"))
    )
    rep = (
        reports.where(F.col("codigolegalizacion").isNotNull())
        .groupBy(F.col("codigolegalizacion").alias("__doc_l"))
        .agg(F.max("nombreempleado").alias("__name_l"), F.max("observaciones").alias("__obs_l"))
    )
    if name is not None:
        rows = _ledger_statement_rows(_attach_names(collapsed, adv, rep), BIG_MONEY)
        rows = statement_filter(rows, None, name, None, None)
        rows = _with_balance(rows, F.col("valor_consignacion") - F.col("valor_legalizacion"), code_block)
        return _finish_statement(rows)
    # Without a name filter the names change neither the rows (one lookup row per
    # number) nor the balance, so they are attached after it: the balance's
    # bucket totals then never read the advance and report tables.
    unnamed = collapsed.select(
        "codigo",
        "fechaaplicacion",
        "empleado",
        "numerodocumento",
        "tipodocumento",
        "valor",
        F.lit(None).cast("string").alias("__name"),
        F.lit(None).cast("string").alias("__obs"),
    )
    rows = _with_balance(
        _ledger_statement_rows(unnamed, BIG_MONEY).drop("empleado", "observaciones"),
        F.col("valor_consignacion") - F.col("valor_legalizacion"),
        code_block,
    )
    named = _attach_names(rows.withColumnRenamed("radicado", "numerodocumento"), adv, rep)
    return _finish_statement(
        named.withColumnRenamed("numerodocumento", "radicado")
        .withColumn("empleado", F.col("__name"))
        .withColumn("observaciones", F.col("__obs"))
    )


def _documents(table: DataFrame, number_col: str, amount_col: str, kind: str) -> DataFrame:
    return table.select(
        "codigo",
        "fechaaplicacion",
        F.col("empleado").alias("cedula"),
        F.col("nombreempleado").alias("empleado"),
        F.col(number_col).alias("radicado"),
        F.col(amount_col).alias("__amount"),
        F.upper(F.trim(F.col("estado"))).alias("__status"),
        "observaciones",
        F.lit(kind).alias("__kind"),
    )


STATUS_COLUMNS = (
    ("contabilizado", POSTED),
    ("firmadas", SIGNED),
    ("pendientes", PENDING),
)


def statement_by_status(
    advances: DataFrame,
    reports: DataFrame,
    employee: str | None = None,
    name: str | None = None,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    code_block: int = DEFAULT_CODE_BLOCK,
) -> DataFrame:
    """Statement straight from the advance and report tables, one row per document row,
    with each amount split into posted / signed / pending columns.

    The balance counts every status, also those in no column (cancelled, NULL).
    Advance and report codes may coincide; such rows share a balance.
    """
    rows = _documents(advances, "codigoconsignacion", "valor", ADVANCE).unionByName(
        _documents(reports, "codigolegalizacion", "valortotal", SETTLEMENT)
    )
    rows = statement_filter(rows, employee, name, date_from, date_to)
    is_adv, amount = F.col("__kind") == ADVANCE, F.col("__amount")
    split = []
    for suffix, status in STATUS_COLUMNS:
        in_status = F.col("__status") == status
        split.append(_amount_if(is_adv & in_status, amount, MONEY).alias(f"valor_consignacion_{suffix}"))
        split.append(_amount_if(~is_adv & in_status, amount, MONEY).alias(f"valor_legalizacion_{suffix}"))
    rows = rows.select("*", *split)
    movement = F.when(is_adv, amount).otherwise(-amount)
    rows = _with_balance(rows, movement, code_block)
    ordered = [f"valor_{k}_{s}" for s, _ in STATUS_COLUMNS for k in ("consignacion", "legalizacion")]
    return rows.select(
        "codigo",
        at_midnight("fechaaplicacion").alias("fecha_aplicacion"),
        "cedula",
        "empleado",
        "radicado",
        *ordered,
        "saldo",
        "observaciones",
    )


def _collapsed_posted(table: DataFrame, number_col: str, amount_col: str, kind: str) -> DataFrame:
    return (
        table.where(posted_trimmed("estado"))
        .groupBy("fechaaplicacion", "empleado", number_col)
        .agg(
            F.min("codigo").alias("codigo"),
            F.sum(amount_col).alias("__amount"),
            F.max("nombreempleado").alias("__name"),
            F.max("observaciones").alias("observaciones"),
        )
        .select(
            "codigo",
            "fechaaplicacion",
            F.col("empleado").alias("cedula"),
            F.col("__name").alias("empleado"),
            F.col(number_col).alias("radicado"),
            "__amount",
            "observaciones",
            F.lit(kind).alias("__kind"),
        )
    )


def posted_statement(
    advances: DataFrame,
    reports: DataFrame,
    employee: str | None = None,
    name: str | None = None,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    code_block: int = DEFAULT_CODE_BLOCK,
) -> DataFrame:
    """Statement of posted advances and posted reports only, each table collapsed per
    (date, employee, document number) before stacking."""
    rows = _collapsed_posted(advances, "codigoconsignacion", "valor", ADVANCE).unionByName(
        _collapsed_posted(reports, "codigolegalizacion", "valortotal", SETTLEMENT)
    )
    rows = statement_filter(rows, employee, name, date_from, date_to)
    is_adv, amount = F.col("__kind") == ADVANCE, F.col("__amount")
    rows = rows.select(
        "*",
        _amount_if(is_adv, amount, BIG_MONEY).alias("valor_consignacion"),
        _amount_if(~is_adv, amount, BIG_MONEY).alias("valor_legalizacion"),
    )
    rows = _with_balance(rows, F.col("valor_consignacion") - F.col("valor_legalizacion"), code_block)
    return _finish_statement(rows)


def statement_totals(statement_rows: DataFrame) -> DataFrame:
    """Row count and advance / settlement totals over a statement's rows."""
    return report_totals(
        statement_rows,
        {
            "total_consignacion": ("valor_consignacion", BIG_MONEY),
            "total_legalizacion": ("valor_legalizacion", BIG_MONEY),
        },
    )


def status_statement_totals(statement_rows: DataFrame) -> DataFrame:
    """Row count and the six status-column totals over a statement by status."""
    sums = {}
    for suffix, _ in STATUS_COLUMNS:
        for kind in ("consignacion", "legalizacion"):
            sums[f"total_{kind}_{suffix}"] = (f"valor_{kind}_{suffix}", BIG_MONEY)
    ordered = {k: sums[k] for k in [f"total_{k}_{s}" for s, _ in STATUS_COLUMNS for k in ("consignacion", "legalizacion")]}
    return report_totals(statement_rows, ordered)


def document_index(advances: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per document number: how many advance and report rows carry it and
    the names they hold, enough to reproduce a line-to-document fan-out join exactly
    without materialising it."""
    adv = advances.where(F.col("codigoconsignacion").isNotNull()).select(
        F.col("codigoconsignacion").alias("doc"),
        F.lit(1).alias("n_c"),
        F.col("nombreempleado").alias("name_c"),
        F.col("nombreempleado").isNull().cast("int").alias("null_c"),
        F.lit(0).alias("n_l"),
        F.lit(None).cast("string").alias("name_l"),
    )
    rep = reports.where(F.col("codigolegalizacion").isNotNull()).select(
        F.col("codigolegalizacion").alias("doc"),
        F.lit(0).alias("n_c"),
        F.lit(None).cast("string").alias("name_c"),
        F.lit(0).alias("null_c"),
        F.lit(1).alias("n_l"),
        F.col("nombreempleado").alias("name_l"),
    )
    return (
        adv.unionByName(rep)
        .groupBy("doc")
        .agg(
            F.sum("n_c").alias("n_c"),
            F.max("name_c").alias("name_c"),
            F.max("null_c").alias("null_c"),
            F.sum("n_l").alias("n_l"),
            F.max("name_l").alias("name_l"),
        )
        .select(
            "doc",
            (F.greatest(F.col("n_c"), F.lit(1)) * F.greatest(F.col("n_l"), F.lit(1))).alias("fanout"),
            # largest of (advance name, else report name) over the joined row pairs
            F.greatest(
                F.col("name_c"),
                F.when((F.col("n_c") == 0) | (F.col("null_c") == 1), F.col("name_l")),
            ).alias("name"),
        )
    )


def _weighted_movements(ledger: DataFrame, index: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Per (employee, document, extra keys): the summed movement times the fan-out of
    the document join, and the name that join would give."""
    per_doc = ledger.groupBy("empleado", "numerodocumento", *extra_keys).agg(
        F.sum(signed_movement("tipodocumento", "valor")).alias("__mov")
    )
    return times_documents(per_doc, index, extra_keys)


def times_documents(per_doc: DataFrame, index: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Movements per (employee, document, extra keys) times the fan-out of the document join, with its name."""
    return per_doc.join(index, per_doc["numerodocumento"] == index["doc"], "left").select(
        "empleado",
        *extra_keys,
        (F.col("__mov") * F.coalesce(F.col("fanout"), F.lit(1)).cast("decimal(20,0)")).alias("__mov"),
        F.col("name"),
    )


def balances_as_of(
    ledger: DataFrame, advances: DataFrame, reports: DataFrame, cut: dt.date | str
) -> DataFrame:
    """Balance of every employee account at ``cut`` over all history (no lower bound).

    Same as summing the signed lines joined to every advance and report with
    their number (a repeated number multiplies its line), computed on
    per-document aggregates so no row is multiplied out.
    """
    lines = ledger.where(F.col("fechaaplicacion") <= F.lit(as_date(cut)))
    return account_balances(_weighted_movements(lines, document_index(advances, reports), []))


def account_balances(moves: DataFrame) -> DataFrame:
    """Sum weighted movements per account, with the largest name."""
    return moves.groupBy("empleado").agg(
        F.max("name").alias("nombre"), F.sum("__mov").cast(BIG_MONEY).alias("saldo")
    ).select(F.col("empleado").alias("cedula"), F.col("nombre").alias("empleado"), "saldo")


def balances_total_as_of(balances: DataFrame) -> DataFrame:
    """Number of accounts and total outstanding balance over a balances_as_of result."""
    return balances.agg(
        F.count(F.lit(1)).alias("cuentas"),
        F.coalesce(F.sum("saldo"), F.lit(0)).cast(BIG_MONEY).alias("saldo_total"),
    )


def _month_end(d: dt.date) -> dt.date:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def balances_by_month_end(
    ledger: DataFrame,
    advances: DataFrame,
    reports: DataFrame,
    first_month: dt.date | str,
    last_month: dt.date | str,
) -> DataFrame:
    """Balance of every account at each month end from ``first_month`` to ``last_month``.

    Lines are summed per (account, month bucket) - everything up to the first
    month end in one bucket - then a window over each account's few monthly
    rows accumulates them. An account appears from its first month with a
    line, and in every later month of the range.
    """
    first_cut = _month_end(as_date(first_month))
    last_cut = _month_end(as_date(last_month))
    d = F.col("fechaaplicacion")
    lines = ledger.where(d <= F.lit(last_cut)).withColumn(
        "__cut", F.when(d <= F.lit(first_cut), F.lit(first_cut)).otherwise(F.last_day(d))
    )
    moves = _weighted_movements(lines, document_index(advances, reports), ["__cut"])
    monthly = moves.groupBy("empleado", "__cut").agg(F.sum("__mov").alias("__mov"))
    starts = monthly.groupBy("empleado").agg(F.min("__cut").alias("__first"))
    months = starts.select(
        "empleado",
        F.explode(
            F.sequence(
                F.trunc("__first", "month"), F.lit(last_cut.replace(day=1)), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("__m"),
    ).select("empleado", F.last_day("__m").alias("fecha_corte"))
    grid = months.join(
        monthly,
        months["empleado"].eqNullSafe(monthly["empleado"]) & (months["fecha_corte"] == monthly["__cut"]),
        "left",
    ).select(months["empleado"], "fecha_corte", "__mov")
    upto = Window.partitionBy("empleado").orderBy("fecha_corte").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        F.col("empleado").alias("cedula"),
        "fecha_corte",
        F.sum("__mov").over(upto).cast(BIG_MONEY).alias("saldo"),
    )


def employee_names(ledger: DataFrame, advances: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct raw names of the documents the ledger lines point to (advance name, else
    report name), blanks dropped, sorted in binary order."""
    docs = ledger.select("numerodocumento").where(F.col("numerodocumento").isNotNull()).distinct()
    adv, rep = _name_sources(advances, reports)
    named = _attach_names(docs, adv, rep)
    return (
        named.select(F.col("__name").alias("empleado"))
        .where(F.trim(F.col("empleado")) != "")
        .distinct()
        .orderBy("empleado")
    )


def advances_list(advances: DataFrame) -> DataFrame:
    """Every advance with employee, document number and amount, as stored."""
    return advances.select(
        F.col("empleado").alias("cedula"),
        F.col("nombreempleado").alias("empleado"),
        F.col("codigoconsignacion").alias("contrato"),
        F.col("valor").alias("consignacion"),
    )


def repeated_document_numbers(advances: DataFrame, reports: DataFrame) -> DataFrame:
    """Document numbers carried by more than one advance or report row."""
    adv = advances.select(
        F.col("codigoconsignacion").alias("radicado"), F.lit(1).alias("c"), F.lit(0).alias("l")
    )
    rep = reports.select(
        F.col("codigolegalizacion").alias("radicado"), F.lit(0).alias("c"), F.lit(1).alias("l")
    )
    return (
        adv.unionByName(rep)
        .where(F.col("radicado").isNotNull())
        .groupBy("radicado")
        .agg(F.sum("c").cast("long").alias("n_consignacion"), F.sum("l").cast("long").alias("n_legalizacion"))
        .where(F.col("n_consignacion") + F.col("n_legalizacion") > 1)
    )


def formatted_statement(statement_rows: DataFrame) -> DataFrame:
    """A statement as display text: dd/mm/yyyy dates, $1,234,567 amounts, NULL as ''."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    return statement_rows.select(
        F.coalesce(F.col("codigo").cast("string"), F.lit("")).alias("codigo"),
        format_day("fecha_aplicacion").alias("fecha_aplicacion"),
        text("cedula").alias("cedula"),
        text("empleado").alias("empleado"),
        text("radicado").alias("radicado"),
        format_money("valor_consignacion").alias("valor_consignacion"),
        format_money("valor_legalizacion").alias("valor_legalizacion"),
        format_money("saldo").alias("saldo"),
        text("observaciones").alias("observaciones"),
    )


# Ageing of unsettled advances.

# Age bands in days, inclusive upper bounds; a last band takes everything older.
AGE_BANDS = ((30, "saldo_0_30"), (60, "saldo_31_60"), (90, "saldo_61_90"))
OLDEST_BAND = "saldo_mas_90"


def advance_ageing(ledger: DataFrame, cut: dt.date | str, code_block: int = DEFAULT_CODE_BLOCK) -> DataFrame:
    """Outstanding advance balance of every account at ``cut``, split by the age of
    the advances it is made of.

    Ledger lines up to ``cut`` of kind exactly CONSIGNACION (+) and LEGALIZACION
    (-), NULL amounts ignored. Settlements pay off the oldest advances first
    (by date, then line code): an advance is outstanding for the part of the
    running advance total, in that order, that exceeds all settlements. Each
    outstanding part falls in the band of its age in days at ``cut``: 0-30,
    31-60, 61-90, over 90. ``saldo`` is advances minus settlements, so it is
    negative when more was settled than advanced (then every band is 0). A
    negative advance line adds nothing to a band but lowers the running total.
    One row per account with at least one such line.
    """
    cut_d = as_date(cut)
    d, kind = F.col("fechaaplicacion"), F.col("tipodocumento")
    lines = ledger.where(
        d.isNotNull() & (d <= F.lit(cut_d)) & F.col("valor").isNotNull() & kind.isin(ADVANCE, SETTLEMENT)
    )
    # All settlements of an account become one negative row before its first advance,
    # so the running total is already what they leave open.
    is_advance = kind == ADVANCE
    movements = (
        lines.select(
            "empleado",
            F.when(is_advance, d).otherwise(F.lit(BEFORE_ALL_DATES)).alias("fechaaplicacion"),
            F.when(is_advance, F.col("codigo")).otherwise(F.lit(0)).alias("codigo"),
            F.when(is_advance, F.col("valor")).otherwise(-F.col("valor")).alias("valor"),
        )
        .groupBy("empleado", "fechaaplicacion", "codigo")
        .agg(F.sum("valor").alias("__amount"))
    )
    running = running_total(
        movements, amount="__amount", account="empleado", order_date="fechaaplicacion", order_code="codigo",
        out="__open", code_block=code_block,
    )
    age = F.datediff(F.lit(cut_d), F.col("fechaaplicacion"))
    outstanding = F.when(
        F.col("fechaaplicacion") > F.lit(BEFORE_ALL_DATES), F.greatest(F.least("__open", "__amount"), F.lit(0))
    ).otherwise(0)
    band_aggs, lower = [], None
    for upper, name in AGE_BANDS:
        in_band = (age <= upper) if lower is None else ((age > lower) & (age <= upper))
        band_aggs.append(F.sum(F.when(in_band, outstanding).otherwise(0)).cast(BIG_MONEY).alias(name))
        lower = upper
    band_aggs.append(F.sum(F.when(age > lower, outstanding).otherwise(0)).cast(BIG_MONEY).alias(OLDEST_BAND))
    return running.groupBy(F.col("empleado").alias("cedula")).agg(
        *band_aggs, F.sum("__amount").cast(BIG_MONEY).alias("saldo")
    )


# Canned questions over the advance and report tables.


def advance_count(advances: DataFrame) -> DataFrame:
    return advances.agg(F.count(F.lit(1)).alias("total"))


def advances_per_area(advances: DataFrame) -> DataFrame:
    return advances.groupBy(area_of("codigoconsignacion").alias("area")).agg(
        F.count(F.lit(1)).alias("total")
    )


def distinct_areas(advances: DataFrame) -> DataFrame:
    return advances.select(area_of("codigoconsignacion").alias("area")).distinct()


def advances_per_employee(advances: DataFrame, posted_only: bool = True) -> DataFrame:
    rows = advances.where(posted_substring("estado")) if posted_only else advances
    return (
        rows.groupBy("empleado", "nombreempleado")
        .agg(F.sum("valor").cast(BIG_MONEY).alias("total_consignaciones"))
        .orderBy(F.desc_nulls_last("total_consignaciones"))
    )


def monthly_trend(advances: DataFrame, reports: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Advances and reports in the month of ``as_of`` and the two months before:
    one scan of each table with conditional aggregates, one row per month."""
    ref = as_date(as_of) or dt.date.today()
    m2 = ref.replace(day=1)
    m1 = (m2 - dt.timedelta(days=1)).replace(day=1)
    m0 = (m1 - dt.timedelta(days=1)).replace(day=1)
    months = (m0, m1, m2)
    after = (m2 + dt.timedelta(days=31)).replace(day=1)
    in_range = (F.col("fechaaplicacion") >= F.lit(m0)) & (F.col("fechaaplicacion") < F.lit(after))
    rows = advances.where(in_range).select(
        F.lit(True).alias("__adv"), F.trunc("fechaaplicacion", "month").alias("__m"), F.col("valor").alias("__v")
    ).unionByName(
        reports.where(in_range).select(
            F.lit(False).alias("__adv"),
            F.trunc("fechaaplicacion", "month").alias("__m"),
            F.col("valortotal").alias("__v"),
        )
    )
    aggs = []
    for i, m in enumerate(months):
        for tag, is_adv in (("c", True), ("l", False)):
            hit = (F.col("__m") == F.lit(m)) & (F.col("__adv") == F.lit(is_adv))
            aggs.append(F.count_if(hit).alias(f"n{tag}{i}"))
            aggs.append(F.coalesce(F.sum(F.when(hit, F.col("__v"))), F.lit(0)).cast(BIG_MONEY).alias(f"v{tag}{i}"))
    one = rows.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("mes_inicio"),
                        F.col(f"nc{i}").alias("consignaciones"),
                        F.col(f"vc{i}").alias("valor_consignaciones"),
                        F.col(f"nl{i}").alias("legalizaciones"),
                        F.col(f"vl{i}").alias("valor_legalizaciones"),
                    )
                    for i, m in enumerate(months)
                ]
            )
        )
    )


def top_advance_employee(advances: DataFrame, year: int | None = None) -> DataFrame:
    """The employee with the most advances in ``year`` (ties: lowest ID, NULL last)."""
    y = year or dt.date.today().year
    return (
        advances.where((F.col("fechaaplicacion") >= F.lit(dt.date(y, 1, 1))) & (F.col("fechaaplicacion") <= F.lit(dt.date(y, 12, 31))))
        .groupBy("empleado")
        .agg(F.max("nombreempleado").alias("nombreempleado"), F.count(F.lit(1)).alias("consignaciones"))
        .orderBy(F.desc("consignaciones"), F.asc_nulls_last("empleado"))
        .limit(1)
    )


# Runners: read the tables from a folder and run the job with its default parameters.

LEDGER_TABLES = ("transaccionviaticos", "consignacion", "legalizacion")

# Parameters the runners use for jobs whose contract needs a date.
DEFAULT_CUT = dt.date(2025, 6, 30)
DEFAULT_FIRST_MONTH = dt.date(2025, 1, 1)
DEFAULT_LAST_MONTH = dt.date(2025, 12, 1)


def _ledger(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = read_tables(spark, source_dir, *LEDGER_TABLES)
    return t["transaccionviaticos"], t["consignacion"], t["legalizacion"]


def _docs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    t = read_tables(spark, source_dir, "consignacion", "legalizacion")
    return t["consignacion"], t["legalizacion"]


def run_statement_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(statement_by_line(*_ledger(spark, source_dir)), "statement_by_line")


def run_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(statement(*_ledger(spark, source_dir)), "statement")


def run_statement_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(statement_by_status(*_docs(spark, source_dir)), "statement_by_status")


def run_posted_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(posted_statement(*_docs(spark, source_dir)), "posted_statement")


def run_statement_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement_totals(statement(*_ledger(spark, source_dir)))


def run_posted_statement_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement_totals(posted_statement(*_docs(spark, source_dir)))


def run_status_statement_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_statement_totals(statement_by_status(*_docs(spark, source_dir)))


def run_advance_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    return advance_ageing(_ledger(spark, source_dir)[0], cut=DEFAULT_CUT)


def run_balances_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(balances_as_of(*_ledger(spark, source_dir), cut=DEFAULT_CUT), "balances_as_of")


def run_balances_total_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances_total_as_of(balances_as_of(*_ledger(spark, source_dir), cut=DEFAULT_CUT))


def run_balances_by_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances_by_month_end(*_ledger(spark, source_dir), DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH)


def run_employee_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return employee_names(*_ledger(spark, source_dir))


def run_advances(spark: SparkSession, source_dir: str) -> DataFrame:
    return advances_list(_docs(spark, source_dir)[0])


def run_repeated_document_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_document_numbers(*_docs(spark, source_dir))


def run_formatted_statement_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the statement as a CSV export and return its text."""
    rows = formatted_statement(run_statement(spark, source_dir))
    publish_csv(rows, output_path(spark, "reports", "formatted_statement"))
    return rows


def run_advance_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return advance_count(_docs(spark, source_dir)[0])


def run_advances_per_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return advances_per_area(_docs(spark, source_dir)[0])


def run_distinct_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_areas(_docs(spark, source_dir)[0])


def run_advances_per_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return advances_per_employee(_docs(spark, source_dir)[0])


def run_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_trend(*_docs(spark, source_dir))


def run_top_advance_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_advance_employee(_docs(spark, source_dir)[0])


def publish_statement_csv(rows: DataFrame, path: str) -> int:
    """Write a formatted statement as CSV with a header, NULL as an empty field."""
    return publish_csv(formatted_statement(rows), path)
