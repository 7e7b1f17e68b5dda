"""Cost-order worksheets: header detection, name cleaning, typed cost table,
after-sales mapping, priority merge, load audit and column profiles.

Input is one row per physical worksheet row (``cost_sheet_rows``: file,
sheet, row_no, cells as text). Two kinds of sheet feed the cost table:

- primary sheets (``MOVIMIENTO_ORDENES``): a few preamble rows, a header row
  found by keywords, then data rows whose columns are matched by cleaned name;
- secondary sheets (``INFO_POSTVENTA``): header on row 3, data cells taken by
  fixed position and mapped onto the same 30 cost columns.

All cell work is done with Spark's array expressions (``exists``,
``aggregate``, ``get``) inside the JVM. Headers are looked for in the first 20
rows of a sheet only. What is found, one small row per sheet, is written once;
data rows meet it in a join and are never gathered by sheet, so a sheet holding
a large share of the rows stays spread over many tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import exact_integer, parse_currency
from ledgerlake.operators.merge import priority_merge
from ledgerlake.operators.quantiles import exact_quantiles
from ledgerlake.sources.sinks import published, stored
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workbooks import decode_workbooks

log = logging.getLogger(__name__)

PRIMARY_SHEET = "MOVIMIENTO_ORDENES"
SECONDARY_SHEET = "INFO_POSTVENTA"
SECONDARY_HEADER_ROW = 3
PRIMARY_SOURCE = "BASE_GENERAL"
SECONDARY_SOURCE = "POSTVENTA"

# Words that mark the header row of a primary sheet; two of them must occur.
HEADER_KEYWORDS = ("ORDEN", "VR. CONTRATADO", "DESCRIPCION", "OP")
HEADER_MIN_MATCHES = 2
HEADER_SEARCH_ROWS = 20

# Header texts that mean "no name".
EMPTY_NAMES = ("", "None", "nan", "null")

# The 30 columns of the cost table, in load order, as cleaned header names.
COST_COLUMNS = (
    "op",
    "orden",
    "orden_vieja_nueva",
    "clasificacion_de_la_orden",
    "cc",
    "scc",
    "b",
    "especialidad",
    "cod_uen",
    "uen",
    "sub_indice",
    "estado",
    "apertura_siigo",
    "cierre_siigo",
    "descripcion_producto_terminado",
    "codigo_pp",
    "codigo_pt",
    "categoria_sub_indice",
    "cliente",
    "ubicaci_n",
    "estado_base_contrato",
    "apertura_base_contratos",
    "cierre_base_contratos",
    "ingeniero",
    "ot_planta",
    "nit",
    "uen_fact",
    "vr_contratado",
    "descripcion",
    "cajas_menores",
)
MONEY_COLUMNS = ("vr_contratado", "cajas_menores")

# After-sales cells by position (from 0) and the cost column each one fills.
SECONDARY_POSITIONS = {
    "orden": 2,
    "cliente": 4,
    "ubicaci_n": 5,
    "clasificacion_de_la_orden": 7,
    "cc": 8,
    "scc": 9,
    "sub_indice": 10,
    "apertura_siigo": 12,
    "cierre_siigo": 13,
    "vr_contratado": 15,
}
SECONDARY_WIDTH = 16

# Derived after-sales codes: sub-centre 20 -> '31', 10 -> '30'; orders up to 17000 belong to 'ADN'.
SUB_CENTRE_CODES = {20: "31", 10: "30"}
ADN_LAST_ORDER = 17000
ADN = "ADN"

def _has_text(cells: Column) -> Column:
    """At least one cell that is neither NULL nor empty."""
    return F.exists(cells, lambda c: c.isNotNull() & (c != ""))


def _contains_keyword(keyword: str):
    """Cell test: the upper-cased cell contains ``keyword`` (a NULL cell never does)."""
    return lambda c: F.coalesce(F.upper(c).contains(keyword), F.lit(False))


def sheet_starts(rows: DataFrame, keywords: tuple[str, ...] = HEADER_KEYWORDS) -> DataFrame:
    """Per sheet: its first row number and the rows its header can be in, with their cells.

    Cells are read from the first 20 rows of each sheet only, which the scan
    filters. A sheet with nothing written there, normally none, also gets its
    first row and its first row with text. The result has one small row per
    sheet and is written once, so that the planner knows its size.
    """
    hits = sum(F.exists("cells", _contains_keyword(k)).cast("int") for k in keywords)
    row = F.struct("row_no", (hits >= HEADER_MIN_MATCHES).alias("is_header"), _has_text(F.col("cells")).alias("has_text"), "cells")
    sheets = rows.groupBy("file", "sheet").agg(F.min("row_no").alias("first_no"))
    early = rows.where(F.col("row_no") <= HEADER_SEARCH_ROWS).groupBy("file", "sheet").agg(F.collect_list(row).alias("top"))
    starts = stored(sheets.join(early, ["file", "sheet"], "left"), "sheet-starts")

    late = starts.where(F.coalesce(~F.exists("top", lambda r: r["has_text"]), F.lit(True)))
    if late.isEmpty():
        return starts
    wanted = rows.where(F.col("row_no") > HEADER_SEARCH_ROWS).join(late.select("file", "sheet", "first_no"), ["file", "sheet"])
    plain = F.struct("row_no", F.lit(False).alias("is_header"), _has_text(F.col("cells")).alias("has_text"), "cells")
    firsts = wanted.groupBy("file", "sheet").agg(
        F.array_compact(F.array(F.min(F.when(F.col("row_no") == F.col("first_no"), plain)),
                                F.min(F.when(_has_text(F.col("cells")), plain)))).alias("later"))
    empty = F.array().cast(starts.schema["top"].dataType)
    top = F.concat(F.coalesce("top", empty), F.coalesce("later", empty))
    return stored(starts.join(firsts, ["file", "sheet"], "left").withColumn("top", top).drop("later"), "sheet-starts")


def sheet_header_rows(rows: DataFrame, keywords: tuple[str, ...] = HEADER_KEYWORDS, starts: DataFrame | None = None) -> DataFrame:
    """Header row of every sheet: the first of its first 20 rows where two or more
    keywords each occur in some upper-cased cell; the sheet's first row (and
    ``found`` false) when none does."""
    starts = sheet_starts(rows, keywords) if starts is None else starts
    hit = F.array_min(F.transform(F.filter("top", lambda r: r["is_header"]), lambda r: r["row_no"]))
    return starts.select("file", "sheet", F.coalesce(hit, "first_no").alias("header_row"), hit.isNotNull().alias("found"))


def sheets_without_header(rows: DataFrame, primary_sheet: str = PRIMARY_SHEET, starts: DataFrame | None = None) -> DataFrame:
    """Every primary sheet in which no header row was found, with the row used instead."""
    primary = rows.where(F.col("sheet") == primary_sheet)
    starts = sheet_starts(primary) if starts is None else starts.where(F.col("sheet") == primary_sheet)
    return _table_headers(starts).where(~F.col("found")).select("file", "sheet", "header_row")


def clean_header_name(cell: Column) -> Column:
    """One header text as a snake-case column name.

    NULL, empty, 'None', 'nan' and 'null' give 'col'; every character outside
    A-Z, a-z, 0-9 becomes '_' (accented letters too), '_' is stripped from both
    ends ('col' if nothing is left); then the name is lower-cased, runs outside
    a-z0-9 collapse to one '_' and '_' is stripped again.
    """
    t = F.trim(cell)
    sanitized = F.regexp_replace(F.regexp_replace(t, r"[^A-Za-z0-9]", "_"), r"^_+|_+$", "")
    named = F.when(t.isNull() | t.isin(*EMPTY_NAMES), F.lit("col")).when(sanitized == "", F.lit("col")).otherwise(
        sanitized
    )
    snake = F.regexp_replace(F.regexp_replace(F.lower(F.trim(named)), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    return snake


def deduplicate_names(names: Column) -> Column:
    """In position order, a name already given to an earlier position gets the first
    free suffix '_1', '_2', ... ('cc', 'cc', 'cc' -> 'cc', 'cc_1', 'cc_2').

    A fold over the array; n names never need more than n suffixes, so the
    candidates are '_1' .. '_n'.
    """

    def step(taken: Column, name: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(taken) + 1), lambda k: F.concat(name, F.lit("_"), k.cast("string"))
        )
        free = F.filter(candidates, lambda c: ~F.array_contains(taken, c))
        chosen = F.when(F.array_contains(taken, name), F.element_at(free, 1)).otherwise(name)
        return F.concat(taken, F.array(chosen))

    return F.aggregate(names, F.array().cast("array<string>"), step)


def _names(cells: Column) -> Column:
    return deduplicate_names(F.transform(cells, clean_header_name))


def _cells_at(row_no: Column) -> Column:
    return F.get(F.filter("top", lambda r: r["row_no"] == row_no), F.lit(0))["cells"]


def _table_headers(starts: DataFrame) -> DataFrame:
    """Per sheet the header of its cost table: the first row after the first one with
    text that holds two keywords, within the first 20 rows; else that first row itself.

    A title above the table can hold keywords too, so it is never taken for the header
    when a later row qualifies.
    """
    first = F.array_min(F.transform(F.filter("top", lambda r: r["has_text"]), lambda r: r["row_no"]))
    hit = F.array_min(F.transform(F.filter("top", lambda r: r["is_header"] & (r["row_no"] > F.col("first_text"))), lambda r: r["row_no"]))
    return starts.withColumn("first_text", first).where(F.col("first_text").isNotNull()).select(
        "file", "sheet", F.coalesce(hit, "first_text").alias("header_row"), hit.isNotNull().alias("found"), "top")


def sheet_columns(rows: DataFrame, primary_sheet: str = PRIMARY_SHEET, starts: DataFrame | None = None) -> DataFrame:
    """Cleaned, de-duplicated header names of every sheet, one row per header cell."""
    starts = sheet_starts(rows) if starts is None else starts
    header = F.when(F.col("sheet") == primary_sheet, F.col("header_row")).otherwise(SECONDARY_HEADER_ROW)
    named = starts.join(sheet_header_rows(rows, starts=starts), ["file", "sheet"]).select(
        "file", "sheet", _names(_cells_at(header)).alias("__names"))
    return named.select("file", "sheet", F.posexplode("__names").alias("position", "name")).select(
        "file", "sheet", F.col("position").cast("int").alias("position"), "name"
    )


def missing_sheet_columns(rows: DataFrame, primary_sheet: str = PRIMARY_SHEET, starts: DataFrame | None = None) -> DataFrame:
    """Expected cost columns absent from each primary sheet's cleaned header."""
    starts = sheet_starts(rows.where(F.col("sheet") == primary_sheet)) if starts is None else starts
    sheets = starts.where(F.col("sheet") == primary_sheet).select("file", "sheet")
    expected = sheets.select("file", "sheet", F.explode(F.array(*[F.lit(c) for c in COST_COLUMNS])).alias("column_name"))
    have = sheet_columns(rows, primary_sheet, starts).where(F.col("sheet") == primary_sheet).select(
        "file", "sheet", F.col("name").alias("column_name")
    )
    return expected.join(have, ["file", "sheet", "column_name"], "left_anti")


def rows_under_headers(rows: DataFrame, primary_sheet: str = PRIMARY_SHEET, starts: DataFrame | None = None) -> DataFrame:
    """Rows of the primary sheets below the detected header with some non-empty cell, for :func:`under_header`."""
    primary = rows.where(F.col("sheet") == primary_sheet)
    starts = sheet_starts(primary) if starts is None else starts.where(F.col("sheet") == primary_sheet)
    positions = F.struct(*[(F.array_position("__names", F.lit(name)) - 1).cast("int").alias(name) for name in COST_COLUMNS])
    # One small row per sheet, read back from storage: the planner broadcasts it while
    # it is under the threshold, and then no row with cells is shuffled.
    layout = _table_headers(starts).withColumn("__names", _names(_cells_at(F.col("header_row")))).select(
        "file", "sheet", "header_row", positions.alias("__pos"))
    return primary.join(layout, ["file", "sheet"]).where((F.col("row_no") > F.col("header_row")) & _has_text(F.col("cells")))


def under_header(name: str, cells: str = "cells") -> Column:
    """The element of ``cells`` under the cost column ``name`` of the header: NULL when the sheet lacks it or the row is shorter."""
    return F.get(F.col(cells), F.col(f"__pos.{name}"))


def _cost_column(name: str) -> Column:
    return (parse_currency(under_header(name)) if name in MONEY_COLUMNS else under_header(name)).alias(name)


def clean_orders(rows: DataFrame, primary_sheet: str = PRIMARY_SHEET, starts: DataFrame | None = None) -> DataFrame:
    """Typed 30-column cost table from the primary sheets.

    Every row below the detected header with some non-empty cell, repeats and
    TOTAL rows included. Each cost column takes the cell under its cleaned
    header name (NULL when the sheet lacks it or the row is shorter); the two
    money columns are parsed from currency text.
    """
    return rows_under_headers(rows, primary_sheet, starts).select(*map(_cost_column, COST_COLUMNS))


def secondary_orders_mapped(rows: DataFrame, secondary_sheet: str = SECONDARY_SHEET) -> DataFrame:
    """After-sales rows mapped onto the cost columns, with derived codes, tagged POSTVENTA."""
    data = rows.where(
        (F.col("sheet") == secondary_sheet) & (F.col("row_no") > SECONDARY_HEADER_ROW) & _has_text(F.col("cells"))
    )
    firsts = data.select(F.slice("cells", 1, SECONDARY_WIDTH).alias("__c"))

    def at(name: str) -> Column:
        return F.get(F.col("__c"), F.lit(SECONDARY_POSITIONS[name]))

    scc, orden = exact_integer(at("scc")), exact_integer(at("orden"))
    b = None
    for value, code in SUB_CENTRE_CODES.items():
        b = (F.when(scc == value, F.lit(code)) if b is None else b.when(scc == value, F.lit(code)))
    derived = {
        "b": b,
        "uen": F.when(orden <= ADN_LAST_ORDER, F.lit(ADN)),
        "vr_contratado": parse_currency(at("vr_contratado")),
    }
    out = []
    for name in COST_COLUMNS:
        if name in derived:
            value = derived[name]
        elif name in SECONDARY_POSITIONS:
            value = at(name)
        else:
            value = F.lit(None)
        out.append(value.cast("double" if name in MONEY_COLUMNS else "string").alias(name))
    return firsts.select(*out, F.lit(SECONDARY_SOURCE).alias("fuente"))


def consolidate_orders(
    rows: DataFrame, primary_sheet: str = PRIMARY_SHEET, secondary_sheet: str = SECONDARY_SHEET, starts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Primary cost rows plus after-sales rows whose order number no primary row has.

    Returns (consolidated rows, the after-sales rows the merge added).
    """
    primary = clean_orders(rows, primary_sheet, starts).withColumn("fuente", F.lit(PRIMARY_SOURCE))
    secondary = secondary_orders_mapped(rows, secondary_sheet)
    return priority_merge(primary, secondary, "orden")


def load_audit(consolidated: DataFrame) -> DataFrame:
    """Rows and distinct order numbers (NULL counted once) per source."""
    return consolidated.groupBy("fuente").agg(
        F.count(F.lit(1)).alias("filas"),
        (F.count_distinct("orden") + F.max(F.col("orden").isNull().cast("int"))).cast("long").alias("ordenes"),
    )


def load_orders(rows: DataFrame, consolidated: bool = True) -> DataFrame:
    """Load the cost table in one write and return it; the primary sheets alone unless ``consolidated``.

    Three reports are published with it: sheets_without_header, missing_sheet_columns
    and, for the consolidated table, load_audit.
    """
    starts = sheet_starts(rows)
    without = published(sheets_without_header(rows, starts=starts), "sheets_without_header")
    published(missing_sheet_columns(rows, starts=starts), "missing_sheet_columns")
    if missing := without.count():
        log.warning("no header found in %d sheets; the report sheets_without_header lists them", missing)
    if not consolidated:
        return published(clean_orders(rows, starts=starts), "clean_orders")
    loaded = published(consolidate_orders(rows, starts=starts)[0], "cost_orders")
    published(load_audit(loaded), "load_audit")
    return loaded


def load_cost_workbooks(files: DataFrame, relative_to: str | None = None) -> DataFrame:
    """From workbook files (path, content) to the loaded cost table: decode, clean, merge and load; returns the loaded rows."""
    decoded = decode_workbooks(files, relative_to, [PRIMARY_SHEET, SECONDARY_SHEET])
    return load_orders(stored(decoded, "decoded-workbooks"))


def order_open_days(files: DataFrame, relative_to: str | None = None) -> DataFrame:
    """Days from opening to closing of every order in the primary sheets of workbook files (path, content).

    Only real date cells count; text or a number that looks like a date gives NULL, as does a
    missing date. An order that closes before it opens has negative days.
    """
    decoded = stored(decode_workbooks(files, relative_to, [PRIMARY_SHEET], with_dates=True), "decoded-workbooks")
    opened, closed = under_header("apertura_siigo", "dates"), under_header("cierre_siigo", "dates")
    return rows_under_headers(decoded).select(
        *map(_cost_column, ("orden", "estado", "vr_contratado")), opened.alias("apertura"), closed.alias("cierre"),
        F.date_diff(closed, opened).alias("dias_abierta"))


def _money_values(orders: DataFrame) -> DataFrame:
    """(columna, valor) for both money columns, NULLs kept."""
    return orders.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor")) for c in MONEY_COLUMNS]))
    )


def money_by_file(rows: DataFrame) -> DataFrame:
    """(archivo, columna, valor) of the cleaned money columns, NULLs kept, with the workbook each value is from."""
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("columna"), _cost_column(c).alias("valor")) for c in MONEY_COLUMNS]))
    return rows_under_headers(rows).select(F.col("file").alias("archivo"), values)


def _all_money_columns(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c,) for c in MONEY_COLUMNS], "columna string")


def profile_orders(orders: DataFrame) -> DataFrame:
    """Count, NULLs, mean, sample deviation, min, interpolated quartiles and max of each
    money column. Quartiles are exact and computed without gathering a column."""
    values = _money_values(orders).withColumn("__id", F.monotonically_increasing_id())
    stats = values.groupBy("columna").agg(
        F.count("valor").alias("valores"),
        F.count_if(F.col("valor").isNull()).alias("nulos"),
        F.avg("valor").alias("media"),
        F.stddev_samp("valor").alias("desviacion"),
        F.min("valor").alias("minimo"),
        F.max("valor").alias("maximo"),
    )
    quarts = exact_quantiles(values, "columna", "valor", (0.25, 0.5, 0.75), ["__id"]).select(
        "columna", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
    )
    base = _all_money_columns(orders.sparkSession)
    return (
        base.join(stats, "columna", "left")
        .join(quarts, "columna", "left")
        .select(
            "columna",
            F.coalesce("valores", F.lit(0)).cast("long").alias("valores"),
            F.coalesce("nulos", F.lit(0)).cast("long").alias("nulos"),
            F.col("media").cast("double"),
            F.col("desviacion").cast("double"),
            F.col("minimo").cast("double"),
            F.col("q25").cast("double"),
            F.col("q50").cast("double"),
            F.col("q75").cast("double"),
            F.col("maximo").cast("double"),
        )
    )


def profile_orders_approx(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact counts and approximate quartiles (rank error at most n / ``accuracy``)."""
    values = _money_values(orders)
    stats = values.groupBy("columna").agg(
        F.count("valor").alias("valores"),
        F.count_if(F.col("valor").isNull()).alias("nulos"),
        F.percentile_approx("valor", [0.25, 0.5, 0.75], accuracy).alias("__q"),
    )
    base = _all_money_columns(orders.sparkSession)
    return base.join(stats, "columna", "left").select(
        "columna",
        F.coalesce("valores", F.lit(0)).cast("long").alias("valores"),
        F.coalesce("nulos", F.lit(0)).cast("long").alias("nulos"),
        F.col("__q")[0].cast("double").alias("q25"),
        F.col("__q")[1].cast("double").alias("q50"),
        F.col("__q")[2].cast("double").alias("q75"),
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Rows per exact status text, most frequent first."""
    return orders.groupBy("estado").agg(F.count(F.lit(1)).alias("filas")).orderBy(F.desc("filas"))


def cost_table_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Orders whose rows differ between two cost tables: NUEVA, ELIMINADA or CAMBIADA.

    All cost columns are compared, NULL equal to NULL; row order does not matter,
    repeats do. NULL order numbers form one group. Both tables are summed up row
    by row first, so an order with many equal rows stays small.
    """
    tagged = before.select(*COST_COLUMNS, F.lit(1).alias("antes"), F.lit(0).alias("ahora")).unionByName(
        now.select(*COST_COLUMNS, F.lit(0).alias("antes"), F.lit(1).alias("ahora")))
    rows = tagged.groupBy(*COST_COLUMNS).agg(F.sum("antes").alias("antes"), F.sum("ahora").alias("ahora"))

    def value(count: str) -> Column:
        return F.coalesce(F.sum(F.col("vr_contratado") * F.col(count)), F.lit(0.0))

    change = F.when(F.col("filas_antes") == 0, "NUEVA").when(F.col("filas_ahora") == 0, "ELIMINADA").otherwise("CAMBIADA")
    return (
        rows.groupBy("orden").agg(
            F.sum("antes").alias("filas_antes"), F.sum("ahora").alias("filas_ahora"), value("antes").alias("valor_antes"),
            value("ahora").alias("valor_ahora"), F.count_if(F.col("antes") != F.col("ahora")).alias("distintas"))
        .where("distintas > 0")
        .select("orden", change.alias("cambio"), "filas_antes", "filas_ahora", "valor_antes", "valor_ahora")
    )


# Runners: read the worksheet rows from a folder and run the job with its defaults.


def _rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "cost_sheet_rows")


def run_sheet_header_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return sheet_header_rows(_rows(spark, source_dir))


def run_sheet_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return sheet_columns(_rows(spark, source_dir))


def run_missing_sheet_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return missing_sheet_columns(_rows(spark, source_dir))


def run_clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_orders(_rows(spark, source_dir), consolidated=False)


def run_secondary_orders_mapped(spark: SparkSession, source_dir: str) -> DataFrame:
    return secondary_orders_mapped(_rows(spark, source_dir))


def run_consolidate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_orders(_rows(spark, source_dir))


def run_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_audit(consolidate_orders(_rows(spark, source_dir))[0])


def run_profile_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_orders(clean_orders(_rows(spark, source_dir)))


def run_profile_orders_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_orders_approx(clean_orders(_rows(spark, source_dir)))


def run_order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_counts(clean_orders(_rows(spark, source_dir)))
