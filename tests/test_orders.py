"""Cost-order jobs checked against a plain-Python version of the same rules,
on the regular tables, on the small odd copy and on worksheets built here."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.columns import parse_currency
from ledgerlake.operators.merge import priority_merge
from ledgerlake.plans import orders
from ledgerlake.session import output_path
from ledgerlake.sources.sinks import read_published
from ledgerlake.sources.tables import COST_SHEET_ROWS, read_table

KEYWORDS = ("ORDEN", "VR. CONTRATADO", "DESCRIPCION", "OP")


def py_name(cell):
    t = None if cell is None else cell.strip(" ")
    if t is None or t in ("", "None", "nan", "null"):
        named = "col"
    else:
        named = re.sub(r"[^A-Za-z0-9]", "_", t).strip("_") or "col"
    return re.sub(r"[^a-z0-9]+", "_", named.strip(" ").lower()).strip("_")


def py_dedup(names):
    taken = []
    for n in names:
        if n in taken:
            k = 1
            while f"{n}_{k}" in taken:
                k += 1
            n = f"{n}_{k}"
        taken.append(n)
    return taken


def py_money(x):
    if x is None:
        return None
    s = re.sub(r"[$. ]", "", x)
    s = re.sub(r"^([^,]*),", r"\1.", s, count=1)
    return float(s) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) else None


def py_has_text(cells):
    return any(c is not None and c != "" for c in cells)


def py_sheets(rows):
    sheets = {}
    for r in rows:
        sheets.setdefault((r.file, r.sheet), []).append(r)
    return {k: sorted(v, key=lambda r: r.row_no) for k, v in sheets.items()}


def py_header_row(sheet_rows):
    for r in sheet_rows:
        hits = sum(any(c is not None and k in c.upper() for c in r.cells) for k in KEYWORDS)
        if r.row_no <= 20 and hits >= 2:
            return r.row_no, True
    return sheet_rows[0].row_no, False


def py_header_names(sheet_key, sheet_rows):
    if sheet_key[1] == orders.PRIMARY_SHEET:
        h, _ = py_header_row(sheet_rows)
    else:
        h = 3
    cells = [r.cells for r in sheet_rows if r.row_no == h]
    return h, (py_dedup([py_name(c) for c in cells[0]]) if cells else None)


def py_table_header(sheet_rows):
    """First row after the first one with text that holds two keywords, else that first row."""
    filled = [r for r in sheet_rows if py_has_text(r.cells)]
    if not filled:
        return None, False
    row_no, found = py_header_row([r for r in sheet_rows if r.row_no > filled[0].row_no] or filled)
    return (row_no, True) if found and row_no > filled[0].row_no else (filled[0].row_no, False)


def py_clean_orders(rows):
    out = []
    for key, sheet_rows in py_sheets(rows).items():
        if key[1] != orders.PRIMARY_SHEET:
            continue
        h, _ = py_table_header(sheet_rows)
        if h is None:
            continue
        names = py_dedup([py_name(c) for r in sheet_rows if r.row_no == h for c in r.cells])
        pos = {n: i for i, n in enumerate(names or [])}
        for r in sheet_rows:
            if r.row_no <= h or not py_has_text(r.cells):
                continue
            vals = []
            for c in orders.COST_COLUMNS:
                i = pos.get(c)
                v = r.cells[i] if i is not None and i < len(r.cells) else None
                vals.append(py_money(v) if c in orders.MONEY_COLUMNS else v)
            out.append(tuple(vals))
    return out


def norm(rows):
    return sorted((tuple("\0NULL" if v is None else v for v in r) for r in rows), key=repr)


# Worksheets made up for the test: a title that is not a header, padded and
# repeated header names, an accented name, short rows, blank rows, a TOTAL row,
# a sheet without a header, a sheet starting past row 20, and an after-sales sheet with odd order numbers.
HEADER = ["OP", "ORDEN", "VR. CONTRATADO", None, "", "CC", "CC", "UBICACIÓN", " descripcion ", "CAJAS MENORES"]
MADE_UP = [
    ("a.xlsm", "MOVIMIENTO_ORDENES", 1, ["INFORME DE COSTOS"]),
    ("a.xlsm", "MOVIMIENTO_ORDENES", 2, []),
    ("a.xlsm", "MOVIMIENTO_ORDENES", 3, HEADER),
    ("a.xlsm", "MOVIMIENTO_ORDENES", 4, ["1", "100", "$ 1.234.567,89", "x", "y", "10", "11", "Bogotá", "d", "-$ 1.000"]),
    ("a.xlsm", "MOVIMIENTO_ORDENES", 5, ["2", " 101 ", "1234.5"]),
    ("a.xlsm", "MOVIMIENTO_ORDENES", 6, [None, ""]),
    ("a.xlsm", "MOVIMIENTO_ORDENES", 7, ["2", " 101 ", "1234.5"][:2] + ["N/A"]),
    ("a.xlsm", "MOVIMIENTO_ORDENES", 8, ["TOTAL", None, "1,2,3"]),
    ("b.xlsm", "MOVIMIENTO_ORDENES", 1, ["sin encabezado"]),
    ("b.xlsm", "MOVIMIENTO_ORDENES", 2, ["7", "8"]),
    ("c.xlsm", "MOVIMIENTO_ORDENES", 25, ["ORDEN", "OP", "VR. CONTRATADO"]),
    ("c.xlsm", "MOVIMIENTO_ORDENES", 26, ["1", "2", "$ 3"]),
    ("p.xlsx", "INFO_POSTVENTA", 1, ["INFORME POSTVENTA"]),
    ("p.xlsx", "INFO_POSTVENTA", 3, ["ITEM", "FECHA", "NUMERO OS"]),
    ("p.xlsx", "INFO_POSTVENTA", 4, ["1", "2020-01-01", "100", None, "CLI", "CIU", None, "CL", "30", "20", "5", None, "45881", "x", "t", "$ 5.000", "extra"]),
    ("p.xlsx", "INFO_POSTVENTA", 5, ["2", "2020-01-02", "17001", None, None, None, None, None, "30", "10"]),
    ("p.xlsx", "INFO_POSTVENTA", 6, ["3", "2020-01-03", "OS-5", None, None, None, None, None, "30", " 20"]),
    ("p.xlsx", "INFO_POSTVENTA", 7, ["4", "2020-01-04", "16999"]),
    ("p.xlsx", "INFO_POSTVENTA", 8, ["5", "2020-01-04", None]),
    ("p.xlsx", "INFO_POSTVENTA", 9, []),
]


@pytest.fixture(scope="module", params=["sf001", "odd", "made_up"])
def sheet_rows(request, spark):
    if request.param == "made_up":
        return spark.createDataFrame(MADE_UP, COST_SHEET_ROWS)
    return read_table(spark, request.getfixturevalue(request.param), "cost_sheet_rows")


def test_header_names_examples(spark):
    df = spark.createDataFrame([(["VR. CONTRATADO", None, "", "CC", "CC", "UBICACIÓN", "cc_1", "Cc"],)], "c array<string>")
    got = df.select(orders.deduplicate_names(F.transform("c", orders.clean_header_name)).alias("n")).first().n
    assert got == ["vr_contratado", "col", "col_1", "cc", "cc_1", "ubicaci_n", "cc_1_1", "cc_2"]


def test_currency_examples(spark):
    texts = ["$ 1.234.567,89", "-$ 1.000", "1234.5", "1,2,3", "N/A", "", None, "1234567", "12\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_currency("t").alias("v")).collect()]
    assert got == [py_money(t) for t in texts]
    assert got[:3] == [1234567.89, -1000.0, 12345.0]


def test_header_rows_and_columns(sheet_rows):
    rows = sheet_rows.collect()
    sheets = py_sheets(rows)
    got = {(r.file, r.sheet): (r.header_row, r.found) for r in orders.sheet_header_rows(sheet_rows).collect()}
    assert got == {k: py_header_row(v) for k, v in sheets.items()}
    names = {}
    for r in orders.sheet_columns(sheet_rows).collect():
        names.setdefault((r.file, r.sheet), {})[r.position] = r.name
    want = {}
    for k, v in sheets.items():
        _, n = py_header_names(k, v)
        if n:
            want[k] = dict(enumerate(n))
    assert names == want


def test_missing_columns(sheet_rows):
    sheets = py_sheets(sheet_rows.collect())
    want = set()
    for k, v in sheets.items():
        if k[1] == orders.PRIMARY_SHEET:
            have = set(py_header_names(k, v)[1] or [])
            want |= {(k[0], k[1], c) for c in orders.COST_COLUMNS if c not in have}
    got = {tuple(r) for r in orders.missing_sheet_columns(sheet_rows).collect()}
    assert got == want


def test_clean_orders(sheet_rows):
    got = [tuple(r) for r in orders.clean_orders(sheet_rows).collect()]
    assert norm(got) == norm(py_clean_orders(sheet_rows.collect()))


def test_consolidate_and_audit(sheet_rows):
    merged, added = orders.consolidate_orders(sheet_rows)
    primary = py_clean_orders(sheet_rows.collect())
    secondary = [tuple(r) for r in orders.secondary_orders_mapped(sheet_rows).collect()]
    keys = {r[1] for r in primary if r[1] is not None}
    want = [r + ("BASE_GENERAL",) for r in primary] + [r for r in secondary if r[1] is not None and r[1] not in keys]
    assert norm([tuple(r) for r in merged.collect()]) == norm(want)
    audit = {r.fuente: (r.filas, r.ordenes) for r in orders.load_audit(merged).collect()}
    want_audit = {}
    for src in ("BASE_GENERAL", "POSTVENTA"):
        part = [r for r in want if r[-1] == src]
        if part:
            want_audit[src] = (len(part), len({r[1] for r in part}))
    assert audit == want_audit
    # merging the same after-sales rows again adds nothing
    again, added_again = priority_merge(merged, orders.secondary_orders_mapped(sheet_rows), "orden")
    assert added_again.count() == 0 and again.count() == merged.count()


def test_merge_example(spark):
    p = spark.createDataFrame([("1", "p"), (None, "p")], "orden string, fuente string")
    s = spark.createDataFrame([("1", "s"), ("2", "s"), ("2", "s"), (None, "s")], "orden string, fuente string")
    merged, _ = priority_merge(p, s, "orden")
    assert sorted((r.orden or "") for r in merged.collect()) == ["", "1", "2", "2"]


def test_secondary_codes(spark):
    df = orders.secondary_orders_mapped(spark.createDataFrame(MADE_UP, COST_SHEET_ROWS))
    got = {r.orden: (r.b, r.uen, r.vr_contratado) for r in df.collect()}
    assert got["100"] == ("31", "ADN", 5000.0)
    assert got["17001"] == ("30", None, None)
    assert got["OS-5"] == (None, None, None)
    assert got["16999"] == (None, "ADN", None)
    assert None in got and len(df.collect()) == 5


def _made_up_money(spark):
    vals = [(float(v),) for v in [5, 1, 1, 1, 9, 3, 2.5, -4, 7, 7, 7, 0]] + [(None,)]
    df = spark.createDataFrame(vals, "vr_contratado double")
    return df.withColumn("cajas_menores", F.lit(None).cast("double")).withColumn("estado", F.lit("x"))


def test_profile_exact(spark, sheet_rows):
    for cleaned in (orders.clean_orders(sheet_rows), _made_up_money(spark)):
        got = {r.columna: r for r in orders.profile_orders(cleaned).collect()}
        for col in orders.MONEY_COLUMNS:
            vals = [r[col] for r in cleaned.select(col).collect()]
            xs = np.array([v for v in vals if v is not None], dtype=float)
            r = got[col]
            assert (r.valores, r.nulos) == (len(xs), len(vals) - len(xs))
            if len(xs) == 0:
                assert r.media is None and r.q50 is None
                continue
            q = np.percentile(xs, [25, 50, 75])
            assert math.isclose(r.media, xs.mean(), rel_tol=1e-9, abs_tol=1e-9)
            assert (r.minimo, r.maximo) == (xs.min(), xs.max())
            for a, b in zip((r.q25, r.q50, r.q75), q):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if len(xs) > 1:
                assert math.isclose(r.desviacion, xs.std(ddof=1), rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert r.desviacion is None


def test_profile_approx_ranks(spark):
    cleaned = _made_up_money(spark)
    r = {x.columna: x for x in orders.profile_orders_approx(cleaned).collect()}["vr_contratado"]
    xs = sorted(v.vr_contratado for v in cleaned.collect() if v.vr_contratado is not None)
    n = len(xs)
    for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
        assert v in xs
        ranks = [i for i, x in enumerate(xs) if x == v]
        assert min(abs(i - p * n) for i in ranks) <= max(0.01 * n, 1)


def test_status_counts(sheet_rows):
    cleaned = orders.clean_orders(sheet_rows)
    want = {}
    for r in cleaned.collect():
        want[r.estado] = want.get(r.estado, 0) + 1
    got = orders.order_status_counts(cleaned).collect()
    assert {r.estado: r.filas for r in got} == want
    assert [r.filas for r in got] == sorted((r.filas for r in got), reverse=True)


def test_loading_replaces_and_reports(spark, caplog):
    rows = spark.createDataFrame(MADE_UP, COST_SHEET_ROWS)
    first = orders.load_orders(rows)
    with caplog.at_level("WARNING", logger="ledgerlake.plans.orders"):
        again = orders.load_orders(rows)
    merged, added = orders.consolidate_orders(rows)
    assert first.count() == again.count() == merged.count()
    assert again.dtypes == merged.dtypes
    report = {name: read_published(spark, output_path(spark, "reports", name)).collect()
              for name in ("load_audit", "sheets_without_header", "missing_sheet_columns")}
    assert {r.fuente: r.filas for r in report["load_audit"]}["POSTVENTA"] == added.count()
    assert ("b.xlsm", 1) in {(r.file, r.header_row) for r in report["sheets_without_header"]}
    assert "no header found in" in caplog.text
    lacking = {(r.file, r.column_name) for r in report["missing_sheet_columns"]}
    assert ("a.xlsm", "orden_vieja_nueva") in lacking and ("a.xlsm", "orden") not in lacking


def test_every_sheet_without_header_is_reported(spark):
    # made-up workbooks without a header row
    rows = [(f"{i}.xlsm", "MOVIMIENTO_ORDENES", n, ["x", str(n)]) for i in range(60) for n in (1, 2)]
    assert orders.sheets_without_header(spark.createDataFrame(rows, COST_SHEET_ROWS)).count() == 60


def test_title_with_keywords_is_not_the_header(spark):
    rows = [("t.xlsm", "MOVIMIENTO_ORDENES", 1, ["ORDENES DE OPERACION"]), ("t.xlsm", "MOVIMIENTO_ORDENES", 2, ["OP", "ORDEN"]),
            ("t.xlsm", "MOVIMIENTO_ORDENES", 3, ["5", "77"])]
    got = orders.clean_orders(spark.createDataFrame(rows, COST_SHEET_ROWS)).collect()
    assert [(r.op, r.orden) for r in got] == [("5", "77")]


def test_cleaning_shuffles_no_cells(spark, sf001):
    plan = orders.clean_orders(read_table(spark, sf001, "cost_sheet_rows"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_header_names_random(spark):
    # made-up header rows: accents, punctuation, padding, empty-name words and repeats
    rnd = __import__("random").Random(11)
    pieces = ["OP", "Orden", "VR. CONTRATADO", "cc", "CC", "cc_1", " ", "", "None", "nan", "null", "Ubicación",
              "ñandú", "--", "_x_", "A  B", "a_b", "DESCRIPCIÓN", "1", "col", "col_1", None, "$", "Cajas Menores"]
    headers = [[rnd.choice(pieces) for _ in range(rnd.randint(0, 12))] for _ in range(400)]
    df = spark.createDataFrame([(i, h) for i, h in enumerate(headers)], "i int, h array<string>")
    got = {r.i: r.n for r in df.select("i", orders.deduplicate_names(F.transform("h", orders.clean_header_name)).alias("n")).collect()}
    for i, h in enumerate(headers):
        assert got[i] == py_dedup([py_name(c) for c in h]), h


def test_currency_random(spark):
    # made-up money texts built from digits, '$', '.', ',', '-', spaces and letters
    rnd = __import__("random").Random(5)
    alphabet = "0123456789$.,- Na"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 10))) for _ in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_currency("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == py_money(t), t
