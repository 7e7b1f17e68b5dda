"""Statement filters: the filtered statement equals the unfiltered rows, filtered,
with the running balance recomputed from zero (no opening balance)."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans import ledger
from ledgerlake.sources.tables import read_tables

STATEMENTS = {
    "statement_by_line": (ledger.statement_by_line, True, ("valor_consignacion", "valor_legalizacion")),
    "statement": (ledger.statement, True, ("valor_consignacion", "valor_legalizacion")),
    "posted_statement": (ledger.posted_statement, False, ("valor_consignacion", "valor_legalizacion")),
}
FILTERS = [
    {"date_from": "2024-01-01", "date_to": "2024-12-31"},
    {"name": "ar"},
    {"date_from": "2025-03-01", "name": "A"},
]


def _inputs(spark, src, with_ledger):
    t = read_tables(spark, src, "transaccionviaticos", "consignacion", "legalizacion")
    docs = (t["consignacion"], t["legalizacion"])
    return ((t["transaccionviaticos"],) + docs) if with_ledger else docs


def _keep(r, f):
    day = r.fecha_aplicacion.date()
    if "date_from" in f and day < dt.date.fromisoformat(f["date_from"]):
        return False
    if "date_to" in f and day > dt.date.fromisoformat(f["date_to"]):
        return False
    if "employee" in f and r.cedula != f["employee"]:
        return False
    if "name" in f and (r.empleado is None or f["name"].lower() not in r.empleado.lower()):
        return False
    return True


def _with_balance(rows, cols):
    out = {}
    by_acct = {}
    for r in rows:
        by_acct.setdefault(r.cedula, []).append(r)
    for acct, rs in by_acct.items():
        keys = sorted({(r.fecha_aplicacion, r.codigo) for r in rs})
        run, upto = None, {}
        for k in keys:
            for r in rs:
                if (r.fecha_aplicacion, r.codigo) == k and r[cols[0]] is not None and r[cols[1]] is not None:
                    # a movement with a NULL part is NULL and adds nothing; no movement yet gives NULL
                    run = (run or Decimal(0)) + r[cols[0]] - r[cols[1]]
            upto[k] = run
        for r in rs:
            out.setdefault(tuple(r[c] for c in r.__fields__ if c != "saldo"), []).append(upto[(r.fecha_aplicacion, r.codigo)])
    return out


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("f", FILTERS, ids=["dates", "name", "from_and_name"])
def test_filtered_statement(spark, sf001, name, f):
    fn, with_ledger, cols = STATEMENTS[name]
    inputs = _inputs(spark, sf001, with_ledger)
    full = fn(*inputs).collect()
    kept = [r for r in full if _keep(r, f)]
    want = _with_balance(kept, cols)
    got = {}
    rows = fn(*inputs, **f).collect()
    for r in rows:
        got.setdefault(tuple(r[c] for c in r.__fields__ if c != "saldo"), []).append(r.saldo)
    assert len(rows) == len(kept)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_employee_filter(spark, sf001):
    inputs = _inputs(spark, sf001, True)
    full = ledger.statement(*inputs).collect()
    who = sorted({r.cedula for r in full if r.cedula})[0]
    got = ledger.statement(*inputs, employee=who).collect()
    assert {r.cedula for r in got} == {who}
    assert len(got) == sum(1 for r in full if r.cedula == who)
