"""Ageing of unsettled advances against a plain-Python version of the rule."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans import ledger
from ledgerlake.sources.tables import read_table

CUT = ledger.DEFAULT_CUT


def py_ageing(rows, cut):
    per = {}
    for r in rows:
        if r.fechaaplicacion is None or r.fechaaplicacion > cut or r.valor is None:
            continue
        if r.tipodocumento not in ("CONSIGNACION", "LEGALIZACION"):
            continue
        e = per.setdefault(r.empleado, {"adv": {}, "set": Decimal(0), "a": Decimal(0)})
        if r.tipodocumento == "CONSIGNACION":
            k = (r.fechaaplicacion, r.codigo)
            e["adv"][k] = e["adv"].get(k, Decimal(0)) + r.valor
            e["a"] += r.valor
        else:
            e["set"] += r.valor
    out = {}
    for emp, e in per.items():
        bands = [Decimal(0)] * 4
        cum = Decimal(0)
        for (d, _), a in sorted(e["adv"].items()):
            cum += a
            part = max(min(cum - e["set"], a), Decimal(0))
            age = (cut - d).days
            idx = 0 if age <= 30 else 1 if age <= 60 else 2 if age <= 90 else 3
            bands[idx] += part
        out[emp] = tuple(bands) + (e["a"] - e["set"],)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ageing_matches_python(spark, request, which):
    src = request.getfixturevalue(which)
    lines = read_table(spark, src, "transaccionviaticos")
    got = {
        r.cedula: (r.saldo_0_30, r.saldo_31_60, r.saldo_61_90, r.saldo_mas_90, r.saldo)
        for r in ledger.advance_ageing(lines, CUT).collect()
    }
    assert got == py_ageing(lines.collect(), CUT)


def test_ageing_fifo_example(spark):
    # made-up ledger lines for the test: two advances, one partial settlement
    rows = [
        (1, dt.date(2025, 1, 1), "e1", "A-1", "CONSIGNACION", Decimal("100.00")),
        (2, dt.date(2025, 6, 20), "e1", "A-2", "CONSIGNACION", Decimal("50.00")),
        (3, dt.date(2025, 6, 25), "e1", "L-1", "LEGALIZACION", Decimal("120.00")),
        (4, dt.date(2025, 6, 1), "e2", "L-2", "LEGALIZACION", Decimal("10.00")),
    ]
    df = spark.createDataFrame(rows, "codigo long, fechaaplicacion date, empleado string, "
                                     "numerodocumento string, tipodocumento string, valor decimal(18,2)")
    got = {r.cedula: r for r in ledger.advance_ageing(df, CUT).collect()}
    assert (got["e1"].saldo_0_30, got["e1"].saldo_mas_90, got["e1"].saldo) == (Decimal("30.00"), Decimal("0.00"), Decimal("30.00"))
    assert (got["e2"].saldo_0_30, got["e2"].saldo) == (Decimal("0.00"), Decimal("-10.00"))
