"""Employment periods day by day, and a staff history built from made-up snapshots."""

import datetime as dt

import pytest

from ledgerlake.plans.employment import employment_periods, merge_snapshot, read_staff_history, staff_on
from ledgerlake.sources.tables import CONTRATO

STAFF = "cedula string, cargo string, area string, centrocosto string"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def contracts(spark, spans):
    """Made-up contracts: employee, start, leaving date, expiry."""
    names = ("establecimiento", "fechainicio", "fecharetiro", "fechavencimiento")
    return spark.createDataFrame([tuple(dict(zip(names, s, strict=True)).get(f) for f in CONTRATO.names) for s in spans], CONTRATO)


def test_periods(spark):
    placeholder = dt.date(1990, 1, 1)
    rows = contracts(spark, [
        ("1", day(0), None, day(9)), (" 1 ", day(10), placeholder, day(19)), ("1", day(2), day(3), day(90)),  # touching and contained
        ("1", day(21), None, day(30)), ("1", day(21), None, day(30)), ("1", day(60), None, None), ("1", day(99), day(100), None),  # a gap, a repeat, an open end
        ("01", day(5), day(5), None), ("2", day(5), day(4), None), ("2", None, None, day(4)), ("  ", day(1), None, None), (None, day(1), None, None)])
    got = sorted(map(tuple, employment_periods(rows).collect()))
    assert got == [("01", day(5), day(5), 1, None), ("1", day(0), day(19), 3, None), ("1", day(21), day(30), 2, 1), ("1", day(60), None, 2, 29)]


def test_staff_history(spark, scratch_dir):
    root = f"{scratch_dir}/staff"
    snapshots = [  # made-up staff: one moves, one leaves and returns, one never changes
        [("1", "A", "x", None), ("2", "B", "x", "9"), ("3", "C", None, None)],
        [("1", "A", "y", None), ("3", "C", None, None)],
        [("1", "A", "y", None), ("3", "C", None, None)],
        [("1", "A", "x", None), ("2", "B", "x", "9"), ("3", "C", None, None), (None, "Z", "Z", "Z")],
    ]
    changes = [merge_snapshot(spark.createDataFrame(rows, STAFF), day(10 * i), root) for i, rows in enumerate(snapshots)]
    assert changes == [3, 3, 0, 3]
    history = read_staff_history(spark, root)
    assert sorted((r.cedula, r.area, r.desde, r.hasta) for r in history.where("cedula <> '3'").collect()) == [
        ("1", "x", day(0), day(10)), ("1", "x", day(30), None), ("1", "y", day(10), day(30)), ("2", "x", day(0), day(10)), ("2", "x", day(30), None)]
    for i, rows in enumerate(snapshots):
        for at in (day(10 * i), day(10 * i + 9)):
            assert {tuple(r) for r in staff_on(history, at).collect()} == {r for r in rows if r[0]}
    with pytest.raises(ValueError, match="already holds changes"):
        merge_snapshot(spark.createDataFrame(snapshots[0], STAFF), day(5), root)


def test_everyone_leaves(spark, scratch_dir):
    root = f"{scratch_dir}/staff"
    staff = spark.createDataFrame([("1", "A", "x", None)], STAFF)
    assert [merge_snapshot(rows, day(i), root) for i, rows in enumerate([staff, staff.limit(0), staff])] == [1, 1, 1]
    assert read_staff_history(spark, root).count() == 2 and staff_on(read_staff_history(spark, root), day(1)).count() == 0
