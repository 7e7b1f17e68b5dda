"""Balances from stored sums, run by run, against balances over the whole ledger."""

import datetime as dt
from decimal import Decimal

from ledgerlake.plans.ledger import balances_as_of
from ledgerlake.plans.stored_balances import balances_from_stored, read_sums, store_new_lines, unread_lines
from ledgerlake.sources.tables import CONSIGNACION, LEGALIZACION, TRANSACCIONVIATICOS


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def line(code, day, account, document, kind="CONSIGNACION", amount="10.00"):
    return {"codigo": code, "fechaaplicacion": day, "empleado": account, "numerodocumento": document, "tipodocumento": kind,
            "valor": amount and Decimal(amount)}


JANUARY, FEBRUARY, MARCH = dt.date(2025, 1, 31), dt.date(2025, 2, 3), dt.date(2025, 3, 31)
RUNS = [  # made-up lines: a repeated row, missing values, then one posted late for January
    [line(1, JANUARY, "7", "A-1"), line(1, JANUARY, "7", "A-1"), line(2, FEBRUARY, "7", "L-1", "LEGALIZACION", "4.50"),
     line(3, None, "8", "A-2"), line(4, dt.date(1899, 12, 30), None, None, amount=None)],
    [line(5, JANUARY, "9", "A-2", amount="99.99"), line(6, MARCH, "7", "L-1", "LEGALIZACION", "0.50"), line(7, JANUARY, "7", "L-9", "OTRO")],
    [],
    [line(8, None, "7", "A-1")],
]


def test_stored_balances_equal_those_of_the_whole_ledger(spark, tmp_path):
    root, lines = str(tmp_path / "sums"), []
    reports = table(spark, LEGALIZACION, [{"codigo": 1, "codigolegalizacion": "L-1", "nombreempleado": "Ana"}])
    for n, new in enumerate(RUNS):
        lines += new
        ledger = table(spark, TRANSACCIONVIATICOS, lines)
        # the second advance with number A-1 is registered after its lines were read
        advances = table(spark, CONSIGNACION, [{"codigo": i, "codigoconsignacion": "A-1", "nombreempleado": f"Ana {i}"} for i in range(min(n + 1, 2))])
        store_new_lines(ledger, root)
        sums = read_sums(spark, root)
        for month_end in (JANUARY, dt.date(2025, 2, 28), MARCH):
            got, want = (sorted(map(str, df.collect())) for df in (
                balances_from_stored(sums, advances, reports, month_end), balances_as_of(ledger, advances, reports, month_end)))
            assert got == want and want
        assert unread_lines(ledger, sums).count() == 0


def test_a_later_run_reads_only_newer_lines(spark, tmp_path):
    path, root = str(tmp_path / "ledger"), str(tmp_path / "sums")
    table(spark, TRANSACCIONVIATICOS, RUNS[0]).write.parquet(path)
    ledger = spark.read.parquet(path)
    assert store_new_lines(ledger, root) == 3
    assert store_new_lines(ledger, root) == 0
    plan = unread_lines(ledger, read_sums(spark, root))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(codigo,4)" in plan


def test_no_lines(spark, tmp_path):
    root = str(tmp_path / "sums")
    store_new_lines(table(spark, TRANSACCIONVIATICOS, []), root)
    none = balances_from_stored(read_sums(spark, root), table(spark, CONSIGNACION, []), table(spark, LEGALIZACION, []), "2025-01-01")
    assert none.columns == ["cedula", "empleado", "saldo"] and none.count() == 0
