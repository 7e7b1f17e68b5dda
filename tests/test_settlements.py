"""Which reports settle which advances, against paying them off one by one; month ends kept up run by run."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlake.plans.closing import posted_documents, read_movements, register_movements, restated_month_ends
from ledgerlake.plans.settlements import advance_settlements
from ledgerlake.sources.tables import CONSIGNACION, LEGALIZACION, TRANSACCIONVIATICOS, read_table

ADVANCE, REPORT = "CONSIGNACION", "LEGALIZACION"


def paid_one_by_one(documents):
    """(account, advance, report, amount) by using up each advance before the next one."""
    out = Counter()
    for account in {d[0] for d in documents}:
        queues = [sorted([d[3] or dt.date.max, d[2], d[4]] for d in documents if d[0] == account and d[1] == kind) for kind in (ADVANCE, REPORT)]
        advances, reports = queues
        while advances or reports:
            amount = min(queue[0][2] for queue in queues if queue)
            out[account, advances[0][1] if advances else None, reports[0][1] if reports else None, amount] += 1
            for queue in queues:
                if queue:
                    queue[0][2] -= amount
                    if not queue[0][2]:
                        queue.pop(0)
    return out


@pytest.mark.parametrize("block", [3, 50_000])
def test_settlements_match_paying_one_by_one(spark, block):
    random_ = random.Random(4)
    documents = [  # made-up documents of a large and some small accounts, many of equal date and amount
        ("7" if i % 2 else str(i % 9), random_.choice((ADVANCE, REPORT)), f"D-{i}",
         random_.choice([None, *(dt.date(2025, 1, d) for d in range(1, 9))]), Decimal(random_.choice(["0.01", "10", "10", "25.50", "9000"])))
        for i in range(300)]
    lines = [(i, fecha, account, number, kind, amount) for i, (account, kind, number, fecha, amount) in enumerate(documents)]
    lines += [(900, None, None, "X", ADVANCE, Decimal(5)), (901, None, "7", None, ADVANCE, Decimal(5)), (902, None, "7", "N", REPORT, None),
              (903, None, "7", "M", REPORT, Decimal(-4)), (904, None, "7", "O", "AJUSTE", Decimal(4))]
    got = advance_settlements(spark.createDataFrame(lines, TRANSACCIONVIATICOS), block).collect()
    assert Counter((r.cedula, r.consignacion, r.legalizacion, r.valor) for r in got) == paid_one_by_one(documents)


def _documents(spark, rows):
    """Made-up posted advances: code, registered, applied, account, amount."""
    columns = ["codigo", "fecha", "fechaaplicacion", "empleado", "valor", "estado"]
    given = [dict(zip(columns, (*row, "Contabilizado "), strict=True)) for row in rows]
    return spark.createDataFrame([tuple(g.get(f) for f in CONSIGNACION.names) for g in given], CONSIGNACION)


def test_late_documents_correct_closed_months(spark, scratch_dir):
    root, none = f"{scratch_dir}/months", spark.createDataFrame([], LEGALIZACION)
    day = dt.date
    rows = [(1, day(2025, 1, 5), day(2025, 1, 5), "1", Decimal(100)), (2, day(2025, 4, 2), day(2025, 1, 31), "1", Decimal(7)),
            (3, day(2025, 2, 28), day(2025, 2, 1), "1", Decimal(20)), (4, day(2025, 1, 1), day(2025, 3, 1), "1", Decimal(40)),
            (5, day(2025, 1, 1), day(2025, 1, 1), "2", Decimal(1))]
    for until in ("2025-02-28", "2025-03-31", "2025-04-30", "2025-04-30"):
        register_movements(_documents(spark, rows), none, root, until)
    got = {(r.cedula, r.fecha_corte): tuple(r)[2:] for r in restated_month_ends(read_movements(spark, root)).collect()}
    assert got == {("1", day(2025, 1, 31)): (100, 107, 1), ("1", day(2025, 2, 28)): (120, 127, 1), ("1", day(2025, 3, 31)): (160, 167, 1)}


def test_later_runs_read_only_later_documents(spark, sf001, scratch_dir):
    advances, reports = read_table(spark, sf001, "consignacion"), read_table(spark, sf001, "legalizacion")
    at_once, in_steps = f"{scratch_dir}/once", f"{scratch_dir}/steps"
    register_movements(advances, reports, at_once, "2027-01-01")
    first = register_movements(advances, reports, in_steps, "2026-06-15")
    second = register_movements(advances.where("fecha > '2026-06-15'"), reports.where("fecha > '2026-06-15'"), in_steps, "2027-01-01")
    assert 0 < second < first and register_movements(advances, reports, in_steps, "2027-01-01") == 0
    same = [Counter(restated_month_ends(read_movements(spark, root)).collect()) for root in (at_once, in_steps)]
    assert same[0] == same[1] and same[0]
    assert "PushedFilters: [IsNotNull(" in posted_documents(advances, reports)._jdf.queryExecution().toString()
