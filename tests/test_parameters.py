"""Jobs with parameters other than their defaults, on made-up rows."""

import datetime as dt
from decimal import Decimal

from ledgerlake.plans import expenses, ledger, staff


def test_renewal_notices_company_and_days(spark):
    # made-up contracts for the test
    rows = [("CT-1", "1", "Activo", " beta ", dt.date(2025, 3, 31)), ("CT-2", "2", "Activo", "ACME", dt.date(2025, 3, 31)),
            ("CT-3", "3", "activo", "Beta", dt.date(2025, 3, 31)), ("CT-4", "4", "Activo", "BETA", None)]
    df = spark.createDataFrame(rows, "numerocontrato string, establecimiento string, estado string, empresa string, fechavencimiento date")
    got = {r.numerocontrato: r.fecha_carta for r in staff.renewal_notices(df, company="Beta", days=10).collect()}
    assert got == {"CT-1": dt.date(2025, 3, 21), "CT-4": None}


def test_employee_ages_as_of(spark):
    rows = [(1, dt.date(2000, 2, 29)), (2, None), (3, dt.date(1990, 12, 31))]
    df = spark.createDataFrame(rows, "codigo long, fechanacimiento date")
    got = {r.codigo: (r.edad, r.mes_cumpleanos) for r in staff.employee_ages(df, as_of="2025-02-28").collect()}
    assert got == {1: (24, "Feb"), 2: (None, None), 3: (34, "Dec")}


def test_reports_above_amount_and_top_k(spark):
    reports = spark.createDataFrame(
        [(1, "R-1", "7", "x", dt.date(2025, 1, 1)), (2, "R-2", "8", "y", dt.date(2025, 1, 2))],
        "codigo long, codigolegalizacion string, empleado string, nombreempleado string, fechaaplicacion date",
    )
    lines = spark.createDataFrame(
        [(1, "A", Decimal("0.40"), None), (1, "A", Decimal("0.40"), None), (1, "B", Decimal("2"), Decimal("1")),
         (2, None, None, None), (3, "A", Decimal("9"), None)],
        "legalizacion long, categoria string, valorconfactura decimal(18,2), valorsinfactura decimal(18,2)",
    )
    got = {r.codigo: r.aprobado for r in expenses.reports_above_amount(reports, lines, amount=3).collect()}
    assert got == {1: 4}
    top = [(r.posicion, r.categoria, r.total) for r in expenses.top_spend_categories(lines, k=2).collect()]
    assert top == [(1, "A", Decimal("9.80")), (2, "B", Decimal("3.00"))]


def test_monthly_trend_as_of(spark):
    adv = spark.createDataFrame(
        [(dt.date(2025, 1, 31), Decimal("1")), (dt.date(2025, 3, 30), Decimal("2")), (dt.date(2024, 12, 31), Decimal("5")), (None, Decimal("7"))],
        "fechaaplicacion date, valor decimal(18,2)",
    )
    rep = spark.createDataFrame([(dt.date(2025, 2, 1), None)], "fechaaplicacion date, valortotal decimal(18,2)")
    got = [tuple(r) for r in ledger.monthly_trend(adv, rep, as_of="2025-03-01").orderBy("mes_inicio").collect()]
    assert got == [
        (dt.date(2025, 1, 1), 1, Decimal("1.00"), 0, Decimal("0.00")),
        (dt.date(2025, 2, 1), 0, Decimal("0.00"), 1, Decimal("0.00")),
        (dt.date(2025, 3, 1), 1, Decimal("2.00"), 0, Decimal("0.00")),
    ]
