"""Treasury list rules on made-up ledger lines and advances."""

import datetime as dt
from decimal import Decimal

from ledgerlake.plans import treasury

LINES = "codigo long, fechaaplicacion date, empleado string, numerodocumento string, tipodocumento string, valor decimal(18,2)"
ADVANCES = "codigoconsignacion string, nombreempleado string, estado string"


def test_rounding_status_and_kind(spark):
    # made-up ledger lines and advances for the test
    lines = spark.createDataFrame(
        [
            (1, dt.date(2025, 3, 9), " 77", "A-1", "CONSIGNACION", Decimal("625.00")),
            (2, dt.date(2025, 3, 10), "78", "A-2", "CONSIGNACION", Decimal("-625.00")),
            (3, dt.date(2025, 3, 11), "79", "A-3", "consignacion", Decimal("100.00")),
            (4, dt.date(2025, 3, 12), "80", "A-4", "CONSIGNACION", Decimal("100.00")),
            (5, dt.date(2025, 3, 13), "81", "A-5", "CONSIGNACION", None),
        ],
        LINES,
    )
    advances = spark.createDataFrame(
        [
            ("A-1", "josé pérez", "Contabilizado"),
            ("A-2", None, "NO CONTABILIZADO"),
            ("A-3", "x", "CONTABILIZADO"),
            ("A-4", "y", None),
            ("A-5", "z", " contabilizado "),
        ],
        ADVANCES,
    )
    rows = {r.contrato: r for r in treasury.treasury_report(lines, advances).collect()}
    assert set(rows) == {"A-1", "A-2", "A-5"}
    a1 = rows["A-1"]
    assert (a1.anio, a1.mes, a1.dia, a1.cedula, a1.empleado) == (2025, "Marzo", 9, 77, "JOSÉ PÉREZ")
    assert (a1.consignacion, a1.imp_4x1000, a1.total_consignacion, a1.viatico_a_pagar) == (625, 3, 628, None)
    a2 = rows["A-2"]
    assert (a2.empleado, a2.consignacion, a2.imp_4x1000, a2.total_consignacion) == ("", -625, -3, -628)
    assert (rows["A-5"].consignacion, rows["A-5"].imp_4x1000) == (None, None)
    simple = treasury.treasury_report(lines, advances, tax=False)
    assert simple.columns == ["anio", "mes", "dia", "fecha", "cedula", "empleado", "contrato", "consignacion"]


def test_payment_batch_selection(spark):
    lines = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), "1", "A-1", "CONSIGNACION", Decimal("10")),
         (2, dt.date(2025, 1, 2), "2", "A-2", "CONSIGNACION", Decimal("20"))],
        LINES,
    )
    advances = spark.createDataFrame([("A-1", "a", "CONTABILIZADO"), ("A-2", "b", "CONTABILIZADO")], ADVANCES)
    # made-up treasurer selections: a repeat, a padded number and an unknown one
    selection = spark.createDataFrame(
        [("A-1", dt.datetime(2025, 1, 3), "t"), ("A-1", dt.datetime(2025, 1, 4), "t"),
         (" A-2", dt.datetime(2025, 1, 4), "t"), ("X-9", dt.datetime(2025, 1, 4), "t")],
        "contrato string, selected_at timestamp_ntz, usuario string",
    )
    report = treasury.treasury_report(lines, advances)
    batch = treasury.payment_batch(report, selection).collect()
    assert [(r.contrato, r.viatico_a_pagar) for r in batch] == [("A-1", "1")]
    totals = treasury.treasury_totals(report, date_from="2025-01-02").first()
    assert (totals.filas, totals.consignacion) == (1, 20)


def test_selection_issues_reasons(spark):
    lines = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), "1", "A-1", "CONSIGNACION", Decimal("10")),
         (2, dt.date(2025, 1, 2), "2", "A-3", "CONSIGNACION", Decimal("5"))],
        LINES,
    )
    advances = spark.createDataFrame(
        [("A-1", "a", "CONTABILIZADO"), ("A-2", "b", "PENDIENTE"), ("A-3", "c", "ANULADO")], ADVANCES
    )
    # made-up treasurer marks: exact, padded, not payable (pending, cancelled), unknown and NULL
    marks = [("A-1",), (" A-1 ",), ("A-2",), ("A-3",), ("Z-9",), (None,)]
    selection = spark.createDataFrame(
        [(m[0], dt.datetime(2025, 1, 3), "t") for m in marks], "contrato string, selected_at timestamp_ntz, usuario string"
    )
    report = treasury.treasury_report(lines, advances)
    got = sorted((r.contrato or "", r.motivo) for r in treasury.selection_issues(report, selection, advances).collect())
    assert got == [("", "DESCONOCIDO"), (" A-1 ", "ESPACIOS"), ("A-2", "NO PAGABLE"), ("A-3", "NO PAGABLE"), ("Z-9", "DESCONOCIDO")]
