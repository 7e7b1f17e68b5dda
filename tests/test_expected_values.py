"""Jobs on made-up documents, with the results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlake.plans import controls, expenses, ledger, orders, staff
from ledgerlake.sources.tables import SCHEMAS


def table(spark, name, *rows):
    """Rows of a source table given by some of their columns; the others are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def day(n):
    return dt.date(2025, 3, n)


@pytest.fixture(scope="module")
def documents(spark):
    who = {"empleado": "77", "nombreempleado": "Ana Ruiz"}
    advances = table(
        spark, "consignacion",
        {**who, "codigo": 1, "codigoconsignacion": "BOG-1", "fechaaplicacion": day(1), "valor": D(5_000_000), "estado": "CONTABILIZADO"},
        {**who, "codigo": 2, "codigoconsignacion": "BOG-2", "fechaaplicacion": day(2), "valor": D(1_000_000), "estado": "EN FIRME"},
        {**who, "codigo": 3, "codigoconsignacion": "MED-3", "fechaaplicacion": day(3), "valor": D(500_000), "estado": "PENDIENTE"},
    )
    reports = table(
        spark, "legalizacion",
        {**who, "codigo": 4, "codigolegalizacion": "BOG-L4", "fechaaplicacion": day(4), "valortotal": D(800_000), "estado": "CONTABILIZADO"},
        {**who, "codigo": 5, "codigolegalizacion": "BOG-L5", "fechaaplicacion": day(5), "valortotal": D(300_000), "estado": "EN FIRME"},
    )
    return advances, reports


@pytest.fixture(scope="module")
def lines(spark):
    return table(
        spark, "linealegalizacion",
        {"legalizacion": 4, "ot": "900", "centrocosto": "10", "subcentrocosto": "1", "categoria": "HOSPEDAJE", "valorconfactura": D("0.40"), "fecharealgasto": dt.date(2024, 12, 30)},
        {"legalizacion": 4, "ot": "900", "centrocosto": "10", "subcentrocosto": "1", "categoria": "HOSPEDAJE", "valorconfactura": D("0.40")},
        {"legalizacion": 4, "ot": " ", "centrocosto": "20", "categoria": "ALIMENTACION", "valorconfactura": D(100), "valorsinfactura": D("50.50")},
        {"legalizacion": 5, "ot": "901", "centrocosto": "10", "categoria": "PEAJES", "valorsinfactura": D(7)},
    )


def test_status_balance(documents):
    rows = sorted(ledger.statement_by_status(*documents).collect(), key=lambda r: r.codigo)
    assert [r.saldo for r in rows] == [5_000_000, 6_000_000, 6_500_000, 5_700_000, 5_400_000]
    assert [r.valor_consignacion_contabilizado for r in rows] == [5_000_000, 0, 0, 0, 0]
    assert [r.valor_legalizacion_firmadas for r in rows] == [0, 0, 0, 0, 300_000]


@pytest.fixture(scope="module")
def postings(spark):
    who = {"empleado": "77"}
    return table(
        spark, "transaccionviaticos",
        {**who, "codigo": 1, "fechaaplicacion": day(1), "numerodocumento": "BOG-1", "tipodocumento": "CONSIGNACION", "valor": D(100)},
        {**who, "codigo": 2, "fechaaplicacion": day(2), "numerodocumento": "BOG-L4", "tipodocumento": "LEGALIZACION", "valor": D(30)},
        {**who, "codigo": 3, "fechaaplicacion": day(2), "numerodocumento": "BOG-1", "tipodocumento": "AJUSTE", "valor": D(9)},
        {**who, "codigo": 4, "fechaaplicacion": dt.date(2025, 4, 9), "numerodocumento": None, "tipodocumento": "CONSIGNACION", "valor": D(5)},
        {"empleado": "88", "codigo": 5, "fechaaplicacion": day(9), "numerodocumento": "X", "tipodocumento": "LEGALIZACION", "valor": None},
    )


def test_statement_by_line(postings, documents):
    rows = sorted(ledger.statement_by_line(postings, *documents, employee="77").collect(), key=lambda r: r.codigo)
    assert [(r.codigo, r.valor_consignacion, r.valor_legalizacion, r.saldo, r.empleado) for r in rows] == [
        (1, 100, 0, 100, "Ana Ruiz"), (2, 0, 30, 70, "Ana Ruiz"), (3, 0, 0, 70, "Ana Ruiz"), (4, 5, 0, 75, None)]


def test_balances(postings, documents):
    got = {r.cedula: (r.empleado, r.saldo) for r in ledger.balances_as_of(postings, *documents, cut=day(31)).collect()}
    assert got == {"77": ("Ana Ruiz", D(70)), "88": (None, None)}
    months = ledger.balances_by_month_end(postings, *documents, day(1), dt.date(2025, 4, 1)).collect()
    assert sorted(r.saldo for r in months if r.cedula == "77") == [70, 75]


def test_names_and_top_employee(postings, documents):
    assert [r.empleado for r in ledger.employee_names(postings, *documents).collect()] == ["Ana Ruiz"]
    top = ledger.top_advance_employee(documents[0], year=2025).collect()
    assert [tuple(r) for r in top] == [("77", "Ana Ruiz", 3)]
    assert ledger.top_advance_employee(documents[0], year=2024).count() == 0


def test_date_range_reaches_the_scan(spark, sf001):
    advances, reports = ledger._docs(spark, sf001)
    for job in (ledger.top_advance_employee(advances, 2025), ledger.monthly_trend(advances, reports, "2025-03-15")):
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(fechaaplicacion" in plan and "LessThan" in plan


def test_expense_reports(spark, lines, documents):
    reports = documents[1]
    work_orders = table(spark, "otviaticos", {"numero": "900", "cliente": "Obra A", "ciudad": "Cali"})
    detail = [(r.ot_cc, r.anio, r.mes, r.semana_del_anio, r.obra, r.aprobado, r.area) for r in
              expenses.expense_detail(lines, reports, work_orders).collect()]
    assert sorted(detail, key=str) == sorted([
        ("900", 2024, "Diciembre", 1, "Obra A", 0, "BOG"), ("900", 2025, "Marzo", 10, "Obra A", 0, "BOG"),
        ("C20", 2025, "Marzo", 10, None, 151, "BOG"), ("901", 2025, "Marzo", 10, None, 7, "BOG")], key=str)
    export = {(r.llave, r.ot_cc, r.aprobado) for r in expenses.allocation_export(lines, reports).collect()}
    assert export == {("BOG-L4-1", "900", 1), ("BOG-L4-2", "C20", 151), ("BOG-L5-1", "901", 7)}
    posted = expenses.posted_work_order_lines(lines, reports)
    assert [tuple(r) for r in expenses.work_order_costs(posted).collect()] == [(77, "900", "10", "1", "BOG-L4", 1)]
    summary = expenses.work_order_summary(posted).collect()
    assert [(r.empleado, r.aprobado, r.llave) for r in summary] == [("ANA RUIZ", 1, "77-900-1")]


def test_spend_and_charge(lines, documents):
    assert [tuple(r) for r in expenses.spend_per_employee(documents[1], lines).collect()] == [("77", "Ana Ruiz", D("150.50"))]
    charges = {(r.radicado, r.ot_cc, r.valor_aprobado) for r in expenses.expense_lines_with_charge(documents[1], lines).collect()}
    assert charges == {("BOG-L4", "900", None), ("BOG-L4", "C20", D("150.50")), ("BOG-L5", "901", None)}


def test_roster_keeps_every_digit(spark):
    person = table(spark, "establecimiento", {"codigo": 1, "nrocedula": "77", "nombre": "Ana", "baseviaticos": D("120.75")})
    contract = table(spark, "contrato", {"numerocontrato": " CT-1 ", "establecimiento": "77", "estado": "Activo", "riesgoarl": "0.522",
                                         "cuentanomina": "12345678901234567890", "cuenta": "5153785.50"})
    benefit = table(spark, "beneficio", {"contrato": "CT-1  ", "estado": "Activo"})
    row = staff.roster(person, contract, benefit).first()
    assert (row.numero_contrato, row.numero_beneficio, row.base_viaticos) == ("CT-1", "CT-1", D("120.75"))
    assert (row.riesgo_arl, row.cta_de_nomina, row.cuenta) == (D("0.522"), D("12345678901234567890"), D("5153785.5"))


def test_reconciliation(postings, documents, lines):
    got = {(r.tipo, r.documento): (r.valor_documento, r.valor_libro, r.valor_detalle)
           for r in controls.document_reconciliation(*documents, lines, postings).collect()}
    assert got[("CONSIGNACION", "BOG-1")] == (5_000_000, 100, None)
    assert got[("LEGALIZACION", "BOG-L4")] == (800_000, 30, D("151.30"))
    assert got[("LEGALIZACION", "X")] == (None, 0, None)
    assert len(got) == 6


def test_leavers(spark, postings):
    people = table(spark, "establecimiento", {"codigo": 1, "nrocedula": " 77", "nombre": "Ana"}, {"codigo": 2, "nrocedula": "77", "nombre": "Ana B"})
    gone = {"establecimiento": "77 ", "estado": "Terminado"}
    contracts = table(spark, "contrato", {**gone, "numerocontrato": "1", "fecharetiro": day(1)}, {**gone, "numerocontrato": "2", "fecharetiro": dt.date(1900, 1, 1)})
    assert [tuple(r) for r in controls.leaver_balances(people, contracts, postings).collect()] == [("77", "Ana B", 2, day(1), D(75))]
    active = contracts.unionByName(table(spark, "contrato", {"numerocontrato": "3", "establecimiento": "77", "estado": "Activo"}))
    assert controls.leaver_balances(people, active, postings).count() == 0


def test_register_appends_once(spark, documents, scratch_dir):
    advances, reports = documents
    root = f"{scratch_dir}/register"
    assert controls.append_documents(advances.where("codigo < 3"), reports.limit(0), root) == 2
    assert controls.append_documents(advances, reports, root) == 3
    assert controls.append_documents(advances, reports, root) == 0
    assert sorted((r.codigo, r.carga) for r in controls.read_register(spark, root).collect()) == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2)]


def test_cost_changes(spark):
    def costs(*rows):
        names = ["orden", "estado", "vr_contratado"]
        made = spark.createDataFrame(rows, "orden string, estado string, vr_contratado double")
        others = {c: None for c in orders.COST_COLUMNS if c not in names}
        return made.selectExpr("*", *[f"cast(null as {'double' if c in orders.MONEY_COLUMNS else 'string'}) as {c}" for c in others])

    before = costs(("1", "A", 5.0), ("1", "A", 5.0), ("2", "A", None), (None, "A", 1.0), ("4", "A", 2.0))
    now = costs(("1", "A", 5.0), ("2", "A", None), (None, "B", 1.0), ("3", "A", 7.0))
    assert {tuple(r) for r in orders.cost_table_changes(before, now).collect()} == {
        ("1", "CAMBIADA", 2, 1, 10.0, 5.0), (None, "CAMBIADA", 1, 1, 1.0, 1.0), ("3", "NUEVA", 0, 1, 0.0, 7.0), ("4", "ELIMINADA", 1, 0, 2.0, 0.0)}
    assert orders.cost_table_changes(now, now).count() == 0


def test_statement_has_one_row_per_document_and_kind(postings, documents):
    rows = sorted(ledger.statement(postings, *documents, employee="77").collect(), key=lambda r: r.codigo)
    assert [(r.codigo, r.fecha_aplicacion.date(), r.radicado, r.valor_consignacion, r.valor_legalizacion, r.saldo) for r in rows] == [
        (1, day(1), "BOG-1", 100, 0, 100), (2, day(2), "BOG-L4", 0, 30, 70), (3, day(2), "BOG-1", 0, 0, 70), (4, dt.date(2025, 4, 9), None, 5, 0, 75)]
