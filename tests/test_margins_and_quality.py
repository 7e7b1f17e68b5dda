"""Work-order margins, the quarantine of bad rows and the statement export, on made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.plans.exports import export_statement, read_statement_export
from ledgerlake.plans.margins import work_order_travel_share
from ledgerlake.plans.quality import erp_quality_check
from ledgerlake.sources.sinks import read_published
from ledgerlake.sources.tables import ERP_TABLES, LINEALEGALIZACION, read_tables


def test_travel_share(spark):
    lines = [(1, " 10 ", 5), (1, "10", 5), (1, "10", 5), (2, "10", 100), (1, None, 9), (1, " ", 9), (1, "30", 3)]
    names = LINEALEGALIZACION.names
    lines = spark.createDataFrame([tuple({"legalizacion": r, "ot": ot, "valorconfactura": Decimal(v)}.get(c) for c in names) for r, ot, v in lines], LINEALEGALIZACION)
    reports = spark.createDataFrame([(1, "contabilizado"), (2, " CONTABILIZADO")], "codigo long, estado string")
    orders = spark.createDataFrame([("10", "A", 40.0), (" 10", "A", 40.0), ("10", "A", 20.0), ("10", None, None), ("20", "B", -1.0), ("", "C", 9.0)],
                                   "ot_planta string, orden string, vr_contratado double")
    known = spark.createDataFrame([("10", "X"), (" 10", "Y"), ("30", None)], "numero string, cliente string")
    got = {r.ot: tuple(r)[1:] for r in work_order_travel_share(orders, lines, reports, known).collect()}
    assert got == {"10": ("Y", 15, 60.0, 0.25), "20": (None, 0, -1.0, None), "30": (None, 3, 0.0, None)}


def test_quarantine_holds_every_bad_row(spark, odd, scratch_dir):
    tables = read_tables(spark, odd, *ERP_TABLES)
    report = {(r.tabla, r.regla): r for r in erp_quality_check(tables, f"{scratch_dir}/bad").collect()}
    kept = read_published(spark, f"{scratch_dir}/bad")
    assert {(r.tabla, r.regla): r["count"] for r in kept.groupBy("tabla", "regla").count().collect()} == {k: r.malas for k, r in report.items() if r.malas}
    rows = kept.where("tabla = 'transaccionviaticos' AND regla = 'VALOR'").select(F.get_json_object("fila", "$.codigo").cast("long"))
    assert rows.exceptAll(tables["transaccionviaticos"].where("valor IS NULL").select("codigo")).count() == 0 < rows.count()
    nothing = erp_quality_check({name: table.limit(0) for name, table in tables.items()}, f"{scratch_dir}/none").collect()
    assert len(nothing) == len(report) == 9 and {(r.filas, r.malas) for r in nothing} == {(0, 0)}


def test_statement_export_keeps_all_text(spark, scratch_dir):
    texts = [" a ", "x,y", 'q"q', "back\\slash", "\\", "l\nb", "c\rr", "cr\r\nlf", '"', "#c", "ñ", '\\"', " ", "\t", "", None]
    ids = [" 0012 ", "000", "12 3", "", None, "9" * 30, "x1"]
    rows = spark.createDataFrame(
        [(i, dt.date(2025, 1, 2), ids[i % len(ids)], text, "R", Decimal(5), None, Decimal(5), text) for i, text in enumerate(texts)],
        "codigo long, fecha_aplicacion date, cedula string, empleado string, radicado string, valor_consignacion decimal(18,2), "
        "valor_legalizacion decimal(18,2), saldo decimal(38,2), observaciones string")
    for _ in range(2):  # the second export replaces the first
        export_statement(rows, f"{scratch_dir}/csv")
    got = {int(r.codigo): r for r in read_statement_export(spark, f"{scratch_dir}/csv").collect()}
    assert [got[i].observaciones for i in range(len(texts))] == [text or None for text in texts]
    assert [got[i].cedula for i in range(len(ids))] == ["12", "0", "12 3", None, None, "9" * 30, "x1"]
    assert len(got) == len(texts)
    header = spark.read.text(f"{scratch_dir}/csv/*/data").first()[0]
    assert header == "CODIGO,FECHA APLICACION,CEDULA,EMPLEADO,RADICADO,VALOR CONSIGNACION,VALOR LEGALIZACION,SALDO,OBSERVACIONES"
