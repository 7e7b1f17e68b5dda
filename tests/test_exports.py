"""The finance exports read back as they were meant to be written."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import exports, staff, treasury
from ledgerlake.sources.tables import read_tables
from ledgerlake.sources.versions import latest_version


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exports(spark, request, scratch_dir, which):
    tables = read_tables(spark, request.getfixturevalue(which), *exports.SOURCES)
    first = tables["linealegalizacion"].first().legalizacion
    # a made-up name with quotes, a line break and outer spaces
    odd_name = ' Zoë "la jefa",\n 2 '
    tables["legalizacion"] = tables["legalizacion"].withColumn(
        "codigolegalizacion", F.when(F.col("codigo") == first, F.lit(odd_name)).otherwise(F.col("codigolegalizacion")))
    root = os.path.join(scratch_dir, "exports")
    manifest = {(r.reporte, r.etiqueta): r for r in exports.finance_exports(tables, root).collect()}
    report = treasury.treasury_report(tables["transaccionviaticos"], tables["consignacion"])
    name = manifest[("treasury_report", "EMPLEADO")]
    names = [r.empleado for r in report.select("empleado").collect()]
    assert (name.filas, name.llenas, name.distintas) == (len(names), sum(n != "" for n in names), len({*names} - {""}))
    assert manifest[("treasury_report", "VIATICO A PAGAR?")].llenas == 0
    assert manifest[("treasury_report", "AÑO")].posicion == 1
    assert manifest[("expense_detail", "RADICADO")].minimo == odd_name
    assert latest_version(spark, root) is not None


def test_exports_quote_only_fields_that_need_it(spark, sf001, scratch_dir):
    tables = read_tables(spark, sf001, *exports.SOURCES)
    root = os.path.join(scratch_dir, "plain")
    exports.finance_exports(tables, root)
    lines = spark.read.text(f"{latest_version(spark, root)}/allocation_export")
    assert lines.where("value = 'RADICADO,DOCUMENTO DE IDENTIDAD,OT-CC,APROBADO,LLAVE'").count() > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_roster_export(spark, request, scratch_dir, which):
    tables = read_tables(spark, request.getfixturevalue(which), "establecimiento", "contrato", "beneficio")
    rows = staff.roster(*tables.values(), as_of="2025-06-30")
    root = os.path.join(scratch_dir, f"roster-{which}")
    exports.export_roster(rows, root)

    def shown(value):
        if value is None or value == "":
            return None
        return f"{value:%d/%m/%Y}" if hasattr(value, "year") else str(value).lower() if isinstance(value, bool) else str(value)

    got = exports.read_roster_export(spark, root)
    assert got.columns == rows.columns
    want = Counter(tuple(map(shown, r)) for r in rows.collect())
    assert want and Counter(map(tuple, got.collect())) == want
    header = spark.read.text(f"{latest_version(spark, root)}/data").first()[0]
    assert header == ",".join(label for _, label in staff.ROSTER_LABELS)
