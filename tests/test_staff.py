"""Roster and contract history: wide outputs checked against their grain queries."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions.columns import age_in_years
from ledgerlake.plans import staff


def test_roster_has_every_labelled_column(spark, sf001):
    df = staff.run_roster(spark, sf001)
    assert len(df.columns) == 83
    assert df.columns == [name for name, _ in staff.ROSTER_LABELS]
    labels = staff.labelled(df, staff.ROSTER_LABELS).columns
    assert "A.R.L" in labels and "AUX VIVIENDA " in labels


def test_roster_rows_match_status_grain(spark, odd):
    e, c, b = staff._staff(spark, odd)
    full = staff.roster(e, c, b, as_of="2025-06-30")
    grain = staff.roster_status(e, c, b)
    keys = ["codigo", "cedula", "estado", "numero_contrato", "numero_beneficio"]
    # every roster row maps onto a grain row and every grain key appears in the roster
    full_keys = full.select(
        "codigo", "cedula", "estado", F.trim("numero_contrato").alias("numero_contrato"),
        F.trim("numero_beneficio").alias("numero_beneficio"),
    ).distinct()
    assert full_keys.exceptAll(grain.select(*keys).distinct()).count() == 0
    assert grain.select(*keys).distinct().exceptAll(full_keys).count() == 0


def test_active_roster_is_the_active_part(spark, odd):
    e, c, b = staff._staff(spark, odd)
    full = staff.roster(e, c, b, as_of="2025-06-30")
    active = staff.roster(e, c, b, active_only=True, as_of="2025-06-30")
    assert active.where(F.col("estado") != "A").count() == 0
    assert active.exceptAll(full.where(F.col("estado") == "A")).count() == 0
    assert full.where(F.col("estado") == "A").exceptAll(active).count() == 0


def test_contract_history_grain(spark, odd):
    e, c, b = staff._staff(spark, odd)
    hist = staff.contract_history(e, c, b, as_of="2025-06-30")
    assert len(hist.columns) == 71
    keys = staff.contract_history_keys(e, c, b)
    got = hist.select(
        "codigo", F.col("numero_de_cedula").alias("nrocedula"), F.col("c_estado").alias("estado_contrato"),
        F.col("b_estado").alias("estado_beneficio"), F.col("b_fecha_inicio").alias("fecha_inicio_beneficio"),
    ).distinct()
    want = keys.drop("numerocontrato").distinct()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_id_search_wildcards(spark):
    # made-up employee IDs for the test
    e = spark.createDataFrame([(1, "10023"), (2, "77"), (3, None), (4, "1x023")], "codigo long, nrocedula string")
    got = sorted(r.codigo for r in staff._id_search(e, "1_02").collect())
    assert got == [1, 4]
    assert sorted(r.codigo for r in staff._id_search(e, "").collect()) == [1, 2, 4]


def test_age_on_leap_birthdays(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    row = df.select(
        age_in_years("b", F.lit(dt.date(2025, 2, 28))).alias("before"),
        age_in_years("b", F.lit(dt.date(2025, 3, 1))).alias("after"),
    ).first()
    assert (row.before, row.after) == (24, 25)


def test_employment_status_rules(spark):
    rows = [("Activo", None), ("Inactivo", "Activo"), ("Suspendido", "Activo"), ("", "Activo"),
            (None, " Activo"), (None, None), ("ACTIVO", None)]
    df = spark.createDataFrame(rows, "b string, c string")
    got = [r.s for r in df.select(staff.employment_status("b", "c").alias("s")).collect()]
    assert got == ["A", "RET", "Suspendido", "A", "RET", "RET", "ACTIVO"]


def test_current_contract_by_id_or_table(spark, sf001):
    e, c, _ = staff._staff(spark, sf001)
    everyone = {r.nrocedula: r for r in staff.current_contract(e, c).collect()}
    some = sorted(everyone)[:3]
    one = staff.current_contract(e, c, cedula=some[0].strip()).collect()
    assert [r.nrocedula for r in one] == [k for k in everyone if k.strip() == some[0].strip()]
    ids = spark.createDataFrame([(k.strip(),) for k in some] + [("no-such-id",)], "id string")
    got = {r.nrocedula for r in staff.current_contract(e, c, ids=ids).collect()}
    assert got == {k for k in everyone if k.strip() in {x.strip() for x in some}}


def test_numeric_id(spark):
    from ledgerlake.functions.columns import numeric_id

    df = spark.createDataFrame([(" 0077 ",), ("12a",), ("",), (None,), ("-5",)], "t string")
    assert [r.n for r in df.select(numeric_id("t").alias("n")).collect()] == [77, None, None, None, None]
