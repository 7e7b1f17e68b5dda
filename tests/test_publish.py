"""Publishing replaces the previous output and reports the rows written."""

import csv
import glob
import os

from pyspark.sql import functions as F

from ledgerlake.plans import expenses, ledger, treasury
from ledgerlake.sources.sinks import publish, read_published
from ledgerlake.sources.versions import new_version


def test_publish_replaces_and_counts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    assert publish(spark.range(10), path) == 10
    assert publish(spark.range(3), path) == 3
    assert read_published(spark, path).count() == 3


def test_statement_csv_blanks_nulls(spark, scratch_dir):
    # made-up statement rows for the test, one with NULL name and notes
    rows = spark.createDataFrame(
        [(1, "2025-01-02", "77", None, "A-1", "1234567.50", "0", "-1234.49", None)],
        "codigo long, f string, cedula string, empleado string, radicado string, "
        "vc string, vl string, s string, observaciones string",
    ).select(
        "codigo",
        F.col("f").cast("date").cast("timestamp_ntz").alias("fecha_aplicacion"),
        "cedula",
        "empleado",
        "radicado",
        F.col("vc").cast("decimal(18,2)").alias("valor_consignacion"),
        F.col("vl").cast("decimal(18,2)").alias("valor_legalizacion"),
        F.col("s").cast("decimal(38,2)").alias("saldo"),
        "observaciones",
    )
    path = os.path.join(scratch_dir, "csv")
    assert ledger.publish_statement_csv(rows, path) == 1
    header, data = None, []
    for name in sorted(glob.glob(os.path.join(path, "*", "data", "*.csv"))):
        with open(name, newline="", encoding="utf-8") as fh:
            lines = list(csv.reader(fh))
        header = lines[0]
        data += lines[1:]
    assert header[:3] == ["codigo", "fecha_aplicacion", "cedula"]
    assert data == [["1", "02/01/2025", "77", "", "A-1", "$1,234,568", "$0", "-$1,234", ""]]


def test_work_order_reports_counts(spark, sf001, scratch_dir):
    t = {n: expenses._tables(spark, sf001, n)[0] for n in ("linealegalizacion", "legalizacion")}
    out = expenses.publish_work_order_reports(
        t["linealegalizacion"], t["legalizacion"],
        os.path.join(scratch_dir, "costs"), os.path.join(scratch_dir, "summary"),
    )
    got = {r.reporte: r.filas for r in out.collect()}
    assert got["work_order_costs"] == expenses.run_work_order_costs(spark, sf001).count()
    assert got["work_order_summary"] == expenses.run_work_order_summary(spark, sf001).count()
    costs = read_published(spark, os.path.join(scratch_dir, "costs"))
    summary = read_published(spark, os.path.join(scratch_dir, "summary"))
    # with whole-unit amounts both reports carry the same total
    whole = costs.agg(F.sum("valor_ot")).first()[0], summary.agg(F.sum("aprobado")).first()[0]
    assert whole[0] == whole[1]


def test_stopped_write_leaves_the_previous_report(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    publish(spark.range(5), path)
    spark.range(9).write.parquet(f"{new_version(path)}/data")  # a run that stopped before it was complete
    assert read_published(spark, path).count() == 5


def test_published_rows_keep_their_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sorted")
    publish(spark.range(1000).orderBy(F.desc("id")), path, ordered=True)
    assert [r.id for r in read_published(spark, path).collect()] == list(range(999, -1, -1))


def test_payment_batch_totals(spark, sf001):
    batch = treasury.run_payment_batch(spark, sf001)
    tot = treasury.payment_batch_totals(batch).first()
    assert tot.filas == batch.count()
    assert tot.consignacion == (batch.agg(F.sum("consignacion")).first()[0] or 0)
    empty = treasury.payment_batch_totals(batch.limit(0)).first()
    assert (empty.filas, empty.consignacion, empty.imp_4x1000, empty.total_consignacion) == (0, 0, 0, 0)
    assert batch.where(F.col("viatico_a_pagar") != "1").count() == 0


def test_append_adds_rows(spark, scratch_dir):
    from ledgerlake.sources.sinks import append

    path = os.path.join(scratch_dir, "log")
    assert append(spark.range(4), path) == 4
    assert append(spark.range(2), path) == 2
    assert spark.read.parquet(path).count() == 6
