"""SQL check and checked queries, lake snapshots and streaming balances."""

import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import checked_sql, snapshot
from ledgerlake.sources import versions
from ledgerlake.sources.tables import ERP_TABLES, read_table, table_path
from ledgerlake.streaming import balances


def test_check_examples(spark):
    # made-up generated statements for the test
    cases = {
        "SELECT COUNT(*) FROM consignacion": (True, "OK"),
        "  select distinct area from consignacion": (True, "OK"),
        "```sql\nSELECT 1\n```": (True, "OK"),
        "```SQL SELECT 1```": (True, "OK"),
        "```\nSELECT 1\n```  ": (True, "OK"),
        "SELECT created_at FROM legalizacion": (False, "Comando peligroso detectado: CREATE"),
        "SELECT updated_by FROM consignacion": (False, "Comando peligroso detectado: UPDATE"),
        "SELECT 1; DROP TABLE x": (False, "Comando peligroso detectado: DROP"),
        "SELECT * FROM information_schema.tables": (False, "No se permite acceso a esquemas del sistema"),
        "SELECT * FROM pg_tables": (False, "No se permite acceso a esquemas del sistema"),
        "WITH t AS (SELECT 1) SELECT * FROM t": (False, "Solo se permiten consultas SELECT"),
        "": (False, "Solo se permiten consultas SELECT"),
        None: (False, "Solo se permiten consultas SELECT"),
        "SELECT EXECUTE": (False, "Comando peligroso detectado: EXEC"),
    }
    for sql, want in cases.items():
        ok, reason, _ = checked_sql.check_statement(spark, sql)
        assert (ok, reason) == want, sql


def test_checked_query_runs_only_exposed_tables(spark, sf001):
    df = checked_sql.checked_query(spark, sf001, "SELECT COUNT(*) AS n FROM consignacion")
    assert df.first().n == read_table(spark, sf001, "consignacion").count()
    rows, err = checked_sql.execute_checked_query(spark, sf001, "SELECT * FROM transaccionviaticos", max_rows=7)
    assert err is None and len(rows) == 7
    rows, err = checked_sql.execute_checked_query(spark, sf001, "SELECT * FROM establecimiento")
    assert rows is None and "establecimiento" in err.lower()
    path = table_path(sf001, "consignacion")
    rows, err = checked_sql.execute_checked_query(spark, sf001, f"SELECT * FROM parquet.`{path}`")
    assert rows is None and err
    rows, err = checked_sql.execute_checked_query(spark, sf001, "DELETE FROM consignacion")
    assert (rows, err) == (None, "Solo se permiten consultas SELECT")


def test_checked_query_time_limit(spark, sf001):
    slow = (
        "SELECT COUNT(*) FROM transaccionviaticos a, transaccionviaticos b, transaccionviaticos c "
        "WHERE a.valor + b.valor > c.valor"
    )
    rows, err = checked_sql.execute_checked_query(spark, sf001, slow, timeout_seconds=2, max_passes=None)
    assert rows is None and "exceeded" in err


def test_the_latest_question_that_may_run_is_answered(spark, sf001):
    # made-up generated statements for the test, the oldest first
    asked = ["SELECT 1 AS n", "SELECT COUNT(*) AS n FROM consignacion", "SELECT nada FROM consignacion", "SELECT * FROM contrato", "DROP TABLE x"]
    log = spark.createDataFrame(list(enumerate(asked)), "id long, sql string").withColumn("asked_at", F.timestamp_seconds("id"))
    assert checked_sql.latest_answer(log, sf001).first().n == read_table(spark, sf001, "consignacion").count()
    assert checked_sql.latest_answer(log.where("id > 1"), sf001) is None


def test_snapshot_copies_every_table(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "snapshots")
    counts = {r.tabla: r.filas for r in snapshot.snapshot_erp_tables(spark, sf001, root).collect()}
    assert set(counts) == set(ERP_TABLES)
    for name in ERP_TABLES:
        src = read_table(spark, sf001, name)
        assert counts[name] == src.count()
        copy = snapshot.read_snapshot_table(spark, root, name)
        assert copy.schema == src.schema
        assert copy.exceptAll(src).count() == 0 and src.exceptAll(copy).count() == 0


def test_snapshot_bad_schema_keeps_previous(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "snapshots")
    snapshot.snapshot_erp_tables(spark, sf001, root)
    before = versions.latest_version(spark, root)
    bad = os.path.join(scratch_dir, "bad")
    os.makedirs(bad)
    for name in ERP_TABLES:
        os.symlink(table_path(sf001, name), table_path(bad, name))
    os.remove(table_path(bad, "otviaticos"))
    spark.createDataFrame([(1, "x")], "numero long, cliente string").write.parquet(table_path(bad, "otviaticos"))
    with pytest.raises(ValueError, match="otviaticos"):
        snapshot.snapshot_erp_tables(spark, bad, root)
    assert versions.latest_version(spark, root) == before


def test_snapshot_without_marker_is_ignored(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "snapshots")
    snapshot.snapshot_erp_tables(spark, sf001, root)
    good = versions.latest_version(spark, root)
    # a later version whose run stopped before it was marked complete
    os.makedirs(os.path.join(root, "99990101T000000000000-stopped", "consignacion"))
    assert versions.latest_version(spark, root) == good


def _ledger_batches(spark, sf001, folder, parts):
    lines = read_table(spark, sf001, "transaccionviaticos")
    pieces = lines.randomSplit([1.0] * parts, seed=7)
    for i, p in enumerate(pieces):
        p.write.parquet(os.path.join(folder, f"part={i}"))
    return lines


def test_streaming_balances_match_batch_and_survive_restart(spark, sf001, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    staged = os.path.join(scratch_dir, "staged")
    lines = _ledger_batches(spark, sf001, staged, 4)
    os.makedirs(incoming)
    out = os.path.join(scratch_dir, "balances")
    ckpt = os.path.join(scratch_dir, "ckpt")

    def land(i):
        src = os.path.join(staged, f"part={i}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(src, f), os.path.join(incoming, f"{i}-{f}"))

    def run_once():
        q = balances.start_balance_stream(balances.ledger_stream(spark, incoming), out, ckpt, available_now=True)
        q.awaitTermination()

    land(0)
    land(1)
    run_once()
    # stop, then more lines arrive; the restart resumes from the checkpoint
    land(2)
    land(3)
    run_once()
    run_once()
    got = {r.cedula: (r.lineas, r.saldo) for r in balances.read_balances(spark, out).collect()}
    want = {}
    for r in lines.collect():
        n, s = want.get(r.empleado, (0, Decimal("0.00")))
        mov = Decimal("0")
        if r.valor is not None and r.tipodocumento == "CONSIGNACION":
            mov = r.valor
        elif r.valor is not None and r.tipodocumento == "LEGALIZACION":
            mov = -r.valor
        want[r.empleado] = (n + 1, s + mov)
    assert got == want


def test_balance_updates_batch_form(spark):
    rows = [("1", "CONSIGNACION", Decimal("10.50")), ("1", "LEGALIZACION", Decimal("3.00")),
            ("1", "AJUSTE", Decimal("99")), ("2", "legalizacion", Decimal("5")), ("2", "CONSIGNACION", None),
            ("1", "CONSIGNACION", Decimal("10.50"))]
    df = spark.createDataFrame(rows, "empleado string, tipodocumento string, valor decimal(18,2)")
    got = {r.cedula: (r.lineas, r.saldo) for r in balances.balance_updates(df).collect()}
    assert got == {"1": (4, Decimal("18.00")), "2": (2, Decimal("0.00"))}


def test_snapshot_with_custom_reader(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "snapshots")
    counts = {
        r.tabla: r.filas
        for r in snapshot.snapshot_erp_tables(
            spark, None, root, tables=("otviaticos",), reader=lambda s, name: read_table(s, sf001, name)
        ).collect()
    }
    assert counts == {"otviaticos": read_table(spark, sf001, "otviaticos").count()}


def test_checked_query_refuses_catalog_tables(spark, sf001, scratch_dir):
    # a made-up catalog table outside the exposed ones
    spark.range(3).write.mode("overwrite").option("path", os.path.join(scratch_dir, "secret")).saveAsTable("secret_rows")
    rows, err = checked_sql.execute_checked_query(spark, sf001, "SELECT * FROM secret_rows")
    assert rows is None and err == "Solo se permiten las tablas expuestas: secret_rows"
    rows, err = checked_sql.execute_checked_query(
        spark, sf001, "SELECT c.empleado FROM consignacion c JOIN legalizacion l ON c.empleado = l.empleado LIMIT 3"
    )
    assert err is None and len(rows) == 3


@pytest.mark.parametrize("sql", [
    "SELECT java_method('java.lang.System', 'getProperty', 'user.dir')",
    "SELECT 1 WHERE (SELECT reflect('java.lang.System', 'getProperty', 'user.dir')) IS NOT NULL",
    "SELECT * FROM global_temp.hidden",
    "SELECT * FROM consignacion WHERE EXISTS (SELECT 1 FROM global_temp.hidden)",
    "SELECT * FROM (WITH x AS (SELECT * FROM global_temp.hidden) SELECT * FROM x)",
])
def test_checked_query_refuses_other_sources(spark, sf001, sql):
    spark.range(2).createOrReplaceGlobalTempView("hidden")  # made up for the test
    rows, error = checked_sql.execute_checked_query(spark, sf001, sql)
    assert rows is None and error.startswith((checked_sql.REASON_SOURCE, checked_sql.REASON_FUNCTION))


def test_checked_query_allows_named_queries(spark, sf001):
    sql = "SELECT count(*) AS n FROM (WITH x AS (SELECT area FROM consignacion) SELECT * FROM x WHERE area IN (SELECT area FROM legalizacion))"
    rows, error = checked_sql.execute_checked_query(spark, sf001, sql)
    assert error is None and rows[0].n > 0


def _py_verdict(sql):
    import re

    s = (sql or "").strip()
    s = re.sub(r"^```sql\s*", "", s, flags=re.IGNORECASE)
    s = re.sub(r"^```\s*", "", s)
    s = re.sub(r"```\s*$", "", s).strip()
    u = s.upper()
    if not u.startswith("SELECT"):
        return False, checked_sql.REASON_NOT_SELECT
    for w in checked_sql.FORBIDDEN_WORDS:
        if w in u:
            return False, checked_sql.REASON_FORBIDDEN + w
    if "INFORMATION_SCHEMA" in u or "PG_" in u:
        return False, checked_sql.REASON_SYSTEM
    return True, checked_sql.REASON_OK


def test_check_random(spark):
    import random

    # made-up generated statements assembled from SQL fragments, fences and keywords
    rnd = random.Random(9)
    parts = ["SELECT", "select", " ", "\n", "```sql", "```", "* FROM consignacion", "created_at", "updated_by",
             "WITH t AS", "pg_tables", "information_schema", "drop", ";", "EXEC", "call", "1", "Grant"]
    stmts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 6))) for _ in range(500)] + [None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stmts)], "id long, sql string")
    got = {r.id: (r.verdict, r.reason) for r in checked_sql.audit_sql_log(df).collect()}
    for i, s in enumerate(stmts):
        assert got[i] == _py_verdict(s), repr(s)


@pytest.mark.parametrize("sql", [
    "SELECT * FROM IDENTIFIER('global_temp.hidden')",
    "SELECT IDENTIFIER('java_method')('java.lang.System','getProperty','user.dir')",
    "SELECT 1 WHERE EXISTS (SELECT try_reflect('java.lang.System','getProperty','user.dir'))",
    "SELECT (SELECT MAX(a) FROM global_temp.hidden)",
    "SELECT * FROM range(10)",
])
def test_other_sources_and_java_code_are_refused(spark, sf001, sql):
    spark.createDataFrame([(1,)], "a int").createOrReplaceGlobalTempView("hidden")
    with pytest.raises(ValueError, match="Solo se permiten las tablas expuestas|Función no permitida"):
        checked_sql.checked_query(spark, sf001, sql)


def test_costly_questions_are_refused_before_they_run(spark, sf001):
    """Made-up questions: joins without a key compare all pairs, joins by key and repeated numbers do not matter."""
    pairs = "SELECT COUNT(*) FROM consignacion a, transaccionviaticos b WHERE a.valor < b.valor"
    questions = [
        pairs, "SELECT COUNT(*) FROM consignacion a JOIN transaccionviaticos b ON a.empleado = b.empleado AND b.valor > 5",
        "SELECT * FROM legalizacion WHERE valortotal > 10", "SELECT * FROM legalizacion WHERE valortotal > 99", "SELECT nada FROM legalizacion",
        "DROP TABLE legalizacion", "SELECT * FROM contrato", None]
    log = spark.createDataFrame(list(enumerate(questions)), "id int, sql string")
    got = {r.id: r for r in checked_sql.refuse_costly_questions(log, sf001).collect()}
    assert [got[i].verdict for i in range(8)] == [False, True, True, True, False, False, False, False]
    assert got[0].reason.startswith("Consulta demasiado costosa") and got[0].filas > 10**7 and got[2].filas == got[3].filas == 4000
    assert got[4].reason.startswith("La consulta no es válida") and got[6].filas is None
    assert checked_sql.execute_checked_query(spark, sf001, pairs)[1].startswith("Consulta demasiado costosa")
    assert checked_sql.checked_query(spark, sf001, pairs, max_passes=None).count() == 1
