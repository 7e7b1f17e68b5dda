"""Read-only checks for generated SQL, and running a checked SELECT over the ERP tables.

Statements written for a user's question (``query_log``) are checked with
plain substring rules before anything runs: the cleaned text must start with
SELECT, must not contain any of twelve data-changing words, and must not name
the system schemas. The rules are deliberately blunt (``created_at`` hits
CREATE, ``WITH ...`` fails the first test); they are a guard rail, not a
security boundary. A statement that passes runs in its own session that sees
only the exposed tables. Its parsed plan may name nothing but them and its own WITH
queries, and names built at run time are refused. Its analysed plan may read nothing but their
files and call no Java code. Statements that would work through too many rows are refused
before they run; a row cap and a time limit cut off the others.
"""

from __future__ import annotations

import uuid

from pyspark import InheritableThread
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

# Words that make a statement unsafe, checked in this order.
FORBIDDEN_WORDS = (
    "DROP",
    "DELETE",
    "UPDATE",
    "INSERT",
    "ALTER",
    "CREATE",
    "TRUNCATE",
    "EXEC",
    "EXECUTE",
    "CALL",
    "GRANT",
    "REVOKE",
)
SYSTEM_SCHEMA_MARKERS = ("INFORMATION_SCHEMA", "PG_")

REASON_NOT_SELECT = "Solo se permiten consultas SELECT"
REASON_FORBIDDEN = "Comando peligroso detectado: "
REASON_SYSTEM = "No se permite acceso a esquemas del sistema"
REASON_SOURCE = "Solo se permiten las tablas expuestas"
REASON_FUNCTION = "Función no permitida"
REASON_COST = "Consulta demasiado costosa"
REASON_INVALID = "La consulta no es válida"
REASON_OK = "OK"

# Spark's expressions that call Java methods on the cluster, by class: java_method, reflect and try_reflect.
REFUSED_EXPRESSIONS = ("CallMethodViaReflection", "TryReflect")
# Names that are only known once an expression has been evaluated: IDENTIFIER(...).
COMPUTED_NAMES = ("PlanWithUnresolvedIdentifier", "ExpressionWithUnresolvedIdentifier")
# What a plan may start from besides the exposed tables: no table at all, literal rows, and its own WITH queries.
PARSED_SOURCES = ("OneRowRelation", "UnresolvedInlineTable", "LocalRelation")
ANALYSED_SOURCES = ("OneRowRelation", "LocalRelation", "ResolvedInlineTable", "CTERelationRef")

# Tables a checked query may read.
EXPOSED_TABLES = ("consignacion", "legalizacion", "linealegalizacion", "transaccionviaticos", "otviaticos")
DEFAULT_MAX_ROWS = 10_000
DEFAULT_MAX_PASSES = 20  # a question may work through as many rows as all exposed tables have together, so many times
DEFAULT_TIMEOUT_SECONDS = 30.0


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def cleaned_sql(sql: str | Column) -> Column:
    """Statement text without surrounding white space and Markdown code fences."""
    s = _strip_ws(F.coalesce(F.col(sql) if isinstance(sql, str) else sql, F.lit("")))
    s = F.regexp_replace(s, r"^(?i)```sql\s*", "")
    s = F.regexp_replace(s, r"^```\s*", "")
    s = F.regexp_replace(s, r"```\s*$", "")
    return _strip_ws(s)


def _result(verdict: bool, reason: str) -> Column:
    return F.struct(F.lit(verdict).alias("verdict"), F.lit(reason).alias("reason"))


def sql_verdict(sql: str | Column) -> Column:
    """struct(verdict, reason) of the read-only check for one statement column."""
    u = F.upper(cleaned_sql(sql))
    chain = F.when(~u.startswith("SELECT"), _result(False, REASON_NOT_SELECT))
    for word in FORBIDDEN_WORDS:
        chain = chain.when(u.contains(word), _result(False, REASON_FORBIDDEN + word))
    system = None
    for marker in SYSTEM_SCHEMA_MARKERS:
        system = u.contains(marker) if system is None else (system | u.contains(marker))
    chain = chain.when(system, _result(False, REASON_SYSTEM))
    return chain.otherwise(_result(True, REASON_OK))


def audit_sql_log(log: DataFrame) -> DataFrame:
    """Verdict and reason of the check for every logged statement."""
    return log.select("id", sql_verdict("sql").alias("__v")).select(
        "id", F.col("__v.verdict").alias("verdict"), F.col("__v.reason").alias("reason")
    )


def check_statement(spark: SparkSession, sql: str | None) -> tuple[bool, str, str]:
    """(verdict, reason, cleaned text) for one statement, by the same rules."""
    one = spark.createDataFrame([(sql,)], "sql string")
    row = one.select(sql_verdict("sql").alias("v"), cleaned_sql("sql").alias("c")).first()
    return bool(row.v.verdict), row.v.reason, row.c


def exposed_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The tables a checked query may read, by name, with their declared schemas."""
    return {name: read_table(spark, source_dir, name) for name in EXPOSED_TABLES}


def _items(seq) -> list:
    """A Scala sequence as a list."""
    return [seq.apply(i) for i in range(seq.size())]


def _walk(node) -> list:
    """A parsed plan's nodes, those of its subqueries and named queries included."""
    return [node, *(n for child in _items(node.children()) + _items(node.innerChildren()) for n in _walk(child))]


def _kind(node) -> str:
    return node.getClass().getSimpleName().rstrip("$")


def _expressions(node) -> list:
    """All expressions of one plan node, with those inside them."""
    found = _items(node.expressions())
    for expression in found:  # grows while it is read
        found.extend(_items(expression.children()))
    return found


def _refused_names(plan) -> str | None:
    """Why a parsed statement names more than the exposed tables and its own WITH queries, or None."""
    nodes = _walk(plan)
    named = {part._1().lower() for node in nodes if _kind(node) == "UnresolvedWith" for part in _items(node.cteRelations())}
    for node in nodes:
        if _kind(node) == "UnresolvedRelation":
            parts = _items(node.multipartIdentifier())
            if len(parts) != 1 or parts[0].lower() not in named | set(EXPOSED_TABLES):
                return f"{REASON_SOURCE}: {'.'.join(parts)}"
        elif _kind(node) in COMPUTED_NAMES or any(_kind(e) in COMPUTED_NAMES for e in _expressions(node)):
            return f"{REASON_FUNCTION}: identifier"
        elif not node.children().size() and _kind(node) not in PARSED_SOURCES:
            return f"{REASON_SOURCE}: {_kind(node)}"
    return None


def _files(relation) -> set[str]:
    """Paths that a file relation reads."""
    return {path.toString() for path in _items(relation.relation().location().rootPaths())}


def _refused_reads(plan, exposed: set[str]) -> str | None:
    """Why an analysed statement reads more than the exposed tables' files or runs Java code, or None."""
    for node in _walk(plan):
        for expression in _expressions(node):
            if _kind(expression) in REFUSED_EXPRESSIONS:
                return f"{REASON_FUNCTION}: {expression.prettyName()}"
        if not node.children().size() and _kind(node) not in ANALYSED_SOURCES:
            if _kind(node) != "LogicalRelation" or not _files(node) <= exposed:
                return f"{REASON_SOURCE}: {_kind(node)}"
    return None


def _joined_by_key(join) -> bool:
    """Does a join compare a value of one side with one of the other?"""
    if join.condition().isEmpty():
        return False
    left, right = join.left().outputSet(), join.right().outputSet()
    conditions = [join.condition().get()]
    for condition in conditions:
        if _kind(condition) == "And":
            conditions.extend(_items(condition.children()))
        elif _kind(condition) in ("EqualTo", "EqualNullSafe"):
            a, b = (side.references() for side in (condition.left(), condition.right()))
            if not a.isEmpty() and not b.isEmpty() and (a.subsetOf(left) and b.subsetOf(right) or a.subsetOf(right) and b.subsetOf(left)):
                return True
    return False


def estimated_work(plan, sizes: dict[str, int]) -> tuple[int, int]:
    """(rows out, rows worked through) of an optimised plan at most, given the rows behind each file path.

    A join by key is taken to give as many rows as its larger side, any other join as many as there
    are pairs. Filters are not trusted to remove anything.
    """
    if _kind(plan) == "LogicalRelation":
        rows = sum(sizes[path] for path in _files(plan))
        return rows, rows
    below = [estimated_work(child, sizes) for child in _items(plan.children())]
    inner = sum(estimated_work(query, sizes)[1] for query in _items(plan.subqueries()))
    work = sum(w for _, w in below) + inner
    rows = [r for r, _ in below]
    if _kind(plan) == "Join":
        out = max(rows) if _joined_by_key(plan) else max(1, rows[0]) * max(1, rows[1])
        return out, work + out
    if _kind(plan) == "Aggregate" and plan.groupingExpressions().isEmpty():
        return 1, work
    return sum(rows) if rows else 1, work


class ExposedTables:
    """A session of its own that sees only the exposed tables, and their sizes."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.session = spark.newSession()
        self.session.conf.set("spark.sql.runSQLOnFiles", "false")
        self.sizes: dict[str, int] = {}
        for name, table in exposed_tables(self.session, source_dir).items():
            table.createOrReplaceTempView(name)
            (relation,) = [n for n in _walk(table._jdf.queryExecution().analyzed()) if _kind(n) == "LogicalRelation"]
            self.sizes |= dict.fromkeys(_files(relation), table.count())

    def query(self, sql: str, max_passes: float | None = DEFAULT_MAX_PASSES) -> DataFrame:
        """The statement's result, not yet computed. Raises ValueError with the reason if it is refused."""
        text = sql.strip().rstrip(";")
        if reason := _refused_names(self.session._jsparkSession.sessionState().sqlParser().parsePlan(text)):
            raise ValueError(reason)
        result = self.session.sql(text)
        execution = result._jdf.queryExecution()
        if reason := _refused_reads(execution.analyzed(), set(self.sizes)):
            raise ValueError(reason)
        if max_passes is not None and (reason := self.too_costly(self.work(result), max_passes)):
            raise ValueError(reason)
        return result

    def too_costly(self, work: int, max_passes: float) -> str | None:
        limit = int(max_passes * sum(self.sizes.values()))
        return f"{REASON_COST}: {work} filas, límite {limit}" if work > limit else None

    def work(self, result: DataFrame) -> int:
        return estimated_work(result._jdf.queryExecution().optimizedPlan(), self.sizes)[1]


def checked_query(
    spark: SparkSession, source_dir: str, sql: str, max_rows: int = DEFAULT_MAX_ROWS, max_passes: float | None = DEFAULT_MAX_PASSES
) -> DataFrame:
    """The statement's result over the exposed tables, at most ``max_rows`` rows.

    Raises ValueError with the check's reason when the statement fails it or would
    work through more rows than ``max_passes`` times those of all exposed tables.
    """
    ok, reason, text = check_statement(spark, sql)
    if not ok:
        raise ValueError(reason)
    return ExposedTables(spark, source_dir).query(text, max_passes).limit(max_rows)


def statement_form(sql: str) -> Column:
    """The cleaned statement with every number replaced by 1."""
    quoted = F.regexp_replace(cleaned_sql(sql), r"'[0-9]+'", "'1'")
    return F.regexp_replace(quoted, r"(?<![\w'.-])[0-9]+(\.[0-9]+)?(?![\w'-])", "1")


def refuse_costly_questions(log: DataFrame, source_dir: str, max_passes: float = DEFAULT_MAX_PASSES) -> DataFrame:
    """For every logged statement whether it may run, why not, and how many rows it would work through.

    Statements that differ only in numbers cost the same, so each form is planned once and
    none is run. ``filas`` is NULL where a statement was refused before it was planned.
    """
    spark = log.sparkSession
    checked = log.select("id", sql_verdict("sql").alias("v"), statement_form("sql").alias("forma"))
    tables, planned = ExposedTables(spark, source_dir), []
    for (text,) in checked.where("v.verdict").select("forma").distinct().toLocalIterator():
        try:
            work = tables.work(tables.query(text, None))
            costly = tables.too_costly(work, max_passes)
            planned.append((text, costly is None, costly or REASON_OK, work))
        except ValueError as refused:
            planned.append((text, False, str(refused), None))
        except AnalysisException as broken:
            planned.append((text, False, f"{REASON_INVALID}: {broken.getCondition()}", None))
    plans = spark.createDataFrame(planned, "forma string, puede boolean, motivo string, filas long")
    return checked.join(plans, "forma", "left").select(
        "id", F.coalesce("puede", "v.verdict").alias("verdict"), F.coalesce("motivo", "v.reason").alias("reason"), "filas")


def execute_checked_query(
    spark: SparkSession,
    source_dir: str,
    sql: str,
    max_rows: int = DEFAULT_MAX_ROWS,
    timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS,
    max_passes: float | None = DEFAULT_MAX_PASSES,
) -> tuple[list | None, str | None]:
    """Run a checked statement and fetch its rows: (rows, None) or (None, error).

    The jobs run in a job group of their own; when the time limit passes the
    group is cancelled and the error says so.
    """
    try:
        df = checked_query(spark, source_dir, sql, max_rows, max_passes)
    except Exception as exc:  # the check's reason or an analysis error, reported to the caller
        return None, str(exc)
    return _rows_in_time(df, timeout_seconds)


def _rows_in_time(df: DataFrame, timeout_seconds: float) -> tuple[list | None, str | None]:
    group = f"checked-query-{uuid.uuid4().hex}"
    sc = df.sparkSession.sparkContext
    result: dict[str, object] = {}

    def run() -> None:
        sc.setJobGroup(group, "checked query", interruptOnCancel=True)
        try:
            result["rows"] = df.collect()
        except Exception as exc:  # cancelled or failed at run time
            result["error"] = str(exc)

    worker = InheritableThread(target=run, daemon=True)
    worker.start()
    worker.join(timeout_seconds)
    if worker.is_alive():
        sc.cancelJobGroup(group)
        worker.join(timeout_seconds)
        return None, f"query exceeded {timeout_seconds:g} s"
    if "error" in result:
        return None, str(result["error"])
    rows = result["rows"]
    return list(rows) if isinstance(rows, list) else None, None


def latest_answer(log: DataFrame, source_dir: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame | None:
    """The result, not yet computed, of the most recently asked statement that may run over the exposed tables.

    Statements that are refused or that Spark cannot read are passed over. Those that differ only
    in numbers share their fate, so only the latest of each form is tried.
    """
    passing = log.where(sql_verdict("sql")["verdict"]).groupBy(statement_form("sql")).agg(F.max(F.struct("asked_at", "id", "sql")).alias("last"))
    tables = ExposedTables(log.sparkSession, source_dir)
    for (text,) in passing.orderBy(F.desc("last")).select(cleaned_sql("last.sql")).toLocalIterator():
        try:
            return tables.query(text).limit(max_rows)
        except (ValueError, AnalysisException):
            continue
    return None


# Runners: read the tables from a folder and run the job with its default parameters.


def run_audit_sql_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_sql_log(read_table(spark, source_dir, "query_log"))


def run_refuse_costly_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return refuse_costly_questions(read_table(spark, source_dir, "query_log"), source_dir)


def run_checked_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest statement of the log that may run, over the exposed tables with the row cap and time limit."""
    checked = latest_answer(read_table(spark, source_dir, "query_log"), source_dir)
    if checked is None:
        raise ValueError("no statement in the log may run")
    rows, error = _rows_in_time(checked, DEFAULT_TIMEOUT_SECONDS)
    if error is not None:
        raise RuntimeError(error)
    return spark.createDataFrame(rows, checked.schema)  # at most the row cap

