"""Restrict ad hoc SQL to a single read-only query.

Statements are validated against Spark's parsed logical plan, before analysis or execution. A statement may use
only query clauses, may read only allowlisted tables, and may not call functions that execute arbitrary code.
"""

import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, coalesce, col, lit, regexp_replace, rtrim, when

from tillhouse.errors import Refused

PASSES = "passes"
NOT_A_QUERY = "not_a_query"
MULTIPLE_STATEMENTS = "multiple_statements"
NOT_READ_ONLY = "not_read_only"
UNREADABLE = "unreadable"
UNKNOWN_TABLE = "unknown_table"

# These patterns must behave the same in the Python and Java regex engines.
_LINE_END = r"\r\n?"
_COMMENT_LINE = r"(?<![^\n])[ \t]*--[^\n]*\n?"
_QUERY_START = r"(?i)\A(?:select|with)"
_WHITESPACE = " \t\r\n"

# Logical plan node types that Spark's parser produces for query clauses.
_ALLOWED_PLAN_NODES = frozenset(
    "Aggregate Distinct Except Filter Generate GlobalLimit Intersect Join LateralJoin LocalLimit LocalRelation Offset "
    "OneRowRelation Pivot Project RepartitionByExpression ResolvedInlineTable Sample Sort SubqueryAlias Union Unpivot "
    "UnresolvedHaving UnresolvedHint UnresolvedInlineTable UnresolvedRelation UnresolvedSubqueryColumnAliases "
    "UnresolvedTableValuedFunction UnresolvedTVFAliases UnresolvedWith WithWindowDefinition".split()
)
_REFLECTION_FUNCTIONS = frozenset({"java_method", "reflect", "try_reflect"})


class StatementRejectedError(Refused):
    """Raised when a statement is rejected before execution. ``verdict`` holds the reason."""

    def __init__(self, verdict: str):
        super().__init__(
            f"Only a single read-only SELECT or WITH query may run ({verdict})"
        )
        self.verdict = verdict


def validate_statement(sql: str | None) -> tuple[str, str]:
    """Run the text-only check and return the body, without comment lines or trailing semicolons, and the verdict."""
    body = (
        re.sub(_COMMENT_LINE, "", re.sub(_LINE_END, "\n", sql or ""))
        .strip(_WHITESPACE)
        .rstrip(";")
    )
    if not re.match(_QUERY_START, body, re.ASCII):
        return body, NOT_A_QUERY
    return body, MULTIPLE_STATEMENTS if ";" in body else PASSES


def validate_statements(
    statements_df: DataFrame, sql_col: str = "sql_text"
) -> DataFrame:
    """Add ``body`` and ``verdict`` columns using the rules of ``validate_statement``, without running any statement."""
    normalised_sql = regexp_replace(coalesce(sql_col, lit("")), _LINE_END, "\n")
    trimmed_sql = btrim(
        regexp_replace(normalised_sql, _COMMENT_LINE, ""), lit(_WHITESPACE)
    )
    body = col("body")
    verdict = when(~body.rlike(_QUERY_START), NOT_A_QUERY).when(
        body.contains(";"), MULTIPLE_STATEMENTS
    )
    return statements_df.withColumn("body", rtrim(trimmed_sql, lit(";"))).withColumn(
        "verdict", verdict.otherwise(PASSES)
    )


def run_read_only(
    spark: SparkSession,
    sql: str,
    allowed_tables: Collection[str],
    load_table: Callable[[SparkSession, str], DataFrame],
    params: Mapping[str, Any] | Sequence[Any] | None = None,
) -> DataFrame:
    """Run a single read-only query verbatim, binding ``params`` to its ``:name`` or ``?`` parameter markers.

    The query runs in an isolated session, where ``load_table`` loads each of the ``allowed_tables`` it references.
    It neither sees nor creates views in the caller's session. Any other statement raises ``StatementRejectedError``.
    """
    referenced_tables = get_referenced_tables(spark, sql, allowed_tables)
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    for name in referenced_tables:
        load_table(session, name).createTempView(name)
    return session.sql(
        sql, dict(params) if isinstance(params, Mapping) else list(params or [])
    )


def get_referenced_tables(
    spark: SparkSession, sql: str, allowed_tables: Collection[str]
) -> set[str]:
    """Return the names of the tables that ``sql`` references.

    Raises ``StatementRejectedError`` unless it is a single read-only query that reads only ``allowed_tables``.
    """
    verdict = validate_statement(sql)[1]
    if verdict == NOT_A_QUERY:
        raise StatementRejectedError(verdict)
    # Spark's variable substitution would expand this to a config or environment value, even inside a literal.
    if "${" in sql:
        raise StatementRejectedError(NOT_READ_ONLY)
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    except AnalysisException as error:
        raise StatementRejectedError(
            UNREADABLE if verdict == PASSES else verdict
        ) from error
    referenced_tables = set(_PlanValidator(spark).relations(plan, frozenset()))
    if not referenced_tables <= set(allowed_tables):
        raise StatementRejectedError(UNKNOWN_TABLE)
    return referenced_tables


class _PlanValidator:
    """Traverses every field of a parsed plan, including subqueries in expressions and CTEs."""

    def __init__(self, spark: SparkSession):
        load_class = spark._jvm.java.lang.Class.forName
        self._clause = load_class(
            "org.apache.spark.sql.catalyst.plans.logical.LogicalPlan"
        )
        self._sequence = load_class("scala.collection.Iterable")
        self._record = load_class("scala.Product")

    def relations(self, node: Any, cte_names: frozenset[str]) -> Iterator[str]:
        """Validate ``node`` and yield the tables it references, excluding the in-scope ``cte_names``."""
        if not isinstance(node, JavaObject):
            return
        if self._sequence.isInstance(node):
            fields = _iterate_jvm(node.iterator())
        elif not self._record.isInstance(node):
            return
        else:
            kind = node.productPrefix()
            fields = _iterate_jvm(node.productIterator())
            uses_reflection = (
                kind == "UnresolvedFunction"
                and node.nameParts().last().lower() in _REFLECTION_FUNCTIONS
            )
            is_disallowed_node = (
                self._clause.isInstance(node) and kind not in _ALLOWED_PLAN_NODES
            )
            if uses_reflection or is_disallowed_node or "UnresolvedIdentifier" in kind:
                raise StatementRejectedError(NOT_READ_ONLY)
            if kind == "UnresolvedRelation":
                yield from {node.tableName().lower()} - cte_names
            if kind == "UnresolvedWith":
                for cte in _iterate_jvm(node.cteRelations().iterator()):
                    name = cte._1().lower()
                    # A CTE name with non-word characters could mask a qualified name, such as a file reference.
                    new_names = (
                        {name} if re.fullmatch(r"\w+", name, re.ASCII) else set()
                    )
                    yield from self.relations(
                        cte._2(),
                        cte_names | new_names if node.allowRecursion() else cte_names,
                    )
                    cte_names |= new_names
                fields = [node.child()]
        for field in fields:
            yield from self.relations(field, cte_names)


def _iterate_jvm(iterator: JavaObject) -> Iterator[Any]:
    while iterator.hasNext():
        yield iterator.next()
