"""Tests that ad hoc SQL is limited to a single read-only query. The unsafe statements are synthetic test inputs."""

import random

import pytest

from tests.support import collect_rows, collect_sorted_rows
from tillhouse.operators.sql_guard import (
    StatementRejectedError,
    run_read_only,
    validate_statement,
    validate_statements,
)
from tillhouse.sources.inline import create_inline_df


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return the Parquet directory backing ``target``, a table Spark would otherwise allow inserts into."""
    path = str(tmp_path_factory.mktemp("guard") / "target")
    spark.range(3).write.parquet(path)
    spark.range(1).createOrReplaceTempView("secret")
    return path


def run(spark, table_path, statement, params=None):
    sql_text = statement.replace("FOLDER", table_path)
    return run_read_only(
        spark,
        sql_text,
        ["target"],
        lambda session, _: session.read.parquet(table_path),
        params,
    )


@pytest.mark.parametrize(
    ("statement", "values", "expected"),
    [
        (
            "-- drop; it\r\n  WITH t AS (SELECT * FROM target)\rSELECT id FROM t ORDER BY id DESC;;",
            None,
            [2, 1, 0],
        ),
        ("select id from TARGET where id = :id -- the one", {"id": 1}, [1]),
        (
            "SELECT 'Reflect lamp' FROM target JOIN target USING (id) WHERE id = 0",
            None,
            ["Reflect lamp"],
        ),
        ("SELECT ? AS text", ["'; DROP VIEW target"], ["'; DROP VIEW target"]),
        ("SELECT :text AS text", {"text": "${env:HOME}"}, ["${env:HOME}"]),
        (
            "SELECT 'identifier (sku); reflect(x)'",
            None,
            ["identifier (sku); reflect(x)"],
        ),
        ("SELECT 'one\r\n-- two\nthree'", None, ["one\r\n-- two\nthree"]),
        (
            "SELECT sum(id) OVER w FROM target GROUP BY id HAVING id > 1 WINDOW w AS (ORDER BY id) LIMIT 1",
            None,
            [2],
        ),
        (
            "SELECT n FROM VALUES (1), (7) v(n) WHERE n IN (SELECT id FROM target) UNION ALL FROM range(0)",
            None,
            [1],
        ),
    ],
)
def test_single_query_runs_unmodified_with_bound_parameters(
    spark, folder, statement, values, expected
):
    assert collect_rows(run(spark, folder, statement, values)) == expected


@pytest.mark.parametrize(
    ("statement", "verdict"),
    [
        ("DROP VIEW target", "not_a_query"),
        ("-- select\n", "not_a_query"),
        ("SELECT 1; DROP VIEW target", "multiple_statements"),
        ("SELECT (", "unreadable"),
        ("WITH t AS (SELECT 9L) INSERT INTO target SELECT * FROM t", "not_read_only"),
        ("WITH t AS (SELECT 9L) FROM t INSERT INTO target SELECT *", "not_read_only"),
        (
            "WITH t AS (SELECT 9L) INSERT OVERWRITE DIRECTORY 'FOLDER' USING parquet SELECT * FROM t",
            "not_read_only",
        ),
        ("SELECT reflect('java.lang.System', 'lineSeparator')", "not_read_only"),
        (
            "SELECT ref${spark.sql.sources.disabledJdbcConnProviderList}lect('java.lang.System', 'gc')",
            "not_read_only",
        ),
        (
            "WITH t AS (SELECT (SELECT `Java_Method`/**/('java.lang.Math', 'abs', 1))) SELECT * FROM t",
            "not_read_only",
        ),
        (
            "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', 1)",
            "not_read_only",
        ),
        ("SELECT IDENTIFIER('reflect')('java.lang.Math', 'abs', 1)", "not_read_only"),
        (
            "SELECT rank() OVER w FROM target WINDOW w AS (ORDER BY reflect('java.lang.System', 'gc'))",
            "not_read_only",
        ),
        ("SELECT TRANSFORM(id) USING 'cat' FROM target", "not_read_only"),
        ("SELECT * FROM parquet.`FOLDER`", "unknown_table"),
        ("SELECT 1 WHERE EXISTS (SELECT * FROM secret)", "unknown_table"),
        (
            "SELECT * FROM (WITH secret AS (SELECT 1) SELECT * FROM secret), secret",
            "unknown_table",
        ),
        ("WITH secret AS (SELECT * FROM secret) SELECT * FROM secret", "unknown_table"),
        ("WITH `text.x` AS (SELECT 1) SELECT * FROM text.x", "unknown_table"),
    ],
)
def test_disallowed_statement_is_rejected_before_execution(
    spark, folder, statement, verdict
):
    with pytest.raises(StatementRejectedError) as exc_info:
        run(spark, folder, statement)
    assert exc_info.value.verdict == verdict
    assert collect_sorted_rows(spark.read.parquet(folder)) == [0, 1, 2]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT IDENTIFIER(:whole)('java.lang.Math', 'abs', 1)",
        "SELECT IDENTIFIER('ref' :rest)('java.lang.Math', 'abs', 1)",
        "SELECT * FROM IDENTIFIER('target' :rest)",
        "SELECT TRANSFORM(id) USING :whole FROM target",
    ],
)
def test_bound_parameter_cannot_name_function_table_or_script(spark, folder, statement):
    with pytest.raises(StatementRejectedError):
        run(spark, folder, statement, {"whole": "reflect", "rest": "lect"})


def test_batch_validation_matches_single_statement_validation(spark):
    rng = random.Random(11)
    tokens = [
        "select",
        "WITH",
        "--",
        " ",
        "\t",
        ";",
        "\r",
        "\n",
        "x",
        "\u017felect",
        "\x0b",
        " ",
    ]
    statements = [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 8))) for _ in range(3000)),
    ]
    validated_df = validate_statements(
        create_inline_df(
            spark, [(sql_text,) for sql_text in statements], "sql_text string"
        )
    )
    assert collect_rows(validated_df, "body", "verdict") == [
        validate_statement(sql_text) for sql_text in statements
    ]
