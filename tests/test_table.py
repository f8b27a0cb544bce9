"""Tests for versioned tables and scratch storage."""

from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support import Stopped, jan, collect_sorted_rows, settings, stop_at_commit
from tillhouse.session import run_concurrently
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from tillhouse.sources.table import BUCKET, ConcurrentModificationError, Table


def days(spark, *rows):
    return create_inline_df(spark, rows, "day date, label string")


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_interrupted_or_failed_overwrite_preserves_previous_version(spark, table):
    table = table.overwrite(days(spark, (jan(1), "old")))
    with pytest.raises(Stopped), stop_at_commit():
        table.overwrite(days(spark, (jan(1), "new")))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('made-up failure')) AS id"
            )
        )
    assert collect_sorted_rows(table.latest().read(), "label") == ["old"]


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, table):
    original = table.overwrite(
        days(spark, (jan(1), "a"), (jan(2), "b"), (jan(3), "c"), (None, "d")), "day"
    )
    updated = original.append(
        days(spark, (jan(2), "B"), (None, "D")),
        "day",
        replacing={"2026-01-02", "2026-01-03", None},
    )
    assert collect_sorted_rows(updated.read()) == [
        (None, "D"),
        (jan(1), "a"),
        (jan(2), "B"),
    ]
    assert (
        updated.read({"2026-01-01"}).inputFiles()
        == original.read({"2026-01-01"}).inputFiles()
    )
    assert collect_sorted_rows(original.read(), "label") == ["a", "b", "c", "d"]


def test_replaces_single_bucket_within_partition(spark, table):
    schema = f"day date, {BUCKET} int, label string"
    df = create_inline_df(
        spark,
        [(jan(1), 0, "a"), (jan(1), 1, "b"), (None, 1, "c"), (None, 2, "d")],
        schema,
    )
    table = table.overwrite(df, "day")
    table = table.append(
        create_inline_df(spark, [(jan(1), 1, "B")], schema),
        "day",
        {("2026-01-01", 1), (None, 2)},
    )
    assert collect_sorted_rows(table.read(), "label") == ["B", "a", "c"]
    assert collect_sorted_rows(table.read({"2026-01-01"}), "label") == ["B", "a"]


def test_conflicting_write_is_rejected(spark, table):
    table.overwrite(days(spark, (jan(1), "first")))
    with pytest.raises(ConcurrentModificationError):
        table.overwrite(days(spark, (jan(1), "second")))
    assert collect_sorted_rows(table.latest().read(), "label") == ["first"]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table = table.overwrite(days(spark, (jan(1), "a")))
    evolved_table = table.define(StructType.fromDDL("label string, size bigint"))
    assert collect_sorted_rows(evolved_table.read()) == [(jan(1), "a", None)]
    assert evolved_table.define(table.schema).version == evolved_table.version
    with pytest.raises(ValueError):
        evolved_table.define(StructType.fromDDL("label bigint"))
    with pytest.raises(ValueError):
        evolved_table.append(days(spark, (jan(2), "b")))


def test_table_path_supports_glob_and_special_characters(spark, tmp_path):
    table = Table.open(spark, tmp_path / "a [1] {b} %20 k=v").overwrite(
        days(spark, (jan(1), "a")), "day"
    )
    assert collect_sorted_rows(table.latest().read()) == [(jan(1), "a")]


@pytest.fixture
def shared_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            yield tmp_path


def test_materialize_writes_all_rows_to_checkpoint_dir_above_row_or_size_limit(
    spark, shared_folder
):
    small_df, large_df = (
        materialize(spark.range(count), max_inline_rows=10) for count in (10, 11)
    )
    assert (collect_sorted_rows(small_df), small_df.inputFiles()) == (
        list(range(10)),
        [],
    )
    for written_df in (large_df, materialize(spark.range(11), max_input_bytes=10)):
        assert collect_sorted_rows(written_df) == list(range(11))
        assert written_df.inputFiles() and all(
            str(shared_folder) in file for file in written_df.inputFiles()
        )


def test_materialize_supports_ctes(spark):
    cte_df = spark.sql(
        "WITH one AS (SELECT 1) SELECT * FROM one UNION ALL SELECT * FROM one"
    )
    assert collect_sorted_rows(materialize(cte_df)) == [1, 1]


def test_scratch_context_cleans_up_only_folders_created_in_scope(spark, shared_folder):
    create_scratch_folder(spark, "before")
    with short_lived_scratch():
        run_concurrently(
            spark, lambda purpose: create_scratch_folder(spark, purpose), ["a", "b"]
        )
        assert len(list(shared_folder.iterdir())) == 3
    create_scratch_folder(spark, "after")
    assert sorted(folder.name.split("-")[1] for folder in shared_folder.iterdir()) == [
        "after",
        "before",
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "rows")
