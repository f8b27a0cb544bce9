"""Tests for publishing files to the landing zone and reading them regardless of file name or input splits."""

import hashlib

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.support import (
    make_landing_archive,
    at,
    jan,
    make_landing_path,
    collect_sorted_rows,
    settings,
)
from tillhouse.feeds import Feed
from tillhouse.operators.landing_reports import preview
from tillhouse.operators.reading import read_files
from tillhouse.plans.publishing import publish_days
from tillhouse.sources import objects

NOTES_FEED = Feed("notes", (("id", "bigint"), ("text", "string")))
SPECIAL_FILE_NAMES = [
    "a b+c.csv",
    "%20.csv",
    "_late.csv",
    ".dot.csv",
    "k=v.csv",
    "[1]{2}*?.csv",
    "10:30.csv",
    "\u00e9#\\.csv",
]


def read(landing, feed=NOTES_FEED):
    with read_files(landing, landing.objects([feed]), feed) as result:
        return result.verdicts.toArrow(), result.records.toArrow()


def test_publish_copies_latest_version_and_reports_empty_days(spark, tmp_path):
    data_path = make_landing_path("product", 2)
    control_path = make_landing_path("product", 2, "a.ctrl.gz")
    lines = ["\ufeffheader\r", "", "caf\u00e9", *map(str, range(20))]
    versions = {
        (data_path, at(3)): ["old"],
        (data_path, at(4)): lines,
        (control_path, at(3)): ["c"],
        (make_landing_path("product", 9), at(9)): ["out of range"],
    }
    content = "".join(f"{line}\n" for line in lines).encode()

    for _ in range(2):
        result = publish_days(
            make_landing_archive(spark, versions, block_lines=4),
            str(tmp_path),
            jan(2),
            jan(3),
        )
        assert collect_sorted_rows(
            result.files, "object_path", "size_bytes", "md5"
        ) == [
            (data_path, len(content), hashlib.md5(content).hexdigest()),
            (control_path, 2, hashlib.md5(b"c\n").hexdigest()),
        ]
    files = {
        str(file.relative_to(tmp_path)): file.read_bytes()
        for file in tmp_path.rglob("*")
        if file.is_file()
    }
    assert files == {data_path: content, control_path: b"c\n"}
    assert len(result.skipped) == 7 and ("product", jan(2)) not in result.skipped


def test_unsafe_object_keys_round_trip_without_path_traversal(spark, tmp_path):
    keys = sorted(
        make_landing_path("notes", 1, name)
        for name in ("../../../../../out.csv", "a//b.csv", "./c.csv", "marker/")
    )
    archive = make_landing_archive(
        spark, {(key, at(2)): ["header", "1,x"] for key in keys}
    )
    _, records = read(
        archive.restore(str(tmp_path / "landing"), archive.objects([NOTES_FEED]))
    )
    assert collect_sorted_rows(records, "object_path") == keys
    assert [entry.name for entry in tmp_path.iterdir()] == ["landing"]


def test_task_failure_mid_write_publishes_no_partial_object(
    spark, tmp_path, monkeypatch
):
    original_write = objects.write

    def fail_first_attempt(root, chunks):
        def yield_partial_then_fail():
            for batch in chunks:
                yield batch.slice(0, 1)
                raise OSError("made-up loss of an executor")

        return original_write(
            root,
            chunks if TaskContext.get().attemptNumber() else yield_partial_then_fail(),
        )

    monkeypatch.setattr(objects, "write", fail_first_attempt)
    archive = make_landing_archive(
        spark, {(make_landing_path("product", 1), at(2)): list("abcdef")}, block_lines=2
    )
    landing = archive.restore(str(tmp_path), archive.objects())
    assert collect_sorted_rows(landing.objects()) == [
        (make_landing_path("product", 1), at(2), 12)
    ]
    assert [
        file.read_text() for file in (tmp_path / objects.INCOMING_FOLDER).iterdir()
    ] == ["a\n"]


def test_reads_files_with_special_names(shop):
    paths = [
        shop.deliver("notes", 1, f"{index},x", name=name)
        for index, name in enumerate(SPECIAL_FILE_NAMES)
    ]
    _, records = read(shop.landing)
    assert collect_sorted_rows(records, "id", "object_path") == list(enumerate(paths))


def test_parsed_records_do_not_depend_on_file_count_or_name(shop):
    content = b"\xef\xbb\xbfid,text\r\n1,\xef\xbb\xbfa\r\n\n2,b"
    seen = set()
    for file_count in (2, 256, 257):
        for index in range(file_count):
            shop.write(
                make_landing_path("notes", 1, f"{'_.a'[index % 3]}{index}.csv"), content
            )
        records = collect_sorted_rows(
            read(shop.landing)[1], "record_no", "id", "text", "checksum"
        )
        assert len(records) == 2 * file_count
        seen.update(records)
    assert [record[:3] for record in sorted(seen)] == [(1, 1, "\ufeffa"), (2, 2, "b")]


def test_lines_are_read_exactly_once_across_block_and_chunk_boundaries(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(objects, "_READ_BYTES", 7)
    monkeypatch.setattr(objects, "_PEEK_BYTES", 3)
    lines = [
        "",
        "",
        "\ufeffx",
        "a" * 100,
        "\u00e9" * 9,
        "",
        *map(str, range(40)),
        "last",
    ]
    shop.write(make_landing_path("notes", 1, "_hidden.csv"), "\n".join(lines).encode())
    for partition_bytes in (1, 16, 10_000):
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(partition_bytes)}
        ):
            rows = shop.landing.lines(shop.landing.objects([NOTES_FEED])).collect()
        assert [
            row.line_text for row in sorted(rows, key=lambda row: row.block)
        ] == lines


def test_record_numbers_and_checksums_do_not_depend_on_input_splits(spark, shop):
    lines = [
        "",
        *[
            line
            for number in range(1, 301)
            for line in [f"{number},text", *[" "] * (number % 7 // 5)]
        ],
    ]
    path = shop.write(
        make_landing_path("notes", 1), "".join(f"{line}\n" for line in lines).encode()
    )
    unsplit_result = read(shop.landing)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            shop.landing.lines(shop.landing.objects([NOTES_FEED]))
            .select("block")
            .distinct()
            .count()
            > 10
        )
        split_result = read(shop.landing)
    archive_result = read(
        make_landing_archive(spark, {(path, at(2)): lines}, block_lines=16)
    )

    for file_statuses, records in (unsplit_result, split_result, archive_result):
        assert collect_sorted_rows(records, "id", "record_no") == [
            (number, number) for number in range(1, 301)
        ]
        assert collect_sorted_rows(file_statuses, "checksum") == collect_sorted_rows(
            unsplit_result[0], "checksum"
        )


def test_record_numbers_are_stable_after_cached_blocks_are_lost(spark, shop):
    for name in SPECIAL_FILE_NAMES:
        shop.deliver("notes", 1, "1,a", "", "2,b", name=name)
    with read_files(
        shop.landing, shop.landing.objects([NOTES_FEED]), NOTES_FEED
    ) as result:
        # Drop the cached blocks to simulate losing every executor, then recompute with a different split size.
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "5"}):
            assert collect_sorted_rows(result.records, "id", "record_no") == [
                (1, 1)
            ] * len(SPECIAL_FILE_NAMES) + [(2, 2)] * len(SPECIAL_FILE_NAMES)


def test_overlapping_reads_of_same_files_are_isolated(spark, shop):
    shop.deliver("notes", 1, *[f"{number},text" for number in range(1, 101)])
    files_df = shop.landing.objects([NOTES_FEED])
    with read_files(shop.landing, files_df, NOTES_FEED) as result:
        read(shop.landing)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
            assert collect_sorted_rows(result.records, "id", "record_no") == [
                (number, number) for number in range(1, 101)
            ]


def test_read_after_cache_clear_keeps_record_numbers_and_fails_if_file_grew(
    spark, shop
):
    shop.deliver("notes", 1, *[f"{number},text" for number in range(1, 101)])
    with read_files(
        shop.landing, shop.landing.objects([NOTES_FEED]), NOTES_FEED
    ) as result:
        spark.catalog.clearCache()
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
            assert collect_sorted_rows(result.records, "id", "record_no") == [
                (number, number) for number in range(1, 101)
            ]
        shop.deliver("notes", 1, *[f"{number},text" for number in range(1, 201)])
        with pytest.raises(PySparkException, match="split differently"):
            result.records.collect()


def test_checksums_match_only_for_identical_content(shop):
    contents = [
        b"h\n1,a\n2,b\n2,b\n1,a\n",
        b"h\n2,b\n1,a\n1,a\n2,b\n",
        b"h\n1,a\n \n\n",
        b"h\n1,a\n\n \n",
        b"h\n1,a\n",
        b"h\n1,a",
        b"\xef\xbb\xbfh\n1,a\n",
        b"",
    ]
    for index, content in enumerate(contents):
        for day in (1, 2):
            shop.write(make_landing_path("notes", day, f"{index}.csv"), content)
    checksums = [
        checksum
        for _, checksum in collect_sorted_rows(
            read(shop.landing)[0], "object_path", "checksum"
        )
    ]
    assert checksums[: len(contents)] == checksums[len(contents) :]
    assert len(set(checksums)) == len(contents)


def test_file_validation_reports_first_error_and_ignores_header(shop):
    shop.write(make_landing_path("notes", 1), b'"broken header\n1,a\n')
    shop.deliver("notes", 2, "1,a", "", "x,b", "3")
    shop.deliver("notes", 3)
    file_statuses, records = read(shop.landing)
    assert collect_sorted_rows(
        file_statuses,
        "object_path",
        "status",
        "row_count",
        "first_error_line",
        "first_error_message",
    ) == [
        (make_landing_path("notes", 1), "loaded", 1, None, None),
        (make_landing_path("notes", 2), "skipped", 0, 4, "id is not a valid bigint"),
        (make_landing_path("notes", 3), "loaded", 0, None, None),
    ]
    assert collect_sorted_rows(records, "object_path") == [
        make_landing_path("notes", 1)
    ]


def test_preview_spans_files_and_skips_lines_with_malformed_quotes(shop):
    shop.deliver("notes", 1)
    shop.deliver("notes", 2, "not a number", '"broken', "", ' "x,y" ,NULL,extra')
    shop.deliver("notes", 3, "3,c", "4,d")
    preview_df = preview(shop.landing, records=3, feeds=[NOTES_FEED])
    assert collect_sorted_rows(preview_df, "position", "field_1", "field_2") == [
        (1, "not a number", None),
        (2, "x,y", None),
        (3, "3", "c"),
    ]


def test_preview_reads_only_as_many_files_as_needed(shop, monkeypatch):
    for day in range(1, 31):
        shop.deliver("notes", day, f"{day},x")
    original_lines = shop.landing.lines
    opened_paths = set()

    def spy_on_lines(files_df):
        opened_paths.update(collect_sorted_rows(files_df, "object_path"))
        return original_lines(files_df)

    monkeypatch.setattr(shop.landing, "lines", spy_on_lines)
    assert collect_sorted_rows(
        preview(shop.landing, records=3, feeds=[NOTES_FEED]), "field_1"
    ) == ["1", "2", "3"]
    assert len(opened_paths) == 4
