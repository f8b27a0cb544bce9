"""Tests for removing boilerplate lines shared across many sites."""

from collections import Counter

from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    upper,
    xxhash64,
)

from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    collect_dicts,
    documents,
    prose,
    with_colliding_columns,
)
from tillhouse.llm.boilerplate import remove_boilerplate_lines, find_boilerplate_lines


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [(n, f"Cookies\nbody {n}\nOur motto", "hot") for n in range(200)]
    rows += [
        (200, " Cookies\r\n\nOur motto\nCookies\n", "b"),
        (201, "cookies\n\nCookies", None),
    ]
    cleaned = collect_dicts(
        remove_boilerplate_lines(documents(spark, rows), min_sites=3)
    )
    expected = [(n, f"body {n}\nOur motto", 1) for n in range(200)] + [
        (200, "\nOur motto\n", 2),
        (201, "cookies\n", 1),
    ]
    assert to_multiset(cleaned, "doc_id", "text", "removed_lines") == Counter(expected)


def test_exact_counts_correct_hll_estimation_errors(spark):
    occurrences_df = spark.range(1, 400).selectExpr(
        "id AS line_hash", "explode(sequence(1, id)) AS line_number"
    )
    occurrences_df = occurrences_df.withColumns(
        {"site": expr("line_hash * 1000 + line_number"), "key": lit(0)}
    )
    estimates_df = occurrences_df.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), 6))
    )
    assert any(
        (site_count >= 150) != (estimate >= 150)
        for site_count, estimate in estimates_df.collect()
    )
    boilerplate_df = find_boilerplate_lines(
        occurrences_df, min_sites=150, sketch_bits=6
    )
    assert sorted(row.line_hash for row in boilerplate_df.collect()) == list(
        range(150, 400)
    )


def test_preserves_all_edge_case_rows(spark):
    long_text = "\n".join(prose(n, 3) for n in range(30_000))
    rows = [
        (None, "x\none", "a"),
        (None, "two\nx", "b"),
        (1, "x", None),
        (1, "x", None),
        (2, None, "a"),
        (3, "", "b"),
    ]
    rows += [(4, f"x\n{long_text}", "c")]
    cleaned = collect_dicts(
        remove_boilerplate_lines(
            with_colliding_columns(documents(spark, rows)), upper("source"), 2
        )
    )
    expected = [
        (None, "one", 1),
        (None, "two", 1),
        (1, "", 1),
        (1, "", 1),
        (2, None, 0),
        (3, "", 0),
        (4, long_text, 1),
    ]
    assert to_multiset(cleaned, "doc_id", "text", "removed_lines") == Counter(expected)
    assert_colliding_columns_preserved(cleaned)
    assert remove_boilerplate_lines(documents(spark, [])).collect() == []
