"""Tests for the built-in corpus jobs and the pipeline, using sample data and edge cases."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    brute_force_components,
    collect_dicts,
    documents,
    prose,
    with_colliding_columns,
    split_on_whitespace,
)
from tests.llm.test_packing import get_tokenizer_path
from tests.llm.test_quality_model import make_spam_text
from tests.llm.test_simhash import reference_simhash
from tillhouse.llm import queries
from tillhouse.llm.frames import stage
from tillhouse.sources.inline import create_inline_df


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.without_boilerplate, queries.BOILERPLATE_REMOVAL_SQL),
        (queries.exact_copies, queries.EXACT_DEDUP_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["without_boilerplate", "exact_copies", "nearest_vectors"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.register(name, pq.read_table(f"{sample_dir}/{name}.parquet"))
        expected = conn.sql(sql)
        actual = job(spark, sample_dir)
        assert actual.columns == expected.columns
        assert Counter(map(tuple, actual.collect())) == Counter(expected.fetchall())


def test_shard_index(spark, sample_dir, texts):
    rows = collect_dicts(queries.build_shard_index(spark, sample_dir))
    expected = Counter(
        (n, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for n, text in texts.items()
    )
    assert to_multiset(rows, "doc_id", "size", "text_crc32") == expected
    assert sorted((row["slot"], row["shard"]) for row in rows) == [
        divmod(n, 40) for n in range(len(texts))
    ]


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, texts
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labels = dict(labels_df.select("doc_id", "quality").collect())
    rows = collect_dicts(queries.compute_quality_scores(spark, sample_dir))
    assert to_multiset(rows, "doc_id", "held_out") == Counter(
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in texts
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    }
    assert np.mean([labels[n] == predicted for n, predicted in held_out.items()]) > 0.95

    flipped_labels = [(n, label ^ (n in held_out)) for n, label in labels.items()]
    corpus_df = queries.read_table(spark, sample_dir, "documents")
    model = queries.build_quality_model(
        corpus_df, create_inline_df(spark, flipped_labels, "doc_id long, quality int")
    )
    rescored = model.probabilities(pa.array(texts[row["doc_id"]] for row in rows))
    assert rescored.tolist() == [row["score"] for row in rows]


def test_passage_dedup_removes_long_ngrams_shared_across_documents(
    spark, sample_dir, texts
):
    def find_docs_sharing_ngrams(
        corpus: dict[int, str], ngram_size: int
    ) -> list[set[int]]:
        doc_ids_by_ngram = {}
        for doc_id, text in corpus.items():
            words = split_on_whitespace(text.lower())
            for start in range(len(words) - ngram_size + 1):
                doc_ids_by_ngram.setdefault(
                    hash(tuple(words[start : start + ngram_size])), set()
                ).add(doc_id)
        return [ids for ids in doc_ids_by_ngram.values() if len(ids) > 1]

    deduped = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(queries.deduplicate_passages(spark, sample_dir))
    }
    assert find_docs_sharing_ngrams(texts, 50) and not find_docs_sharing_ngrams(
        deduped, 50
    )
    assert {n for n, text in texts.items() if deduped[n] != text} <= set().union(
        *find_docs_sharing_ngrams(texts, 20)
    )


def test_mix_usage(spark, sample_dir, texts):
    rows = collect_dicts(queries.compute_mix_usage(spark, sample_dir))
    sampled_words = Counter()
    assert to_multiset(rows, "doc_id", "size") == Counter(
        (n, len(split_on_whitespace(text))) for n, text in texts.items()
    )
    for row in rows:
        sampled_words[row["source"], row["target"]] += row["taken"]
    assert all(
        count == pytest.approx(target, rel=0.005)
        for (_, target), count in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row["size"] for row in rows)
    )


def test_packing_index(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    rows = collect_dicts(queries.build_packing_index(spark, sample_dir))
    token_ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for n, text in texts.items()
    }
    expected = [
        (n, start, zlib.crc32(ids[start : start + 2048]))
        for n, ids in token_ids.items()
        for start in range(0, len(ids), 2048)
    ]
    assert to_multiset(rows, "doc_id", "start", "ids_crc32") == Counter(expected)
    assert sum(row["length"] for row in rows) > 0.99 * 2048 * len(
        to_multiset(rows, "sequence_id")
    )


def test_near_duplicates(spark, sample_dir, texts):
    fingerprints = {n: reference_simhash(text) for n, text in texts.items()}
    components = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    actual = to_multiset(
        collect_dicts(queries.find_near_duplicates(spark, sample_dir)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == Counter(
        (n, f"{bits:016x}", min(components[n])) for n, bits in fingerprints.items()
    )


def test_each_pipeline_stage_transforms_edge_case_rows(spark, tmp_path):
    rows = [
        (n, make_spam_text(n) if n % 4 == 0 else prose(n, 30), "b") for n in range(160)
    ]
    labels_df = create_inline_df(
        spark, [(n, int(n % 4 > 0)) for n in range(160)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    long_text = prose("long", 30_000)
    rows += [
        (200, prose(1, 30), "b"),
        (201, long_text, None),
        (202, f"{long_text} more", None),
    ]
    rows += [(203, None, None), (204, "", "b")] + [(None, prose("no id", 30), "a")] * 2
    docs_df, id_counts_by_stage = with_colliding_columns(documents(spark, rows)), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, stage(
            transform(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == input_dtypes
        assert_colliding_columns_preserved(collect_dicts(docs_df))
        id_counts_by_stage.append(
            Counter(row["doc_id"] for row in collect_dicts(docs_df) if row["text"])
        )

    filtered, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert filtered == Counter(
        [n for n in range(160) if n % 4] + [200, 201, 202, None, None]
    )
    assert exact_deduped == filtered - Counter(
        [1, None]
    ) and near_deduped == exact_deduped - Counter([202])
    assert mixed == {n: 1 if n == 201 else 3 for n in near_deduped}
    sequences = collect_dicts(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    )
    assert (
        Counter(
            n
            for row in sequences
            for n, start in zip(row["doc_ids"], row["starts"])
            if start == 0
        )
        == mixed
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_inline_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
