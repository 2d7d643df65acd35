from __future__ import annotations

import pytest
from pyspark.sql.functions import col, create_map, lit, xxhash64

from skyledger.llm import exact_dedup
from skyledger.llm.corpus import read_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    bag,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)
from tests.support import executed_plan, rows, settings, values

pytestmark = pytest.mark.usefixtures("no_python_on_executors")


def collect_chunks(spark, texts: list[str], chunk_bytes: int) -> list[list[str]]:
    chunked_df = corpus_from_texts(spark, texts).select(
        "doc_id", exact_dedup.content_defined_chunks(col("text"), chunk_bytes)
    )
    return [chunks for _, chunks in sorted(chunked_df.collect())]


def test_chunks_reconstruct_text_and_have_bounded_size(spark):
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "Same sentence. " * 20_000,
        "...\n\n!",
    ]
    chunks_per_doc = collect_chunks(spark, texts, 2048)
    assert ["".join(chunks) for chunks in chunks_per_doc] == texts
    assert all(
        chunks and max(map(len, chunks)) <= 256 * 256 for chunks in chunks_per_doc
    )


def test_insertion_changes_only_adjacent_chunks(spark):
    text = generate_text(5000, "shifted")
    before, after = collect_chunks(
        spark, [text, text[:100] + "inserted" + text[100:]], 256
    )
    assert len(before) > 50 and len(set(after) - set(before)) <= 2


def test_ignores_only_ascii_case_and_keeps_largest_doc_id(spark):
    texts = ["Été. A", "Été. a", "été. a", "Été. a ", "a. b.", " b.a.", None, ""]
    assert rows(
        exact_dedup.find_exact_duplicates(
            corpus_from_texts(spark, texts), chunk_bytes=1
        ).drop("text_sha256")
    ) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]


def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_chunk_hash", lambda chunk: xxhash64(chunk) % 2)
    docs = corpus_from_texts(
        spark, [generate_text(12, seed % 70) for seed in range(100)]
    )
    assert_matches_sql(
        exact_dedup.find_exact_duplicates(docs, chunk_bytes=64), "exact_copies", docs
    )


def test_sample_corpus_duplicates_match_reference_sql(spark, sample_root):
    result = exact_dedup.query_exact_copies(spark, sample_root)
    assert_matches_sql(result, "exact_copies", read_documents(spark, sample_root))


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = edge_case_corpus(spark)
    assert_matches_sql(exact_dedup.find_exact_duplicates(docs), "exact_copies", docs)
    deduplicated = exact_dedup.drop_exact_duplicates(
        docs.withColumn("tags", create_map(lit("a"), lit(1)))
    ).drop("tags")
    assert deduplicated.columns == docs.columns and bag(deduplicated) <= bag(docs)
    assert values(deduplicated, "doc_id") == [
        None,
        -9,
        2,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        2**62,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_dedup.drop_exact_duplicates(corpus_from_texts(spark, [])).collect() == []
    )


def test_dedup_join_shuffles_documents_only_once(spark, sample_root):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            exact_dedup.drop_exact_duplicates(read_documents(spark, sample_root))
        )
    # One exchange shuffles the documents; the other shuffles the keys of the retained rows.
    assert (
        plan.count("Exchange hashpartitioning(row_key") == 2
        and "hashpartitioning(cast" not in plan
    )
