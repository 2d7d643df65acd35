from __future__ import annotations

import random

import pytest

from skyledger.llm import quality
from skyledger.llm.corpus import read_documents
from tests.llm.support import (
    assert_matches_sql,
    bag,
    make_corpus,
    edge_case_corpus,
    generate_text,
)
from tests.support import rows, values

pytestmark = pytest.mark.usefixtures("no_python_on_executors")


def corpus_with_sources(spark, pages: list[tuple[str | None, str | None]]):
    records = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    return make_corpus(spark, records, "doc_id bigint, source string, text string")


def make_page_body(seed: object) -> str:
    return generate_text(30, seed).replace("\n", " ")


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e f\n \n \na b c d e f\n#😀 <x> y",
        "x x x x x x",
        "a b c d e " * 2 + " ".join(map(str, range(40))),
        "a b c d e " * 2 + " ".join(map(str, range(39))),
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 0",
    ]
    assessed_df = quality.assess_quality(
        corpus_with_sources(spark, [("host", text) for text in texts])
    )
    assert [row[:8] for row in rows(assessed_df)] == [
        (0, 14, 19, 3, 1, 12, True, False),
        (1, 6, 6, 0, 0, 6, True, False),
        (2, 50, 80, 0, 0, 10, False, True),
        (3, 49, 78, 0, 0, 10, True, False),
        (4, 9, 9, 0, 0, 0, True, False),
        (5, 10, 10, 0, 0, 0, False, True),
    ]


def test_removes_host_boilerplate_and_drops_depleted_pages(spark):
    footer = (
        "Copyright {} by the  Example Company, whose cookies you accept by reading on"
    )
    pages = [
        (
            "shop",
            f"{make_page_body(n)}\n{footer.format(2000 + n)}\n\n{make_page_body(-n - 1)}",
        )
        for n in range(5)
    ]
    pages += [
        ("shop", f"{footer.format(7).upper()}\nhardly anything else"),
        ("blog", f"{make_page_body(9)}\n{footer.format(1)}"),
    ]
    docs_df = corpus_with_sources(spark, pages)
    verdicts = rows(
        quality.assess_quality(docs_df),
        "doc_id",
        "base_failed",
        "n_removed_lines",
        "depleted",
        "kept",
    )
    assert verdicts[4:] == [
        (4, False, 1, False, True),
        (5, False, 1, True, False),
        (6, False, 0, False, True),
    ]
    expected_cleaned = [
        (n, f"{make_page_body(n)}\n\n{make_page_body(-n - 1)}") for n in range(5)
    ]
    assert rows(quality.apply_quality_rules(docs_df), "doc_id", "text") == [
        *expected_cleaned,
        (6, pages[6][1]),
    ]


def test_line_frequency_counts_distinct_documents_relative_to_host_size(spark):
    pages = [("copies", make_page_body("copied"))] * 20 + [
        ("one page", "again\n" * 20 + make_page_body(1))
    ]
    pages += [
        ("at limit", f"{make_page_body(n)}\nmenu" if n < 6 else make_page_body(n))
        for n in range(120)
    ]
    pages += [
        (None, f"{make_page_body(n)}\nmenu" if n < 6 else make_page_body(n))
        for n in range(119)
    ]
    affected_df = quality.assess_quality(corpus_with_sources(spark, pages)).filter(
        "n_removed_lines > 0"
    )
    assert [pages[doc_id][0] for doc_id in values(affected_df, "doc_id")] == [None] * 6


def test_repetitive_texts_match_reference_sql(spark):
    rng = random.Random(10)
    fragments = ["a ", "A ", "b\t", "\n", "b\r\n", "7 "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    docs_df = corpus_with_sources(
        spark, [(rng.choice(["x", "y", None]), text) for text in texts]
    )
    assert_matches_sql(quality.assess_quality(docs_df), "quality_verdicts", docs_df)


def test_sample_corpus_matches_reference_sql(spark, sample_root):
    result_df = quality.query_quality_verdicts(spark, sample_root)
    assert_matches_sql(
        result_df, "quality_verdicts", read_documents(spark, sample_root)
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = edge_case_corpus(spark)
    assert_matches_sql(quality.assess_quality(docs_df), "quality_verdicts", docs_df)
    filtered_df = quality.apply_quality_rules(docs_df)
    assert filtered_df.columns == docs_df.columns and bag(filtered_df) <= bag(docs_df)
    assert values(filtered_df, "doc_id") == [None, 6, 7, 7, 8, 8, 10]
    assert quality.apply_quality_rules(corpus_with_sources(spark, [])).collect() == []
