"""End-to-end pipeline tests on a synthetic corpus with cases targeting each stage. The toxic word is fictional."""

from __future__ import annotations

from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from skyledger.llm.corpus import read_documents
from tests.llm.support import make_corpus, edge_case_corpus, generate_text
from tests.support import values

FOOTER = "Subscribe to our newsletter and never miss another one of these fine articles"


def write_corpus(spark, output_dir, docs, labels) -> str:
    docs.write.parquet(str(output_dir / "documents.parquet"))
    make_corpus(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    toxic_ids = set(range(0, 120, 3))
    long_text = generate_text(3000, "long")
    texts = {
        n: generate_text(50, n)
        + " grobnax" * (n in toxic_ids)
        + f"\n{FOOTER}" * (n % 2)
        for n in range(120)
    }
    texts |= {200: "too short", 201: FOOTER, 202: None, 300: texts[2].replace("a", "A")}
    texts |= {400: long_text, 401: long_text + " x"}
    docs = make_corpus(spark, texts.items()).withColumns(
        {"lang": lit("en"), "source": lit("site")}
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    root = write_corpus(
        spark, tmp_path, docs, [(n, int(n in toxic_ids)) for n in range(120)]
    )

    current_df = read_documents(spark, root)
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            current_df.dtypes == docs.dtypes
            and current_df.filter("n_chars != length(text)").isEmpty()
        )
        assert current_df.filter(col("text").contains(FOOTER)).isEmpty() == (
            "quality_rules" in dropped_ids_by_stage
        )
        stage(spark, current_df, root).write.parquet(str(tmp_path / name))
        previous_df = current_df
        current_df = spark.read.parquet(str(tmp_path / name))
        dropped_ids_by_stage[name] = set(values(previous_df, "doc_id")) - set(
            values(current_df, "doc_id")
        )
    assert list(dropped_ids_by_stage.values()) == [
        toxic_ids,
        {200, 201, 202},
        {2},
        {401},
        set(),
    ]


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    packed = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, edge_case_corpus(spark), [(None, None), (7, 0)]),
    )
    assert values(packed.filter("piece = 0"), "doc_id") == [None, 6, 7, 8, 8, 10]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, edge_case_corpus(spark).limit(0), [])
        ).collect()
        == []
    )
