"""Tests for language identification and toxicity classification, using synthetic languages and toxic words."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyledger.llm import language, ngrams, toxicity
from skyledger.llm.corpus import fold_id, read_documents, training_sample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    bag,
    make_corpus,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)
from tests.support import rows

SYLLABLES_BY_LANGUAGE = {
    "aa": "ka ki ku ra no ta".split(),
    "bb": "ka sch ei ung no er".split(),
    "cc": "да ко ви ра ни".split(),
}
TOXIC_WORDS = ["grobnax", "flurvish", "zindleworm"]
LANG_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def language_model(spark):
    docs = [
        (n, generate_text(40, n, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(["aa"] * 300 + ["bb"] * 50 + ["cc"] * 4)
    ]
    edge_cases = [
        (1000, None, "aa"),
        (1001, "123", "zz"),
        (1002, "unlabelled", None),
        (None, "no id", "yy"),
        docs[0],
    ]
    return language.fit_languages(
        make_corpus(spark, docs + edge_cases, LANG_DOCS_SCHEMA),
        max_training_rows=80,
        landmarks=40,
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    docs = [
        (n, f"{generate_text(60, n)} {TOXIC_WORDS[n % 3] if n % 4 == 0 else ''}")
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 1),
    ]
    return toxicity.fit_toxicity(
        make_corpus(spark, [*docs, (999, None), docs[0]]),
        make_corpus(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("within_words", [False, True])
def test_hash_counts_match_ngram_counts_across_chunk_boundaries(
    monkeypatch, within_words
):
    monkeypatch.setattr(ngrams, "_CHARS_AT_ONCE", 7)
    rng = random.Random(11)
    for _ in range(200):
        text = "".join(rng.choices("abÉ漢 .\n", k=rng.randint(0, 40)))
        padded = " ".join(["", *text.lower().replace(".", " ").split(), ""])
        char_ngrams = [
            padded[start : start + n]
            for n in range(2, 6)
            for start in range(len(padded) - n + 1)
        ]
        expected = Counter(
            ngram for ngram in char_ngrams if not (within_words and " " in ngram[1:-1])
        )
        codes = ngrams.word_codes(text, "L")
        actual = Counter(
            np.concatenate(list(ngrams.ngram_hashes(codes, range(2, 6), within_words)))
        )
        assert sorted(actual.values()) == sorted(expected.values())
        assert ngrams.distinct_ngrams(
            codes, range(2, 6), within_words
        ).tolist() == sorted(actual)


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    docs = spark.range(6000).selectExpr("id % 3000 AS doc_id", "string(id) AS text")
    labels = docs.selectExpr(
        "doc_id", "if(doc_id < 3, 'rare', if(doc_id < 300, 'b', 'a')) AS label"
    )
    sample = bag(training_sample(docs, labels, 100))
    label_counts = Counter(label for label, _ in sample)
    assert (
        sample.total() == 100
        and label_counts["rare"] == 3
        and min(label_counts["a"], label_counts["b"]) > 30
    )
    assert (
        bag(training_sample(docs.repartition(3), labels.repartition(5), 100)) == sample
    )
    with pytest.raises(ValueError, match="every label"):
        training_sample(docs, labels, 2)


def test_kernel_is_ngram_cosine_similarity_and_scores_match_kernel_expansion():
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) + 3 - n)
        }

    texts = ["banana band", "ananas", "xyz"]
    query = "a bandana"
    landmarks = language.Landmarks(texts)
    kernel = [
        len(extract_ngrams(query) & extract_ngrams(text))
        / (len(extract_ngrams(query)) * len(extract_ngrams(text))) ** 0.5
        for text in texts
    ]
    assert landmarks.kernel(query) == pytest.approx(kernel)
    coefficients = np.random.default_rng(12).normal(size=(3, 2))
    model = language.LanguageModel(
        ("a", "b"), landmarks.vocabulary, landmarks.ngram_weights(coefficients)
    )
    assert model.outputs((query,))[0] == pytest.approx(kernel @ coefficients, rel=1e-5)


def test_identifies_rare_languages_and_does_not_truncate_text(spark, language_model):
    assert language_model.languages == ("aa", "bb", "cc")
    texts = [
        generate_text(10, f"new {n}", syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
        for n in range(10)
    ]
    texts.append(
        "0123456789 " * 50_000 + generate_text(30, "end", SYLLABLES_BY_LANGUAGE["cc"])
    )
    predicted = rows(
        language.identify_languages(corpus_from_texts(spark, texts), language_model)
    )
    assert [row[1] for row in predicted] == ["aa"] * 10 + ["bb"] * 10 + ["cc"] * 11


def test_texts_without_letters_are_undetermined(spark, language_model):
    predicted = language.identify_languages(
        edge_case_corpus(spark), language_model
    ).collect()
    assert len(predicted) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predicted
    )
    assert Counter(
        (row.doc_id, row.score) for row in predicted if row.lang_pred == "und"
    ) == Counter((doc_id, 0.0) for doc_id in (1, 2, 3, None, -9))


def test_language_is_undetermined_without_training_examples(spark):
    model = language.fit_languages(edge_case_corpus(spark))
    assert rows(
        language.identify_languages(corpus_from_texts(spark, ["words"]), model)
    ) == [(0, "und", 0.0)]
    assert (
        language.identify_languages(corpus_from_texts(spark, []), model).collect() == []
    )


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, sample_root, tmp_path
):
    docs = read_documents(spark, sample_root)
    true_labels = dict(rows(docs, "doc_id", "lang"))
    predicted = rows(language.query_language_predictions(spark, sample_root))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in predicted
    )
    assert (
        np.mean(
            [
                true_labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predicted
                if held_out
            ]
        )
        >= 0.98
    )

    masked_docs = docs.withColumn(
        "lang", when(fold_id(5) == 0, "xx").otherwise(col("lang"))
    )
    masked_docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    masked_predictions = rows(language.query_language_predictions(spark, str(tmp_path)))
    assert [row[:3] for row in masked_predictions] == [row[:3] for row in predicted]
    assert [row[3] for row in masked_predictions] == pytest.approx(
        [row[3] for row in predicted], abs=1e-9
    )


def test_detects_unseen_misspellings_of_toxic_words(spark, toxicity_model):
    clean = generate_text(15, "unseen")
    texts = [
        clean,
        f"{clean} GROBNAXX",
        f"{clean} flurrvish",
        f"zindlewurm {clean}",
        " " * 600_000 + "grobnax",
    ]
    scored = rows(
        toxicity.score_toxicity(corpus_from_texts(spark, texts), toxicity_model)
    )
    assert [predicted for _, _, predicted in scored] == [0, 1, 1, 1, 1]


def test_edge_case_rows_are_scored_and_pass_toxicity_filter(spark, toxicity_model):
    docs = edge_case_corpus(spark)
    scored = toxicity.score_toxicity(docs, toxicity_model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 and row.predicted == 0 for row in scored
    )
    docs_with_toxic_row = docs.unionByName(
        corpus_from_texts(spark, ["you grobnax"]), allowMissingColumns=True
    )
    assert bag(toxicity.drop_toxic(docs_with_toxic_row, toxicity_model)) == bag(docs)
    assert (
        toxicity.score_toxicity(corpus_from_texts(spark, []), toxicity_model).collect()
        == []
    )


@pytest.mark.parametrize("labels", [[], [(4, 1), (7, 1)], [(4, 0), (1, 1)]])
def test_toxicity_score_is_one_half_when_a_class_is_missing(spark, labels):
    assert (
        toxicity.fit_toxicity(
            edge_case_corpus(spark), make_corpus(spark, labels, LABELS_SCHEMA)
        ).score("any text")
        == 0.5
    )


def test_held_out_toxicity_predictions_are_accurate_without_label_leakage(
    spark, sample_root, tmp_path
):
    labels = spark.read.parquet(f"{sample_root}/labels.parquet")
    true_labels = dict(rows(labels, "doc_id", "toxic"))
    scored = rows(toxicity.query_toxicity_scores(spark, sample_root))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in scored
    )
    confusion_matrix = Counter(
        (true_labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 19 * confusion_matrix[0, 1]
    )

    flipped_labels = labels.withColumn(
        "toxic", when(fold_id(3) == 1, 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_documents(spark, sample_root).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(toxicity.query_toxicity_scores(spark, str(tmp_path))) == scored
