"""Toxicity scoring with a bag-of-subwords classifier.

Each character n-gram of a word, including word boundaries, has an embedding, and the word vector is their sum.
A text is represented by the mean of its word vectors, which a linear softmax layer maps to a probability.
The embeddings and the layer are trained jointly. An unseen misspelling shares most of its n-grams with the
original word, so it gets a similar vector.

Toxic content is often a few words among hundreds, so using every subword would overfit the few examples.
Only subwords that are significantly more common in toxic texts get an embedding; the rest stay zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log, when, xxhash64

from skyledger.llm.corpus import fold_id, read_documents, text_or_empty, training_sample
from skyledger.llm.ngrams import (
    Vocabulary,
    count_words,
    distinct_ngrams,
    ngram_hashes,
    word_codes,
)
from skyledger.llm.workers import apply_row_udf
from skyledger.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.7

_NGRAM_SIZES = range(3, 7)
_WORD_CATEGORIES = "LMN"
# Feature selection thresholds: the G-test critical value at p = 0.001, and the minimum lift in toxic texts.
_MIN_EVIDENCE = 10.83
_MIN_LIFT = 2.0

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 3e-4
# Subword frequencies are expressed per this many words, which keeps the embeddings near unit scale.
_FREQUENCY_SCALE_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings and a softmax layer over two classes: clean and toxic."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic, assuming equal class priors."""
        subword_ids, frequencies = _bag_of_subwords(text, self.vocabulary)
        return float(
            _softmax(
                frequencies @ self.embeddings[subword_ids] @ self.layer + self.bias
            )[1]
        )


def _bag_of_subwords(
    text: str, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and length-normalised frequencies of the text's in-vocabulary subwords."""
    codes = word_codes(text, _WORD_CATEGORIES)
    hash_chunks = ngram_hashes(codes, _NGRAM_SIZES, within_words=True)
    counts = sum(
        np.bincount(vocabulary.numbers(hashes), minlength=len(vocabulary))
        for hashes in hash_chunks
    )
    subword_ids = np.flatnonzero(counts)
    return subword_ids, counts[subword_ids] * (
        _FREQUENCY_SCALE_WORDS / max(count_words(codes), 1)
    )


def _distinct_subwords(text: str) -> np.ndarray:
    return distinct_ngrams(
        word_codes(text, _WORD_CATEGORIES), _NGRAM_SIZES, within_words=True
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 6000,
    max_subwords: int = 4096,
    dimensions: int = 8,
) -> ToxicityModel:
    """Fit the model to at most ``max_training_rows`` documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Spark selects at most ``max_subwords`` subwords and counts them in the sample; only those counts are collected.
    Other label values and labels without a text are ignored. Duplicate labels count once, and conflicting
    labels cancel out. Unless both classes have examples, every text scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    with scratch_scope(docs.sparkSession):
        sample = training_sample(
            docs,
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
            max_training_rows,
        )
        vocabulary, lifts = _select_subword_features(sample, max_subwords)
        bag = apply_row_udf(
            lambda text: _bag_of_subwords(text, vocabulary),
            "subwords array<bigint>, rates array<double>",
            "text",
        )
        examples = sample.select(
            xxhash64("text", "label").alias("order"), "label", bag.alias("bag")
        ).toArrow()
    return ToxicityModel(
        vocabulary, *_train(examples.sort_by("order").flatten(), lifts, dimensions)
    )


def _select_subword_features(
    sample: DataFrame, max_subwords: int
) -> tuple[Vocabulary, np.ndarray]:
    """Select the subwords most associated with toxic texts by G-test, and return their vocabulary and lifts."""
    subwords = apply_row_udf(_distinct_subwords, "array<bigint>", "text")
    occurrences = sample.select("label", subwords.alias("subwords")).select(
        "label", explode("subwords").alias("subword")
    )
    counts = materialize(
        occurrences.groupBy("subword").agg(
            F.sum("label").alias("toxic"), count("*").alias("texts")
        )
    )
    toxic_total, overall_total = counts.selectExpr("sum(toxic)", "sum(texts)").first()
    if not toxic_total or toxic_total == overall_total:
        return Vocabulary([]), np.empty(0)
    toxic_share = toxic_total / overall_total

    def g_test_term(observed: Column, expected_share: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / col("texts") / expected_share)
        ).otherwise(0.0)

    toxic_count = col("toxic")
    clean_count = col("texts") - col("toxic")
    g_statistic = g_test_term(toxic_count, toxic_share) + g_test_term(
        clean_count, 1 - toxic_share
    )
    lift = (toxic_count + 0.5) / toxic_share / ((clean_count + 0.5) / (1 - toxic_share))
    ranked = counts.filter(
        (g_statistic >= _MIN_EVIDENCE) & (lift >= _MIN_LIFT)
    ).orderBy(g_statistic.desc(), "subword")
    lifts = dict(sorted(ranked.limit(max_subwords).select("subword", lift).collect()))
    return Vocabulary(list(lifts)), np.array(list(lifts.values()))


def _train(
    examples: pa.Table, lifts: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train the embeddings, layer weights and bias with full-batch Adam on class-balanced cross-entropy."""
    vectors = np.zeros((len(lifts), dimensions))
    bias = np.zeros(2)
    layer = np.random.default_rng(0).normal(0, dimensions**-0.5, (dimensions, 2))
    if not len(lifts):
        return vectors, layer, bias
    labels = examples["label"].to_numpy()
    bags = examples["bag.subwords"].combine_chunks()
    text_indices = bags.value_parent_indices().to_numpy()
    subword_ids = bags.flatten().to_numpy()
    frequencies = examples["bag.rates"].combine_chunks().flatten().to_numpy()
    targets = np.eye(2)[labels]
    sample_weights = 0.5 / np.bincount(labels)[labels, None]
    # Each embedding is its vector times this scale, so weight decay penalises low-lift subwords the most.
    lift_scale = (np.log(lifts) / np.log(lifts.max()))[:, None] ** 2

    params = (vectors, layer, bias)
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(_TRAINING_STEPS):
        logits = (
            _sparse_dense_matmul(
                text_indices,
                subword_ids,
                frequencies,
                (lift_scale * vectors) @ layer,
                len(labels),
            )
            + bias
        )
        logit_grads = (_softmax(logits) - targets) * sample_weights
        subword_grads = lift_scale * _sparse_dense_matmul(
            subword_ids, text_indices, frequencies, logit_grads, len(lifts)
        )
        grads = (
            subword_grads @ layer.T + _WEIGHT_DECAY * vectors,
            vectors.T @ subword_grads + _WEIGHT_DECAY * layer,
            logit_grads.sum(axis=0),
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-9)
            )
    return lift_scale * vectors, layer, bias


def _sparse_dense_matmul(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix in coordinate (COO) format by a dense matrix."""
    return np.column_stack(
        [
            np.bincount(row_indices, values * dense_col[col_indices], num_rows)
            for dense_col in dense.T
        ]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row, without a shuffle.

    A null or wordless text gets the same score as any text with no in-vocabulary subwords. Duplicate rows
    are each scored, and other columns are ignored.
    """
    scored = docs.select(
        "doc_id", apply_row_udf(model.score, "double", text_or_empty()).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(
        apply_row_udf(model.score, "double", text_or_empty()) < threshold
    )


def _is_held_out() -> Column:
    return fold_id(3).eqNullSafe(1).alias("held_out")


def fit_corpus_model(spark: SparkSession, root: str) -> ToxicityModel:
    """Fit a model on the ``documents`` and ``labels`` under ``root``, holding out a third of the labels for evaluation."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return fit_toxicity(read_documents(spark, root), labels.filter(~_is_held_out()))


def query_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of ``held_out`` documents."""
    scored = score_toxicity(read_documents(spark, root), fit_corpus_model(spark, root))
    return scored.select("doc_id", _is_held_out(), "score", "predicted")
