"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams of lengths 1 to 4 shared by two texts,
normalised so that self-similarity is 1. One-versus-rest kernel ridge regression is solved in the span of
a fixed number of landmark texts (the Nystroem method), so the model does not grow with the corpus.

A batch of texts is scored as ``presence @ landmarks.T @ coefficients``. The product of the last two factors is
independent of the input and is precomputed, so scoring needs one matrix product per batch and no shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, xxhash64

from skyledger.llm.corpus import fold_id, read_documents, text_or_empty, training_sample
from skyledger.llm.ngrams import Vocabulary, distinct_ngrams, word_codes
from skyledger.llm.workers import apply_batch_udf, apply_row_udf
from skyledger.sources.scratch import scratch_scope

UNDETERMINED = "und"

_NGRAM_ORDERS = range(1, 5)
_LETTER_PATTERN = r"\p{L}"
# (min, max) excerpt lengths for landmarks and for short-text training examples.
_LANDMARK_CHARS = (64, 2048)
_SHORT_EXCERPT_CHARS = (8, 256)
_MATRIX_CELLS = 1 << 20


def spectrum(text: str) -> np.ndarray:
    """Return the distinct n-gram hashes of the text, normalised to lowercase words separated by single spaces."""
    return distinct_ngrams(word_codes(text, "LM"), _NGRAM_ORDERS, within_words=False)


class Landmarks:
    """The n-gram spectra of the landmark texts, as a sparse matrix with L2-normalised rows."""

    def __init__(self, texts: list[str]) -> None:
        spectra = [spectrum(text) for text in texts]
        self.vocabulary = Vocabulary(np.concatenate(spectra))
        self._columns = self.vocabulary.numbers(np.concatenate(spectra)).astype(
            np.int32
        )
        self._sizes = np.array([len(ngrams) for ngrams in spectra])

    def kernel(self, text: str) -> np.ndarray:
        """Compute the kernel between the text and each landmark."""
        ngrams = spectrum(text)
        presence = np.zeros(len(self.vocabulary), np.int32)
        presence[self.vocabulary.numbers(ngrams)] = 1
        n_shared = np.add.reduceat(
            presence.take(self._columns),
            self._sizes.cumsum() - self._sizes,
            dtype=np.int32,
        )
        return n_shared / np.sqrt(self._sizes * len(ngrams))

    def ngram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``landmarks.T @ coefficients``, with one row per vocabulary n-gram and one column per language."""
        scaled_coefficients = coefficients.T / np.sqrt(self._sizes)
        language_weights = [
            np.bincount(self._columns, np.repeat(row, self._sizes))
            for row in scaled_coefficients
        ]
        return np.column_stack(language_weights).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted regression model with one output for each of the ``languages``."""

    languages: tuple[str, ...]
    vocabulary: Vocabulary
    weights: np.ndarray

    def outputs(self, texts: tuple[str, ...]) -> np.ndarray:
        """Return a row of raw scores per text, near 1 for its language and near 0 for the others."""
        presence = np.zeros((len(texts), len(self.vocabulary)), np.float32)
        for row, ngrams in zip(presence, map(spectrum, texts), strict=True):
            row[self.vocabulary.numbers(ngrams)] = len(ngrams) ** -0.5
        return presence @ self.weights

    def predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """Yield the predicted language and score for each text."""
        for batch in batched(texts, 1 + _MATRIX_CELLS // (1 + len(self.vocabulary))):
            for text, scores in zip(batch, self.outputs(batch), strict=True):
                if self.languages and regex.search(_LETTER_PATTERN, text):
                    yield self.languages[scores.argmax()], min(
                        max(float(scores.max()), 0.0), 1.0
                    )
                else:
                    yield UNDETERMINED, 0.0


def fit_languages(
    docs: DataFrame,
    label_col: str = "lang",
    max_training_rows: int = 4000,
    landmarks: int = 512,
    ridge: float = 1e-5,
) -> LanguageModel:
    """Fit the model to a sample of at most ``max_training_rows`` documents, balanced by language.

    Each sampled text yields two examples: the full text and a short excerpt. Executors compute their kernels
    against the ``landmarks``, and only that bounded matrix is collected. Rows with no id, label or letters are
    excluded; if none remain, the model has no languages.
    """
    labels_df = docs.select("doc_id", col(label_col).cast("string").alias("label"))
    with scratch_scope(docs.sparkSession):
        sample_df = training_sample(docs, labels_df, max_training_rows).filter(
            col("text").rlike(_LETTER_PATTERN)
        )
        return _fit_sample(
            sample_df.withColumn("order", xxhash64("text", "label")), landmarks, ridge
        )


def _fit_sample(sample_df: DataFrame, landmarks: int, ridge: float) -> LanguageModel:
    ranked_df = sample_df.withColumn(
        "turn", row_number().over(Window.partitionBy("label").orderBy("order"))
    )
    excerpt = apply_row_udf(
        lambda text: _excerpt(text, *_LANDMARK_CHARS), "string", "text"
    )
    texts = sorted(
        text
        for (text,) in ranked_df.orderBy("turn", "label")
        .limit(landmarks)
        .select(excerpt)
        .collect()
    )
    if not texts:
        return LanguageModel((), Vocabulary([]), np.zeros((0, 0), np.float32))
    basis = Landmarks(texts)

    def compute_kernels(text: str) -> np.ndarray:
        return np.concatenate(
            [basis.kernel(text), basis.kernel(_excerpt(text, *_SHORT_EXCERPT_CHARS))],
            dtype=np.float32,
        )

    examples_df = sample_df.select(
        "order",
        "label",
        apply_row_udf(compute_kernels, "array<float>", "text").alias("kernels"),
    )
    examples_table = examples_df.toArrow().sort_by("order")
    languages, class_indices = np.unique(
        examples_table["label"].to_pylist(), return_inverse=True
    )
    coefficients = _solve_ridge(
        examples_table["kernels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(texts)),
        np.array([basis.kernel(text) for text in texts]),
        np.eye(len(languages))[class_indices.repeat(2)],
        ridge,
    )
    return LanguageModel(
        tuple(languages.tolist()), basis.vocabulary, basis.ngram_weights(coefficients)
    )


def _excerpt(text: str, min_chars: int, max_chars: int) -> str:
    """Sample a substring of log-uniform length, seeded by the text so that the result is deterministic."""
    rng = random.Random(text)
    length = min(round(min_chars * (max_chars / min_chars) ** rng.random()), len(text))
    start = rng.randint(0, len(text) - length)
    return text[start : start + length]


def _solve_ridge(
    kernels: np.ndarray, landmark_gram: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for each landmark's coefficient per target. Linearly dependent landmarks add no feature dimensions."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_gram)
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = kernels @ whitening
    regularised_gram = features.T @ features + ridge * len(features) * np.eye(
        features.shape[1]
    )
    return whitening @ np.linalg.solve(regularised_gram, features.T @ targets)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score``, the highest model output clipped to [0, 1].

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model has no
    languages. Ties are broken alphabetically by language. Duplicate rows each produce an output row.
    Extra columns are ignored.
    """
    prediction = apply_batch_udf(
        model.predict, "lang_pred string, score double", text_or_empty()
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def query_language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's language. One of five folds is marked ``held_out`` and excluded from training."""
    docs = read_documents(spark, root)
    is_held_out = fold_id(5).eqNullSafe(0)
    predictions_df = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
