"""Train, save, score and evaluate binary classifiers of flight outcomes."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from skyledger.schemas import BIGINT, DOUBLE, struct
from skyledger.sources.literals import literal_table
from skyledger.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_HASH_BUCKETS = 2**15
_MAX_PASSES = 1000
_ROWS_PER_TASK = 25_000
# L2 regularisation: a prior with this precision shrinks each category's coefficient toward zero. It has
# less effect on categories with more flights.
_PRIOR_PRECISION = 10.0

_METRICS_SCHEMA = struct(
    flights=BIGINT,
    observed_share=DOUBLE,
    mean_probability=DOUBLE,
    area_under_roc=DOUBLE,
)


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics comparing predicted probabilities with outcomes. A metric that is undefined for the data is ``None``."""

    flights: int
    observed_share: float | None
    mean_probability: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class BacktestResult:
    """The saved scores of the held-out flights and their evaluation metrics."""

    scores: DataFrame
    quality: EvaluationMetrics


def fit(examples: DataFrame, label: str, features: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression of the boolean ``label`` on categorical ``features``.

    Flights with the same features and label are aggregated into one weighted row, so the optimiser
    iterates over distinct combinations rather than every flight. Categories are hashed, so null or
    unseen values need no special handling. Raises if the fit does not converge.
    """
    spark = examples.sparkSession
    weighted_examples = examples.groupBy(
        *features, col(label).cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    # One featureless example per class keeps the fit finite when the training data is single-class or empty.
    pseudo_examples = spark.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "1L AS weight"
    )
    with scratch_scope(spark):
        training = materialize(
            weighted_examples.unionByName(pseudo_examples, allowMissingColumns=True)
        )
        row_count, total_weight = training.agg(count("*"), F.sum("weight")).first()
        hasher = FeatureHasher(
            inputCols=list(features),
            categoricalCols=list(features),
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
        )
        regression = LogisticRegression(
            weightCol="weight",
            family="binomial",
            regParam=_PRIOR_PRECISION / total_weight,
            standardization=False,
            maxIter=_MAX_PASSES,
            tol=1e-4,
        )
        model = Pipeline(stages=[hasher, regression]).fit(
            training.coalesce(math.ceil(row_count / _ROWS_PER_TASK))
        )
    if model.stages[-1].summary.totalIterations >= _MAX_PASSES:
        raise RuntimeError(
            f"The model of {label} did not converge in {_MAX_PASSES} passes"
        )
    return model


def score(model_path: str, examples: DataFrame) -> DataFrame:
    """Load a saved model and add its ``probability`` to ``examples``, which must contain its feature columns."""
    scored = PipelineModel.load(model_path).transform(examples.hint("rebalance"))
    return scored.select(
        *examples.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def evaluate_predictions(scores: DataFrame, label: str) -> EvaluationMetrics:
    """Compute evaluation metrics from a histogram of predicted probabilities, binned to four decimal places."""
    bins = scores.groupBy(floor(col("probability") * 10_000)).agg(
        count_if(label), count_if(~col(label)), F.sum("probability")
    )
    positives = negatives = 0
    concordant_pairs = prob_sum = 0.0
    for _, bin_positives, bin_negatives, bin_prob_sum in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        prob_sum = prob_sum + bin_prob_sum
    flight_count = positives + negatives
    if not flight_count:
        return EvaluationMetrics(0, None, None, None)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return EvaluationMetrics(
        flight_count, positives / flight_count, prob_sum / flight_count, auc
    )


def backtest(
    examples: DataFrame, label: str, features: Sequence[str], cutoff: date, folder: str
) -> BacktestResult:
    """Train on flights before ``cutoff`` and score the remaining flights with the saved model.

    Writes ``model``, ``scores`` and ``quality`` under ``folder``; these paths must not already exist.
    """
    spark = examples.sparkSession
    is_training = col("flight_date") < cutoff
    fit(examples.filter(is_training), label, features).save(f"{folder}/model")
    holdout = examples.filter(~is_training).select("flight_id", label, *features)
    scores = score(f"{folder}/model", holdout).select("flight_id", label, "probability")
    scores.write.parquet(f"{folder}/scores")
    saved_scores = spark.read.schema(scores.schema).parquet(f"{folder}/scores")
    metrics = evaluate_predictions(saved_scores, label)
    literal_table(spark, _METRICS_SCHEMA, [astuple(metrics)]).write.json(
        f"{folder}/quality"
    )
    log.info("Model of %s, judged on the flights from %s: %s", label, cutoff, metrics)
    return BacktestResult(saved_scores, metrics)
