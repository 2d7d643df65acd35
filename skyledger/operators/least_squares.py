"""Per-group weighted least-squares regression, computed from sums that Spark aggregates in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skyledger.sources.scratch import materialize

# A predictor is collinear if the preceding predictors leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_per_group(
    df: DataFrame, group_col: str, predictors: Sequence[str]
) -> DataFrame:
    """Regress ``response`` on the predictors and an intercept for each value of ``group_col``.

    Each input row summarizes ``weight`` observations with identical predictors: ``response`` is their
    mean and ``spread`` is their sum of squared deviations from it. The result contains the group
    column, ``observations``, ``intercept``, one coefficient named after each predictor, and
    ``r_squared``. The intercept, coefficients and ``r_squared`` are null if there is no unique solution.
    """
    variables = [*predictors, "response"]
    response_idx = len(predictors)
    fit_df = _centred_moments(materialize(df), group_col, variables)
    fit_df = fit_df.withColumns(
        {
            f"variation{i}": col(_moment_column_name(i, i))
            for i in range(response_idx + 1)
        }
    )
    fit_df = fit_df.withColumn("is_unique", col("points") > len(predictors))
    for pivot in range(response_idx):
        fit_df = _sweep(fit_df, pivot, len(variables))

    intercept = " - ".join(
        [
            f"mean{response_idx}",
            *(
                f"{_moment_column_name(i, response_idx)} * mean{i}"
                for i in range(response_idx)
            ),
        ]
    )
    output_exprs = {
        "intercept": intercept,
        **{
            name: _moment_column_name(i, response_idx)
            for i, name in enumerate(predictors)
        },
        "r_squared": f"1 - try_divide({_moment_column_name(response_idx, response_idx)}, variation{response_idx})",
    }
    return fit_df.selectExpr(
        group_col,
        "observations",
        *(
            f"if(is_unique, {expr}, NULL) AS {name}"
            for name, expr in output_exprs.items()
        ),
    )


def _centred_moments(
    df: DataFrame, group_col: str, variables: Sequence[str]
) -> DataFrame:
    """Compute weighted sums of squares and cross-products about the group means.

    A constant variable's value is used directly as its mean, so its variance is exactly 0.
    """
    mean_exprs = [
        F.expr(
            f"if(min({name}) = max({name}), min({name}), sum(weight * {name}) / sum(weight)) AS mean{i}"
        )
        for i, name in enumerate(variables)
    ]
    response_idx = len(variables) - 1
    moment_exprs = [
        F.expr(
            f"sum(weight * ({variables[i]} - mean{i}) * ({variables[j]} - mean{j}) + {'spread' if i == response_idx else 0})"
            f" AS {_moment_column_name(i, j)}"
        )
        for i, j in combinations_with_replacement(range(response_idx + 1), 2)
    ]
    group_means = materialize(df.groupBy(group_col).agg(*mean_exprs))
    grouped = df.join(group_means, group_col).groupBy(*group_means.columns)
    return grouped.agg(
        count("*").alias("points"), F.sum("weight").alias("observations"), *moment_exprs
    )


def _sweep(moments: DataFrame, pivot: int, num_variables: int) -> DataFrame:
    """Regress all other variables on one more predictor (Goodnight, "The SWEEP Operator", 1979)."""
    pivot_col = _moment_column_name(pivot, pivot)
    sweep_exprs = {
        "is_unique": f"is_unique AND {pivot_col} > {_COLLINEARITY_TOLERANCE} * variation{pivot}"
    }
    for i, j in combinations_with_replacement(range(num_variables), 2):
        moment_col = _moment_column_name(i, j)
        if moment_col == pivot_col:
            sweep_exprs[moment_col] = f"try_divide(-1, {pivot_col})"
        elif pivot in (i, j):
            sweep_exprs[moment_col] = f"try_divide({moment_col}, {pivot_col})"
        else:
            sweep_exprs[moment_col] = (
                f"{moment_col} - try_divide({_moment_column_name(i, pivot)} * {_moment_column_name(pivot, j)}, {pivot_col})"
            )
    return moments.withColumns(
        {name: F.expr(expr) for name, expr in sweep_exprs.items()}
    )


def _moment_column_name(i: int, j: int) -> str:
    return f"moment{min(i, j)}_{max(i, j)}"
