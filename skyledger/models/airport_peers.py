"""Cluster airports into peer groups by size and reliability for like-for-like comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from skyledger.functions.arithmetic import mean_of_millionths
from skyledger.operators.tallies import compute_partial_aggregates
from skyledger.schemas import BIGINT, DOUBLE, INT, struct
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse

# Airport feature names and their SQL expressions, before standardisation.
CLUSTER_FEATURES = {
    "log_departures": "ln(departures)",
    "avg_dep_delay": "avg_dep_delay",
    "delayed_share": "delayed_share",
    "cancel_share": "cancel_share",
}
CLUSTER_MEANS = TableSpec(
    "airport_cluster_means",
    struct(cluster_id=INT, airports=BIGINT, **dict.fromkeys(CLUSTER_FEATURES, DOUBLE)),
)

_MAX_STARTS = 32
_MAX_ITERATIONS = 500


def cluster_airports(
    flights: DataFrame,
    num_clusters: int = 5,
    min_delays: int = 20,
    max_residual_share: float = 0.6,
) -> DataFrame:
    """Return the metrics and k-means ``cluster_id`` of each origin with at least ``min_delays`` non-null delays.

    Raises if no clustering is found that leaves at most ``max_residual_share`` of the variance unexplained.
    """
    aggregates = compute_partial_aggregates(flights, "origin_airport").filter(
        col("dep_delay_count") >= min_delays
    )
    airports = materialize(
        aggregates.select(
            "origin_airport",
            col("total_flights").alias("departures"),
            mean_of_millionths(
                col("dep_delay_total"), col("dep_delay_count"), None
            ).alias("avg_dep_delay"),
            F.expr("late_departures / total_flights AS delayed_share"),
            F.expr("cancelled / total_flights AS cancel_share"),
        )
    )
    airport_count, distinct_count, *feature_stats = airports.selectExpr(
        "count(*)",
        f"count(DISTINCT {', '.join(CLUSTER_FEATURES.values())})",
        *(
            f"array(avg({expr}), stddev_pop({expr}))"
            for expr in CLUSTER_FEATURES.values()
        ),
    ).first()
    num_clusters = min(num_clusters, distinct_count)
    if num_clusters < 2:
        return airports.withColumn("cluster_id", lit(0))

    standardised = [
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev) in zip(
            CLUSTER_FEATURES.values(), feature_stats, strict=True
        )
        if stddev > 1e-12 * abs(mean)
    ]
    points = airports.withColumn("features", array_to_vector(array(*standardised)))
    model = _fit_kmeans_with_restarts(
        points,
        num_clusters,
        max_cost=max_residual_share * airport_count * len(standardised),
    )
    return model.transform(points).drop("features")


def _fit_kmeans_with_restarts(
    points: DataFrame, num_clusters: int, max_cost: float
) -> KMeansModel:
    """Fit k-means, retrying with a new seed after a poor local optimum, an empty cluster or a failure to converge."""
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=1e-6,
            predictionCol="cluster_id",
        ).fit(points)
        summary = model.summary
        num_nonempty = sum(size > 0 for size in summary.clusterSizes)
        if (
            num_nonempty == num_clusters
            and summary.numIter < _MAX_ITERATIONS
            and summary.trainingCost <= max_cost
        ):
            return model
    raise RuntimeError(
        f"{_MAX_STARTS} starts found no {num_clusters} clusters within the allowed residual share"
    )


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and unstandardised feature means."""
    means = (
        F.expr(f"avg({expr}) AS {name}") for name, expr in CLUSTER_FEATURES.items()
    )
    return clustered.groupBy("cluster_id").agg(count("*").alias("airports"), *means)


def query_cluster_airports(spark: SparkSession, root: str) -> DataFrame:
    """Cluster airports into five peer groups and write the cluster means to a sandbox."""
    warehouse = Warehouse.trial(spark, root)
    clustered = cluster_airports(warehouse.read("flights"))
    warehouse.table(CLUSTER_MEANS).replace(cluster_means(clustered))
    return clustered
