"""Tests for sketches, models and storm cost against exact results, held-out flights or an injected effect."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from skyledger.analytics import network, sketches, storm_cost
from skyledger.models import airport_peers, classifier, flight_risk, weather_regression
from skyledger.operators.hourly_weather import read_flights_and_weather
from tests.support import connect, rows, values


def fetch(export, sql: str) -> list[tuple]:
    with connect(export) as connection:
        return connection.sql(sql).fetchall()


def test_percentiles_are_observed_delays_within_rank_tolerance(spark, export):
    groups = fetch(
        export,
        """SELECT scope, code, list(arr_delay) FROM (
               SELECT unnest(['all', 'carrier', 'origin']) AS scope,
                   unnest(['*', carrier_code, origin_airport]) AS code, arr_delay
               FROM flights WHERE arr_delay IS NOT NULL) GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in sketches.query_approx_delay_percentiles(spark, str(export)).collect()
    }
    assert len(estimates) == len(groups)
    for scope, code, delays in groups:
        row, delays = estimates[scope, code], np.array(delays)
        assert row.measured_flights == len(delays)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in delays
            assert (delays < estimate).sum() <= (quantile + 0.002) * len(delays) + 1
            assert (delays <= estimate).sum() >= (quantile - 0.002) * len(delays) - 1


def test_distinct_counts_are_within_five_percent(spark, export):
    exact_counts = fetch(
        export,
        """SELECT carrier_code, coalesce(month, '*'), count(*), count(DISTINCT nullif(tail_number, '')),
               count(DISTINCT (origin_airport, dest_airport))
           FROM (SELECT *, strftime(flight_date, '%Y-%m') AS month FROM flights)
           GROUP BY carrier_code, ROLLUP (month)""",
    )
    estimates = rows(sketches.query_approx_distinct_traffic(spark, str(export)))
    for estimate, expected in zip(estimates, sorted(exact_counts), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def assert_heavy_routes(result_df, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    estimates = {row[:2]: row for row in result_df.collect()}
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for route, row in estimates.items():
        assert exact_counts[route] >= 0.0015 * total
        assert abs(row.estimated_flights - exact_counts[route]) <= 0.0005 * total
        assert row.network_flights == total


def test_finds_heavy_hitter_routes(spark, export):
    exact_counts = dict(
        fetch(
            export,
            "SELECT (origin_airport, dest_airport), count(*) FROM flights GROUP BY ALL",
        )
    )
    assert_heavy_routes(
        sketches.query_approx_busiest_routes(spark, str(export)), exact_counts
    )


def test_finds_heavy_hitter_routes_when_cardinality_exceeds_sketch_capacity(spark):
    flights_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, string(floor(sqrt(id))), 'rare') AS origin_airport",
        "if(id % 3 = 0, 'hub', string(if(id % 7 = 0, id % 40, id))) AS dest_airport",
    )
    exact_counts = {
        (origin, dest): count
        for origin, dest, count in flights_df.groupBy(flights_df.columns)
        .count()
        .collect()
    }
    assert_heavy_routes(sketches.approx_busiest_routes(flights_df), exact_counts)


def test_network_scores_match_exact_pagerank(spark, export):
    edges = fetch(
        export,
        """SELECT origin_airport, dest_airport, count(*) FROM flights
           SEMI JOIN airports o ON o.airport_code = origin_airport SEMI JOIN airports d ON d.airport_code = dest_airport
           WHERE NOT cancelled AND NOT diverted AND origin_airport <> dest_airport GROUP BY ALL""",
    )
    ranked = rows(network.query_airport_network_rank(spark, str(export)))
    codes = sorted({code for edge in edges for code in edge[:2]})
    assert [row[0] for row in ranked] == codes
    adjacency = np.zeros((len(codes), len(codes)))
    for origin, dest, flight_count in edges:
        adjacency[codes.index(dest), codes.index(origin)] = flight_count
    assert [row[1:3] for row in ranked] == list(
        zip(adjacency.sum(axis=0), adjacency.sum(axis=1), strict=True)
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact_scores = np.linalg.solve(
        np.eye(len(codes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.ones(len(codes)),
    )
    assert [row[3] for row in ranked] == pytest.approx(
        exact_scores / exact_scores.sum(), rel=1e-3
    )


def test_regression_matches_flight_level_least_squares(spark, export):
    samples = fetch(
        export,
        """WITH hours AS (
               SELECT airport_code, observation_date, hour(observation_time) AS hour,
                   [1, avg(avg_temperature), avg(avg_wind_speed), avg(avg_visibility), max(precipitation)] AS x
               FROM weather_observations GROUP BY ALL
           ), timed AS (
               SELECT *, trunc(try_cast(replace(scheduled_dep, chr(160), '') AS DOUBLE))::INTEGER AS hhmm FROM flights
           )
           SELECT origin_airport, list(x || [dep_delay]) FROM timed
           JOIN hours ON airport_code = origin_airport AND observation_date = flight_date
               AND hour = CASE WHEN hhmm BETWEEN 0 AND 2359 THEN hhmm // 100 WHEN hhmm = 2400 THEN 23 END
           WHERE list_count(x) = 5 AND dep_delay IS NOT NULL GROUP BY ALL HAVING count(*) >= 30""",
    )
    fits = rows(weather_regression.query_weather_delay_regression(spark, str(export)))
    for fit, (airport, points) in zip(fits, sorted(samples), strict=True):
        x = np.array(points)[:, :5]
        y = np.array(points)[:, 5]
        coefficients, residual, rank, _ = np.linalg.lstsq(x, y)
        expected = (
            [*coefficients, 1 - residual[0] / (y.var() * len(y))]
            if rank == 5
            else [np.nan] * 6
        )
        assert fit[:2] == (airport, len(y))
        assert np.array(fit[2:], dtype=float) == pytest.approx(
            expected, rel=1e-7, abs=1e-9, nan_ok=True
        )


def test_clusters_are_compact_and_airports_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    airports = airport_peers.query_cluster_airports(
        spark, str(data_dir / "sf0.01")
    ).collect()
    points = np.array([[np.log(row.departures), *row[2:5]] for row in airports])
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row.cluster_id for row in airports]
    )
    assert set(labels) == set(range(5))
    distances = np.array(
        [
            ((points - points[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).all()
    assert distances.min(axis=0).sum() <= 0.6 * (points**2).sum()


def area_under_roc(scores_df, label: str) -> float:
    pdf = scores_df.toPandas()
    ranks = pdf.probability.rank()
    positives = pdf[label].sum()
    return (ranks[pdf[label]].sum() - positives * (positives + 1) / 2) / (
        positives * (len(pdf) - positives)
    )


@pytest.mark.parametrize(
    ("predict", "label", "least_area"),
    [
        (flight_risk.predict_late_arrivals, "arr_delay_15", 0.55),
        (flight_risk.predict_weather_cancellations, "weather_cancelled", 0.72),
    ],
)
def test_models_meet_holdout_auc_threshold_and_are_calibrated(
    spark, data_dir, tmp_path, predict, label, least_area
):
    result = predict(
        *read_flights_and_weather(spark, str(data_dir / "sf0.1")), str(tmp_path)
    )
    assert area_under_roc(result.scores, label) >= least_area
    assert result.quality.area_under_roc == pytest.approx(
        area_under_roc(result.scores, label), abs=0.005
    )
    assert result.quality.mean_probability == pytest.approx(
        result.quality.observed_share, abs=0.05
    )


def test_each_disrupted_airport_day_belongs_to_exactly_one_storm_with_cost(
    spark, export
):
    disrupted_airport_days = fetch(
        export,
        """SELECT 1 FROM flights GROUP BY flight_date, origin_airport
           HAVING 5 * count(*) FILTER (cancelled AND cancellation_code = 'B') >= count(*)""",
    )
    storms = storm_cost.query_storm_knock_on_cost(spark, str(export)).collect()
    assert sum(storm.hit_airport_days for storm in storms) == len(
        disrupted_airport_days
    )
    assert all(None not in tuple(storm) for storm in storms)


def test_models_raise_at_iteration_or_restart_limit(spark, data_dir, monkeypatch):
    flights_df, _ = read_flights_and_weather(spark, str(data_dir / "sf0.001"))
    monkeypatch.setattr(classifier, "_MAX_PASSES", 1)
    monkeypatch.setattr(airport_peers, "_MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        classifier.fit(flights_df, "arr_delay_15", ["carrier_code"])
    with pytest.raises(RuntimeError, match="residual share"):
        airport_peers.cluster_airports(flights_df, max_residual_share=0.001)
