"""Accuracy tests for sketch estimates, the delay forecast and stop clustering."""

import math
import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from kerbside.operators import forecast, profiles, sketches
from kerbside.operators.supply import known_calls
from kerbside.queries import analytics, sql
from kerbside.queries.context import models
from kerbside.sources.storage import pin
from tests.support import (
    assert_rows,
    data_folder,
    create_df,
    collect_rows,
    collect_sql_rows,
)

SPLIT_DAY = date(2026, 10, 5)


def assert_estimates(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the last three columns match approximately and all others match exactly."""
    estimates = {row[:-3]: row[-3:] for row in actual}
    assert estimates.keys() == {row[:-3] for row in expected}
    for row in expected:
        assert estimates[row[:-3]] == pytest.approx(row[-3:], rel=0.05, abs=2)


def test_area_service_estimates(spark, folder):
    exact_sql = f"""
        SELECT lga_name, count(*), count(DISTINCT stop_id), count(DISTINCT route_id),
               count(DISTINCT trip_id)
        FROM ({sql.load_statement("fact_stop_events")})
        WHERE lga_name IS NOT NULL GROUP BY ROLLUP (lga_name)"""
    assert_estimates(
        collect_rows(analytics.approx_area_service(spark, folder)),
        collect_sql_rows(exact_sql, folder),
    )


def test_daily_activity_estimates(spark, folder):
    exact_sql = """
        SELECT day, span, count(*), count(DISTINCT vehicle_id), count(DISTINCT trip_id),
               count(DISTINCT stop_id)
        FROM (SELECT DISTINCT ingested_date AS day, unnest(['day', 'to_date']) AS span
              FROM rt_trip_updates)
        JOIN rt_trip_updates ON ingested_date = day OR span = 'to_date' AND ingested_date < day
        GROUP BY ALL"""
    assert_estimates(
        collect_rows(analytics.approx_daily_activity(spark, folder)),
        collect_sql_rows(exact_sql, folder),
    )


def test_sketches_count_empty_strings_but_not_nulls(spark):
    rows = [
        {"ingested_date": SPLIT_DAY, "trip_id": trip_id}
        for trip_id in ("", "a", "a", None)
    ]
    activity_df = sketches.approx_daily_activity(
        create_df(spark, "rt_trip_updates", rows)
    )
    assert_rows(
        activity_df, [(SPLIT_DAY, span, 4, 0, 2, 0) for span in ("day", "to_date")]
    )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = f"""
        SELECT route_id, list(delay_minutes ORDER BY delay_minutes)
        FROM ({sql.load_statement("fact_rt_updates")}) WHERE delay_minutes IS NOT NULL GROUP BY ALL"""
    delays = dict(collect_sql_rows(exact_sql, folder))
    actual = collect_rows(analytics.approx_delay_percentiles(spark, folder))
    assert {route: n for route, n, *_ in actual} == {
        r: len(d) for r, d in delays.items()
    }
    for route, n, *estimates in actual:
        for per_mille, estimate in zip((500, 900, 990), estimates, strict=True):
            min_rank = max((per_mille - 5) * n // 1000, 1)
            max_rank = -(-(per_mille + 5) * n // 1000)
            assert estimate in delays[route][min_rank - 1 : max_rank]


@pytest.fixture(scope="module")
def runs(spark, awkward_folder):
    input_dfs = models(spark, awkward_folder, "run_arrivals", "fact_stop_events")
    return pin(forecast.summarise_runs(*input_dfs))


def test_forecast_beats_median_change_baseline_on_holdout_days(spark):
    folder = data_folder("sf0.01")
    run_delays_sql = f"""
        SELECT start_date, trip_id, arg_min(delay_minutes, stop_sequence),
               arg_max(delay_minutes, stop_sequence)
        FROM ({sql.load_statement("trip_stop_delays")}) GROUP BY ALL HAVING count(*) > 1"""
    observed = collect_sql_rows(run_delays_sql, folder)
    median_change = statistics.median(
        last - first for day, _, first, last in observed if day < SPLIT_DAY
    )
    predictions = collect_rows(analytics.predict_final_delay(spark, folder))
    assert {row[:4] for row in predictions} == {
        row for row in observed if row[0] >= SPLIT_DAY
    }
    total_abs_error = sum(abs(predicted - last) for *_, last, predicted in predictions)
    assert total_abs_error <= 0.8 * sum(
        abs(first + median_change - last) for *_, first, last, _ in predictions
    )


def test_forecast_is_deterministic_and_has_no_target_leakage(runs):
    def collect_predictions(runs_df):
        result_df = forecast.predict_final_delay(runs_df, SPLIT_DAY)
        return collect_rows(result_df, "start_date", "trip_id", "predicted_delay")

    masked_target = when(col("start_date") < SPLIT_DAY, col("final_delay")).otherwise(
        999
    )
    expected = collect_predictions(runs)
    assert expected and all(math.isfinite(predicted) for *_, predicted in expected)
    assert (
        collect_predictions(
            runs.withColumn("final_delay", masked_target).repartition(5)
        )
        == expected
    )


def test_forecast_falls_back_to_first_delay_without_training_data(runs):
    result_df = forecast.predict_final_delay(runs, date(2000, 1, 1))
    pairs = collect_rows(result_df, "first_delay", "predicted_delay")
    assert len(pairs) == runs.count() and all(
        first == predicted for first, predicted in pairs
    )


def test_clusters_are_compact_converged_and_deterministic(spark, folder):
    calls_df = known_calls(*models(spark, folder, "stg_stop_times", "stg_trips"))
    profiles_df = pin(profiles.build_stop_profiles(calls_df))
    actual = collect_rows(analytics.cluster_stop_profiles(spark, folder))
    assert actual == collect_rows(profiles.cluster_stops(profiles_df.repartition(5)))

    counts_sql = f"""
        SELECT stop_id, sum(n)::BIGINT, first(departure_hour ORDER BY n DESC, departure_hour)
        FROM (SELECT stop_id, departure_hour, count(DISTINCT (trip_id, stop_sequence)) AS n
              FROM ({sql.load_statement("fact_stop_events")})
              WHERE departure_hour IS NOT NULL GROUP BY ALL)
        GROUP BY ALL"""
    assert [row[:3] for row in actual] == collect_sql_rows(counts_sql, folder)

    profile_by_stop = dict(collect_rows(profiles_df, "stop_id", "profile"))
    points = np.array([profile_by_stop[row[0]] for row in actual])
    labels = np.array([row[3] for row in actual])
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == k].mean(axis=0) for k in range(6)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.95 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [0, 3, 6, 7])
def test_cluster_count_is_capped_by_distinct_profile_count(spark, kinds):
    calls = [
        ("t", None, f"{hour}-{suffix}", f"{hour}:00:00")
        for hour in range(kinds)
        for suffix in "ab"
    ]
    schema = "trip_id string, stop_sequence long, stop_id string, departure_time string"
    result_df = profiles.cluster_stops(
        profiles.build_stop_profiles(create_df(spark, schema, calls))
    )
    pairs = set(collect_rows(result_df, "peak_hour", "cluster_id"))
    assert len(pairs) == kinds and {cluster for _, cluster in pairs} == set(
        range(min(kinds, 6))
    )
