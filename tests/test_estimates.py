"""Tests that sketch-based reports match exact results within their stated error bounds."""

import math
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall.reports import queries, sketches, sql
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated_rows, exact_rows):
    """Assert that the counts in the last column are within tolerance and all other columns match exactly.

    99% of the estimates must be within max(5%, 2) of the exact count, and all within max(15%, 3).
    Zero counts must match exactly.
    """
    assert [row[:-1] for row in estimated_rows] == [row[:-1] for row in exact_rows]
    errors = [
        (abs(estimated[-1] - exact[-1]), exact[-1])
        for estimated, exact in zip(estimated_rows, exact_rows)
    ]
    assert all(
        error <= (max(0.15 * count, 3) if count else 0) for error, count in errors
    )
    assert (
        sum(error > max(0.05 * count, 2) for error, count in errors)
        <= len(errors) // 100
    )


def test_daily_visitors_within_error_bounds(spark, folder):
    exact = run_sql(sql.EXACT_DAILY_VISITORS, folder)
    assert_close_counts(
        collect_sorted_rows(queries.approx_daily_visitors(spark, folder)),
        collect_sorted_rows(exact),
    )


def test_visitor_rollup_within_error_bounds(spark, folder):
    exact = run_sql(sql.EXACT_VISITORS_BY_PERIOD, folder)
    assert_close_counts(
        collect_sorted_rows(queries.approx_visitor_rollup(spark, folder)),
        collect_sorted_rows(exact),
    )


def test_stay_quantiles_within_error_bounds(spark, folder):
    durations_by_venue = defaultdict(list)
    for venue, duration in collect_sorted_rows(
        run_sql(sql.MEMBER_VISITS, folder)
        .select(["venue_id", "stay_seconds"])
        .drop_null()
    ):
        durations_by_venue[venue].append(duration)
    estimated_rows = collect_sorted_rows(queries.approx_stay_quantiles(spark, folder))
    assert [row[:2] for row in estimated_rows] == [
        (venue, len(durations)) for venue, durations in durations_by_venue.items()
    ]
    for venue, visit_count, *quantiles in estimated_rows:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * visit_count), 1)
            max_rank = min(
                math.ceil((probability + 0.01) * visit_count) + 1, visit_count
            )
            assert (
                durations_by_venue[venue][min_rank - 1]
                <= quantile
                <= durations_by_venue[venue][max_rank - 1]
            )


def assert_heavy_hitters(estimated_rows, exact_rows):
    estimates = {
        (kind, item): (count, total) for kind, item, count, total in estimated_rows
    }
    assert len(estimates) == len(estimated_rows)
    for kind, item, count, total in exact_rows:
        if (kind, item) in estimates:
            estimate, reported_total = estimates.pop((kind, item))
            assert reported_total == total and count >= 0.0005 * total
            assert abs(estimate - count) <= math.ceil(0.0005 * total)
        else:
            assert count <= 0.001 * total
    assert not estimates


def test_heavy_hitters_within_error_bounds(spark, folder):
    exact = run_sql(sql.EXACT_CHECKINS_BY_ITEM, folder)
    assert_heavy_hitters(
        collect_sorted_rows(queries.approx_heavy_hitters(spark, folder)),
        collect_sorted_rows(exact),
    )


@pytest.fixture
def crowd(spark):
    """Generate check-ins with far more distinct members than a sketch can hold.

    Includes frequent members both above and below the heavy-hitter threshold.
    """
    return spark.range(0, 300_000, numPartitions=6).selectExpr(
        "'enter' AS event_name",
        "DATE '2024-01-02' - CAST(id % 2 AS INT) AS event_date_utc",
        "DATE '2024-01-02' AS event_date_local",
        "CAST(FLOOR(LOG2(id + 1)) AS STRING) AS venue_id",
        "IF(id % 3 = 0, 'regular ' || FLOOR(SQRT(id)), 'member ' || id) AS user_id",
    )


def test_heavy_hitters_with_high_cardinality(crowd):
    items_df = crowd.unpivot(
        [],
        [F.col("venue_id").alias("venue"), F.col("user_id").alias("member")],
        "kind",
        "item",
    )
    exact_df = (
        items_df.groupBy("kind", "item").count().withColumn("total", F.lit(300_000))
    )
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_heavy_hitters(crowd)),
        collect_sorted_rows(exact_df),
    )


def test_daily_visitors_with_high_cardinality(crowd):
    pool_exprs = "'p1' AS partner_id", "'across-locations' AS access_distribution"
    policies_df = crowd.selectExpr(
        "event_date_utc AS policy_date_utc", "venue_id", *pool_exprs
    )
    exact_row = (
        date(2024, 1, 2),
        "p1",
        None,
        300_000,
        crowd.select("user_id").distinct().count(),
    )
    assert_close_counts(
        collect_sorted_rows(sketches.daily_visitors(crowd, policies_df)), [exact_row]
    )
