"""Tests for model accuracy on the holdout period and for the absence of data leakage."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from footfall import schemas
from footfall.catalog import QUERIES
from footfall.models import sql as models_sql
from footfall.prediction import queries
from footfall.prediction.queries import HOLDOUT_FROM
from footfall.reports import queries as reports
from footfall.reports import sql as reports_sql
from tests.statements import STATEMENTS
from tests.support import (
    make_event,
    read_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

ENTER_EVENTS_SQL = """(
    SELECT venue_id, event_timestamp + INTERVAL 4 HOUR AS local_time FROM fct_venue_register
    WHERE event_name = 'enter' AND venue_id IS NOT NULL AND event_timestamp IS NOT NULL
)"""
HOLDOUT_STARTS_UTC = datetime(2024, 2, 25, 20)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def copy_tables_with_event_filter(source_dir, target_dir, predicate):
    """Copy the raw tables, keeping only timestamped events that satisfy `predicate(id, timestamp, name)`."""
    tables = {name: read_rows(source_dir, name) for name in schemas.RAW_TABLES}
    tables[schemas.REGISTER] = [
        row
        for row in tables[schemas.REGISTER]
        if row[4] and predicate(row[0], row[4], row[5])
    ]
    return write_tables(target_dir, tables)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_forecast_beats_seasonal_naive_baseline(spark, folder, sample_dir):
    counts = Counter(
        collect_sorted_rows(
            run_sql(
                f"SELECT venue_id, local_time::DATE FROM {ENTER_EVENTS_SQL}", folder
            )
        )
    )
    venues = sorted(
        {venue for venue, day in counts if date(2023, 12, 4) <= day < HOLDOUT_FROM}
    )
    day_pairs = [
        (HOLDOUT_FROM + timedelta(offset), HOLDOUT_FROM + timedelta(offset % 7 - 7))
        for offset in range(14)
    ]
    rows = collect_sorted_rows(queries.forecast_daily_checkins(spark, folder))
    expected = [
        (venue, day, counts[venue, day], counts[venue, baseline_day])
        for venue in venues
        for day, baseline_day in day_pairs
    ]
    assert [row[:4] for row in rows] == expected

    actual, naive, predicted = np.array([row[2:] for row in rows]).T
    assert np.all(np.isfinite(predicted) & (predicted >= 0))
    if folder == sample_dir:
        assert np.abs(predicted - actual).sum() <= 0.95 * np.abs(naive - actual).sum()


def test_forecast_ignores_holdout_events(spark, sample_dir, tmp_path):
    truncated_dir = copy_tables_with_event_filter(
        sample_dir, tmp_path, lambda _, timestamp, name: timestamp < HOLDOUT_STARTS_UTC
    )
    full_rows, truncated_rows = (
        collect_sorted_rows(queries.forecast_daily_checkins(spark, input_dir))
        for input_dir in (sample_dir, truncated_dir)
    )
    assert [row[4] for row in truncated_rows] == pytest.approx(
        [row[4] for row in full_rows]
    )


def test_risk_meets_auc_and_calibration_thresholds(spark, folder, sample_dir):
    holdout_sql = f"""{models_sql.MODEL_CTES}
        SELECT local_date, partner_id, venue_id, is_revolving, access_distribution, capacity, excess_usage > 0
        FROM fact WHERE capacity > 0 AND local_date >= '{HOLDOUT_FROM}'"""
    rows = collect_sorted_rows(queries.over_capacity_risk(spark, folder))
    assert [row[:-1] for row in rows] == collect_sorted_rows(
        run_sql(holdout_sql, folder)
    )

    exceeded = np.array([row[-2] for row in rows])
    risk = np.array([row[-1] for row in rows])
    assert np.all((risk >= 0) & (risk <= 1))
    if folder == sample_dir:
        roc_auc = (
            1 + np.sign(np.subtract.outer(risk[exceeded], risk[~exceeded])).mean()
        ) / 2
        assert roc_auc >= 0.65
        assert abs(risk.mean() - exceeded.mean()) <= 0.1


def test_risk_ignores_same_day_and_future_usage(spark, sample_dir, tmp_path):
    truncated_dir = copy_tables_with_event_filter(
        sample_dir,
        tmp_path,
        lambda _, timestamp, name: timestamp < HOLDOUT_STARTS_UTC + timedelta(hours=12),
    )
    full_scores, truncated_scores = (
        {
            row[:-2]: row[-1]
            for row in collect_sorted_rows(queries.over_capacity_risk(spark, input_dir))
        }
        for input_dir in (sample_dir, truncated_dir)
    )
    assert truncated_scores and truncated_scores == pytest.approx(
        {key: full_scores[key] for key in truncated_scores}
    )


def test_stay_estimates_beat_global_median_baseline(spark, folder, sample_dir):
    visits = run_sql(reports_sql.MEMBER_VISITS, folder).to_pandas()
    train_mask = visits.stay_seconds.notna() & (visits.entered_at < HOLDOUT_STARTS_UTC)
    estimates = queries.missing_leave_estimates(spark, folder).toArrow().to_pandas()
    assert sorted(estimates.enter_id) == sorted(visits.enter_id[~train_mask])
    assert estimates.estimated_seconds.between(0, 86400).all()
    if folder == sample_dir:
        baseline_mae = (
            (estimates.stay_seconds - visits.stay_seconds[train_mask].median())
            .abs()
            .mean()
        )
        assert (
            estimates.stay_seconds - estimates.estimated_seconds
        ).abs().mean() <= 0.9 * baseline_mae


def test_stay_estimates_ignore_holdout_leave_events(spark, sample_dir, tmp_path):
    cutoff = HOLDOUT_STARTS_UTC + timedelta(days=1)
    censored_dir = copy_tables_with_event_filter(
        sample_dir,
        tmp_path,
        lambda _, timestamp, name: name != "leave" or timestamp < cutoff,
    )
    full_df, censored_df = (
        queries.missing_leave_estimates(spark, input_dir)
        for input_dir in (sample_dir, censored_dir)
    )
    assert collect_sorted_rows(censored_df.drop("stay_seconds")) == collect_sorted_rows(
        full_df.drop("stay_seconds")
    )


def test_imputed_leave_events_reduce_peak_error(spark, sample_dir, tmp_path):
    visits = (
        run_sql(reports_sql.MEMBER_VISITS, sample_dir).drop_null().sort_by("enter_id")
    )
    enter_ids = visits["enter_id"].to_pylist()
    leave_ids = visits["leave_id"].to_pylist()
    retained_ids = {*enter_ids, *leave_ids} - set(leave_ids[::3])
    incomplete_dir = copy_tables_with_event_filter(
        sample_dir, tmp_path, lambda event_id, *_: event_id in retained_ids
    )
    true_peaks = collect_sorted_rows(
        run_sql(reports_sql.PEAK_MEMBERS_PRESENT, sample_dir)
    )

    def sum_absolute_errors(query):
        peaks = {
            row[:2]: row[2] for row in collect_sorted_rows(query(spark, incomplete_dir))
        }
        return sum(abs(peaks.get(row[:2], 0) - row[2]) for row in true_peaks)

    assert sum_absolute_errors(
        queries.estimated_peak_present
    ) <= 0.5 * sum_absolute_errors(reports.peak_members_present)


def test_duplicate_scan_counts_as_one_member_present(spark, tmp_path):
    names_and_times = [
        ("enter", "10:00:00"),
        ("enter", "10:00:05"),
        ("leave", "12:00:00"),
    ]
    events = [
        make_event(time_of_day, name, f"2024-02-01 {time_of_day}")
        for name, time_of_day in names_and_times
    ]
    peaks_df = queries.estimated_peak_present(
        spark, write_tables(tmp_path, {schemas.REGISTER: events})
    )
    assert collect_sorted_rows(peaks_df.select("peak_present")) == [(1,)]


def test_clusters_explain_most_venue_profile_variance(spark, folder):
    counts = Counter(
        collect_sorted_rows(
            run_sql(
                f"SELECT venue_id, hour(local_time) FROM {ENTER_EVENTS_SQL}", folder
            )
        )
    )
    counts_by_venue = {
        venue: np.array([counts[venue, hour] for hour in range(24)])
        for venue, _ in counts
    }
    counts_by_venue = {
        venue: hourly_counts
        for venue, hourly_counts in counts_by_venue.items()
        if hourly_counts.sum() >= 30
    }
    rows = collect_sorted_rows(queries.venue_profile_clusters(spark, folder))
    assert [row[:3] for row in rows] == [
        (venue, hourly_counts.sum(), hourly_counts.argmax())
        for venue, hourly_counts in counts_by_venue.items()
    ]

    profiles = np.array(
        [
            hourly_counts / hourly_counts.sum()
            for hourly_counts in counts_by_venue.values()
        ]
    )
    clusters = np.array([row[3] for row in rows])
    distances = np.linalg.norm(
        profiles - [profiles[clusters == cluster].mean(axis=0) for cluster in clusters],
        axis=1,
    )
    assert set(clusters) <= set(range(6))
    assert [row[4] for row in rows] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
