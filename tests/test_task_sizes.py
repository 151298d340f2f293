"""Tests that larger inputs increase the task count while rows per task stay bounded."""

import pytest

from footfall import schemas
from footfall.reports.queries import overlapping_visits
from footfall.reports.sql import OVERLAPPING_VISITS
from footfall.runtime.sizing import SLICE_ROWS_KEY, TASK_ROWS_KEY
from tests.support import assert_tables_equal, make_event, run_sql, write_tables
from tests.task_metrics import collect_task_row_counts


def make_visit_events(user, venue, hour, minute=0):
    timestamps = {
        "enter": f"2024-02-01 {hour:02}:{minute:02}:00",
        "leave": f"2024-02-01 {hour:02}:{minute:02}:30",
    }
    return [
        make_event(f"{user} {venue} {ts}", name, ts, user, venue)
        for name, ts in timestamps.items()
    ]


@pytest.mark.parametrize("guest_visits", [0, 1200])
def test_overlapping_visits_keeps_task_size_bounded(spark, tmp_path, guest_visits):
    visits = [make_visit_events(f"u{i}", "v1", 10) for i in range(12_000)]
    visits += [make_visit_events(f"u{i}", "v2", 10) for i in range(500)]
    visits += [
        make_visit_events("guest", "v1", *divmod(i, 60)) for i in range(guest_visits)
    ]
    visits.append(make_visit_events("guest", "v2", 10))
    input_dir = write_tables(
        tmp_path,
        {
            schemas.REGISTER: [
                event for visit_events in visits for event in visit_events
            ]
        },
    )
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_KEY, "50")
    session.conf.set(TASK_ROWS_KEY, "1000")
    expected = run_sql(OVERLAPPING_VISITS, input_dir)
    tasks = collect_task_row_counts(
        session,
        lambda: assert_tables_equal(overlapping_visits(session, input_dir), expected),
    )
    assert max(task.shuffled_in for task in tasks) < 2000
