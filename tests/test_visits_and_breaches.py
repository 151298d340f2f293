"""Edge-case tests for visits, duplicate scans and capacity breaches, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from footfall import schemas
from footfall.quality import queries as quality
from footfall.reports import queries as reports
from tests.support import (
    make_capacity_row,
    make_event,
    make_policy_row,
    collect_sorted_rows,
    write_tables,
)

DAY, NEXT_DAY = "2024-02-01", "2024-02-02"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on events at venue v1, which has capacity 1 on both test days."""

    def run_query(query, *events, revolving=True):
        tables = {
            schemas.REGISTER: events,
            schemas.POLICIES: [
                make_policy_row(DAY, revolving),
                make_policy_row(NEXT_DAY, revolving),
            ],
            schemas.VENUE_CAPACITY: [
                make_capacity_row(DAY, 1),
                make_capacity_row(NEXT_DAY, 1),
            ],
        }
        return query(spark, write_tables(tmp_path, tables))

    return run_query


def make_visit_events(user, entered_at, left_at, venue="v1"):
    event_times = (("enter", entered_at), ("leave", left_at))
    return [
        make_event(f"{user} {name}s {venue}", name, ts, user, venue)
        for name, ts in event_times
    ]


def test_leave_is_matched_only_within_24_hours_of_enter(run):
    visit_at_limit = make_visit_events("ann", f"{DAY} 10:00", f"{NEXT_DAY} 10:00")
    visit_over_limit = make_visit_events(
        "bob", f"{DAY} 10:00", f"{NEXT_DAY} 10:00:00.000001"
    )
    subsecond_visit = make_visit_events("cy", f"{DAY} 10:00:00.9", f"{DAY} 10:00:01.1")
    visits_df = run(
        reports.member_visits, *visit_at_limit, *visit_over_limit, *subsecond_visit
    )
    assert collect_sorted_rows(visits_df.select("user_id", "stay_seconds")) == [
        ("ann", 86400),
        ("bob", None),
        ("cy", 0),
    ]


def test_duplicate_scans_must_be_consecutive_and_within_one_minute(run):
    scans = [
        ("enter", "00:00"),
        ("enter", "01:00"),
        ("enter", "02:00.000001"),
        ("leave", "02:10"),
        ("enter", "02:20"),
    ]
    events = [
        make_event(str(i), name, f"{DAY} 10:{time_offset}")
        for i, (name, time_offset) in enumerate(scans)
    ]
    duplicates_df = run(quality.duplicate_scans, *events)
    assert collect_sorted_rows(
        duplicates_df.select("_id", "previous_id", "gap_micros")
    ) == [("1", "0", 60_000_000)]


def test_only_visits_spanning_local_midnight_carry_over(run):
    overnight_visit = make_visit_events("ann", f"{DAY} 19:00", f"{DAY} 21:00")
    visit_until_midnight = make_visit_events("bob", f"{DAY} 19:30", f"{DAY} 20:00")
    adjacent_visit = make_visit_events("cy", f"{DAY} 21:00", f"{DAY} 22:00")
    assert collect_sorted_rows(
        run(
            reports.peak_members_present,
            *overnight_visit,
            *visit_until_midnight,
            *adjacent_visit,
        )
    ) == [
        (date(2024, 2, 1), "v1", 2, datetime(2024, 2, 1, 23, 30), 0),
        (date(2024, 2, 2), "v1", 1, datetime(2024, 2, 2), 1),
    ]


def test_adjacent_visits_do_not_overlap(run):
    hours_by_venue = {"v1": ("10", "12"), "v2": ("12", "14"), "v3": ("13", "15")}
    visits = [
        make_visit_events("ann", f"{DAY} {start}:00", f"{DAY} {end}:00", venue)
        for venue, (start, end) in hours_by_venue.items()
    ]
    overlaps_df = run(
        reports.overlapping_visits,
        *(event for visit_events in visits for event in visit_events),
    )
    assert collect_sorted_rows(
        overlaps_df.select("first_venue_id", "second_venue_id")
    ) == [("v2", "v3")]


def test_episode_ends_when_occupancy_returns_to_capacity(run):
    event_names = ["enter", "enter", "enter", "leave", "denied", "leave", "enter"]
    events = [
        make_event(str(hour), name, f"{DAY} 0{hour}:00")
        for hour, name in enumerate(event_names)
    ]
    episodes_df = run(reports.over_capacity_episodes, *events)
    assert collect_sorted_rows(
        episodes_df.select("episode_no", "started_at", "ended_at", "peak_occupancy")
    ) == [
        (1, datetime(2024, 2, 1, 5), datetime(2024, 2, 1, 9), 3),
        (2, datetime(2024, 2, 1, 10), None, 2),
    ]


def test_returning_member_counts_once_against_capacity(run):
    events = [
        make_event(str(hour), "enter", f"{DAY} 0{hour}:00", user)
        for hour, user in enumerate(["bob", "bob", "ann"])
    ]
    excess_visitors_df = run(reports.visitors_beyond_capacity, *events, revolving=False)
    assert collect_sorted_rows(
        excess_visitors_df.select("user_id", "arrival_no", "enter_id")
    ) == [("ann", 2, "2")]


@pytest.mark.parametrize(("revolving", "restated"), [(True, [(1, 2, 1)]), (False, [])])
def test_late_leave_event_restates_only_revolving_usage(run, revolving, restated):
    on_time_events = [
        make_event("a", "enter", f"{DAY} 10:00"),
        make_event("c", "enter", f"{DAY} 12:00"),
    ]
    late_event = make_event("b", "leave", f"{DAY} 11:00", recorded=f"{NEXT_DAY} 00:00")
    restatements_df = run(
        quality.fact_late_event_restatement,
        *on_time_events,
        late_event,
        revolving=revolving,
    )
    assert (
        collect_sorted_rows(
            restatements_df.select("late_matches", "first_usage", "final_usage")
        )
        == restated
    )


def test_day_without_visits_counts_as_unused(run):
    monthly_df = run(
        reports.unused_capacity, make_event("a", "enter", f"{NEXT_DAY} 10:00")
    )
    assert collect_sorted_rows(monthly_df) == [
        (date(2024, 2, 1), "p1", "v1", True, 1, 1, 1, 1)
    ]


@pytest.mark.parametrize("stray_days", [[], [4], [20]])
def test_unused_capacity_ends_at_last_complete_day(spark, tmp_path, stray_days):
    days = [f"2024-02-{day:02}" for day in range(1, 26)]
    venues = ("v1", "v2")
    enter_events = [
        make_event(f"{day} {n}", "enter", f"{day} 10:00", str(n))
        for day in days[:2]
        for n in range(20)
    ]
    partial_day_event = make_event("night", "enter", "2024-02-02 23:59")
    clock_skew_events = [
        make_event("fast clock", "enter", f"2024-02-{day:02} 10:00")
        for day in stray_days
    ]
    tables = {
        schemas.REGISTER: [*enter_events, partial_day_event, *clock_skew_events],
        schemas.POLICIES: [
            make_policy_row(day, False, venue) for day in days for venue in venues
        ],
        schemas.VENUE_CAPACITY: [
            make_capacity_row(day, 25, venue) for day in days for venue in venues
        ],
    }
    monthly_df = reports.unused_capacity(spark, write_tables(tmp_path, tables))
    metrics_df = monthly_df.select(
        "venue_id", "open_days", "idle_days", "places_unused"
    )
    assert collect_sorted_rows(metrics_df) == [("v1", 2, 0, 10), ("v2", 2, 2, 50)]
