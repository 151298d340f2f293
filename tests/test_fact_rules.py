"""Tests for the usage fact table's business rules, with cases small enough to verify by hand."""

from dataclasses import dataclass, field
from datetime import date, datetime

import pytest

from footfall import schemas
from footfall.models import queries
from tests.support import (
    make_capacity_row,
    make_event,
    sort_rows,
    make_policy_row,
    collect_sorted_rows,
    write_tables,
)

DAY, NEXT_DAY = "2024-10-14", "2024-10-15"
SHARED = "across-locations"
RULE_AND_MEASURES = "is_revolving unique_checkins total_checkins peak_usage capacity capacity_utilization excess_usage"


@dataclass
class Case:
    """A test case. `expected` holds the local date and `RULE_AND_MEASURES` columns of each fact row."""

    events: list
    policies: list
    expected: list
    venue_capacity: list = field(default_factory=lambda: [make_capacity_row(DAY, 2)])
    partner_capacity: list = field(default_factory=list)


def make_enter_event(event_id, time_of_day="06:00", **kwargs):
    return make_event(event_id, "enter", f"{DAY} {time_of_day}", **kwargs)


def make_leave_event(event_id, time_of_day="06:00", **kwargs):
    return make_event(event_id, "leave", f"{DAY} {time_of_day}", **kwargs)


REVOLVING = [make_policy_row(DAY, True)]
NON_REVOLVING = [make_policy_row(DAY, False)]
HALF_CAPACITY_ROW = (DAY, True, 0, 1, 1, 2, 0.5, 0)

CASES = {
    "tie with the enter first": Case(
        [make_enter_event("a"), make_leave_event("b")], REVOLVING, [HALF_CAPACITY_ROW]
    ),
    "tie with the leave first": Case(
        [make_leave_event("a"), make_enter_event("b")],
        REVOLVING,
        [(DAY, True, 0, 1, 0, 2, 0.0, 0)],
    ),
    "only leaves": Case(
        [make_leave_event("a"), make_leave_event("b")],
        REVOLVING,
        [(DAY, True, 0, 0, -1, 2, -0.5, 0)],
    ),
    "only leaves when not revolving": Case([make_leave_event("a")], NON_REVOLVING, []),
    "unknown event name": Case(
        [make_event("a", "Enter", f"{DAY} 06:00")],
        REVOLVING,
        [(DAY, True, 0, 0, 0, 2, 0.0, 0)],
    ),
    "repeated policy": Case(
        [make_enter_event("a")], REVOLVING * 2, [HALF_CAPACITY_ROW]
    ),
    "policies of two types": Case(
        [make_enter_event("a")],
        [*REVOLVING, make_policy_row(DAY, True, kind="gym")],
        [(DAY, True, 0, 2, 2, 2, 1.0, 0)],
    ),
    "policies of two types when not revolving": Case(
        [make_enter_event("a")],
        [*NON_REVOLVING, make_policy_row(DAY, False, kind="gym")],
        [(DAY, False, 1, 2, None, 2, 0.5, 0)],
    ),
    "no policy that day": Case(
        [make_enter_event("a")], [make_policy_row(NEXT_DAY, True)], []
    ),
    "unknown distribution": Case(
        [make_enter_event("a")], [make_policy_row(DAY, True, shares="everywhere")], []
    ),
    "two capacities": Case(
        [make_enter_event("a")],
        REVOLVING,
        [HALF_CAPACITY_ROW, (DAY, True, 0, 1, 1, 4, 0.25, 0)],
        [make_capacity_row(DAY, 2), make_capacity_row(DAY, 4)],
    ),
    "no capacity": Case(
        [make_enter_event("a")], REVOLVING, [(DAY, True, 0, 1, 1, None, None, 0)], []
    ),
    "zero capacity": Case(
        [make_enter_event("a")],
        REVOLVING,
        [(DAY, True, 0, 1, 1, 0, None, 1)],
        [make_capacity_row(DAY, 0)],
    ),
    "evening counts on the next day": Case(
        [make_enter_event("a", "20:00")],
        REVOLVING,
        [(NEXT_DAY, True, 0, 1, 1, 8, 0.125, 0)],
        [make_capacity_row(DAY, 7), make_capacity_row(NEXT_DAY, 8)],
    ),
    "change of rule overnight": Case(
        [make_enter_event("a", "21:00"), make_event("b", "enter", f"{NEXT_DAY} 06:00")],
        [*REVOLVING, make_policy_row(NEXT_DAY, False)],
        [
            (NEXT_DAY, True, 0, 1, 1, 5, 0.2, 0),
            (NEXT_DAY, False, 1, 1, None, 5, 0.2, 0),
        ],
        [make_capacity_row(NEXT_DAY, 5)],
    ),
    "returning and unknown members": Case(
        [
            make_enter_event("a"),
            make_enter_event("b"),
            make_enter_event("c", user=None),
            make_leave_event("d"),
        ],
        NON_REVOLVING,
        [(DAY, False, 1, 3, None, 2, 0.5, 0)],
    ),
    "pooled occupancy": Case(
        [
            make_enter_event("a"),
            make_enter_event("b", "07:00", venue="v2"),
            make_leave_event("c", "08:00"),
        ],
        [make_policy_row(DAY, True, venue, shares=SHARED) for venue in ("v1", "v2")],
        [(DAY, True, 0, 2, 2, 1, 2.0, 1)],
        partner_capacity=[make_capacity_row(DAY, 1, "p1")],
    ),
    "pooled visitors": Case(
        [make_enter_event("a"), make_enter_event("b", "07:00", venue="v2")],
        [make_policy_row(DAY, False, venue, shares=SHARED) for venue in ("v1", "v2")],
        [(DAY, False, 1, 2, None, 4, 0.25, 0)],
        partner_capacity=[make_capacity_row(DAY, 4, "p1")],
    ),
}


def combine_case_rows(attribute, id_positions):
    """Combine the rows of all cases, prefixing each ID with the case name to keep cases isolated."""
    return [
        tuple(
            f"{name}/{value}" if position in id_positions else value
            for position, value in enumerate(row)
        )
        for name, case in CASES.items()
        for row in getattr(case, attribute)
    ]


@pytest.fixture(scope="module")
def fact(spark, tmp_path_factory):
    tables = {
        schemas.REGISTER: combine_case_rows("events", (0, 2)),
        schemas.POLICIES: combine_case_rows("policies", (1, 2)),
        schemas.VENUE_CAPACITY: combine_case_rows("venue_capacity", (1,)),
        schemas.PARTNER_CAPACITY: combine_case_rows("partner_capacity", (1,)),
    }
    return queries.fact_daily_usage(
        spark, write_tables(tmp_path_factory.mktemp("cases"), tables)
    ).collect()


@pytest.mark.parametrize("name", CASES)
def test_fact_rule(fact, name):
    case_rows = [row for row in fact if row.partner_id == f"{name}/p1"]
    actual = [
        (str(row.local_date), *(row[column] for column in RULE_AND_MEASURES.split()))
        for row in case_rows
    ]
    assert sort_rows(actual) == sort_rows(CASES[name].expected)


def test_venue_is_null_only_for_shared_pools(fact):
    null_patterns = {
        (row.access_distribution, row.venue_id is None, row.venue_dummy_name is None)
        for row in fact
    }
    assert null_patterns == {("per-venue", False, False), (SHARED, True, True)}


def test_venues_are_named_in_id_order_with_nulls_last(spark, tmp_path):
    tables = {
        schemas.REGISTER: [make_enter_event("a", venue="b")],
        schemas.POLICIES: [
            make_policy_row(DAY, True, "a"),
            make_policy_row(NEXT_DAY, True, "a"),
            make_policy_row(DAY, True, None),
        ],
        schemas.VENUE_CAPACITY: [make_capacity_row(DAY, 1, "Z")],
    }
    assert collect_sorted_rows(
        queries.dim_venues(spark, write_tables(tmp_path, tables))
    ) == [
        (None, "Venue 4", 4, None, None),
        ("Z", "Venue 1", 4, None, None),
        ("a", "Venue 2", 4, date(2024, 10, 15), datetime(2024, 10, 15, 4)),
        ("b", "Venue 3", 4, None, None),
    ]
