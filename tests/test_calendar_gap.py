"""Tests for date-filtered jobs on a date in the Julian-Gregorian gap, which Parquet filters cannot represent."""

import pytest

from footfall import schemas
from footfall.catalog import QUERIES
from tests.statements import STATEMENTS
from tests.support import (
    assert_tables_equal,
    make_capacity_row,
    make_event,
    make_policy_row,
    run_sql,
    write_tables,
)

DAY = "1582-10-10"

REFRESHES = ["fact_incremental_refresh", "policy_correction_refresh"]
STREAMS = [
    "fact_daily_usage",
    "live_occupancy",
    "daily_visitors",
    "capacity_alerts",
    "member_visits",
]


@pytest.mark.parametrize("name", [*REFRESHES, *(f"stream_{name}" for name in STREAMS)])
def test_rows_in_julian_gregorian_gap_are_preserved(spark, tmp_path, name):
    tables = {
        schemas.REGISTER: [
            make_event(user, "enter", f"{DAY} 10:00", user) for user in ("ann", "bob")
        ],
        schemas.POLICIES: [
            make_policy_row(DAY, True),
            make_policy_row(DAY, False, shares="across-locations"),
        ],
        schemas.VENUE_CAPACITY: [make_capacity_row(DAY, 1)],
        schemas.PARTNER_CAPACITY: [make_capacity_row(DAY, 1, "p1")],
        schemas.REGISTER_FEED: [
            (1, *make_event("late", "enter", f"{DAY} 11:00", "cy"))
        ],
        schemas.POLICY_UPDATES: [(1, *make_policy_row(DAY, True, partner="p2"), False)],
    }
    data_dir = write_tables(tmp_path, tables)
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows
    assert_tables_equal(QUERIES[name](spark, data_dir), expected)
