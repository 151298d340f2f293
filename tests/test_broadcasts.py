"""The daily tables are small on disk but have many rows, so joins must not broadcast them at daily grain."""

from datetime import date, timedelta

import pytest

from footfall import schemas
from footfall.catalog import QUERIES
from footfall.models.scoping import join_policies
from footfall.runtime.sizing import SLICE_ROWS_KEY
from tests.statements import STATEMENTS
from tests.support import (
    assert_tables_equal,
    make_capacity_row,
    make_event,
    make_policy_row,
    run_sql,
    write_tables,
)
from tests.task_metrics import collect_broadcast_row_counts


@pytest.fixture(scope="module")
def steady_rules_dir(tmp_path_factory):
    """Write 5,000 venue-days, each with a check-in, a capacity and a policy that is constant per venue."""
    venue_days = [
        (str(date(2024, 1, 1) + timedelta(day)), f"v{venue}")
        for day in range(100)
        for venue in range(50)
    ]
    tables = {
        schemas.REGISTER: [
            make_event(day + venue, "enter", f"{day} 10:00", venue=venue)
            for day, venue in venue_days
        ],
        schemas.POLICIES: [
            make_policy_row(day, True, venue) for day, venue in venue_days
        ],
        schemas.VENUE_CAPACITY: [
            make_capacity_row(day, capacity, venue)
            for capacity, (day, venue) in enumerate(venue_days)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("steady rules"), tables)


@pytest.mark.parametrize(
    "name", ["usage_under_both_rules", "usage_rollup", "hourly_occupancy"]
)
def test_no_query_broadcasts_a_row_per_venue_day(spark, steady_rules_dir, name):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_KEY, "20")
    expected = run_sql(STATEMENTS[name], steady_rules_dir)
    broadcast_row_counts = collect_broadcast_row_counts(
        session,
        lambda: assert_tables_equal(QUERIES[name](session, steady_rules_dir), expected),
    )
    assert 0 < sum(broadcast_row_counts) < 1000


def test_hourly_occupancy_broadcasts_policies_once(spark, tmp_path):
    venue_days = [
        (f"2024-02-{day:02}", f"v{venue}")
        for day in range(1, 21)
        for venue in range(10)
    ]
    tables = {
        schemas.REGISTER: [
            make_event(day + venue, "enter", f"{day} 10:00", venue=venue)
            for day, venue in venue_days
        ],
        schemas.POLICIES: [
            make_policy_row(day, True, venue, partner=day) for day, venue in venue_days
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    name = "hourly_occupancy"
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_KEY, "3")
    expected = run_sql(STATEMENTS[name], data_dir)
    broadcast_row_counts = collect_broadcast_row_counts(
        session, lambda: assert_tables_equal(QUERIES[name](session, data_dir), expected)
    )
    assert sum(broadcast_row_counts) == len(venue_days)


def test_over_a_million_non_collapsible_policies_are_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_KEY, "1000")
    venue_days_df = session.range(1_100_000)
    venue_expr = "id DIV 10 AS venue_id"
    day_expr = "DATE_FROM_UNIX_DATE(INT(id % 10))"
    events_df = venue_days_df.selectExpr(
        "id AS _id", venue_expr, f"{day_expr} AS event_date_utc"
    )
    policies_df = venue_days_df.selectExpr(
        "id AS partner_id", venue_expr, f"{day_expr} AS policy_date_utc"
    )

    def assert_each_event_matches_its_policy():
        counts = (
            join_policies(events_df, policies_df)
            .selectExpr("COUNT(*)", "COUNT_IF(_id = partner_id)")
            .first()
        )
        assert counts == (1_100_000, 1_100_000)

    assert (
        sum(collect_broadcast_row_counts(session, assert_each_event_matches_its_policy))
        < 1000
    )


def test_collapsed_policies_preserve_gaps_duplicates_and_nulls(splitting_spark):
    venue_expr = "NULLIF(id % 3, 2) AS venue_id"
    day_expr = "DATE_FROM_UNIX_DATE(NULLIF(INT(id % 200) - 100, 7))"
    events_df = splitting_spark.range(600).selectExpr(
        "id AS _id", venue_expr, f"{day_expr} AS event_date_utc"
    )
    policies_df = splitting_spark.range(1500).filter("id % 600 % 7 > 0")
    policies_df = policies_df.selectExpr(
        venue_expr,
        f"{day_expr} AS policy_date_utc",
        "NULLIF(id DIV 900, 1) AS partner_id",
    )
    daily_policies_df = policies_df.withColumnRenamed(
        "policy_date_utc", "event_date_utc"
    )
    assert_tables_equal(
        join_policies(events_df, policies_df),
        events_df.join(daily_policies_df, ["venue_id", "event_date_utc"]),
    )
