"""Tests for the business checks on a fact table with injected errors, most of which a real build cannot produce."""

from datetime import date

import pytest

from footfall import schemas
from footfall.models.staging import stage_capacity, stage_policies
from footfall.quality import model_checks, queries
from footfall.quality.verdict import all_passed, describe_failed_checks
from tests.support import (
    make_capacity_row,
    create_dataframe,
    make_policy_row,
    collect_sorted_rows,
)

DAY = date(2024, 1, 10)
FACT_SCHEMA = """
    local_date date, partner_id string, venue_id string, is_revolving boolean, access_distribution string,
    unique_checkins long, total_checkins long, peak_usage long, capacity long, capacity_utilization double,
    excess_usage long
"""


@pytest.fixture
def fact(spark):
    rows = [
        (DAY, "p1", "v1", True, "per-venue", 0, 9, 9, 3, 3.0, 6),
        (DAY, "p1", None, True, "across-locations", None, None, None, None, None, None),
        (DAY, "p1", "impossible", False, "per-venue", 0, 0, 4, 10, -0.5, -1),
        (DAY, "p1", "unheard of", True, "per-venue", 0, 2, -1, None, None, 0),
    ]
    return create_dataframe(spark, rows, FACT_SCHEMA)


def test_row_is_reported_for_each_failed_range_check(fact):
    assert collect_sorted_rows(
        model_checks.find_out_of_range_rows(fact).select("venue_id", "check_name")
    ) == [
        ("impossible", "capacity_utilization_range"),
        ("impossible", "no_negative_excess_usage"),
        ("impossible", "no_revolving_concurrency_for_nonrevolve"),
        ("unheard of", "no_negative_usage"),
    ]


def test_every_business_check_can_fail(spark, fact):
    policies_df = stage_policies(
        create_dataframe(
            spark, [make_policy_row(str(DAY), True)], schemas.SCHEMAS[schemas.POLICIES]
        )
    )
    rows = [make_capacity_row(str(DAY), capacity) for capacity in (-5, -5, 0, None)]
    capacity_dfs = [
        stage_capacity(create_dataframe(spark, rows, schemas.SCHEMAS[table]))
        for table in (schemas.VENUE_CAPACITY, schemas.PARTNER_CAPACITY)
    ]
    report_df = model_checks.build_model_report(fact, policies_df, *capacity_dfs)
    assert (
        collect_sorted_rows(report_df.select("violations", "passed"))
        == [(1, False)] * 8
    )
    assert "no_negative_usage: 1 violations" in describe_failed_checks(report_df)


def test_all_passed_reflects_check_report(spark, empty_dir, messy_dir):
    assert all_passed(queries.source_check_report(spark, empty_dir))
    assert not all_passed(queries.source_check_report(spark, messy_dir))
