"""Compare every exact query with DuckDB on sample, messy (with and without slicing) and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from footfall.catalog import QUERIES
from tests.statements import STATEMENTS
from tests.support import assert_tables_equal, run_sql

SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "messy": ("spark", "messy_dir"),
    "messy_sliced": ("splitting_spark", "messy_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def outcomes(request):
    """Map each selected test case to a future of its actual and expected tables.

    Queries run concurrently because a single small query leaves cores idle.
    """
    catalog_lock = Lock()

    def run_case(name, spark, input_dir):
        with catalog_lock if name == "publish_named_tables" else nullcontext():
            return QUERIES[name](spark, input_dir).toArrow(), run_sql(
                STATEMENTS[name], input_dir
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["scenario"]): pool.submit(
            run_case,
            case["name"],
            *map(request.getfixturevalue, SCENARIOS[case["scenario"]])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scenario", SCENARIOS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(outcomes, name, scenario):
    assert_tables_equal(*outcomes[name, scenario].result())
