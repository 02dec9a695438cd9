"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barograph.operators.slices import DEFAULT_SLICE_ROWS, SLICE_ROWS_SETTING
from barograph.plans.catalogue import jobs
from barograph.plans.expected import load_expected_sql
from tests.builders import settings
from tests.comparison import assert_matches_sql, collect_rows

JOBS = jobs()
EXPECTED = load_expected_sql()
SORT_COLUMN_BY_JOB = {
    "history_view": "timestamp",
    "mixed_store_history": "timestamp",
    "metric_series": "timestamp",
    "responses_to_history": "timestamp",
    "latest_readings": "location",
    "live_view": "location",
    "live_recent_feed": "feed_rank",
}


def check(spark, data_dir, name):
    df = JOBS[name](spark, data_dir)
    if name in SORT_COLUMN_BY_JOB:
        values = [
            row[df.columns.index(SORT_COLUMN_BY_JOB[name])] for row in collect_rows(df)
        ]
        assert values == sorted(values)
    return assert_matches_sql(df, EXPECTED[name], data_dir)


@pytest.fixture(scope="class")
def matching_rows(request, spark):
    """Yield a future for each selected job's check. Small jobs mostly wait, so run concurrently."""
    data_dir = request.getfixturevalue(request.cls.tables)
    selected_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    slice_conf = {SLICE_ROWS_SETTING: str(request.cls.slice_rows)}
    with settings(spark, slice_conf), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check, spark, data_dir, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
class TestSampleTables:
    tables, slice_rows = "small_tables", DEFAULT_SLICE_ROWS

    def test_matches_sql(self, matching_rows, name):
        matching_rows[name].result()


@pytest.mark.parametrize("name", EXPECTED)
class TestEdgeCaseTablesWithSmallSlices:
    tables, slice_rows = "awkward_tables", 8

    def test_matches_sql_and_is_not_empty(self, matching_rows, name):
        assert matching_rows[name].result() > 0
