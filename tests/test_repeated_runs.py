"""Stateful jobs recover from a crash with correct results and are idempotent on rerun."""

import pytest

from barograph.plans.catalogue import jobs
from barograph.plans.expected import load_expected_sql
from barograph.sources import filesystem
from barograph.streaming import runner
from tests.builders import crash_after
from tests.comparison import assert_matches_sql

JOBS = jobs()
CRASH_AFTER_LANDING = (filesystem, "write_once", 2)
CRASH_AFTER_STREAMING = (runner, "run_queries", 2)
CRASH_POINTS = {
    "resume_ingest_after_stop": CRASH_AFTER_STREAMING,
    "stream_late_window_stats": CRASH_AFTER_LANDING,
    "stream_hourly_upsert": CRASH_AFTER_STREAMING,
    "stream_unique_readings": CRASH_AFTER_LANDING,
    "live_refresh_log": CRASH_AFTER_LANDING,
    "live_chart_series": CRASH_AFTER_STREAMING,
    "maintain_streamed_archive": CRASH_AFTER_STREAMING,
    "mixed_store_history": (filesystem, "mark", 2),
    "responses_to_dashboard": (filesystem, "write_once", 1),
}


@pytest.mark.parametrize("name", CRASH_POINTS)
def test_job_recovers_from_crash_and_is_idempotent(spark, small_tables, tmp_path, name):
    def run_and_verify():
        result = JOBS[name](spark, small_tables, str(tmp_path))
        assert assert_matches_sql(result, load_expected_sql()[name], small_tables) > 0
        return set(tmp_path.rglob("part-*"))

    with crash_after(*CRASH_POINTS[name]):
        run_and_verify()
    assert run_and_verify() == run_and_verify()
