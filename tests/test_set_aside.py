"""Jobs report rejected records along with the rejection reason."""

from barograph import schemas
from barograph.operators import alerts
from barograph.plans.catalogue import jobs
from barograph.plans.expected import load_expected_sql
from barograph.sources.versioned import VersionedTable
from tests.comparison import assert_matches_sql, assert_same_rows, run_reference_sql

JOBS = jobs()


def test_invalid_views_are_reported(spark, awkward_tables, tmp_path):
    JOBS["view_history_summaries"](spark, awkward_tables, str(tmp_path))
    schema = f"{schemas.DASHBOARD_VIEW}, problem string"
    report_df = VersionedTable(spark, f"{tmp_path}/unanswerable_views", schema).read()
    sql = f"""
        SELECT view_id FROM dashboard_views
        WHERE coalesce(hist_range, '') NOT IN ('1h', '24h', '7d', '30d')
           OR coalesce(metric_choice, '') NOT IN {("", *schemas.METRICS)}
    """
    assert not report_df.isEmpty()
    assert_same_rows(
        report_df.dropna(subset="problem")[["view_id"]],
        run_reference_sql(awkward_tables, sql),
    )


def test_multi_pass_rule_evaluation_matches_reference_sql(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(alerts, "_RULES_PER_PASS", 2)
    alerts_df = JOBS["custom_rule_alerts"](spark, awkward_tables, str(tmp_path))
    assert (
        assert_matches_sql(
            alerts_df, load_expected_sql()["custom_rule_alerts"], awkward_tables
        )
        > 0
    )
    invalid_rules_df = VersionedTable(
        spark, f"{tmp_path}/unusable_rules", schemas.ALERT_RULE
    ).read()
    assert not invalid_rules_df.isEmpty()
    assert alerts_df.join(invalid_rules_df, "rule_id").isEmpty()
