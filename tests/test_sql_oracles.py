"""Every table-level job against its SQL oracle on DuckDB, over the same tables.

A job ``name`` in a plans module is paired with the module constant
``NAME_SQL`` when it has one; results are compared as bags of rows.
"""

from __future__ import annotations

import inspect

import pytest

from eventcurate.plans import audience, checks, control, curation, jobs, upkeep
from oracle import data_root, assert_same

MODULES = [curation, checks, control, jobs, audience, upkeep]


def _pairs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, name.upper() + "_SQL", None)
            if sql is not None:
                yield pytest.param(fn, sql, id=f"{module.__name__.rsplit('.', 1)[-1]}.{name}")


PAIRS = list(_pairs())


def test_most_jobs_have_a_sql_oracle():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_job_matches_sql_oracle(spark, fn, sql):
    root = data_root("sf0.01")
    assert_same(fn(spark, root), root, sql)


ODD_SAMPLE = [p for p in PAIRS if p.id.split(".")[1] in {
    "daily_event_counts", "quality_suite", "row_counts", "global_dedup_events", "audit_state", "run_report",
    "pending_files", "parse_event_lines", "corrupt_line_report", "value_domain_profile", "session_summary",
    "metrics_reconciliation", "check_failure_trend", "storage_bytes",
    "cross_file_replays", "top_users_daily", "dedup_lineitem_pairs", "late_event_backfill", "retry_type_conflicts",
    "recent_quality_results", "manifest_audit_gaps", "unknown_json_fields", "user_funnel", "user_retention",
    "topic_overlap", "daily_volume_alerts", "quality_suite_known_counts", "publish_run_records", "curate_text_files",
    "erase_accounts", "repair_curated_events", "recommend_topics", "user_visits", "value_drift", "publish_passing_files",
}]


@pytest.mark.parametrize("fn,sql", ODD_SAMPLE)
def test_job_matches_sql_oracle_on_odd_tables(spark, fn, sql):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, root), root, sql)
