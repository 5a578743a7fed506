"""Structural properties of the physical plans the jobs rely on at scale."""

from __future__ import annotations

import re

from eventcurate.plans import checks, control, curation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_suite_scans_once_without_expand(spark, root):
    plan = _plan(checks.quality_suite(spark, root))
    assert plan.count("FileScan") == 1
    assert "Expand" not in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["event_id", "event_type", "raw_file", "user_id"]


def test_deduplication_combines_copies_before_its_shuffle(spark, root):
    plan = _plan(curation.daily_event_counts(spark, root))
    assert "partial_min" in plan
    assert "Window" not in plan
    assert "subreddit" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_pending_files_broadcast_the_manifest_names(spark, root):
    plan = _plan(control.pending_files(spark, root))
    assert "LeftAnti" in plan and "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_null_profile_is_one_aggregate_over_one_scan(spark, root):
    plan = _plan(checks.null_profile_by_file(spark, root))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 1


def test_deduplication_of_whole_files_sorts_nothing_before_its_shuffle(spark, root):
    plan = _plan(curation.deduplicate_events(spark, root))
    before = plan[plan.index("Exchange hashpartitioning(raw_file"):]
    assert "Sort" not in before and "Aggregate" not in before and before.count("Exchange") == 1
