"""The feature plan stays on the JVM and scales: no Python UDF, no window
without a partition key, a group limit for the top-3, pruned scans."""

from __future__ import annotations

import re

import pytest

from muleguard.plans import jobs

from conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feature_plan(spark):
    return plan_of(jobs.features_table(spark, data_dir("sf0.001")))


def test_no_python_in_feature_plan(feature_plan):
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in feature_plan


def test_top_k_uses_group_limit(feature_plan):
    assert "WindowGroupLimit" in feature_plan


def _bracket_groups(text: str) -> int:
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            depth += 1
            groups += depth == 1
        elif ch == "]":
            depth -= 1
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes without a partition spec. The plan prints
    ``Window [functions], [partition keys], [ordering]`` and leaves out the
    middle group when there are no partition keys."""
    found = []
    for line in plan.splitlines():
        m = re.search(r"\bWindow \[", line)
        if m and _bracket_groups(line[m.start():]) < 3:
            found.append(line)
    return found


def test_every_window_is_partitioned(spark, feature_plan):
    assert unpartitioned_windows(feature_plan) == []
    top = plan_of(jobs.top_counterparties_per_account_job(spark, data_dir("sf0.001")))
    assert unpartitioned_windows(top) == []


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.channel_diversity_job(spark, data_dir("sf0.001")))
    assert "txn_amt" not in plan.split("ReadSchema")[1].split("\n")[0]
    amounts = plan_of(jobs.pair_totals_job(spark, data_dir("sf0.001")))
    schemas = [s.split("\n")[0] for s in amounts.split("ReadSchema: ")[1:]]
    assert schemas and all("channel_type" not in s and "currency_type" not in s for s in schemas)


def test_window_check_sees_the_split_numbering(spark):
    # Numbering the list in stored order ranks its scan splits, one row per
    # split, with an unpartitioned window: bounded by the number of splits.
    plan = plan_of(jobs.load_predict_list_job(spark, data_dir("sf0.001")))
    assert len(unpartitioned_windows(plan)) == 1
