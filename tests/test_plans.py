"""Plan shapes the design relies on: no Python evaluation in the pipelines,
one scan and two exchanges for the published summary."""

import re

from stancewatch import jobs
from stancewatch.operators import search
from stancewatch.sources import tables as src

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_is_one_scan_and_two_exchanges(spark, sf001):
    plan = _plan(jobs.build_summary(spark, sf001))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "Window" not in plan


def test_no_python_evaluation(spark, sf001):
    for name in ("build_summary", "score_polarity", "match_keywords", "latest_per_query", "evaluate_classifier"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_top_k_runs_as_window_group_limit(spark, sf001):
    plan = _plan(jobs.latest_per_query(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_the_roc_curve_scores_the_sample_once(spark, sf001):
    for name in ("roc_points", "roc_auc", "roc_curve_by_polarity", "auc_by_polarity"):
        assert "FileScan" not in _plan(getattr(jobs, name)(spark, sf001)), name


def test_archive_posts_are_shuffled_once(spark, sf001):
    rows = src.flatten_responses(jobs._responses(spark, sf001)).select(*search.ARCHIVE_POST_FIELDS)
    plan = _plan(rows.repartitionByRange(*search._archive_order()).distinct())
    assert len(re.findall(r"Exchange rangepartitioning", plan)) == 1 and "hashpartitioning" not in plan
    assert "selftext" not in _plan(jobs.sort_posts(spark, sf001))
