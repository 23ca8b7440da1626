"""Physical plans: no cartesian products, no Python row evaluation, group limits for top-k."""

import pytest

from corater.plans import cleaning, prediction, similarity

QUERIES = [
    (cleaning, "clean_ratings"),
    (cleaning, "rating_quality_report"),
    (cleaning, "watch_interactions"),
    (similarity, "jaccard_lsh_similar_videos"),
    (similarity, "jaccard_similar_videos_exact"),
    (similarity, "lsh_recall_vs_exact"),
    (similarity, "cosine_lsh_similar_videos"),
    (similarity, "top10_similar_videos"),
    (similarity, "videos_like_most_rated"),
    (prediction, "user_cf_predictions_top20"),
    (prediction, "item_cf_lsh_predictions"),
    (prediction, "cf_method_comparison"),
]
TOP_K = {"top10_similar_videos", "videos_like_most_rated", "user_cf_predictions_top20", "item_cf_lsh_predictions"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_plan_shape(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name in TOP_K:
        assert "WindowGroupLimit" in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(cleaning.clean_ratings(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "source" not in scan and "ingested_at" not in scan
    assert "isnotnull(rating" in scan
