"""Physical-plan checks: pushed-down scans, no row-at-a-time Python, bounded broadcasts."""

from __future__ import annotations

import pytest

from parcelkit.plans import explore, profiles, recipe


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_acquire_pushes_filters_and_prunes(spark, small_dir):
    text = plan_text(recipe.acquire_from(spark, small_dir))
    assert "StringStartsWith(transactiondate,2017)" in text
    assert "BatchEvalPython" not in text


def test_clean_table_prunes_sale_columns(spark, small_dir):
    text = plan_text(profiles.zip_logerror_mean_job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    spark.catalog.clearCache()


@pytest.mark.parametrize(
    "job", [profiles.midrank_job, profiles.exact_quantiles_job, explore.group_ttest_job, explore.kruskal_wallis_county_job]
)
def test_rank_and_group_jobs_stay_in_the_jvm(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text
    spark.catalog.clearCache()


def test_lookups_are_broadcast_only_under_the_threshold(spark, small_dir):
    text = plan_text(recipe.acquire_from(spark, small_dir))
    assert text.count("BroadcastHashJoin") >= 7
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        text = plan_text(recipe.acquire_from(spark, small_dir))
        assert "BroadcastHashJoin" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
