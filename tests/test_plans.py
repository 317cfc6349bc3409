"""Physical-plan properties the jobs rely on at scale: pruned scans, pushed filters, few shuffles."""

import re

from quarry.plans import clicks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_click_histogram_reads_one_column(spark, sf001):
    plan = _plan(clicks.clicks_by_time_band(spark, sf001))
    assert "ReadSchema: struct<time_text:string>" in plan
    assert "partial_count" in plan  # combined map-side before the shuffle


def test_top_users_limits_each_partition_before_the_band_shuffle(spark, sf001):
    plan = _plan(clicks.click_band_top_users(spark, sf001))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
