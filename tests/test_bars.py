import math
import os

import pytest
from pyspark.sql import functions as F
from quarry.sources.tables import read_table


def _split_table(spark, root, target, parts):
    """Write the bars as ``parts`` files, each holding a later range of every series' positions."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bars = read_table(spark, root, "price_bars")
    ranked = bars.withColumn("_part", F.ntile(parts).over(Window.partitionBy("file_path").orderBy("line_no")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{target}/part-{i:03d}")


def _shuffles(plan):
    """How the plan that ran shuffled its rows, without what it read from persisted tables."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return _shuffles(plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan())
    own = [plan.outputPartitioning().toString()] if name == "Exchange" else []
    return own + [found for i in range(plan.children().size()) for found in _shuffles(plan.children().apply(i))]


@pytest.mark.parametrize("emit", ["window", "latest"])
def test_micro_batch_is_shuffled_once(spark, emit):
    from quarry.streaming.bars import HELD_SCHEMA, advance

    # Bars made up for the test: repeats, missing values and a late row, behind one held bar.
    held = spark.createDataFrame([("a_1.csv", 3, 1.0, 1.0, 1.0, 2.0, 5)], HELD_SCHEMA)
    rows = [("a_1.csv", 2, 1.0, 1.0, 1.0, 9.0, 9), *[("a_1.csv", 4, None, None, None, None, None)] * 2, ("a_1.csv", 5, 1.0, 1.0, 1.0, 1.0, 7)]
    tables = []
    output, keep = advance(held, spark.createDataFrame(rows, HELD_SCHEMA), emit=emit, share=lambda t: tables.append(t.persist()) or t)
    found, kept = output.collect(), keep.collect()
    tables[0].unpersist()

    assert sorted((r.line_no, r.close, r.volume) for r in found if r.kind == "late") == [(2, 9.0, 9), (4, None, None)]
    alerts = [(r.emit_line_no, r.line_no, r.avg_volume, r.last_close, r.A1, r.A2) for r in found if r.kind == "alert"]
    assert alerts == [(5, 5, 6.0, 2.0, True, True)]
    assert sorted(r.line_no for r in kept) == [3, 4, 5]
    for result in (output, keep):  # beside the shared table, only the few bars at the ends of chunks move, by series
        assert not [s for s in _shuffles(result._jdf.queryExecution().executedPlan()) if "_chunk" in s or "line_no" in s]


def test_one_series_spreads_over_many_tasks(spark, tmp_path):
    from quarry.streaming.bars import HELD_SCHEMA, advance

    bars = spark.range(1, 5000).selectExpr("'a_1.csv' as file_path", "id * 3000 as line_no", *[f"1.0D as {c}" for c in ("open", "high", "low", "close")], "id as volume")
    output, _ = advance(spark.createDataFrame([], HELD_SCHEMA), bars)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so little data would end in one task
    try:
        output.write.parquet(str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(str(tmp_path / "out")).groupBy(F.input_file_name()).count().count() > 1
