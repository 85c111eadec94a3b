"""Ranks that are added one after another."""

from pyspark.sql import functions as F

from orderlake.operators.ranking import SortKey, choose_splits, global_rank
from orderlake.sources.staging import stage


def test_a_further_rank_does_not_repeat_the_earlier_one(spark):
    base = stage(spark.range(500).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v")))
    first, second = [SortKey("k")], [SortKey("v"), SortKey("k")]
    ranked = base
    for name, keys in (("a", first), ("b", second)):
        ranked = global_rank(ranked, keys, name, ranges=4, splits=choose_splits(base, keys, 4, 500), stored=base)
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2
    assert ranked.where("a = k + 1").count() == 500
