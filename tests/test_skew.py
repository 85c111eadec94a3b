"""Hot groups: one key or repeat group holding most of the rows."""

from pyspark.sql import functions as F

from orderlake.operators import duplicates


def test_repeat_group_larger_than_a_chunk_is_numbered_exactly(spark):
    n = duplicates.REPEAT_CHUNK_ROWS * 2 + 17
    hot = spark.range(n).select(F.lit("o1").alias("k"), F.lit("x").alias("v"))
    cold = spark.range(50).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("k"), F.lit("x").alias("v"))
    out = duplicates.number_repeats(hot.unionByName(cold), ["k", "v"], "size", "occurrence")
    stats = out.filter("k = 'o1'").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("occurrence").alias("d"),
                                       F.min("occurrence").alias("lo"), F.max("occurrence").alias("hi"),
                                       F.max("size").alias("size")).first()
    assert (stats.rows, stats.d, stats.lo, stats.hi, stats.size) == (n, n, 1, n, n)
    assert out.filter("k != 'o1'").filter("size != 1 or occurrence != 1").count() == 0


def test_hot_repeat_group_is_expanded_by_several_tasks(spark):
    groups = spark.createDataFrame([("hot", duplicates.REPEAT_CHUNK_ROWS * 12)], "k string, size int")
    out = duplicates.expand_groups(groups, "size", "occurrence")
    assert out.select(F.spark_partition_id()).distinct().count() > 1


def test_hot_duplicate_key_flags_every_copy(spark):
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 != 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"))
    df = df.unionByName(spark.createDataFrame([(None,), (None,)], "key string"))
    out = duplicates.flag_duplicate_keys(df, "key", "dup")
    rows = out.select((F.col("key") == "hot").alias("hot"), "dup").groupBy("hot", "dup").count().collect()
    counts = {(r.hot, r.dup): r["count"] for r in rows}
    assert counts == {(True, True): 18000, (False, False): 2000, (None, False): 2}
