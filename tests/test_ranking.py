import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.ranking import SortKey, global_rank, ntile_of, percent_rank_score


def test_global_rank_matches_row_number(spark):
    random.seed(2)
    rows = [(f"u{i:05d}", random.randint(0, 4), random.choice([None, 1, 2])) for i in range(2000)]
    df = spark.createDataFrame(rows, "user_id string, v int, w int")
    for keys in ([SortKey("v"), SortKey("user_id")], [SortKey("w", False), SortKey("user_id")]):
        got = global_rank(df, keys, "r", ranges=5)
        order = [F.col(k.column).asc_nulls_first() if k.ascending else F.col(k.column).desc_nulls_last()
                 for k in keys]
        ref = df.withColumn("r2", F.row_number().over(Window.orderBy(*order)))
        assert got.join(ref, "user_id").filter("r != r2").count() == 0


def test_many_ranges_do_not_enlarge_the_plan(spark):
    df = spark.range(5000).select(F.col("id"), F.when(F.col("id") % 7 > 0, F.col("id") % 100).alias("v"))
    got = global_rank(df, [SortKey("v", False), SortKey("id")], "r", ranges=1000)
    rows = sorted(df.collect(), key=lambda r: (r.v is None, -(r.v or 0), r.id))
    assert {r.id: r.r for r in got.collect()} == {r.id: i + 1 for i, r in enumerate(rows)}
    assert got._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN") < 10


def test_scores_and_tiles_match_window_functions(spark):
    for n in (1, 2, 4, 5, 6, 13, 101):
        d = spark.range(n).withColumn("u", F.format_string("%04d", "id"))
        w = Window.orderBy("u")
        d = (d.withColumn("r", F.row_number().over(w))
             .withColumn("ref_score", F.least(F.lit(5), F.floor(F.percent_rank().over(w) * 5) + 1).cast("int"))
             .withColumn("ref_tile", F.ntile(5).over(w))
             .withColumn("score", percent_rank_score(F.col("r"), F.lit(n)))
             .withColumn("tile", ntile_of(F.col("r"), F.lit(n))))
        assert d.filter("score != ref_score or tile != ref_tile").count() == 0
