"""How likely customers are not to come back, learned from how earlier customers went on."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..context import RunContext
from ..sources.staging import stage
from .customers import analysis_date, identified_orders

PAST_DATES = 3  # earlier dates that a prediction learns from, one churn threshold apart
FEATURES = ["days_since_last", "days_since_first", "orders", "recent_orders"]


def customers_as_of(orders: DataFrame, days: list[date], threshold: int) -> DataFrame:
    """One row per day and customer known by then: what their orders looked like, and whether they ``churned``.

    A customer has churned with no order in the ``threshold`` days after the day. Later orders than these are not looked at.
    """
    known = F.col("order_date") <= F.col("as_of_date")
    seen = lambda condition: F.when(condition, F.col("order_date"))
    since = lambda day: F.log1p(F.date_diff("as_of_date", day).cast("double"))
    return (orders.select("user_id", "order_date", F.explode(F.array(*[F.lit(d) for d in days])).alias("as_of_date"))
            .where(F.col("order_date") <= F.date_add("as_of_date", threshold))
            .groupBy("as_of_date", "user_id").agg(
                F.max(seen(known)).alias("last"), F.min("order_date").alias("first"), F.count_if(known).alias("orders"),
                F.count_if(known & (F.col("order_date") > F.date_sub("as_of_date", threshold))).alias("recent_orders"),
                (F.count_if(~known) == 0).alias("churned"))
            .where("orders > 0")
            .select("as_of_date", "user_id", "churned", since(F.col("last")).alias("days_since_last"), since(F.col("first")).alias("days_since_first"),
                    *[F.log1p(F.col(c).cast("double")).alias(c) for c in ("orders", "recent_orders")]))


def with_probability(asked: DataFrame, past: DataFrame) -> DataFrame:
    """Add ``churn_probability`` to ``asked``, learned from the outcomes in ``past``.

    Where all of these are alike, or there are none, everyone gets their smoothed share.
    """
    n, churned = past.agg(F.count("*"), F.count_if("churned")).first()
    if churned in (0, n):
        return asked.withColumn("churn_probability", F.lit((churned + 1) / (n + 2)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = LogisticRegression(labelCol="label", regParam=1e-4)
    model = learner.fit(vectors.transform(past.withColumn("label", F.col("churned").cast("double"))))
    return model.transform(vectors.transform(asked)).withColumn("churn_probability", vector_to_array("probability")[1])


def churn_prediction(fact_order: DataFrame, ctx: RunContext) -> DataFrame:
    """Churn probability of every identified customer at the analysis date, and one churn threshold before it.

    The outcome is known at the earlier date only, which shows how good the predictions are. Each date learns from the dates before
    it, whose outcomes were known by then, so no later order has a part in its probabilities.
    """
    threshold = ctx.churn_threshold_days
    last = analysis_date(fact_order).first()[0] or date.today()  # without orders, any day gives an empty result
    days = [last - timedelta(days=threshold * k) for k in range(PAST_DATES + 2)]
    known = stage(customers_as_of(identified_orders(fact_order), days, threshold), name="churn")

    def predicted(k: int, outcome: Column) -> DataFrame:
        done = with_probability(known.where(F.col("as_of_date") == days[k]), known.where(F.col("as_of_date").isin(days[k + 1:k + 1 + PAST_DATES])))
        return done.select("as_of_date", "user_id", outcome.alias("churned"), "churn_probability")

    return predicted(1, F.col("churned")).union(predicted(0, F.lit(None).cast("boolean")))
