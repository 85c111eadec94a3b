"""Small builders for test frames."""

from pyspark.sql import DataFrame, SparkSession

ITEM_COLUMNS = ["app_name", "restaurant_id", "creation_time_utc", "order_id", "user_id", "printed_card_number",
                "is_loyalty", "currency", "lineitem_id", "item_category", "item_name", "item_price", "item_quantity"]
OPTION_COLUMNS = ["order_id", "lineitem_id", "option_group_name", "option_name", "option_price", "option_quantity"]
DATE_COLUMNS = ["date_key", "year", "month", "week", "day_of_week", "is_weekend", "is_holiday", "holiday_name"]


def text_frame(spark: SparkSession, columns, rows) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def line(**overrides):
    """A valid order line (invented values); override any column."""
    base = dict(app_name="Web", restaurant_id="STR-0001", creation_time_utc="2023-03-10 12:00:00.000",
                order_id="o1", user_id="u1", printed_card_number="1234", is_loyalty="TRUE", currency="USD",
                lineitem_id="l1", item_category="Burgers", item_name="Classic", item_price="10.00",
                item_quantity="1")
    base.update(overrides)
    return [base[c] for c in ITEM_COLUMNS]


def option(**overrides):
    base = dict(order_id="o1", lineitem_id="l1", option_group_name="Sauce", option_name="Ketchup",
                option_price="0.50", option_quantity="1")
    base.update(overrides)
    return [base[c] for c in OPTION_COLUMNS]


def calendar_2023(spark: SparkSession) -> DataFrame:
    """A consistent calendar of 2023 built by Spark, with one holiday on 2023-03-10."""
    return spark.sql("""
        SELECT date_format(d, 'yyyy-MM-dd') AS date_key, CAST(year(d) AS STRING) AS year,
               CAST(month(d) AS STRING) AS month, CAST(weekofyear(d) AS STRING) AS week,
               date_format(d, 'EEEE') AS day_of_week,
               CASE WHEN dayofweek(d) IN (1, 7) THEN 'TRUE' ELSE 'FALSE' END AS is_weekend,
               CASE WHEN d = DATE '2023-03-10' THEN 'TRUE' ELSE 'FALSE' END AS is_holiday,
               CASE WHEN d = DATE '2023-03-10' THEN 'Spring Day' END AS holiday_name
        FROM (SELECT explode(sequence(DATE '2023-01-01', DATE '2023-12-31')) AS d)""")
