"""Customer history and cohorts, with values worked out by hand, and pairs of items against a plain count."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F
from orderlake.plans.baskets import items_bought_together


def orders_of(spark, rows):
    frame = spark.createDataFrame(rows, "user_id string, order_date date, order_revenue decimal(20,2)")
    return frame.withColumns({"creation_time_utc": F.col("order_date").cast("timestamp"), "is_loyalty": F.lit(True)})


def test_pairs_equal_a_plain_count_with_a_very_large_order(spark):
    rng = random.Random(4)
    orders = {f"o{i}": {f"item {rng.randint(0, 30)}" for _ in range(rng.randint(1, 6))} for i in range(200)}
    orders |= {"large": {f"item {i}" for i in range(700)}, "one": {"Item 1"}, "accents": {"é", "e"}}
    lines = [(o, item) for o, items in orders.items() for item in items for _ in range(rng.randint(1, 2))]
    got = items_bought_together(spark.createDataFrame(lines, "order_id string, item_name string")).collect()
    pairs = Counter(p for items in orders.values() for p in combinations(sorted(items), 2))
    held = Counter(item for items in orders.values() for item in items)
    assert {(r.item_a, r.item_b): tuple(r)[2:5] for r in got} == {(a, b): (n, held[a], held[b]) for (a, b), n in pairs.items()}
    assert len(got) == len(pairs)
    few = next(r for r in got if r.item_b == "é")
    assert (few.support, few.confidence_a_to_b, few.lift) == (1 / 203, 1.0, 203.0)
