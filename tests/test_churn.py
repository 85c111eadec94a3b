"""Churn predictions on made-up customers."""

import random
from datetime import date, timedelta

from orderlake.context import RunContext
from orderlake.plans.churn import churn_prediction

LAST = date(2024, 3, 1)


def made_up_orders(seed):
    """Invented customers: regular ones order every other week until they leave, others order once."""
    rng = random.Random(seed)
    rows = [(None, LAST)]
    for i in range(300):
        day = LAST - timedelta(days=rng.randint(0, 400))
        leaves = day + timedelta(days=rng.randint(60, 600)) if i % 2 else day
        while day <= min(leaves, LAST):
            rows.append((f"c{i}", day))
            day += timedelta(days=rng.randint(3, 25))
    return rows


def predictions(spark, rows):
    frame = spark.createDataFrame(rows, "user_id string, order_date date")
    return {(r.as_of_date, r.user_id): (r.churned, r.churn_probability) for r in churn_prediction(frame, RunContext()).collect()}


def test_customers_who_leave_are_told_from_those_who_return(spark):
    rows = made_up_orders(5)
    got = predictions(spark, rows)
    before = LAST - timedelta(days=45)
    assert set(got) == {(day, user) for day in (before, LAST) for user, ordered in rows if user and ordered <= day}
    for (day, user), (churned, probability) in got.items():
        assert 0 <= probability <= 1
        assert churned == (None if day == LAST else not any(u == user and d > before for u, d in rows))
    left = [p for c, p in got.values() if c]
    back = [p for c, p in got.values() if c is False]
    assert sum((a > b) + (a == b) / 2 for a in left for b in back) > 0.85 * len(left) * len(back)
    assert abs(sum(left + back) / len(left + back) - len(left) / len(left + back)) < 0.1


def test_later_orders_have_no_part_in_a_probability(spark):
    rows, before = made_up_orders(6), LAST - timedelta(days=45)
    fewer = [r for r in rows if r[1] <= before] + [(None, LAST)]
    all_of, known = predictions(spark, rows), predictions(spark, fewer)
    early = [k for k in all_of if k[0] == before]
    assert early and all(abs(all_of[k][1] - known[k][1]) < 1e-9 for k in early)


def test_without_earlier_outcomes_everyone_gets_the_same_probability(spark):
    assert predictions(spark, [("new", LAST), ("new", LAST), (None, LAST)]) == {(LAST, "new"): (None, 0.5)}
    assert predictions(spark, [(None, LAST)]) == {} and predictions(spark, []) == {}
