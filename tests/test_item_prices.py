"""Item prices by month, with values worked out by hand."""

from datetime import date
from decimal import Decimal

from orderlake.plans.prices import item_price_history

COLUMNS = "item_name string, currency string, order_date date, item_revenue decimal(20,2), item_quantity long"


def test_months_show_usual_prices_and_what_was_given_away(spark):
    jan, march = date(2023, 1, 7), date(2023, 3, 31)
    rows = [("tea", "EUR", jan, "7.00", 1), ("tea", "EUR", jan, "14.00", 2), ("tea", "EUR", jan, "6.30", 1),  # exactly nine tenths
            ("tea", "EUR", jan, "12.00", 2), ("tea", "EUR", jan, "9.00", 1),
            ("tea", "EUR", march, "8.00", 1), ("tea", "EUR", march, "20.00", 2), ("tea", "USD", march, "0.00", 3), (None, "EUR", jan, "1.00", 1)]
    frame = spark.createDataFrame([(n, c, d, Decimal(r), q) for n, c, d, r, q in rows], COLUMNS)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in item_price_history(frame).collect()}
    first, third = date(2023, 1, 1), date(2023, 3, 1)
    assert got == {
        ("tea", "EUR", first): (5, 7, Decimal("48.30"), 7.0, 6.0, 9.0, 1, 2.0, None),
        ("tea", "EUR", third): (2, 3, Decimal("28.00"), 9.0, 8.0, 10.0, 1, 1.0, 100 * 2 / 7),
        ("tea", "USD", third): (1, 3, Decimal("0.00"), 0.0, 0.0, 0.0, 0, 0.0, None),
        (None, "EUR", first): (1, 1, Decimal("1.00"), 1.0, 1.0, 1.0, 0, 0.0, None)}
    assert item_price_history(frame.limit(0)).count() == 0
