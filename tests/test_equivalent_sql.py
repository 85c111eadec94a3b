"""Datasets against their equivalent SQL (DuckDB) on the smallest sample tables."""

import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from orderlake import datasets


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


CASES = ["silver_date_dim", "silver_order_items", "silver_order_item_options", "gold_fact_order_line",
         "gold_fact_order", "gold_daily_sales", "gold_customer_daily_clv", "gold_customer_profile",
         "monthly_sales", "location_performance", "loyalty_performance", "clv_tier_summary", "rfm_segment_summary",
         "column_profile", "candidate_key_checks", "price_quantity_comparison", "workflow_run_audit",
         "landed_file_fingerprints", "silver_quality_code_counts", "item_price_history"]


@pytest.mark.parametrize("name", CASES)
def test_dataset_matches_equivalent_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    df = getattr(datasets, name)(spark, folder)
    columns, expected = _duck(folder, getattr(datasets, f"{name.upper()}_SQL"))
    assert df.columns == columns
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    assert got == Counter(tuple(_norm(x) for x in r) for r in expected)
