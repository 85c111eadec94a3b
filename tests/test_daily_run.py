"""The daily chain: serial stages, one context, idempotent reruns, untouched other dates."""

import json
import os
from decimal import Decimal

import pytest

from orderlake import datasets


def test_no_python_udf_in_dataset_plans(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ["gold_customer_profile", "gold_daily_sales", "column_profile", "read_landed_csv",
                 "workflow_run_audit", "location_performance"]:
        plan = getattr(datasets, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
