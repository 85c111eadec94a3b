"""Full CSV exports of order lines loaded into the typed source table."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import parse_money, parse_utc_timestamp, parse_whole_number
from ..operators.gates import GateError
from ..sources.csv_blocks import BLOCK_BYTES, csv_records
from ..sources.staging import stage
from ..sources.tables import DOCUMENTED_COLUMNS, ORDER_ITEMS

MAY_BE_NULL = ("user_id", "printed_card_number", "lineitem_id", "item_category", "item_name")


def _flag(value: Column) -> Column:
    flag = F.upper(F.trim(value))
    return F.when(flag == "TRUE", True).when(flag == "FALSE", False)


CONVERSIONS = {
    "creation_time_utc": lambda v: F.date_trunc("millisecond", parse_utc_timestamp(v)),
    "is_loyalty": _flag,
    "item_price": lambda v: parse_money(v, 12, 2),
    "item_quantity": parse_whole_number,
}


def checked_records(exports: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every record with its typed values and ``reasons``, an array that is empty if it keeps the table's column rules."""
    records = csv_records(exports, block_bytes)
    headers = records.where("record_number = 0").select("path", F.transform("fields", lambda c: F.lower(F.trim(c))).alias("header"))
    rows = records.where("record_number > 0").join(headers, "path")
    documented = DOCUMENTED_COLUMNS[ORDER_ITEMS]
    text = {name: F.nullif(F.try_element_at("fields", F.nullif(F.array_position("header", F.lit(name)).cast("int"), F.lit(0))), F.lit(""))
            for name, _ in documented}
    rows = rows.select("path", "record_number", F.size("fields").alias("_fields"), F.size("header").alias("_columns"),
                       *[value.alias(f"_{name}") for name, value in text.items()])
    reasons = [F.when(F.col("_fields") != F.col("_columns"), F.lit("wrong number of fields"))]
    typed = {}
    for name, kind in documented:
        value = F.col(f"_{name}")
        typed[name] = CONVERSIONS[name](value) if name in CONVERSIONS else value
        if name not in MAY_BE_NULL:
            reasons.append(F.when(value.isNull(), F.lit(f"{name} is null")))
        if name in CONVERSIONS:
            reasons.append(F.when(value.isNotNull() & typed[name].isNull(), F.lit(f"{name} does not convert")))
        else:
            longest = int(re.search(r"\d+", kind)[0])
            reasons.append(F.when(F.char_length(value) > longest, F.lit(f"{name} is longer than {longest}")))
    return rows.select("path", "record_number", *[value.alias(name) for name, value in typed.items()],
                       F.array_compact(F.array(*reasons)).alias("reasons"))


def load_source_table(exports: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write the records that keep the rules to ``<folder>/loaded`` and the others, with their reasons, to ``<folder>/refused``.

    Fails unless every file's records were either loaded or refused. Returns the loaded table.
    """
    checked = stage(checked_records(exports, block_bytes), name="checked-records")
    good = F.size("reasons") == 0
    loaded = stage(checked.where(good).drop("reasons"), f"{folder}/loaded")
    refused = stage(checked.where(~good).select("path", "record_number", "reasons"), f"{folder}/refused")
    per_file = lambda df, name, count=F.count("*"): df.groupBy("path").agg(count.alias(name))
    counted = (per_file(checked, "records", F.max("record_number")).join(per_file(loaded, "loaded"), "path", "left")
               .join(per_file(refused, "refused"), "path", "left").fillna(0))
    wrong = counted.where("records <> loaded + refused").select("path").take(5)
    if wrong:
        raise GateError(f"records were lost or doubled in {', '.join(r.path for r in wrong)}")
    return loaded
