"""CSV files split into blocks, so that one large file is the work of many tasks.

A line break ends a record only outside quotes, and whether a block begins inside quotes depends on all quotes before it. So
the quotes of each block are counted first, and their running sum tells where every block stands. Then each block is cut on its
own, and only the records that reach over a block's end are put together. Any block size gives the same records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

BLOCK_BYTES = 1 << 20
LINES_PER_GROUP = 4096  # lines that are numbered in one task
BYTES = "ISO-8859-1"  # each byte as one character, so that a block may end within a longer one
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
RECORD_END, FIELD_END = "\u2028", "\u2029"  # no bytes, so they can't occur in the files


def csv_records(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The records of UTF-8 files (``path``, ``content``): ``path``, ``record_number`` and ``fields``, an array of text.

    Number 0 is the header. Quoted fields may hold commas, doubled quotes and line breaks, which are kept exactly. LF or CRLF ends a
    record, empty lines are none, and a byte-order mark is ignored. A field with text outside its quotes is left as it is.
    """
    marked = F.substring("content", 1, 3) == F.lit(BYTE_ORDER_MARK)
    files = files.select("path", F.when(marked, F.substring("content", 4, 2**31 - 1)).otherwise(F.col("content")).alias("content"))
    starts = F.sequence(F.lit(0), F.greatest(F.length("content") - 1, F.lit(0)), F.lit(block_bytes))
    raw = files.select("path", "content", F.posexplode(starts).alias("block", "start")).select(
        "path", "block", F.decode(F.substring("content", F.col("start") + 1, F.lit(block_bytes)), BYTES).alias("text"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one short row per block
    running = lambda count: F.coalesce(F.sum(count).over(earlier), F.lit(0))
    quotes = raw.select("path", "block", (F.length("text") - F.length(F.replace("text", F.lit('"')))).alias("quotes"))
    inside = quotes.select("path", "block", (running("quotes") % 2).cast("int").alias("inside"))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = stage(raw.repartition(tasks, "path", "block").join(inside, ["path", "block"]).select(
        "path", "block", F.split(_marked(F.col("text"), F.col("inside")), RECORD_END, -1).alias("pieces")), name="csv-blocks")

    first = cut.select("path", "block", (F.size("pieces") - 1).cast("long").alias("ends")).select("path", "block", running("ends").alias("first"))
    pieces = cut.join(first, ["path", "block"]).select(
        "path", "block", "first", F.size("pieces").alias("size"), F.posexplode("pieces").alias("at", "piece")).withColumn(
        "line", F.col("first") + F.col("at"))
    whole = (F.col("at") > 0) & (F.col("at") < F.col("size") - 1)
    parts = pieces.where(~whole).groupBy("path", "line").agg(F.array_sort(F.collect_list(F.struct("block", "piece"))).alias("parts"))
    lines = pieces.where(whole).select("path", "line", "piece").union(parts.select("path", "line", F.array_join("parts.piece", "")))
    records = lines.withColumn("piece", F.regexp_replace("piece", "\r$", "")).where("piece <> ''")

    group = F.floor(F.col("line") / LINES_PER_GROUP)
    records = stage(records.withColumn("group", group), name="csv-records")
    before = Window.partitionBy("path").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = records.groupBy("path", "group").agg(F.count("*").alias("records")).select(
        "path", "group", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("path", "group").orderBy("line"))
    return records.withColumn("place", place).join(offsets, ["path", "group"]).select(
        "path", (F.col("offset") + F.col("place") - 1).alias("record_number"), F.transform(F.split("piece", FIELD_END, -1), _value).alias("fields"))


def _marked(text: Column, inside: Column) -> Column:
    """``text`` with line breaks and commas outside quotes replaced by the marks for the end of a record and a field."""
    outside = lambda part: F.replace(F.replace(part, F.lit("\n"), F.lit(RECORD_END)), F.lit(","), F.lit(FIELD_END))
    return F.array_join(F.transform(F.split(text, '"', -1), lambda part, i: F.when((i + inside) % 2 == 0, outside(part)).otherwise(part)), '"')


def _value(field: Column) -> Column:
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    plain = F.when(quoted, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)
    return F.encode(plain, BYTES).cast("string")
