"""A training corpus from raw documents: clean, deduplicate, redact, mix and encode.

Each stage takes a session, the documents that the stage before it kept, and the folder of
corpus tables. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import mixing, pieces, queries, secrets, simhash, toxicity
from orderlake.sources.staging import stage
from orderlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are likely toxic."""
    model = queries.toxicity_model(docs, read_table(spark, root, queries.LABELS))
    return docs.where(toxicity.toxicity(F.col("text"), model) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", queries.SHINGLE_WORDS, queries.SIMHASH_BITS)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mark; no document is left out."""
    found = secrets.find_secrets(docs, "doc_id", "text")
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
    changed = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that sources, languages and topics are more even."""
    return mixing.mix(docs, "doc_id", "text", "source", "lang").where("mixing.kept").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text they stand for."""
    done = pieces.encode_and_decode(docs, "text", queries.tokenizer_file(queries.PIECE_MODEL))
    return done.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``, each stored before the next one reads it."""
    docs = read_table(spark, root, queries.DOCUMENTS)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), name=name)
    return docs
