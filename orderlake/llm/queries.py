"""The operators of this package applied to a folder of corpus tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label) as Parquet. Each function takes a session and
the folder and returns one row per document or vector. Tokenizer files lie in the folder
named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import filter_audit, merkle, mixing, personal_data, pieces, repeats, secrets, simhash, token_counts, toxicity, vectors, winnowing

DOCUMENTS, LABELS, EMBEDDINGS = "documents", "labels", "embeddings"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOXIC_FROM = 0.7
CONTEXT_TOKENS = 512
SHINGLE_WORDS = 3
SIMHASH_BITS = 2
LEAST_COSINE = 0.93
BASE_SECRETS = ("assign", "access", "hex")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str) -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model, learned from labelled documents that are not held out."""
    return toxicity.train_on_sample(docs, labels.where(~held_out("doc_id")), "doc_id", "text", "toxic")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the piece model and decode it again; returns digests of both."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    done = pieces.encode_and_decode(docs, "text", tokenizer_file(PIECE_MODEL))
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a model trained on labelled documents that are not held out."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, root, LABELS))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability of every document for evened-out sources, languages and topics."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text", "source", "lang")
    return mixing.mix(docs, "doc_id", "text", "source", "lang").select("doc_id", "source", "lang", "mixing.*")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds a context."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    counted = token_counts.with_token_count(docs, "text", tokenizer_file(BYTE_TOKENIZER))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Winnowed fingerprints of every document and of a half-replaced copy, and how alike they are."""
    done = winnowing.compare_with_edited(read_table(spark, root, DOCUMENTS), "doc_id", "text")
    digest = lambda entries: F.sha2(F.array_join(entries, ","), 256)
    return done.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       digest(F.col("entries")).alias("fingerprint"), digest(F.col("edited_entries")).alias("edited_fingerprint"),
                       "near_edited", "near_next")


def link_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return vectors.near_vectors(read_table(spark, root, EMBEDDINGS), "vec_id", "embedding", "label", LEAST_COSINE)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind of what has a usual form, and where all of it lies."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    found = personal_data.find_personal_data(docs, "doc_id", "text")
    known = F.filter("personal_data", lambda s: ~s["learned"])
    return found.select("doc_id", *[F.size(F.filter(known, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts per kind, and where they lie."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    found = secrets.find_secrets(docs, "doc_id", "text").select("doc_id", "secrets")
    of = lambda kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of([k])).cast("long").alias(f"n_{k}") for k in BASE_SECRETS],
                        F.sha2(listed(of(BASE_SECRETS)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that a document with a smaller id has."""
    docs = read_table(spark, root, DOCUMENTS).select("doc_id", "text")
    done = repeats.remove_repeats(docs, "doc_id", "text")
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, root, DOCUMENTS), "doc_id", "text", SHINGLE_WORDS, SIMHASH_BITS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which a fifth of the texts was tampered with (lower-cased)."""
    docs = read_table(spark, root, DOCUMENTS)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    altered = merkle.leaf_digest(*fields, F.translate("text", ascii_uppercase, ascii_lowercase))
    leaves = docs.select("doc_id", "source", merkle.leaf_digest(*fields, F.col("text")).alias("leaf"), F.when(tampered, altered).alias("altered"))
    proven = merkle.manifest(leaves, "doc_id", "source", "leaf", ("altered",))
    folded = merkle.fold(F.coalesce("altered", "leaf"), F.col("path"))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove per language in every order, and how many good and toxic documents they cost."""
    failed = filter_audit.failures(read_table(spark, root, DOCUMENTS), "doc_id", "text", "lang")
    labels = read_table(spark, root, LABELS).groupBy(F.col("doc_id").alias("key")).agg(
        F.bool_or(F.col("quality") == 1).alias("good_lost"), F.bool_or(F.col("toxic") == 1).alias("toxic_lost"))
    return filter_audit.audit(failed.join(labels, "key", "left"), "ABCDE", ("good_lost", "toxic_lost"))
