"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of equal source, language and topic. The cells'
tokens are raked: scaled in turn to the wanted tokens of every source, every language and
every topic, and never above what a cell has, as no document is repeated. The raked
share of a cell is the probability with which each of its documents is sampled. This goes on
until a pass over all targets hardly moves any tokens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.staging import stage

TOPICS = (  # the first pattern found in a text names its topic
    ("licence", r"(?i)licen[sc]ed? under|copyright|all rights reserved"),
    ("table", r"\S \| \S+ \| \S"),
    ("announcement", r"\p{Lu}{3,}\S* \p{Lu}{3,}"),
)
OTHER_TOPIC = "prose"
PARTS = ("source", "language", "topic")
MOST_PASSES = 30
TOLERANCE = 0.005  # share of the sampled tokens that the last pass may still move
KEPT_SHARE = 0.8  # of all tokens
EVENNESS = 0.8  # power on the shares of the corpus: 1 keeps them, 0 makes them equal
SEED = 20


def topic_of(text: Column, topics: tuple[tuple[str, str], ...] = TOPICS) -> Column:
    """The first of ``topics`` whose pattern ``text`` holds, else prose."""
    found = [F.when(F.rlike(text, F.lit(pattern)), name) for name, pattern in topics]
    return F.coalesce(*found, F.lit(OTHER_TOPIC))


def tempered(cells: DataFrame, column: str, power: float = EVENNESS) -> DataFrame:
    """Target weights (``column``, ``weight``) that pull the shares of the corpus towards each other."""
    return cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("weight"))


def weights_of(cells: DataFrame, targets: dict[str, DataFrame] | None, power: float) -> dict[str, DataFrame]:
    """The given target weights of every part, or tempered ones where none are given."""
    given = targets or {}
    if unknown := set(given) - set(PARTS):
        raise ValueError(f"targets for {sorted(unknown)}, but only {', '.join(PARTS)} can have some")
    return {part: given[part] if part in given else tempered(cells, part, power) for part in PARTS}


def wanted_tokens(weights: DataFrame, column: str, total: float) -> DataFrame:
    """Tokens (``wanted``) of each ``value`` of ``column`` so that all together are ``total``; weights of a repeated value add up."""
    once = weights.groupBy(F.col(column).alias("value")).agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"))
    together = once.agg(F.nullif(F.sum("weight"), F.lit(0.0)).alias("together"))
    return once.crossJoin(F.broadcast(together)).select("value", (F.col("weight") / F.col("together") * total).alias("wanted"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], kept_share: float = KEPT_SHARE, passes: int = MOST_PASSES,
         tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``probability`` to ``cells`` (the columns of ``targets`` and ``tokens``).

    ``targets`` has for each column a table (column, ``weight``); weights need not
    add up to anything, and a value without one gets no tokens. Null is a value like any other.
    A cell without tokens has probability 1. Raking ends with the first pass that moves at most ``tolerance`` of
    the sampled tokens, or after ``passes``.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0) * kept_share
    fitted = cells.withColumn("raked", F.col("tokens") * F.lit(kept_share))
    for column, weights in targets.items():
        aims = wanted_tokens(weights, column, total).withColumnRenamed("wanted", f"wanted_{column}")
        fitted = fitted.join(aims, fitted[column].eqNullSafe(F.col("value")), "left").drop("value")
    for _ in range(passes):
        fitted = fitted.withColumn("before", F.col("raked"))
        for column in targets:
            have = fitted.groupBy(F.col(column).alias("value")).agg(F.nullif(F.sum("raked"), F.lit(0.0)).alias("have"))
            scaled = F.coalesce(F.col("raked") * F.col(f"wanted_{column}") / F.col("have"), F.lit(0.0))
            fitted = stage(fitted.join(have, fitted[column].eqNullSafe(F.col("value")))
                           .withColumn("raked", F.least(scaled, F.col("tokens"))).drop("value", "have"), name="cells")
        if (fitted.agg(F.sum(F.abs(F.col("raked") - F.col("before")))).first()[0] or 0) <= tolerance * total:
            break
    probability = F.when(F.col("tokens") > 0, F.col("raked") / F.col("tokens")).otherwise(1.0)
    return fitted.select(*cells.columns, probability.alias("probability"))


def draw(key: Column, seed: int = SEED) -> Column:
    """A number from 0 to below 1 that depends on ``key`` alone, so that a rerun samples the same documents."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))


def mix(docs: DataFrame, key: str, text: str, source: str, language: str, kept_share: float = KEPT_SHARE,
        power: float = EVENNESS, targets: dict[str, DataFrame] | None = None, topic: Column | None = None) -> DataFrame:
    """Add ``mixing`` to ``docs``: the sampling of each document, for wanted shares of sources, languages and topics.

    ``targets`` may have a table of weights, as for ``rake``, under ``source``, ``language`` and ``topic``, with a column
    of that name; without one, the shares of the corpus are evened out by ``power``. ``topic`` is the topic of a document,
    such as a column that a classifier has filled; without it, patterns in the text tell a few kinds of text apart.

    It holds ``topic``, ``tokens`` (words of the text, 0 if null), ``probability`` and
    ``kept``. A column named ``mixing`` is replaced. Rows with a null key share one draw.
    """
    base = docs.drop("mixing")
    own = "_" * max(map(len, base.columns))  # begins names longer than any there is
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")
    named = (topic_of(F.col(text)) if topic is None else topic).cast("string")
    # Stored, so that every text is searched once.
    marked = stage(base.withColumns({f"{own}topic": named, f"{own}tokens": words}), name="marked")
    parts = {"source": source, "language": language, "topic": f"{own}topic"}
    cells = stage(marked.groupBy(*[F.col(c).alias(part) for part, c in parts.items()])
                  .agg(F.sum(f"{own}tokens").alias("tokens")), name="cells")
    raked = rake(cells, weights_of(cells, targets, power), kept_share)
    raked = raked.select(*[F.col(part).alias(f"{own}raked_{part}") for part in parts], F.col("probability").alias(f"{own}probability"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"{own}raked_{part}")) for part, c in parts.items()])
    probability = F.col(f"{own}probability")
    return marked.join(raked, same).select(*base.columns, F.struct(
        F.col(f"{own}topic").alias("topic"), F.col(f"{own}tokens").alias("tokens"), probability.alias("probability"),
        (draw(F.col(key)) < probability).alias("kept")).alias("mixing"))


def missed_targets(mixed: DataFrame, source: str, language: str, kept_share: float = KEPT_SHARE, power: float = EVENNESS,
                   targets: dict[str, DataFrame] | None = None, tolerance: float = 0.01) -> DataFrame:
    """Targets that the sampling in ``mixed``, made by ``mix`` with the same settings, falls short of by more than ``tolerance``.

    Returns (``part``, ``value``, ``wanted``, ``expected``, ``available``), the last three in tokens.
    """
    cells = (mixed.select(F.col(source).alias("source"), F.col(language).alias("language"), F.col("mixing.topic").alias("topic"),
                          F.col("mixing.tokens").alias("tokens"), (F.col("mixing.tokens") * F.col("mixing.probability")).alias("expected"))
             .groupBy(*PARTS).agg(F.sum("tokens").alias("tokens"), F.sum("expected").alias("expected")))
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0) * kept_share

    def missed(part: str, weights: DataFrame) -> DataFrame:
        have = cells.groupBy(F.col(part).alias("_value")).agg(F.sum("expected").alias("expected"), F.sum("tokens").alias("available"))
        return (wanted_tokens(weights, part, total).join(have, F.col("value").eqNullSafe(F.col("_value")), "left")
                .select(F.lit(part).alias("part"), "value", "wanted", F.coalesce("expected", F.lit(0.0)).alias("expected"),
                        F.coalesce("available", F.lit(0)).alias("available"))
                .where(F.col("expected") < F.col("wanted") * (1 - tolerance)))

    return reduce(DataFrame.unionByName, [missed(*x) for x in weights_of(cells, targets, power).items()])
