"""How quality filters interact: what each one removes, alone and after the others.

A document's failures are a set of filters, so a part of a corpus is fully described by its number of documents per set.
From these follow the documents that each coalition of filters removes, and from the coalitions everything
else. Applying filters in some order walks from coalition to larger coalition, and each step is a
difference of two of them. The potential of a coalition (Hart and Mas-Colell) is what it removes plus the
potentials of the coalitions with one filter less, divided by its size. A filter's Shapley value, its mean share of the
removals over all orders, is the potential of all filters minus that without it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import attach_one_row
from ..sources.staging import stage

SPACES = r"[ \t-\r]+"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKUP = "[#$%&*|]"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters on a text alone, each true if the text fails: too short, too repetitive, shouting, markup.

    Words are separated by ASCII white space. ``text`` isn't null.
    """
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT_PERCENT,
        "C": capitals.cast("long") * 100 > F.length(text) * F.lit(MOST_CAPITALS_PERCENT).cast("long"),
        "D": text.rlike(MARKUP),
    }


def failures(docs: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """One row (``key``, ``part``, a boolean for each filter A to E) per document.

    E is true if a document with a smaller key has the same text. A null text counts as empty, a null part as the empty string,
    and a null key as the smallest. The texts are read once; only their digests are compared.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    marked = stage(docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.unhex(F.sha2(content, 256))
                               .alias("digest"), *[c.alias(name) for name, c in text_failures(content).items()]), name="failures")
    firsts = marked.groupBy("digest").agg(F.min(F.struct("key")).alias("first")).select("digest", "first.key", F.lit(False).alias("E"))
    # The key spreads the copies of a frequent text over all tasks.
    joined = marked.join(firsts, (marked["digest"] == firsts["digest"]) & marked["key"].eqNullSafe(firsts["key"]), "left")
    return joined.select(marked["key"], "part", "A", "B", "C", "D", F.coalesce("E", F.lit(True)).alias("E"))


def audit(failed: DataFrame, filters: str, losses: tuple[str, ...] = ()) -> DataFrame:
    """Apply the ``filters`` in every order, and count by ``part`` what each step does.

    ``failed`` has ``part``, a boolean column for each letter of ``filters``, and booleans for the ``losses`` to count. Returns a row for
    each part, ``filter_order`` and ``step`` (from 1) with numbers of documents: ``kept`` after the step, ``removed`` in it, ``redundant``
    (fail its filter, but are removed earlier), ``unique_fails`` (fail no other filter), of each loss those removed in the step, and ``shapley``
    (removed by its filter, summed over all orders). A null boolean counts as false. An empty table has no parts.
    """
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counted = failed.groupBy("part", mask.alias("mask")).agg(F.count("*").alias("removed"), *[F.count_if(c).alias(c) for c in losses])
    meets = F.col("mask").bitwiseAND(F.col("coalition")) != 0
    games = (counted.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1)))).groupBy("part", "coalition")
             .agg(F.sum("removed").alias("all"), *[F.sum(F.when(meets, F.col(c)).otherwise(0)).alias(c) for c in ("removed", *losses)])
             .groupBy("part").agg(F.array_sort(F.collect_list(F.struct("coalition", "all", "removed", *losses))).alias("games"))
             .withColumn("potentials", _potentials(F.col("games"), len(filters))))
    walked = _steps(games, filters)
    of = lambda coalition, game: F.get("games", coalition)[game]
    before, after, own, every = F.col("before"), F.col("before") + F.col("own"), F.col("own"), F.lit((1 << len(filters)) - 1)
    removed = of(after, "removed") - of(before, "removed")
    return walked.select(
        "part", "filter_order", "step", (of(after, "all") - of(after, "removed")).alias("kept"), removed.alias("removed"),
        (of(own, "removed") - removed).alias("redundant"), (of(every, "removed") - of(every - own, "removed")).alias("unique_fails"),
        *[(of(after, c) - of(before, c)).alias(c) for c in losses],
        (F.get("potentials", every) - F.get("potentials", every - own)).alias("shapley"))


def _potentials(games: Column, filters: int) -> Column:
    """The potential of every coalition, times the number of orders, which makes all of them whole numbers."""
    orders = factorial(filters)

    def step(done: Column, game: Column) -> Column:
        coalition = game["coalition"]
        smaller = sum((F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(done, coalition - (1 << i))).otherwise(0)
                       for i in range(filters)), game["removed"] * orders)
        return F.concat(done, F.array(F.when(coalition == 0, F.lit(0).cast("long")).otherwise(
            F.call_function("div", smaller, F.greatest(F.bit_count(coalition), F.lit(1))))))

    return F.aggregate(games, F.array().cast("array<bigint>"), step)


def _steps(games: DataFrame, filters: str) -> DataFrame:
    """Every order and step for every part: ``own`` (the step's filter) and ``before`` (those applied earlier) as bits."""
    bit = {f: 1 << i for i, f in enumerate(filters)}
    steps = [("".join(order), n + 1, sum(bit[f] for f in order[:n]), bit[order[n]])
             for order in permutations(filters) for n in range(len(order))]
    table = games.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, own int")
    return attach_one_row(games, table.agg(F.collect_list(F.struct("*")).alias("steps"))).select(
        "part", "games", "potentials", F.inline("steps"))
