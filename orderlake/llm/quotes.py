"""Conversations from messages that quote what they answer.

Lines that begin with ``>`` are quotes, one level for each sign. The words of each level, and
of its paragraphs, lines and sentences, are normalised and hashed, and joined to the latest earlier message
with a passage of its own of the same hash. So a quote is found if it is whole or partial, wrapped anew, or
mixed with quotes of other messages, but not if it holds only parts of lines and sentences. A message answers
the one that its longest passage comes from, at the lowest level where any is found. Following the answers up to
the first message gives conversations in order of reply, and quotes are left out of their texts, as are the lines
that introduce them ("On Monday, Ann wrote:").
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.staging import stage

SIGNS = r"^(?:[ \t]*>)*"
# A line that says who wrote the quote behind it, one level deeper, with one empty line between them at most.
WROTE = ("wrote", "schrieb", "a écrit", "escribió")
ATTRIBUTION = (rf"(?m)^((?:[ \t]*>)*+)[^\n>][^\n]*\b(?:{'|'.join(WROTE)})\b[^\n:]{{0,80}}:[ \t]*\r?\n"
               r"(?=(?:[ \t>]*\r?\n)?\1[ \t]*>)")
SENTENCE_END = r"(?<=[.!?])(?=\s)|(?<=[。！？])"
STOP = "\x02"  # put behind each sentence
LEAST_LETTERS = 20
LEAST_SHARE = 0.25
PERIOD = 4_096  # ids between two marks when the latest earlier message is looked up


def without_attributions(text: Column) -> Column:
    """``text`` without the lines that introduce a quote; one without any of their words is not searched for them."""
    return F.when(reduce(Column.__or__, [F.contains(text, F.lit(word)) for word in WROTE]), F.regexp_replace(text, ATTRIBUTION, "")).otherwise(text)


def levels(text: Column) -> Column:
    """The words of each quote level in ``text``, lowest level first: array of (``level``, ``words``, ``runs``); level 0 is its own.

    ``runs`` has an empty line for each line of another level, so that what these part stays apart.
    """
    lines = F.transform(F.split(without_attributions(F.coalesce(text, F.lit(""))), r"\r?\n"), lambda line: F.struct(
        F.regexp_count(F.regexp_extract(line, SIGNS, 0), F.lit(">")).alias("level"),
        F.regexp_replace(line, SIGNS + " ?", "").alias("words")))

    def joined(every: Column) -> Column:
        return F.transform(F.array_sort(F.array_distinct(every["level"])), lambda n: F.struct(
            n.alias("level"),
            F.array_join(F.transform(F.filter(every, lambda x: x["level"] == n), lambda x: x["words"]), "\n").alias("words"),
            F.array_join(F.transform(every, lambda x: F.when(x["level"] == n, x["words"]).otherwise("")), "\n").alias("runs")))

    return F.transform(F.array(lines), joined)[0]


def passages(runs: Column) -> Column:
    """The distinct passages of ``runs`` without case, punctuation and spacing: all of it, its paragraphs, lines and sentences."""
    stopped = F.regexp_replace(F.lower(runs), SENTENCE_END, STOP)
    plain = F.regexp_replace(stopped, rf"[^\p{{L}}\p{{N}}\n{STOP}]+", "")

    def parts(every: Column) -> Column:
        split = F.concat(F.array(every), *[F.split(every, at) for at in (r"\n\n+", r"\n", rf"\n{STOP}?\n+|{STOP}")])
        return F.array_distinct(F.filter(F.transform(split, lambda p: F.translate(p, "\n" + STOP, "")), lambda p: p != ""))

    return F.transform(F.array(plain), parts)[0]


def latest_before(asked: DataFrame, stored: DataFrame) -> DataFrame:
    """For each row (``hash``, ``id``, ...) of ``asked`` the largest smaller ``id`` in ``stored`` with its hash, as ``found``.

    Rows of one hash are spread over periods of ids, with the last id of earlier periods carried over,
    so that a passage which countless messages share is not one task's work.
    """
    period = F.floor(F.col("id") / PERIOD)
    marks = stored.groupBy("hash", period.alias("period")).agg(F.max("id").alias("last"))
    extra = [c for c in asked.columns if c not in ("hash", "id")]
    both = (asked.withColumns({"period": period, "own": F.lit(None).cast("long")})
            .unionByName(stored.withColumns({"period": period, "own": F.col("id")}), allowMissingColumns=True))
    inside = Window.partitionBy("hash", "period").orderBy("id", F.col("own").isNotNull())
    near = (both.withColumn("near", F.last("own", True).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
            .where("own is null"))
    ends = near.select("hash", "period").distinct().withColumn("last", F.lit(None).cast("long"))
    earlier = Window.partitionBy("hash").orderBy("period").rangeBetween(Window.unboundedPreceding, -1)
    carried = (marks.unionByName(ends).groupBy("hash", "period").agg(F.max("last").alias("last"))
               .select("hash", "period", F.max("last").over(earlier).alias("carried")))
    return (near.join(carried, ["hash", "period"])
            .select("hash", "id", *extra, F.coalesce("near", "carried").alias("found")))


def threads(links: DataFrame) -> DataFrame:
    """Follow ``parent`` from each ``id`` to the top: (``id``, ``parent``, ``conversation``, ``depth``).

    Every pass doubles the distance covered, so a long conversation takes few passes, and
    only messages that have not reached the top take part in the next one.
    """
    state = stage(links.select("id", "parent", F.coalesce("parent", "id").alias("up"),
                               F.col("parent").isNotNull().cast("long").alias("depth"),
                               F.col("parent").isNotNull().alias("open")), name="threads")
    done, still = state.where("not open"), state.where("open")
    while not still.isEmpty():
        above = done.unionByName(still).select(*[F.col(c).alias(f"_{c}") for c in ("id", "up", "depth", "open")])
        moved = stage(still.join(above, F.col("up") == F.col("_id"))
                      .select("id", "parent", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"),
                              F.col("_open").alias("open")), name="threads")
        done, still = done.unionByName(moved.where("not open")), moved.where("open")
    return done.drop("open").withColumnRenamed("up", "conversation")


def conversations(messages: DataFrame, key: str, text: str, least_letters: int = LEAST_LETTERS,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """Build conversations from ``messages``, whose ``key`` is a unique integer that grows with the time of sending.

    A quoted passage with fewer letters than ``least_letters``, such as "Thanks!", tells its message only if it is at least
    ``least_share`` of all that is quoted at its level. With ``least_letters`` of 0 every passage does.

    Returns one row per message: ``conversation`` (``key`` of its first message),
    ``depth`` (answers between the two), ``key``, ``reply_to`` and ``text`` without quotes. A message that quotes nothing
    known, or is null or empty, starts a conversation. Rows with a null key are left out.
    """
    split = messages.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), levels(F.col(text)).alias("levels"))
    own = F.filter("levels", lambda n: n["level"] == 0)
    hashed = F.transform("levels", lambda n: F.struct(n["level"].alias("level"), F.transform(passages(n["runs"]), lambda p: F.struct(
        F.xxhash64(p).alias("hash"), F.length(p).alias("size"))).alias("passages")))
    parsed = stage(split.select("id", F.trim(F.coalesce(F.get(own, F.lit(0))["words"], F.lit(""))).alias("text"),
                                hashed.alias("levels")), name="quotes")
    parts = (parsed.select("id", F.explode("levels").alias("n"))
             .select("id", "n.level", F.array_max("n.passages.size").alias("all"), F.explode("n.passages").alias("p"))
             .select("id", "level", "p.hash", "p.size", (F.col("p.size") >= F.least(F.lit(least_letters), F.col("all") * least_share)).alias("telling")))
    found = (latest_before(parts.where("level > 0 and telling").drop("telling"), parts.where("level = 0").select("hash", "id"))
             .where("found is not null"))
    matched = found.groupBy("id", "level", "found").agg(F.max("size").alias("longest"), F.sum("size").alias("size"))
    answers = matched.groupBy("id").agg(F.max_by("found", F.struct(-F.col("level"), "longest", "size", "found")).alias("parent"))
    joined = threads(parsed.select("id").join(answers, "id", "left"))
    return joined.join(parsed.select("id", "text"), "id").select("conversation", "depth", F.col("id").alias(key),
                                           F.col("parent").alias("reply_to"), "text")
