"""Document fingerprints by winnowing.

Every word is hashed once. The hash of a run of ``GRAM`` words is rolled together from those of its
words (a cyclic polynomial), and from every ``WINDOW`` consecutive runs the smallest hash is chosen, the rightmost if several are
equal. Two texts that share ``GRAM + WINDOW - 1`` words in a row thus always share a
chosen hash. Each chosen hash is kept with its position.

Text without spaces, as in Chinese or in encoded data, has no words. So in a word of more than ``LONGEST_WORD``
characters, every run of ``CHARACTERS`` characters counts as a word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import SortKey, global_rank
from ..sources.staging import stage

GRAM = 2
WINDOW = 4
LONGEST_WORD = 40
CHARACTERS = 8
PLACES = 1 << 26  # the low bits hold the position, counted down so that the rightmost of equal hashes is the smallest
NEIGHBOURS = 256  # ids in a bucket of consecutive documents
SPACES = r"[ \t-\r]+"


def fingerprint(text: Column) -> Column:
    """Chosen entries of ``text``, in order of position, as an array of bigint.

    Words are separated by ASCII white space. A text with fewer words than a gram
    is one gram, one with fewer grams than a window is one window; a null text counts as empty.
    """
    words = F.split(F.coalesce(text, F.lit("")), SPACES)
    return _bound(_bound(words, word_hashes), _chosen)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not for every element of an inner array."""
    return F.transform(F.array(value), use)[0]


def word_hashes(words: Column) -> Column:
    """The hash of each word, and for a very long one those of its runs of characters."""
    long = lambda word: F.length(word) > LONGEST_WORD
    runs = lambda word: _bound(F.transform(F.split(word, ""), lambda c: F.xxhash64(c)), lambda hashed: rolled(hashed, CHARACTERS))
    parts = F.transform(words, lambda word: F.when(long(word), runs(word)).otherwise(F.array(F.xxhash64(word))))
    return F.when(F.exists(words, long), F.flatten(parts)).otherwise(F.transform(words, lambda word: F.xxhash64(word)))


def rolled(hashes: Column, length: int) -> Column:
    """The hash of every run of ``length`` neighbours; all of them together if there are fewer."""
    def add(run: Column, following: Column) -> Column:
        turned = F.shiftleft(run, 1).bitwiseOR(F.shiftrightunsigned(run, 63))
        return turned.bitwiseXOR(F.coalesce(following, F.lit(0)))

    runs = hashes
    for k in range(1, length):
        runs = F.zip_with(runs, F.slice(hashes, F.lit(k + 1), F.size(hashes)), add)
    return F.slice(runs, F.lit(1), F.greatest(F.size(hashes) - (length - 1), F.lit(1)))


def _chosen(words: Column) -> Column:
    grams = F.greatest(F.size(words) - (GRAM - 1), F.lit(1))
    least = F.transform(rolled(words, GRAM), lambda run, i: run.bitwiseAND(F.lit(-PLACES))
                        .bitwiseOR((F.lit(-1) - i).bitwiseAND(F.lit(PLACES - 1))))
    span = 1
    while span < WINDOW:  # the minimum over twice as many hashes in each step
        least = _bound(least, partial(_paired_minima, span))
        span *= 2
    return F.array_distinct(F.slice(least, F.lit(1), F.greatest(grams - (WINDOW - 1), F.lit(1))))


def _paired_minima(span: int, values: Column) -> Column:
    return F.zip_with(values, F.slice(values, F.lit(span + 1), F.size(values)), lambda a, b: F.least(a, b))


def hashes(entries: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(entries, lambda e: F.shiftright(e, 26)))


def positions(entries: Column) -> Column:
    """The number (from 0) of the first word of each chosen gram."""
    return F.transform(entries, lambda e: F.lit(PLACES - 1) - e.bitwiseAND(F.lit(PLACES - 1)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have (0 to 1)."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def previous_buckets(heads: DataFrame) -> DataFrame:
    """For each ``bucket`` the one before it (``previous``), and for the first one the last.

    They are ranked range by range, so that no task orders them all, however far apart the ids are.
    """
    stored = stage(heads, name="buckets")
    total = stored.count()
    placed = stage(global_rank(stored, [SortKey("bucket")], "place", total=total), name="buckets")
    before = placed.select((F.col("place") % max(total, 1) + 1).alias("place"), F.col("bucket").alias("previous"))
    return placed.join(before, "place").drop("place")


def with_next(docs: DataFrame, key: str, values: list[str], derived: dict[str, Column]) -> DataFrame:
    """Put next to each row the ``values`` and ``derived`` columns of the row with the next larger ``key``.

    They come as columns named ``next_...``; after the last row comes the first. ``key``
    is an integer without nulls. Rows are dealt out in buckets of neighbouring keys, and each bucket also gets the
    first row of the next one, so no task orders all rows. A text moves once, or twice if ids are so far apart that each has a bucket.
    """
    bucket = F.floor(F.col(key) / NEIGHBOURS)
    heads = previous_buckets(docs.groupBy(bucket.alias("bucket")).agg(F.min(key).alias("first")))
    rows = docs.select(key, *values, bucket.alias("bucket"), F.lit(0).alias("after"))
    guests = (docs.join(heads.select("first", "previous"), F.col(key) == F.col("first"))
              .select(key, *values, F.col("previous").alias("bucket"), F.lit(1).alias("after")))
    dealt = rows.union(guests).repartition("bucket").withColumns(derived)
    order = Window.partitionBy("bucket").orderBy("after", key, *values)
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in [*values, *derived]})
            .where("after = 0").drop("bucket", "after"))


def compare_with_edited(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Fingerprint each text and a copy whose last half is replaced by the beginning of the next document.

    Returns ``key``, ``n_chars``, ``edited`` (the edited text), ``entries`` and
    ``edited_entries`` (fingerprints), ``near_edited`` and ``near_next`` (likeness of the text to its
    edited copy and to the next document). A null text counts as empty; rows with a null key are left out.
    """
    own = docs.where(F.col(key).isNotNull()).select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    paired = with_next(own, key, ["text"], {"entries": fingerprint(F.col("text"))})
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    done = (paired.withColumn("n_chars", size.cast("long")).withColumn("edited", edited)
            .withColumn("edited_entries", fingerprint(F.col("edited"))))
    return done.select(key, "n_chars", "edited", "entries", "edited_entries",
                       likeness(hashes(F.col("entries")), hashes(F.col("edited_entries"))).alias("near_edited"),
                       likeness(hashes(F.col("entries")), hashes(F.col("next_entries"))).alias("near_next"))
