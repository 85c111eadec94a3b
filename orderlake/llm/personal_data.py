"""Personal data in texts: what known forms show, and what its context gives away.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual form are found by rules. They are
the seeds: the words around them become patterns (``my number is _``), and a pattern that surrounds
many seeds of one kind and little else is trusted. Trusted patterns give their kind to identifiers that
no rule knows, like a phone number without country code, and these again support further patterns. Patterns and
identifiers form a graph of distinct pairs, on which the scores are spread until they no longer change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.staging import stage

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"
SPACE = r"\x20\t-\r"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
# A match starts with the first digit of a run, as one that started later could start there too.
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Groups of digits, or a word with a digit or an at sign.
IDENTIFIER = re.compile(rf"(?<![^{SPACE}])(?:[(+]?[0-9][0-9().:/-]*+(?:\x20\(?[0-9][0-9().:/-]*+)*+|[^{SPACE}0-9@]*+[0-9@][^{SPACE}]*+)")
LETTERS = range(7, 65)  # letters and digits in an identifier
CONTEXT = 70  # characters before and after an identifier in which its neighbouring words are sought
EDGES = ".,;:!?'\"()[]<>*#"

LEAST_SEEDS = 5  # a pattern is used from so many identifiers of its kind on
TRUSTED = 0.8  # least score of an identifier to count as personal data
SETTLED = 0.001  # scores are final once a pass adds less than this share


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """Personal data in usual form: (start, end, kind), leftmost and without overlap within each kind, in time linear in the text."""
    found, done = [], 0
    for m in MAIL_DOMAIN.finditer(text):
        start = m.start()
        while start > done and MAIL_NAME.match(text, start - 1):
            start -= 1
        if start < m.start():
            found.append((start, m.end(), "email"))
            done = m.end()
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    found += [(*m.span(), "ip") for m in ADDRESS.finditer(text) if all(map(small, m.groups()))]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if passes_luhn(m[0])]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def passes_luhn(number: str) -> bool:
    """Whether a card number of 16 to 19 digits has the right check digit."""
    if len(number) > 37:
        return False
    digits = [int(c) for c in number if c.isdigit()][::-1]
    doubled = (d * 2 - 9 * (d > 4) for d in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def other_identifiers(text: str, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Words and numbers that may identify someone, outside the spans ``taken``."""
    spans = iter(sorted(taken))
    span = next(spans, None)
    for m in IDENTIFIER.finditer(text):
        start, end = m.span()
        while span and span[1] <= start:
            span = next(spans, None)
        if (span and span[0] < end) or text[end:end + 1].isalnum():
            continue
        start += len(m[0]) - len(m[0].lstrip(EDGES))
        end -= len(m[0]) - len(m[0].rstrip(EDGES))
        if end - start >= LETTERS.start:
            yield start, end, OTHER


def patterns(text: str, start: int, end: int) -> list[str]:
    """The words around an identifier: two before, one on each side, two after, with what it is made of."""
    value = text[start:end]
    form = "mail" if "@" in value else "word" if any(map(str.isalpha, value)) else "number"
    plain = lambda words: [re.sub("[0-9]", "0", w.lower()) for w in words]
    before = ["^", "^", *plain(text[max(0, start - CONTEXT):start].split())][-2:]
    after = [*plain(text[end:end + CONTEXT].split()), "$", "$"][:2]
    return [f"{before[0]} {before[1]} <{form}>", f"{before[1]} <{form}> {after[0]}", f"<{form}> {after[0]} {after[1]}"]


def identifiers_in(text: str) -> list[dict]:
    """Every identifier of a text with its kind, a hash of its letters and digits, and the patterns around it."""
    known = known_forms(text)
    out = []
    for start, end, kind in [*known, *other_identifiers(text, known)]:
        value = "".join(filter(str.isalnum, text[start:end])).lower()
        if kind != OTHER or len(value) in LETTERS:
            out.append({"start": start, "end": end, "kind": kind, "value": xxhash.xxh64_intdigest(value) - (1 << 63),
                        "patterns": patterns(text, start, end)})
    return out


def identifiers(text: Column) -> Column:
    """:func:`identifiers_in` as a column."""
    @F.pandas_udf("array<struct<start:int,end:int,kind:string,value:bigint,patterns:array<string>>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(identifiers_in)

    return found(text)


def find_personal_data(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row (``key``, ``personal_data``) per document: an array of (``start``, ``end``, ``kind``, ``learned``).

    Positions count code points from 0, ``end`` is exclusive. Data come in the order of :data:`KINDS`, then by start; ``learned`` tells those that only
    their context gave away, which never overlap others. Null and empty texts have an empty array. Keys may be null or repeated.
    """
    scanned = stage(docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
                                identifiers(F.coalesce(F.col(text), F.lit(""))).alias("found")), name="identifiers")
    each = scanned.select("row", F.inline("found"))
    learned = (each.where(F.col("kind") == OTHER).drop("kind").join(learn(each), "value")
               .groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind", F.lit(True).alias("learned"))).alias("learned")))
    rules = F.transform(F.filter("found", lambda f: f["kind"] != OTHER), lambda f: F.struct(
        f["start"].alias("start"), f["end"].alias("end"), f["kind"].alias("kind"), F.lit(False).alias("learned")))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.array_sort(F.transform(F.concat(rules, F.coalesce("learned", F.array())), lambda s: F.struct(
        rank(s).alias("rank"), s["start"].alias("start"), s.alias("span"))))
    return scanned.join(learned, "row", "left").select(F.col("key").alias(key), ordered["span"].alias("personal_data"))


def learn(each: DataFrame) -> DataFrame:
    """The identifiers that are personal data wherever they occur: (``value``, ``kind``).

    These are the seeds, which may be written otherwise elsewhere, and what trusted patterns surround.

    A pattern's score for a kind is the mean score of its distinct identifiers, with one unknown more. An identifier's score is the chance
    that at least one of its patterns is right. Seeds keep the score 1. Scores only grow, so the passes come to an end.
    """
    seeds = each.where(F.col("kind") != OTHER).select("value", "kind").distinct()
    edges = each.select("value", F.explode("patterns").alias("pattern")).distinct()
    sized = edges.join(seeds.select("value", F.lit(1).alias("seed")).distinct(), "value", "left")
    # Only patterns that surround both seeds and unknown identifiers can teach anything.
    useful = sized.groupBy("pattern").agg(F.count("*").alias("size"), F.count("seed").alias("seeds")).where("seeds > 0 and seeds < size")
    edges = stage(edges.join(useful.drop("seeds"), "pattern"), name="patterns")
    scores, total = stage(seeds.withColumn("score", F.lit(1.0)), name="scores"), None
    while True:
        trusted = (edges.join(scores, "value").groupBy("pattern", "size", "kind").agg(F.sum("score").alias("sum"))
                   .where(F.col("sum") >= LEAST_SEEDS).select("pattern", "kind", (F.col("sum") / (F.col("size") + 1)).alias("trust")))
        spread = (edges.join(trusted, "pattern").groupBy("value", "kind")
                  .agg((1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("score")))
        fixed = seeds.withColumn("seed", F.lit(True))
        scores = stage(fixed.select("value", "kind", F.lit(1.0).alias("score")).union(
            spread.join(fixed.select("value").distinct(), "value", "left_anti").select("value", "kind", "score")), name="scores")
        before, total = total, scores.agg(F.sum("score")).first()[0] or 0.0
        if before is not None and total <= before * (1 + SETTLED):
            break
    return scores.where(F.col("score") >= TRUSTED).groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
