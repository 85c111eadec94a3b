"""Secret scans with a trigram inverted index.

From each rule's regular expression follows a Boolean query over trigrams: sets of
three-letter strings of which every match contains at least one set whole. The postings of
these trigrams are intersected per set, and only the documents that remain are scanned with the rule. A
rule without such trigrams, like a run of hexadecimal digits, scans every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = "\0"  # stands for unknown text between known letters
PLACED_AT_ONCE = 256  # matches whose places are found together
MOST_FORMS = 64  # ways to spell a match that are told apart


@dataclass(frozen=True)
class Rule:
    """A pattern without look-around, in the syntax that Python and Java share.

    A match counts if group ``value`` (0: the whole match) has at least ``least`` characters.
    """
    kind: str
    pattern: str
    value: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Sets of lower-case trigrams, one of which every match contains whole; None if the pattern demands none."""
    from re import _parser as parser

    forms = _forms(parser.parse(pattern))
    sets = [{run[i:i + 3] for run in form.lower().split(GAP) for i in range(len(run) - 2)} for form in forms]
    return None if not all(sets) else [s for i, s in enumerate(sets) if s not in sets[:i]]


def _forms(parts) -> list[str]:
    """The ways to spell what ``parts`` match, with gaps for what is open."""
    forms = [""]
    for name, value in parts:
        kind = str(name)
        if kind == "LITERAL":
            more = [chr(value)]
        elif kind == "SUBPATTERN":
            more = _forms(value[3])
        elif kind == "BRANCH":
            more = [f for branch in value[1] for f in _forms(branch)]
        elif kind in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, inner = value
            once = _forms(inner)
            more = once if (least, most) == (1, 1) else ["", *once] if (least, most) == (0, 1) else \
                [f + GAP + f for f in once] if least else [GAP]
        else:
            more = [GAP]
        forms = list(dict.fromkeys(f + m for f in forms for m in more))
        if len(forms) > MOST_FORMS:
            forms = [GAP]
    return forms


def postings(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """The inverted index of ``trigrams``: one row (``trigram``, ``key``) for each that a document contains in any case."""
    # The lower-case text is the variable of a lambda, so that it is made once and not for each trigram.
    found = F.transform(F.array(F.lower(F.col(text))), lambda lowered: F.filter(
        F.array(*map(F.lit, trigrams)), lambda t: F.contains(lowered, t)))[0]
    return docs.select(F.col(key).alias("key"), F.explode(found).alias("trigram"))


def candidates(docs: DataFrame, key: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """The documents that may match a rule with mandatory trigrams: (``key``, ``kinds``)."""
    queries = [(rule.kind, number, trigram, len(wanted)) for rule in rules
               for number, wanted in enumerate(trigram_query(rule.pattern) or []) for trigram in sorted(wanted)]
    asked = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(n).alias("number"), F.lit(t).alias("trigram"),
                               F.lit(w).alias("wanted")) for k, n, t, w in queries])
    lists = postings(docs, key, text, sorted({t for _, _, t, _ in queries}))
    hits = lists.select("key", "trigram", F.explode(F.filter(asked, lambda q: q["trigram"] == F.col("trigram"))).alias("q"))
    return (hits.groupBy("key", "q.kind", "q.number", "q.wanted").agg(F.count_distinct("trigram").alias("found"))
            .where("found = wanted").groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def long_enough(rule: Rule) -> str:
    """The pattern of ``rule``; if it repeats one set of characters, with the least length, which finds the same matches that count."""
    simple = rule.value == 0 and re.fullmatch(r"(\[[^]]+\])\+", rule.pattern)
    return f"{rule.pattern[:-1]}{{{rule.least},}}" if simple else rule.pattern


def spans(text: Column, rule: Rule) -> Column:
    """Where the leftmost matches of ``rule`` that do not overlap lie: array of (start, end, kind), in code points."""
    pattern = long_enough(rule)
    sizes = F.struct(F.transform(F.split(text, pattern, -1), F.length).alias("between"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def placed(pair: Column) -> Column:
        from_here = lambda at: F.struct(at.alias("at"), F.array().cast("array<struct<start:int,end:int,text:string>>").alias("out"))

        def step(done: Column, item: Column) -> Column:
            begin = done["at"] + item["between"]
            end = begin + F.length(item["found"])
            return F.struct(end.alias("at"), F.concat(done["out"], F.array(F.struct(
                begin.alias("start"), end.alias("end"), item["found"].alias("text")))).alias("out"))

        def block(done: Column, items: Column) -> Column:
            some = F.aggregate(items, from_here(done["at"]), step)
            return F.struct(some["at"].alias("at"), F.concat(done["out"], some["out"]).alias("out"))

        # Adding to an array copies it, so the matches are placed in blocks, and the whole array grows by a block at a time.
        matches = F.slice(F.arrays_zip(pair["between"], pair["found"]), F.lit(1), F.size(pair["found"]))
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(pair["found"]) / PLACED_AT_ONCE).cast("int")),
                             lambda b: F.slice(matches, b * PLACED_AT_ONCE + 1, F.lit(PLACED_AT_ONCE)))
        return F.aggregate(blocks, from_here(F.lit(0)), block, lambda done: done["out"])

    value = lambda m: F.regexp_extract(m["text"], rule.pattern, rule.value) if rule.value else m["text"]
    kept = F.filter(F.transform(F.array(sizes), placed)[0], lambda m: F.length(value(m)) >= rule.least)
    return F.transform(kept, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, key: str, text: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: for each text an array of (``start``, ``end``, ``kind``), by start, then by order of the rules.

    Positions count code points from 0, ``end`` is exclusive. Null and empty
    texts, and texts without secrets, have an empty array. A column named ``secrets`` is replaced.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    base = docs.drop("secrets")
    content = F.coalesce(base[text], F.lit(""))
    if indexed:
        asked = candidates(base, key, text, indexed).select(F.col("key").alias("_key"), F.col("kinds").alias("_kinds"))
        joined = base.join(asked, base[key].eqNullSafe(F.col("_key")), "left")
    else:
        joined = base.withColumns({"_key": F.lit(None), "_kinds": F.lit(None)})
    found = [F.when(F.array_contains("_kinds", r.kind), spans(content, r)).otherwise(none) if r in indexed
             else spans(content, r) for r in rules]
    place = {r.kind: i for i, r in enumerate(rules)}
    rank = F.create_map(*[F.lit(x) for pair in place.items() for x in pair])
    ordered = F.array_sort(F.transform(F.concat(*found), lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return joined.select(*[base[c] for c in base.columns], F.transform(ordered, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret, or run of overlapping secrets, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda done, s: F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), F.concat(
        done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)).alias("out"))).otherwise(
        F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out")))
    cut = F.aggregate(secrets, start, step, lambda done: F.concat(done["out"], F.substring(
        text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)
