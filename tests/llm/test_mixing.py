import random

from pyspark.sql import functions as F

from orderlake.llm.mixing import KEPT_SHARE, missed_targets, mix, rake


def test_raked_cells_meet_every_marginal(spark):
    rng = random.Random(1)
    rows = [(s, l, rng.randint(500, 900)) for s in "abcd" for l in ("en", "de", None)]
    cells = spark.createDataFrame(rows, "source string, language string, tokens long")
    weights = {"source": {"a": 1.0, "b": 1.0, "c": 2.0, "d": 2.0}, "language": {"en": 2.0, "de": 1.0, None: 1.0}}
    targets = {c: spark.createDataFrame(list(w.items()), f"{c} string, weight double") for c, w in weights.items()}
    out = rake(cells, targets, 0.4, 10).withColumn("kept", F.col("tokens") * F.col("probability")).collect()
    total = 0.4 * sum(t for _, _, t in rows)
    for column, wanted in weights.items():
        for value, weight in wanted.items():
            kept = sum(r.kept for r in out if r[column] == value)
            assert abs(kept - total * weight / sum(wanted.values())) < 0.001 * total


def test_sampling_follows_the_probabilities(spark):
    rows = [(i, "word " * (i % 7), "big" if i % 3 else f"s{i % 9}", "en" if i % 5 else None, "x") for i in range(6000)]
    rows += [(9000, None, None, None, "x"), (9001, "", "only", "xx", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    out = mix(docs, "doc_id", "text", "source", "lang").select("source", "mixing.*").collect()
    assert len(out) == len(rows) and all(0 <= r.probability <= 1 for r in out)
    kept = sum(r.tokens for r in out if r.kept) / sum(r.tokens for r in out)
    assert abs(kept - KEPT_SHARE) < 0.04
    share = lambda s: sum(r.kept for r in out if r.source == s) / sum(r.source == s for r in out)
    assert share("big") < share("s0")
    assert mix(docs.limit(0), "doc_id", "text", "source", "lang").count() == 0


def test_wanted_weights_are_met_or_reported(spark):
    rows = [(i, "word " * 5, "a" if i % 2 else "b", "en") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")

    def run(weights):
        targets = {"source": spark.createDataFrame(weights, "source string, weight double")}
        mixed = mix(docs, "doc_id", "text", "source", "lang", 0.4, targets=targets)
        chance = {r.source: r.p for r in mixed.groupBy("source").agg(F.avg("mixing.probability").alias("p")).collect()}
        missed = missed_targets(mixed, "source", "lang", 0.4, targets=targets).where("part = 'source'").collect()
        return chance, {r.value: (round(r.wanted), r.available) for r in missed}

    chance, missed = run([("a", 3.0), ("b", 1.0)])
    assert abs(chance["a"] - 0.6) < 0.001 and abs(chance["b"] - 0.2) < 0.001 and not missed
    assert run([("a", 1.0), ("c", 1.0)])[1]["c"] == (2000, 0)


def raked_by_hand(cells, weights, share, passes):
    """The tokens of each cell after ``passes`` over all targets."""
    total = share * sum(cells.values())
    kept = {c: t * share for c, t in cells.items()}
    for _ in range(passes):
        for part, wanted in enumerate(weights):
            for value, weight in wanted.items():
                inside = [c for c in kept if c[part] == value]
                have = sum(kept[c] for c in inside)
                for c in inside:
                    kept[c] = min(kept[c] * weight / sum(wanted.values()) * total / have, cells[c])
    return kept


def test_raking_goes_on_until_it_settles(spark):
    # Sources and languages that nearly coincide need many passes.
    cells = {("a", "en"): 10_000, ("a", "de"): 100, ("b", "en"): 100, ("b", "de"): 10_000}
    weights = [{"a": 2.0, "b": 1.0}, {"en": 1.0, "de": 1.0}]
    frame = spark.createDataFrame([(*c, t) for c, t in cells.items()], "source string, language string, tokens long")
    targets = {part: spark.createDataFrame(list(w.items()), f"{part} string, weight double") for part, w in zip(("source", "language"), weights)}
    out = {(r.source, r.language): r.tokens * r.probability for r in rake(frame, targets, 0.3, tolerance=0.001).collect()}
    settled, early = (raked_by_hand(cells, weights, 0.3, n) for n in (300, 2))
    apart = lambda other: sum(abs(out[c] - other[c]) for c in cells)
    assert apart(settled) < 0.02 * sum(settled.values()) and apart(settled) < apart(early)


def test_repeated_targets_own_topics_and_clashing_columns(spark):
    rows = [(i, "word " * 4, "ab"[i % 2], "en", "xy"[i % 3 // 2], i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _topic string, _tokens long")
    twice = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0)], "source string, weight double")
    out = mix(docs, "doc_id", "text", "source", "lang", 0.5, power=1.0, targets={"source": twice}, topic=F.col("_topic")).collect()
    assert sorted(tuple(r)[:6] for r in out) == rows
    assert all(r.mixing.topic == r._topic and r.mixing.tokens == 4 and abs(r.mixing.probability - 0.5) < 0.01 for r in out)
