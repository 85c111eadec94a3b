import random
import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from orderlake.llm import filter_audit


def fails(key, text, others):
    """The filters that a text fails, stated anew."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(set(text) & set("#$%&*|")),
             "E": any((t or "") == text and (k is None, -(k or 0)) > (key is None, -(key or 0)) for k, t in others)}
    return {f for f, bad in found.items() if bad}


def simulated(docs):
    """Every order applied to every document, one after the other."""
    rows = defaultdict(lambda: [0] * 7)
    for key, text, part, good, toxic in docs:
        failed = fails(key, text, [(d[0], d[1]) for d in docs])
        part = part or ""
        for order in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order, 1):
                row = rows[part, "".join(order), step]
                now = f in failed and not gone
                redundant = f in failed and gone
                gone = gone or now
                for i, hit in enumerate((not gone, now, redundant, failed == {f}, now and good, now and toxic)):
                    row[i] += bool(hit)
    for part, f in {(p, f) for p, _, _ in rows for f in "ABCDE"}:
        steps = [r for (p, o, s), r in rows.items() if p == part and o[s - 1] == f]
        total = sum(r[1] for r in steps)
        for r in steps:
            r[6] = total
    return {k: tuple(v) for k, v in rows.items()}


def test_every_order_equals_a_simulation(spark):
    rng = random.Random(8)
    words = ["a", "b", "WORD", "x|y", "é", "LOUD", *[f"w{i}" for i in range(150)]]
    texts = [None, "", " ", "A", "#", "x" * 5000] + [rng.choice([" ", "\t\n "]).join(
        rng.choices(words[:rng.choice([4, 9, 156])], k=rng.choice([3, 99, 100, 101, 140]))) for _ in range(40)]
    texts += [" ".join(words[6 + i:106 + i]) for i in range(8)] + [" ".join(words[6:106]) + " $"]
    docs = [(i * 7 % 101, rng.choice(texts), rng.choice(["en", "de", None, ""]), rng.random() < .5, rng.random() < .3) for i in range(90)]
    docs += [docs[3], docs[3], (None, texts[8], "en", True, False), (500, texts[8], "en", None, True)]
    schema = "doc_id long, text string, lang string, good boolean, toxic boolean"
    frame = spark.createDataFrame(docs, schema).withColumns({"key": F.lit(0), "digest": F.lit("an unrelated column")})
    marked = filter_audit.failures(frame, "doc_id", "text", "lang")
    # Labels are joined by key in the query; here rows with equal keys also have equal labels.
    labels = frame.groupBy("doc_id").agg(F.bool_or("good").alias("good"), F.bool_or("toxic").alias("toxic"))
    joined = marked.join(labels, marked["key"].eqNullSafe(labels["doc_id"]))
    by_key = {r.doc_id: (r.good, r.toxic) for r in labels.collect()}
    want = simulated([(k, t, p, *by_key[k]) for k, t, p, _, _ in docs])
    got = filter_audit.audit(joined, "ABCDE", ("good", "toxic")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want) == 3 * 600


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit(filter_audit.failures(empty, "doc_id", "text", "lang"), "ABCDE").count() == 0
