import random
import re

from pyspark.sql import functions as F

from orderlake.llm.secrets import RULES, find_secrets, redacted, trigram_query


def by_regex(text):
    """Every rule scanned over the whole text."""
    found = []
    for rank, rule in enumerate(RULES):
        found += [(m.start(), rank, m.end(), rule.kind) for m in re.finditer(rule.pattern, text or "")
                  if len(m[rule.value]) >= rule.least]
    return [(s, e, k) for s, _, e, k in sorted(found)]


def test_trigram_queries_follow_from_the_patterns():
    assert trigram_query("api_?key") == [{"api", "pik", "ike", "key"}, {"api", "pi_", "i_k", "_ke", "key"}]
    assert trigram_query("AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert trigram_query("[0-9a-f]+") is None and trigram_query("abc|x") is None
    assert trigram_query("(abc)+d*ef") == [{"abc"}]


def test_spans_match_a_scan_of_every_text(spark):
    # The credentials are made up for the test.
    rng = random.Random(4)
    parts = ["password", "PassWd", "secret", "token=", "api_key", "APIKEY", '"', "'", " ", ": ", "=", "AKIA", "ABCDEFGH12345678",
             "0123456789abcdef", "deadbeef" * 3, "é😀", "\n", "short", "x" * 12, "-----BEGIN RSA PRIVATE KEY-----", "eyJa.eyJb.c"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(600)]
    texts += [None, "", "token=secret: abcdefghijklmnop", "🙂token = 'abcdefabcdef0123'", "0123456789abcdef " * 2000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "again")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kinds string")
    out = find_secrets(frame, "doc_id", "text").withColumn("clean", redacted(F.col("text"), F.col("secrets")))
    got = out.collect()
    assert len(got) == len(rows)
    for row in got:
        want = by_regex(row.text)
        assert [tuple(s) for s in row.secrets] == want
        if want and row.text:
            hidden = {i for s, e, _ in want for i in range(s, e)}
            assert row.clean.replace("[secret]", "") == "".join(c for i, c in enumerate(row.text) if i not in hidden)
        else:
            assert row.clean == row.text
    assert find_secrets(frame.limit(0), "doc_id", "text").count() == 0


def test_a_text_with_very_many_secrets(spark):
    text = "0123456789abcdef " * 100_000  # made up for the test
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), "doc_id", "text").first().secrets
    assert [(s.start, s.end) for s in found] == [(17 * i, 17 * i + 16) for i in range(100_000)]
