import random
import re

from pyspark.sql import functions as F

from orderlake.llm.personal_data import find_personal_data, known_forms

# All personal data here are made up for the test.


def plainly(text):
    """The rules as plain patterns, without regard to time."""
    def luhn(value):
        digits = [int(c) for c in re.sub("[^0-9]", "", value)]
        total = sum(d if i % 2 == 0 else sum(map(int, str(2 * d))) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15)]
    return [(m.start(), m.end(), kind) for kind, rule, good in rules for m in re.finditer(rule, text) if good(m[0])]


PARTS = ["a", "é", "@", "@", ".", "-", "+", "1", "9", "255", "0001", "256", " ", " ", "(", ")", "\n", "_%", "x.y", "4111 1111 1111 1111",
         "+1 (017) 555-7713", "10.0.0.1", "me@mail.example.com", "😀"]


def test_known_forms_equal_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        assert known_forms(text) == plainly(text), text


def test_long_runs_take_linear_time(spark):
    runs = ["a" * 2_000_000, "7" * 2_000_000, "1.2.3 " * 300_000, "1 " * 1_000_000, "@" * 1_000_000, "+1" * 1_000_000, " 12x" * 300_000]
    frame = spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string")
    assert all(r.personal_data == [] for r in find_personal_data(frame, "doc_id", "text").collect())


def test_context_gives_unseen_numbers_away(spark):
    rng = random.Random(6)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = [f"Hello, my number is +49 30 {digits(7)} at home." for _ in range(12)]
    texts += [f"Order of {digits(9)} pieces, part +1 {digits(8)} or {digits(8)} in stock" for _ in range(12)]
    hidden = [f"So my number is {digits(3)} {digits(7)} at home!" for _ in range(3)]
    again = texts[0].replace("+49 30 ", "(4930)").replace("my number is", "reach me:")
    odd = [None, "", "Nothing here, not even 12 of 1234567.", hidden[0]]
    rows = [(i, t, "x") for i, t in enumerate([*texts, *hidden, again, *odd])] + [(None, hidden[0], "x"), (0, texts[0], "again")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, value string")
    got = find_personal_data(frame, "doc_id", "text").collect()
    assert len(got) == len(rows)
    texts_of = {r[0]: r[1] or "" for r in rows}
    for row in got:
        text = texts_of[row.doc_id]
        assert [tuple(s)[:3] for s in row.personal_data if not s.learned] == known_forms(text)
        learned = [(text[s.start:s.end], s.kind) for s in row.personal_data if s.learned]
        number = re.search(r"number is ([0-9].*) at|(?<=me: )(.*) at", text)
        assert learned == ([((number[1] or number[2]).lstrip("("), "phone")] if number else [])


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0
