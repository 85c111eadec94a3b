import random

import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm.winnowing import (CHARACTERS, GRAM, LONGEST_WORD, PLACES, WINDOW, compare_with_edited, fingerprint,
                                     hashes, likeness, positions)


def run_hash(units):
    """Hash of a run of words or characters, worked out bit by bit."""
    value = units[0]
    for unit in units[1:]:
        value = ((value << 1 | value >> 63) & (1 << 64) - 1) ^ unit
    return value


def runs(units, length):
    padded = units + [0] * (length - len(units))
    return [run_hash(padded[i:i + length]) for i in range(len(padded) - length + 1)]


def expected_entries(text):
    """(position, hash) of every chosen run, by looking at each window on its own."""
    one = lambda s: xxhash.xxh64(s.encode(), seed=42).intdigest()
    words = "".join(" " if c in " \t\n\x0b\f\r" else c for c in text or "")
    while "  " in words:
        words = words.replace("  ", " ")
    units = [h for w in words.split(" ") for h in (runs([one(c) for c in w], CHARACTERS) if len(w) > LONGEST_WORD else [one(w)])]
    signed = [(h - (h >> 63 << 64)) // PLACES for h in runs(units, GRAM)]
    chosen = set()
    for i in range(max(1, len(signed) - WINDOW + 1)):
        window = signed[i:i + WINDOW]
        chosen.add(i + max(k for k, h in enumerate(window) if h == min(window)))
    return sorted((i, signed[i]) for i in chosen)


def test_the_rightmost_smallest_hash_of_every_window_is_chosen(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in [1, 2, 3, 5, 8, 60, 300]] + ["", None, "é\n\tü  x", " a "]
    texts += ["x" * LONGEST_WORD, "short " + "".join(rng.choice("語文字é") for _ in range(LONGEST_WORD + 1)) + " words", "ab" * 500]
    frame = spark.createDataFrame(list(enumerate(texts)), "i long, text string").withColumn("entries", fingerprint(F.col("text")))
    for row in frame.select("text", positions(F.col("entries")).alias("at"), F.transform("entries", lambda e: F.shiftright(e, 26)).alias("h")).collect():
        assert list(zip(row["at"], row.h)) == expected_entries(row.text)


def test_texts_without_spaces_are_compared_by_their_characters(spark):
    rng = random.Random(2)
    some = lambda n: "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(n))
    text = some(2000)
    frame = spark.createDataFrame([(text, text[:1000] + some(1000), "x" + text, some(2000))], "a string, half string, moved string, other string")
    own = lambda c: hashes(fingerprint(F.col(c)))
    row = frame.select(*[likeness(own("a"), own(c)).alias(c) for c in ("half", "moved", "other")]).first()
    assert 0.2 < row.half < 0.5 and row.moved > 0.95 and row.other == 0


def test_a_very_long_text_without_spaces(spark):
    frame = spark.range(1).select(F.repeat(F.lit("0123456789abcdefg"), 50_000).alias("text"))
    assert 0 < frame.select(F.size(hashes(fingerprint(F.col("text"))))).first()[0] <= 17


@pytest.mark.parametrize("step", [1, 100_000, 10**15])
def test_edited_texts_take_the_beginning_of_the_next_document(spark, step):
    texts = ["one two three four", "", "é" * 9, None, "a b c d e f g h", "last one here"] * 60
    frame = spark.createDataFrame([(i * step, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = compare_with_edited(frame, "doc_id", "text").collect()
    assert len(rows) == len(texts)
    for row in rows:
        i = row.doc_id // step
        own, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        assert row.edited == own[:len(own) - len(own) // 2] + following[:len(own) // 2]
        sets = [{h for _, h in expected_entries(t)} for t in (own, row.edited, following)]
        assert row.n_chars == len(own)
        assert row.near_edited == len(sets[0] & sets[1]) / len(sets[0] | sets[1])
        assert row.near_next == len(sets[0] & sets[2]) / len(sets[0] | sets[2])
    assert compare_with_edited(frame.limit(0), "doc_id", "text").count() == 0
