import random

from pyspark.sql import functions as F

from orderlake.llm.repeats import BLOCK_WINDOWS, remove_repeats, repeated_factors, seeded_passages


def by_windows(docs, window):
    """Every word covered by a window that also starts in a smaller document, found by comparing all windows."""
    first = {}
    words = {d: (t or "").encode().split() for d, t in docs}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i:i + window]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (b" ".join(w for i, w in enumerate(own) if i not in gone).decode(), len(own), len(gone))
    return out


def made_up_documents(seed):
    """Invented texts that share passages, with copies, repetitions and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz")
    shared = [[word() for _ in range(rng.randint(5, 40))] for _ in range(6)]
    docs = []
    for i in range(60):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(shared) if rng.random() < 0.7 else [word() for _ in range(rng.randint(1, 15))]
            if text and rng.random() < 0.3:
                text[rng.randrange(len(text))] = "edit"
        docs.append((i * 3 % 61, rng.choice([" ", "\n", "\t "]).join(text)))
    return docs + [(100, None), (101, ""), (102, "same " * 300), (103, "same " * 90 + "end"), (104, "  é ü")]


def test_removed_words_match_a_comparison_of_all_windows(spark):
    for seed in range(3):
        docs = made_up_documents(seed)
        frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
        got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in remove_repeats(frame, "doc_id", "text", 12, 5).collect()}
        assert got == by_windows(docs, 12)


def test_factors_stand_in_their_source(spark):
    docs = made_up_documents(7)
    words = {d: (t or "").split() for d, t in docs}
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    factors = repeated_factors(frame, "doc_id", "text", 12, 5).collect()
    covered = {d: set() for d in words}
    for f in factors:
        assert f.source < f.doc and f.end - f.start >= 12
        assert words[f.doc][f.start:f.end] == words[f.source][f.source_start:f.source_start + f.end - f.start]
        covered[f.doc].update(range(f.start, f.end))
    assert {d: len(c) for d, c in covered.items()} == {d: gone for d, (_, _, gone) in by_windows(docs, 12).items()}


def test_a_copied_text_is_one_factor(spark):
    text = " ".join(f"w{i}" for i in range(400))
    docs = spark.createDataFrame([(1, text), (2, f"new {text} end")], "doc_id long, text string").coalesce(1)
    factors = repeated_factors(docs, "doc_id", "text").collect()
    assert {(f.doc, f.source, f.source_start - f.start) for f in factors} == {(2, 1, -1)}
    assert (min(f.start for f in factors), max(f.end for f in factors)) == (1, 401)


def test_empty_table_and_clashing_columns(spark):
    frame = spark.createDataFrame([(1, "a b", "old", 5)], "doc_id long, text string, kept string, _factors int")
    assert remove_repeats(frame, "doc_id", "text").select("doc_id", "kept", "_factors").collect() == [(1, "a b", 5)]
    assert remove_repeats(frame.limit(0), "doc_id", "text").count() == 0


def test_a_footer_of_many_documents_is_not_one_block(spark):
    # Made-up texts around one footer, shorter than a window; every tenth text repeats the one before it.
    footer = " ".join(f"footer{j}" for j in range(30))
    part = lambda i, name: " ".join(f"{name}{i - (i % 10 == 9)}w{j}" for j in range(40))
    docs = [(i, f"{part(i, 'a')} {footer} {part(i, 'b')}") for i in range(4_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    blocks = seeded_passages(frame, "doc_id", "text", 50, 20).where("start >= 0").groupBy("seed")
    assert blocks.agg(F.sum(F.octet_length("windows") / 8).alias("n")).agg(F.max("n")).first()[0] <= BLOCK_WINDOWS
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in remove_repeats(frame, "doc_id", "text").collect()}
    assert got == by_windows(docs, 50)
