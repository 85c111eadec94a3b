import hashlib
import random

from pyspark.sql import functions as F

from orderlake.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """All levels of a tree, from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i:i + 16]) for i in range(0, len(below), 16)])
    return levels


def beside(levels, place):
    out = []
    for level in levels[:-1]:
        run = place - place % 16
        out += level[run:place] + level[place + 1:run + 16]
        place //= 16
    return out


def expected(rows):
    """Every row's (subroot, root, siblings) from whole trees in memory."""
    order = lambda v: (v is not None, v if isinstance(v, int) else (v or "").encode())
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((order(row[0]), digest(*map(field, row)), row[0]))
    trees = [grow([leaf for _, leaf, _ in sorted(sources[s])]) for s in sorted(sources, key=order)]
    above = grow([t[-1][0] for t in trees])
    out = []
    for n, name in enumerate(sorted(sources, key=order)):
        for place, (_, leaf, key) in enumerate(sorted(sources[name])):
            out.append((key, leaf, trees[n][-1][0], above[-1][0], digest(*beside(trees[n], place), *beside(above, n))))
    return out


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit("an unrelated column"))
    docs = docs.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    done = merkle.manifest(docs, "doc_id", "source", "leaf").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256), merkle.fold(F.col("leaf"), F.col("path")),
        merkle.fold(F.lit("0" * 64), F.col("path")))
    got = done.collect()
    blank = lambda rows: sorted(rows, key=str)
    assert blank(tuple(r)[:5] for r in got) == blank(expected(rows))
    assert all(r[5] == r[3] != r[6] for r in got)


def test_proofs_equal_those_of_whole_trees(spark):
    rng = random.Random(2)
    sizes = {"hot": 4500, "one": 1, None: 17, "": 16, "é": 257, "z": 256, "a": 2}
    rows = [(rng.randint(-10**9, 10**9), s, f"text {i} é") for s, n in sizes.items() for i in range(n)]
    rows += [(7, "twice", "same"), (7, "twice", "same"), (7, "twice", "other"), (None, "twice", None), (None, None, "")]
    check(spark, rows)


def test_many_sources_and_a_single_row(spark):
    check(spark, [(i, f"s{i % 300}", "x") for i in range(700)])
    check(spark, [(1, None, None)])


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.manifest(empty, "doc_id", "source", "leaf").count() == 0
