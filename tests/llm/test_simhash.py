import random

import pytest
import xxhash

from orderlake.llm.components import connected_components
from orderlake.llm.simhash import drop_near_duplicates, linked_fingerprints, near_duplicates, text_fingerprint


def union_find(nodes, edges):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    edges = [(b, a) if rng.random() < 0.5 else (a, b) for a, b in edges]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == union_find({n for a, b in edges if a != b for n in (a, b)}, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64 if value >> 63 else 0)


@pytest.mark.parametrize("text", ["", " \n ", "One", "one TWO", "É a B c d", "x " * 70_000, "the quick brown fox " * 3])
def test_fingerprint_bits_are_the_majority_of_shingle_bits(text):
    assert text_fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_match_a_comparison_of_all_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) - (1 << 63) for _ in range(30)} | {0, -1, 1, -(1 << 63)}
    for bits in list(prints):
        for _ in range(6):
            near = bits
            for _ in range(rng.randint(1, 4)):
                near ^= -(1 << 63) if (b := rng.randrange(64)) == 63 else 1 << b
            prints.add(near)
    rows = list(enumerate(prints))
    want = {frozenset((i, j)) for i, x in rows for j, y in rows if i < j and bin((x ^ y) & (1 << 64) - 1).count("1") <= distance}
    got = linked_fingerprints(spark.createDataFrame(rows, "rep long, bits long"), distance).collect()
    assert {frozenset(p) for p in got} == want


def test_groups_and_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    docs = [(5, long), (3, long.upper()), (9, long + " more"), (1, "another text about nothing"), (7, None), (8, " "), (2, "")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, bits string")
    groups = {r.doc_id: r.component for r in near_duplicates(frame, "doc_id", "text", 3, 2).collect()}
    assert groups[5] == groups[3] == groups[9] == 3 and groups[7] == groups[8] == groups[2] == 2 and groups[1] == 1
    kept = drop_near_duplicates(frame, "doc_id", "text", 3, 2)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3}
    assert near_duplicates(frame.limit(0), "doc_id", "text", 3, 2).count() == 0
