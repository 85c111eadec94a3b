import numpy as np

from orderlake.llm.vectors import near_vectors


def by_all_pairs(rows, least):
    """Links and components from the cosines of all pairs within a label."""
    ok = {i: (g, np.array(v, float) / np.abs(v).max()) for i, v, g in rows
          if g is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    near = {i: set() for i, _, _ in rows}
    for i, (g, x) in ok.items():
        for j, (h, y) in ok.items():
            if i < j and g == h and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                near[i].add(j)
                near[j].add(i)
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen), min(seen) == i)
    return out


def made_up_vectors(rng, groups, size, spread, dims=32):
    rows = []
    for g in range(groups):
        base = rng.normal(size=dims)
        rows += [base / np.linalg.norm(base) + rng.normal(size=dims) * spread for _ in range(size)]
    return [r.astype(np.float32).tolist() for r in rows]


def test_links_match_the_cosines_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    vectors = made_up_vectors(rng, 60, 12, 0.03) + made_up_vectors(rng, 500, 1, 0)
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(5000 + i, vectors[0], 0) for i in range(20)] + [(6000, (np.array(vectors[0]) * 1e20).tolist(), 0)]
    rows += [(7000, None, 0), (7001, [], 0), (7002, [0.0] * 32, 0), (7003, [float("nan")] * 32, 0), (7004, vectors[0], None),
             (7005, [None] * 32, 0), (7006, [float("inf")] * 32, 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, unit string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in near_vectors(frame, "vec_id", "embedding", "label", 0.93).collect()}
    want = by_all_pairs(rows, 0.93)
    assert set(got) == set(want)
    assert sum(n for n, _, _ in got.values()) >= 0.98 * sum(n for n, _, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(got[i] == want[i] for i in want) >= 0.97 * len(want)
    assert all(got[i] == (0, i, True) for i in range(7000, 7007))
    assert near_vectors(frame.limit(0), "vec_id", "embedding", "label", 0.93).count() == 0


def test_full_slack_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr("orderlake.llm.vectors.LIST_ROWS", 40)
    rng = np.random.default_rng(8)
    rows = [(i, v, 0) for i, v in enumerate(made_up_vectors(rng, 80, 15, 0.045, 16))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame, "vec_id", "embedding", "label", 0.93, slack=1).collect()}
    assert got == by_all_pairs(rows, 0.93)
