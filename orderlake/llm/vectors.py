"""Near-duplicate vectors by product quantisation.

A bounded sample trains coarse centroids and, on the residuals, a codebook per
subspace. Every vector lies in the inverted list of its nearest centroid, and probes
all lists close enough to hold a neighbour. Within a list, table lookups estimate the distance from a
probing vector to each stored code; since the coding error of a stored vector is known,
only pairs that can still reach the threshold go on to the exact cosine. Pairs are
counted where they are found and leave a task only as link counts and a spanning
forest, so groups of near copies never square the output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import stage
from .components import connected_components

SAMPLE = 20_000  # vectors that train the quantiser
LIST_ROWS = 2_000  # vectors aimed at in one inverted list
MOST_LISTS = 4_096
SUBSPACES = 8
CODES = 64  # per subspace
PROBE_SLACK = 0.2  # share of the link radius by which a list may lie behind the nearest one; with 1 no link can be lost
BLOCK_ROWS = 2_000  # vectors of a list compared with as many others in one task

LINKS, EDGE = 0, 1  # kinds of rows found: a vector and its number of links, or two linked vectors
FOUND = "kind long, a long, b long"


def clusters(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centroids of ``x`` by Lloyd's algorithm."""
    centres = x[rng.permutation(len(x))[:count]].copy()
    for _ in range(rounds):
        nearest = nearest_of(x, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        order = np.argsort(nearest, kind="stable")
        filled = np.flatnonzero(sizes)
        sums = np.add.reduceat(x[order], (np.cumsum(sizes) - sizes)[filled], axis=0)
        centres[filled] = sums / sizes[filled, None]
    return centres


def nearest_of(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres ** 2).sum(axis=1) / 2
    return np.concatenate([np.argmax(x[k:k + 2_000] @ centres.T - half, axis=1) for k in range(0, len(x), 2_000)])


@dataclass
class Quantiser:
    """Coarse centroids, and a codebook of residuals for each subspace."""
    centres: np.ndarray
    books: list[np.ndarray]
    radius: float

    def split(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.books), axis=1)

    def encode(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and the distance of each vector to what its codes stand for."""
        parts = self.split(x - self.centres[home])
        codes = [nearest_of(p, b) for p, b in zip(parts, self.books)]
        error = sum(((p - b[c]) ** 2).sum(axis=1) for p, b, c in zip(parts, self.books, codes))
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(error)

    def probes(self, x: np.ndarray, slack: float) -> list[np.ndarray]:
        """Home list of each vector, then the other lists whose border is near enough."""
        size = (self.centres ** 2).sum(axis=1)
        out = []
        for k in range(0, len(x), 500):
            away = size - 2 * x[k:k + 500] @ self.centres.T  # squared distance, less the same for all lists
            home = away.argmin(axis=1)
            between = np.sqrt(np.maximum(size + size[home, None] - 2 * self.centres[home] @ self.centres.T, 1e-12))
            near = away - away.min(axis=1, keepdims=True) <= 2 * between * slack * self.radius + 1e-6
            near[np.arange(len(home)), home] = False
            out += [np.concatenate(([h], np.flatnonzero(row))) for h, row in zip(home, near)]
        return out


def fit(sample: np.ndarray, rows: int, least_cosine: float) -> Quantiser:
    """Train on ``sample`` for a table of ``rows`` vectors of length one."""
    rng = np.random.default_rng(11)
    lists = int(np.clip(rows // LIST_ROWS, 1, min(MOST_LISTS, max(1, len(sample) // 8))))
    centres = clusters(sample, lists, rng)
    rest = sample - centres[nearest_of(sample, centres)]
    parts = np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)
    return Quantiser(centres, [clusters(p, min(CODES, len(p)), rng) for p in parts], float(np.sqrt(2 - 2 * least_cosine)))


def unit_vector(v: np.ndarray | None) -> np.ndarray | None:
    """``v`` scaled to length one, or None if it has no direction."""
    if v is None or not len(v):
        return None
    v = np.asarray(v, float)
    largest = np.abs(v).max()
    if not (np.isfinite(largest) and largest > 0):
        return None
    v = v / largest  # first, so that no square overflows or vanishes
    return v / np.sqrt(v @ v) + 0.0


def unit_vectors(table: DataFrame, key: str, vector: str, group: str) -> DataFrame:
    """The usable vectors, scaled to length one: (``id``, ``grp``, ``unit``)."""
    @F.pandas_udf("array<double>")
    def scaled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series([unit_vector(v) for v in vectors], dtype=object)

    return (table.where(F.col(group).isNotNull())
            .select(F.col(key).cast("long").alias("id"), F.col(group).alias("grp"),
                    scaled(F.col(vector).cast("array<double>")).alias("unit"))
            .where("unit is not null"))


def compare(rows: pd.DataFrame, quantiser: Quantiser, least_cosine: float) -> pd.DataFrame:
    """Links between the stored and the probing vectors of one block of a list."""
    stored, asking = rows[rows["stored"]], rows[~rows["stored"]]
    if not len(stored) or not len(asking):
        return pd.DataFrame(np.zeros((0, 3), np.int64), columns=["kind", "a", "b"])
    here = int(rows["list"].iloc[0])
    x, y = (np.stack(part["unit"].to_numpy()).astype(float) for part in (stored, asking))
    codes, error = quantiser.encode(x, np.full(len(x), here))
    tables = [((q[:, None] - b[None]) ** 2).sum(axis=2)
              for q, b in zip(quantiser.split(y - quantiser.centres[here]), quantiser.books)]
    ids, asked = stored["id"].to_numpy(), asking["id"].to_numpy()
    home, probes = asking["home"].to_numpy(), stored["probes"].to_numpy()
    copies, asking_copies = stored["copies"].to_numpy(), asking["copies"].to_numpy()
    nodes = np.unique(np.concatenate((ids, asked)))
    at, asked_at = np.searchsorted(nodes, ids), np.searchsorted(nodes, asked)
    links, tree, edges = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), []
    for k in range(len(y)):
        away = sum(t[k][codes[:, j]] for j, t in enumerate(tables))
        near = np.flatnonzero(away <= (quantiser.radius + error + 1e-6) ** 2)
        near = near[x[near] @ y[k] >= least_cosine]
        # Each pair counts once: in its common list, or in the list with the smaller number that sees it.
        if home[k] == here:
            near = near[ids[near] < asked[k]]
        elif here > home[k]:
            near = near[[home[k] not in probes[i] for i in near]] if len(near) else near
        if len(near):
            links[at[near]] += asking_copies[k]
            links[asked_at[k]] += copies[near].sum()
            others = np.setdiff1d(tree[at[near]], tree[asked_at[k]])
            edges += [(EDGE, asked[k], nodes[other]) for other in others]
            tree[np.isin(tree, others)] = tree[asked_at[k]]
    counts = [(LINKS, nodes[i], links[i]) for i in np.flatnonzero(links)]
    return pd.DataFrame(np.array(counts + edges, np.int64).reshape(-1, 3), columns=["kind", "a", "b"])


def near_vectors(table: DataFrame, key: str, vector: str, group: str, least_cosine: float,
                 slack: float = PROBE_SLACK) -> DataFrame:
    """Link vectors of the same ``group`` whose cosine is at least ``least_cosine``.

    Returns one row per row of ``table``: ``key``, ``n_links`` (other vectors
    linked directly, copies included), ``component_id`` (the smallest key reachable by
    links) and ``kept`` (whether that is the row itself). A vector that is null, empty, zero or has null or
    non-finite components, or whose group is null, links with nothing. All vectors must have the same length.

    A link is found if its vectors share a list that both probe. ``slack`` says how far behind the nearest list these may lie; 1 finds every link, at the
    cost of more comparisons.
    """
    members = unit_vectors(table, key, vector, group)
    units = stage(members.groupBy("grp", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), name="vectors")
    rows = units.count()
    alone = table.select(F.col(key), F.lit(0).cast("long").alias("n_links"), F.col(key).cast("long").alias("component_id"),
                         F.lit(True).alias("kept"))
    if not rows:
        return alone
    sample = units.orderBy(F.xxhash64("id")).limit(SAMPLE).select("unit").toPandas()["unit"]
    quantiser = fit(np.stack(sample.to_numpy()).astype(float), rows, least_cosine)

    @F.pandas_udf("array<int>")
    def probed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for units_ in batches:
            yield pd.Series(quantiser.probes(np.stack(units_.to_numpy()).astype(float), slack) if len(units_) else [])

    listed = stage(units.withColumn("probes", probed("unit")).withColumn("home", F.col("probes")[0]), name="vectors")
    asking = listed.select("*", F.explode("probes").alias("list"))
    # A list with many vectors is cut in blocks on both sides, each pair of blocks compared by a task of its own.
    sizes = asking.groupBy("grp", "list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own, every = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    fields = ["grp", "list", "id", "copies", "unit", "home"]
    asks = (asking.join(sizes, ["grp", "list"])
            .select(*fields, F.lit(None).alias("probes"), F.lit(False).alias("stored"), own.alias("column"), F.explode(every).alias("row")))
    holds = (listed.withColumn("list", F.col("home")).join(sizes, ["grp", "list"])
             .select(*fields, "probes", F.lit(True).alias("stored"), F.explode(every).alias("column"), own.alias("row")))
    found = stage(asks.union(holds).groupBy("grp", "list", "row", "column")
                  .applyInPandas(lambda block: compare(block, quantiser, least_cosine), FOUND), name="vectors")
    counts = found.where(F.col("kind") == LINKS).groupBy(F.col("a").alias("id")).agg(F.sum("b").alias("others"))
    groups = connected_components(found.where(F.col("kind") == EDGE).select("a", "b"))
    linked = (units.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
              .select("grp", "unit", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    named = members.join(linked, ["grp", "unit"]).select(members["id"].alias("_id"), "n_links", "component_id")
    return (table.select(key).join(named, F.col(key) == F.col("_id"), "left")
            .select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", key).cast("long").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
