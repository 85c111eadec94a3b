"""Removal of long passages that repeat across documents, by relative Lempel-Ziv parsing.

Every window of ``window`` words holds a seed: the smallest hash among its
``seed`` -word sequences. Equal windows have equal seeds, so the passages around one seed form an
indexed reference block that holds every possible source of a copy. The index has the first place of each
window alone, so a block is a reference without repeats in which a window has one source at most.

Passages are parsed greedily against their block: a factor starts at a word whose window the index has in an earlier
document, and runs on for as long as the text goes on like its source. A factor is thus the longest one possible at its
first word, has ``window`` words at least, and knows its source. The next factor is not only looked for behind it: all
windows across its end are looked up too, as one of them may repeat a third document. The words
of all factors are the repeated words of a document.

A short text that many documents share, such as a footer, is the seed of different windows in each of them.
Seeds are therefore counted first, and the windows of a frequent seed become blocks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrays import packed, text_chunks

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
HELD_PASSAGES = 200_000
HELD_WINDOWS = 2_000_000
SEED_GROUPS = 1 << 20  # seeds are counted in groups, so that the counts have a fixed size
BLOCK_WINDOWS = 1 << 14  # a group with fewer windows is never divided
MOST_WINDOWS = 1 << 24  # one with more always is, so that the index of a block fits in a task at any size of the corpus

PASSAGES = "doc long, start int, seed long, windows binary"
PACKED_FACTORS = "doc long, factors binary"
FACTORS = "doc long, start int, end int, source long, source_start int"
FACTOR = np.dtype([("start", "<i4"), ("end", "<i4"), ("source", "<i8"), ("source_start", "<i4")])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, given a hash for each word."""
    n = len(words) - length + 1
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    back = powers(INVERSE, n)
    return mixed((sums[length:] - sums[:n]) * back)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def word_hashes(text: str) -> np.ndarray:
    import xxhash

    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_seeds(hashes: np.ndarray, window: int, seed: int) -> np.ndarray:
    """The seed of every window, given a hash for each word."""
    return sliding_min(sequence_hashes(hashes, seed), window - seed + 1)


def seed_groups(seeds: np.ndarray) -> np.ndarray:
    return (mixed(seeds) % np.uint64(SEED_GROUPS)).astype(np.int64)  # mixed, as seeds are minima and thus small


class Passages:
    """Passages of a task's documents, each distinct one kept for the smallest document only.

    A passage that many documents share thus leaves a task once, and its block stays small.
    Where ``divided`` is true for the group of a seed, each window is a passage with a seed of its own.
    """

    def __init__(self, window: int, seed: int, divided: np.ndarray):
        self.window, self.seed, self.divided = window, seed, divided
        self.clear()

    def clear(self) -> None:
        self.docs, self.starts, self.seeds, self.prints, self.windows = [], [], [], [], []
        self.held = 0

    def add(self, doc: int, text: str) -> None:
        hashes = word_hashes(text)
        if len(hashes) < self.window:
            return
        windows = sequence_hashes(hashes, self.window)
        seeds = window_seeds(hashes, self.window, self.seed)
        opens = np.concatenate(([True], seeds[1:] != seeds[:-1]))
        if self.divided.any():
            alone = self.divided[seed_groups(seeds)]
            opens[1:] |= alone[1:]
            seeds = np.where(alone, mixed(seeds ^ windows), seeds)
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(windows))
        self.docs.append(np.full(len(starts), doc))
        self.starts.append(starts)
        self.seeds.append(seeds[starts])
        self.prints.append(mixed(np.add.reduceat(windows, starts)) ^ mixed((ends - starts).astype(np.uint64)))
        self.windows += packed(windows, ends)
        self.held += len(starts)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.docs:
            return
        doc, start, seed, print_ = (np.concatenate(x) for x in (self.docs, self.starts, self.seeds, self.prints))
        order = np.lexsort((doc, print_))
        same = print_[order[1:]] == print_[order[:-1]]
        first = order[np.maximum.accumulate(np.where(np.concatenate(([True], ~same)), np.arange(len(order)), 0))]
        first_of = np.empty_like(order)
        first_of[order] = first
        known = doc[first_of] < doc  # in a smaller document of this task
        sizes = np.fromiter(map(len, self.windows), np.int64, len(self.windows)) // 8
        kept = np.flatnonzero(~known)
        yield from batches_of(doc[kept], start[kept], seed[kept], [self.windows[i] for i in kept.tolist()])
        copies = np.flatnonzero(known)
        if len(copies):
            docs, factors = joined_factors(doc[copies], start[copies], (start + sizes)[copies] + self.window - 1,
                                           doc[first_of[copies]], start[first_of[copies]])
            yield from batches_of(docs, np.full(len(docs), -1), mixed(docs.astype(np.uint64)), factors)
        self.clear()


def batches_of(doc, start, seed, data: list[bytes], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(data), size):
        part = slice(k, k + size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[part], pa.int64()), pa.array(start[part].astype(np.int32)), pa.array(seed[part].view(np.int64)),
             pa.array(data[part], pa.binary())], names=["doc", "start", "seed", "windows"])


def joined_factors(doc: np.ndarray, start: np.ndarray, end: np.ndarray, source: np.ndarray,
                   source_start: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """One row per document: its packed factors, those that go on in the same source made one."""
    lead = source_start.astype(np.int64) - start
    order = np.lexsort((start, lead, source, doc))
    doc, start, end, source, lead = (x[order] for x in (doc, start, end, source, lead))
    change = (doc[1:] != doc[:-1]) | (source[1:] != source[:-1]) | (lead[1:] != lead[:-1])
    shift = np.concatenate(([0], np.cumsum(change))) * (int(end.max()) + 2)  # keeps the groups apart on one line
    reach = np.maximum.accumulate(end + shift)
    at = np.flatnonzero(np.concatenate(([True], (start + shift)[1:] > reach[:-1])))
    factors = np.empty(len(at), FACTOR)
    factors["start"], factors["end"] = start[at], (reach - shift)[np.append(at[1:], len(doc)) - 1]
    factors["source"], factors["source_start"] = source[at], start[at] + lead[at]
    docs, firsts = np.unique(doc[at], return_index=True)
    return docs, packed(factors, np.append(firsts[1:], len(at)))


def parse_blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Factor the passages of each block, which come ordered by seed, document and start."""
    index = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))  # window, document and place, of the open block
    open_seed = np.uint64(0)
    for batch in split_by_windows(batches):
        doc, start, seed = (batch.column(k).to_numpy() for k in range(3))
        data = batch.column(3)
        copied = start < 0
        if copied.any():
            yield factor_batch(doc[copied], [d for d, c in zip(data.to_pylist(), copied.tolist()) if c])
            doc, start, seed, data = doc[~copied], start[~copied], seed[~copied], data.filter(pa.array(~copied))
        if not len(doc):
            continue
        flat = np.frombuffer(b"".join(data.to_pylist()), np.uint64)
        sizes = np.diff(np.frombuffer(data.buffers()[1], np.int32)[data.offset:data.offset + len(data) + 1]) // 8
        row = np.repeat(np.arange(len(doc)), sizes)
        seeds = seed.view(np.uint64)
        known = len(index[0])
        key = np.concatenate((index[0], mixed(flat + mixed(seeds)[row])))
        owner = np.concatenate((index[1], doc[row]))
        place = np.concatenate((index[2], np.arange(len(flat)) + (start - (np.cumsum(sizes) - sizes))[row]))
        order = np.argsort(key, kind="stable")  # rows of a block come by document, so the first place is in the smallest
        new = np.concatenate(([True], key[order[1:]] != key[order[:-1]]))
        source = np.empty_like(order)
        source[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        at = known + np.flatnonzero(owner[source[known:]] < owner[known:])
        if len(at):
            yield factor_batch(*greedy_factors(at, owner, place, source[at], window))
        heads = order[new]
        in_open = np.concatenate((np.full(known, open_seed), seeds[row]))[heads] == seeds[-1]
        index, open_seed = tuple(x[heads[in_open]] for x in (key, owner, place)), seeds[-1]


def greedy_factors(at: np.ndarray, owner: np.ndarray, place: np.ndarray, source: np.ndarray,
                   window: int) -> tuple[np.ndarray, list[bytes]]:
    """Let each factor run on from window to window of ``at`` while its source does, too.

    ``owner`` and ``place`` tell where each window lies, ``source`` the window that each of ``at`` repeats.
    """
    step = lambda values: values[1:] - values[:-1]
    goes_on = ((step(at) == 1) & (step(owner[at]) == 0) & (step(place[at]) == 1)
               & (step(owner[source]) == 0) & (step(place[source]) == 1))
    first = np.flatnonzero(np.concatenate(([True], ~goes_on)))
    last = np.append(first[1:], len(at)) - 1
    return joined_factors(owner[at[first]], place[at[first]], place[at[last]] + window, owner[source[first]], place[source[first]])


def split_by_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with a bounded number of windows each (one row at least)."""
    for batch in batches:
        sizes = np.array([len(d) // 8 for d in batch.column(3).to_pylist()], np.int64)
        block = (np.cumsum(sizes) - sizes) // HELD_WINDOWS
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def factor_batch(doc: np.ndarray, factors: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(factors, pa.binary())], names=["doc", "factors"])


def frequent_seeds(docs: DataFrame, window: int, seed: int) -> np.ndarray:
    """For each group of seeds, whether it has so many windows that they have to be divided."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SEED_GROUPS, np.int64)
        for _, texts in text_chunks(batches, "text"):
            for content in texts:
                hashes = word_hashes(content)
                if len(hashes) >= window:
                    np.add.at(total, seed_groups(window_seeds(hashes, window, seed)), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["part", "n"])

    sums = docs.mapInArrow(counted, "part int, n long").groupBy("part").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SEED_GROUPS, np.int64)
    total[sums["part"].to_numpy()] = sums["n"].to_numpy()
    return total > max(BLOCK_WINDOWS, min(4 * total.mean(), MOST_WINDOWS))


def seeded_passages(docs: DataFrame, key: str, text: str, window: int, seed: int) -> DataFrame:
    """The passages of all documents with the ``seed`` of their block; negative starts mark factors found already."""
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    divided = frequent_seeds(texts, window, seed)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Passages(window, seed, divided)
        for rows, texts in text_chunks(batches, "text"):
            for doc, content in zip(rows.column(0).to_pylist(), texts):
                held.add(doc, content)
                if held.held >= HELD_PASSAGES:
                    yield from held.flush()
        yield from held.flush()

    return texts.mapInArrow(passages, PASSAGES)


def packed_factors(docs: DataFrame, key: str, text: str, window: int, seed: int) -> DataFrame:
    """The factors of each document as packed ``FACTOR`` records; a document may have several rows, and none if nothing repeats."""
    blocks = seeded_passages(docs, key, text, window, seed).repartition("seed").sortWithinPartitions("seed", "doc", "start")
    return blocks.mapInArrow(lambda batches: parse_blocks(batches, window), PACKED_FACTORS)


def repeated_factors(docs: DataFrame, key: str, text: str, window: int = 50, seed: int = 20) -> DataFrame:
    """Passages of ``window`` words or more that a document repeats from one with a smaller ``key``, with their source.

    Returns one row per factor: the words from ``start`` to before ``end`` of ``doc`` also stand in document ``source`` from
    word ``source_start`` on. Factors may overlap. Texts without a repeat, null and empty texts have none.
    """
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packs = batch.column(1).to_pylist()
            factors = np.frombuffer(b"".join(packs), FACTOR)
            doc = np.repeat(batch.column(0).to_numpy(), [len(p) // FACTOR.itemsize for p in packs])
            yield pa.RecordBatch.from_arrays([pa.array(doc), *[pa.array(factors[name].copy()) for name in FACTOR.names]],
                                             names=["doc", *FACTOR.names])

    return packed_factors(docs, key, text, window, seed).mapInArrow(unpacked, FACTORS)


def remove_repeats(docs: DataFrame, key: str, text: str, window: int = 50, seed: int = 20) -> DataFrame:
    """Remove the words of ``text`` covered by a ``window``-word window that also starts in a smaller document.

    Words are separated by ASCII white space. Adds ``kept`` (the remaining
    words joined by one space), ``n_words`` and ``n_removed``; columns of these names are
    replaced. Null and empty texts have no words and an empty ``kept``. Rows with
    equal keys count as one document; a row with a null key keeps all its words.
    """
    base = docs.drop("kept", "n_words", "n_removed")
    found = "_factors" + "_" * max(map(len, base.columns))  # longer than any name there is
    factors = packed_factors(docs, key, text, window, seed).groupBy("doc").agg(F.collect_list("factors").alias(found))
    joined = base.join(factors, base[key] == factors["doc"], "left").select(*[base[c] for c in base.columns], found)
    schema = T.StructType([*base.schema.fields, T.StructField("kept", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, text):
            done = [without_factors(t, f) for t, f in zip(texts, rows.column(rows.num_columns - 1).to_pylist())]
            kept, n_words, n_removed = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(kept, pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], names=schema.names)

    return joined.mapInArrow(cut, schema)


def without_factors(text: str, factors: list[bytes] | None) -> tuple[str, int, int]:
    """The words outside all factors joined by a space, the number of words, and how many were removed."""
    words = text.encode().split()
    keep = np.ones(len(words), bool)
    for start, end in np.frombuffer(b"".join(factors or []), FACTOR)[["start", "end"]].tolist():
        keep[start:end] = False
    kept = [w for w, k in zip(words, keep.tolist()) if k] if factors else words
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)
