"""Toxicity scores by a string-kernel support vector machine.

The kernel compares two words by the three-letter subsequences they share, each
weighted down for every letter it skips, so ``idXiot`` or ``i-d-i-o-t`` stay close
to the plain insult. A bounded sample of labelled texts trains a linear machine on
the kernel values to landmark words (Nyström). As a kernel value is
a sum over subsequences, the trained machine folds into one table with a
weight per subsequence, and a word's score is a sum of table entries.
A sentence is as toxic as its most toxic word, and a text as its most toxic sentence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import text_blocks

LETTERS = 64  # letter codes: 1 begins and 2 ends a word, a to z and the digits have one each, other characters share the rest
CODES = np.array([*range(3), *[39 + i % 25 for i in range(3, 128)]], np.int32)
CODES[ord("a"):ord("z") + 1] = np.arange(3, 29)
CODES[ord("0"):ord("9") + 1] = np.arange(29, 39)
DECAY = 0.6  # per letter that a subsequence spans
STEPS = [(a, b) for a in range(1, 4) for b in range(1, 5 - a)]  # between the letters of a subsequence
TRAINING_TEXTS = 2_000  # most labelled texts of each class that the machine learns from
LANDMARKS = 300
TELLING = 20.0  # log-likelihood ratio from which a word alone tells toxic texts from clean ones
NEGATIVES = 10_000  # most clean words of each kind that it learns from: common ones, and near misses
BLOCK = 2_000  # words whose subsequences or kernel values are held at a time
CACHED_WORDS = 400_000

PUNCTUATION = re.compile(r"[^\w\s]+|_+")
SPELLED = re.compile(r"(?<!\S)(?:\S\s){3,}\S(?!\S)")


def words_of(text: str) -> list[str]:
    """Lower-cased words without punctuation; a word spelled letter by letter is put together."""
    plain = PUNCTUATION.sub("", text.lower())
    return SPELLED.sub(lambda m: "".join(m[0].split()), plain).split()


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of steps: the word's index and the code of every subsequence, and the weight of them all."""
    flat = np.frombuffer("".join(f"\x01{w}\x02" for w in words).encode("utf-32-le"), np.uint32)
    code = np.where(flat < 128, CODES[np.minimum(flat, 127)], 39 + flat % 25).astype(np.int32)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    for a, b in STEPS:
        inside = np.flatnonzero(word[a + b:] == word[:len(word) - a - b])
        yield word[inside], (code[inside] * LETTERS + code[inside + a]) * LETTERS + code[inside + a + b], DECAY ** (a + b)


def norms(words: list[str]) -> np.ndarray:
    """Length of each word's feature vector, which has one entry per distinct subsequence."""
    found = [(word * LETTERS ** 3 + code, np.full(len(word), weight)) for word, code, weight in subsequences(words)]
    key, weight = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    return np.sqrt(np.bincount(key[first] // LETTERS ** 3, np.add.reduceat(weight[order], first) ** 2, len(words)))


@dataclass
class ToxicityModel:
    """A weight per subsequence, the machine's offset, and the slope and offset that turn margins into probabilities."""
    table: np.ndarray
    offset: float
    slope: float
    shift: float

    def margins(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words))
        for k in range(0, len(words), BLOCK):
            block = words[k:k + BLOCK]
            total = sum(weight * np.bincount(word, self.table[code], len(block)) for word, code, weight in subsequences(block))
            out[k:k + BLOCK] = total / norms(block) + self.offset
        return out

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50)))

    def score(self, texts: list[str], known: dict[str, float]) -> list[float]:
        """Probability of each text; ``known`` keeps the margins of words seen before."""
        if len(known) > CACHED_WORDS:
            known.clear()
        split = [words_of(t) for t in texts]
        new = list(set().union(*split).difference(known))
        if new:
            known.update(zip(new, self.margins(new).tolist()))
        lowest = -1.0  # the margin of a text without words
        return self.probability(np.array([max(map(known.__getitem__, w), default=lowest) for w in split])).tolist()


def kernel_to(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of each word to each landmark."""
    codes = np.unique(np.concatenate([c for _, c, _ in subsequences(landmarks)]))
    features = np.zeros((len(codes) + 1, len(landmarks)), np.float32)
    for word, code, weight in subsequences(landmarks):
        np.add.at(features, (np.searchsorted(codes, code), word), weight)
    features /= norms(landmarks)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for word, code, weight in subsequences(words):
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        shared = codes[at] == code
        word, at = word[shared], at[shared]
        if len(word):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            out[word[first]] += weight * np.add.reduceat(features[at], first, axis=0)
    return out / norms(words)[:, None]


def projected(words: list[str], landmarks: list[str], whiten: np.ndarray) -> np.ndarray:
    """Coordinates of each word in the space that the landmarks span, and a constant last column."""
    x = np.ones((len(words), whiten.shape[1] + 1))
    for k in range(0, len(words), BLOCK):
        x[k:k + BLOCK, :-1] = kernel_to(words[k:k + BLOCK], landmarks) @ whiten
    return x


def association(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """Log-likelihood ratio of a word that is commoner in toxic texts than in clean ones, else 0."""
    share = (toxic + clean) / (n_toxic + n_clean)
    if toxic <= share * n_toxic:
        return 0.0
    terms = ((toxic, n_toxic, share), (clean, n_clean, share))
    part = lambda k, n, q: (k * np.log(k / n / q) if k else 0) + ((n - k) * np.log((1 - k / n) / (1 - q)) if k < n else 0)
    return float(2 * sum(part(*t) for t in terms)) if share < 1 else 0.0


def fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps; the last column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = np.flatnonzero(y * (x @ w) < 1)
        curve, pull = penalty * np.eye(len(w)), np.zeros(len(w))
        for k in range(0, len(active), BLOCK):
            rows = active[k:k + BLOCK]
            weighted = (x[rows] * weight[rows, None]).T
            curve += weighted @ x[rows]
            pull += weighted @ y[rows]
        step = np.linalg.solve(curve, pull)
        if np.abs(step - w).max() < 1e-6:
            break
        w = step
    return w


def fit_sigmoid(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities of ``y``."""
    x, w = np.stack((margin, np.ones(len(margin))), axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Learn from labelled texts (1: toxic). Without texts of both classes every word scores alike."""
    return train_on_words([distinct_words(t) for t in texts], labels)


def distinct_words(text: str | None) -> list[str]:
    return sorted(set(words_of(text or "")))


def train_on_words(word_lists: Iterable[Iterable[str]], labels: list[int]) -> ToxicityModel:
    """:func:`train` on the distinct words of each text."""
    y = np.array(labels)
    same: dict[str, str] = {}  # one object for each distinct word
    bags = [[same.setdefault(w, w) for w in words] for words in word_lists]
    toxic = Counter(w for bag, label in zip(bags, labels) if label for w in bag)
    clean = Counter(w for bag, label in zip(bags, labels) if not label for w in bag)
    n_toxic, n_clean = int(y.sum()), int((1 - y).sum())
    if not toxic or not clean:
        share = (n_toxic + 1) / (len(y) + 2)
        return ToxicityModel(np.zeros(LETTERS ** 3, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    strength = {w: association(n, clean[w], n_toxic, n_clean) for w, n in toxic.items() if n > 1}
    ranked = sorted(strength, key=lambda w: (-strength[w], w))[:LANDMARKS // 2]
    telling = [w for w in ranked if strength[w] >= TELLING] or ranked[:1] or sorted(toxic)[:1]
    common = [w for w, _ in sorted(clean.items(), key=lambda x: (-x[1], x[0])) if w not in telling]
    landmarks = telling + common[:LANDMARKS - len(telling)]
    gram = kernel_to(landmarks, landmarks).astype(float)
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    kept = values > 1e-3
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    rng = np.random.default_rng(7)
    negatives = common if len(common) <= NEGATIVES else [common[i] for i in rng.choice(len(common), NEGATIVES, replace=False)]
    seen = set(telling)
    witnesses = told = Counter({w: toxic[w] for w in seen})
    model = None
    for _ in range(3):
        positives = list(witnesses)
        sign = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        # A word weighs as many texts as it stands for, and both classes weigh alike.
        weight = np.array([witnesses[w] * n_clean / n_toxic for w in positives] + [clean[w] for w in negatives], float)
        w = fit_machine(projected(positives + negatives, landmarks, whiten), sign, weight)
        alpha, table = whiten @ w[:-1], np.zeros(LETTERS ** 3)
        scale = alpha / norms(landmarks)
        for word, code, step in subsequences(landmarks):
            np.add.at(table, code, step * scale[word])
        model = ToxicityModel(table.astype(np.float32), float(w[-1]), 1.0, 0.0)
        # In the next pass, the most toxic word of each toxic text stands for it, and near misses count as clean.
        every = list(same)
        margin = dict(zip(every, model.margins(every).tolist()))
        tops = [max(bag, key=lambda w: (margin[w], w), default="") for bag in bags]
        tops_of_toxic = Counter(t for t, label in zip(tops, labels) if label and margin.get(t, 0) > 0 and t not in clean)
        witnesses = (tops_of_toxic | Counter({w: 1 for w in told if w not in clean})) or told
        misses = sorted((w for w in clean if margin[w] > -1), key=lambda w: (-margin[w], w))[:NEGATIVES]
        negatives = sorted({*negatives, *misses})
    best = np.array([margin.get(t, -1.0) for t in tops])
    model.slope, model.shift = fit_sigmoid(best, y)
    return model


def train_on_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                    texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on at most ``texts`` labelled texts of each class, chosen by a hash of ``key``.

    Only the distinct words of this bounded sample reach the driver; rows without a label are left out.
    """
    @F.pandas_udf("string")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(distinct_words).str.join(" ")

    some = [labels.where(F.col(label) == value).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
            .orderBy(F.xxhash64("_key"), "_key").limit(texts) for value in (0, 1)]
    rows = docs.join(F.broadcast(some[0].union(some[1])), F.col(key) == F.col("_key")).select("_key", words(text), "_label").collect()
    rows.sort(key=lambda r: (r[0], r[1]))
    return train_on_words((r[1].split() for r in rows), [r[2] for r in rows])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that ``text`` is toxic. A null or empty text scores as one without any telling word."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            yield pd.Series([s for block in text_blocks(texts) for s in model.score(block, known)], dtype="float64")

    return score(text)
