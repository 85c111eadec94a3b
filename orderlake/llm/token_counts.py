"""Token counts of whole texts under a byte-level BPE tokenizer.

A text's length in tokens is the sum over its distinct pre-tokens of their
frequency times their number of pieces. Each task counts the pieces of every
distinct pre-token once, looks the frequencies of each document up in that
vocabulary and adds them; token ids are never built. The join stays inside the
task because shipping (document, pre-token) pairs would move more bytes than the
texts have.
"""

from __future__ import annotations

import functools
import json
from collections import Counter
from collections.abc import Iterator
from operator import mul

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import text_blocks

# The split pattern of the byte-level vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Beyond these letters, Unicode versions differ in what a letter is; the tokenizer's own tables then decide.
NOT_LATIN = regex.compile("[^\\x00-\u024f]")
CACHED_PRE_TOKENS = 500_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and the other bytes, in order, for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class PieceCounter:
    """Counts tokens of texts from the piece counts of their distinct pre-tokens."""

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        if (parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["pre_tokenizer"].get("add_prefix_space")
                or parts.get("normalizer")):
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        added = sorted((t["content"] for t in parts.get("added_tokens", [])), key=len, reverse=True)
        vocabulary, letters = parts["model"]["vocab"], byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if t not in added}
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in parts["model"]["merges"]]
        if made != sorted(made):
            raise ValueError("only vocabularies numbered in the order of their merges are supported")
        self.latin = tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.pieces: dict[str, int] = {}

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """Pre-token frequencies of a text, and how many added tokens (one token each) it spells out."""
        if self.special is None or not self.special.search(text):
            return Counter(PRE_TOKEN.findall(text)), 0
        parts = self.special.split(text)
        return Counter(x for part in parts for x in PRE_TOKEN.findall(part)), len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        if len(self.pieces) > CACHED_PRE_TOKENS:
            self.pieces.clear()
        counted = [self.frequencies(t) for t in texts]
        new = list(set().union(*(c for c, _ in counted)).difference(self.pieces))
        self.pieces.update(zip(new, map(len, map(self.latin.encode_ordinary, new))))
        other = [p for p in new if NOT_LATIN.search(p)]
        self.pieces.update(zip(other, map(len, self.tokenizer.encode_batch_fast(other, add_special_tokens=False))))
        return [sum(map(mul, c.values(), map(self.pieces.__getitem__, c))) + special for c, special in counted]


@functools.lru_cache(2)
def load_counter(definition: str) -> PieceCounter:
    """The counter of a tokenizer file's content, built once per Python process."""
    return PieceCounter(definition)


def with_token_count(docs: DataFrame, text: str, tokenizer_path: str, name: str = "n_tokens") -> DataFrame:
    """Add ``name``: the number of tokens of ``text``, without begin, end or other added special tokens.

    A null or empty text has 0 tokens. Special strings spelled out in a text
    count as one token each, as the tokenizer does by default. An existing
    column called ``name`` is replaced, every other one stays.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = load_counter(definition)
        for texts in batches:
            yield pd.Series([n for block in text_blocks(texts) for n in counter.count(block)], dtype="int64")

    return docs.withColumn(name, count(F.col(text)))
