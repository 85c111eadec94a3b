"""SentencePiece byte-pair encoding and decoding of whole texts.

Texts are cut where no piece of the vocabulary can span the cut (before a run
of spaces, around line ends), so every distinct word is encoded once. All new
words of a chunk are merged together: their symbols lie in one flat array, each
round finds the best pair of every word with a segmented minimum, merges its
leftmost occurrences in all words at once, and compacts the array, until no pair
is left. The result equals the library's own encoding.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrays import packed, text_chunks

SPACE = "▁"  # stands for a space inside pieces
NONE = np.iinfo(np.int32).max
OTHER = 1 << 20  # symbols from here on are single characters that are no piece
CACHED_WORDS = 300_000

NORMAL, UNKNOWN, USER_DEFINED, UNUSED, BYTE = 1, 2, 4, 5, 6
BPE = 2


class PieceModel:
    """Merge tables of a SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, blob: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(blob)
        norm = proto.normalizer_spec
        if (proto.trainer_spec.model_type != BPE or not proto.trainer_spec.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or not norm.escape_whitespaces
                or any(p.type in (USER_DEFINED, UNUSED) for p in proto.pieces)):
            raise ValueError("only BPE models with byte fallback, a leading space and unchanged text are supported")
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.bos, self.eos = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        self.byte_ids = np.zeros(256, np.int32)
        self.surface = [b""] * len(proto.pieces)
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.surface[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == NORMAL:
                self.surface[i] = p.piece.replace(SPACE, " ").encode()
            elif p.type == UNKNOWN:
                self.surface[i] = proto.trainer_spec.unk_surface.encode()
        self._merge_tables(pieces, [p.score for p in proto.pieces])
        breaks = "".join(c for c in "\n\t\r" if not any(c in p for p in pieces))
        inner = f"[^ {SPACE}{re.escape(breaks)}]"
        self.split = re.compile(f"[ {SPACE}]+{inner}*|{inner}+" + (f"|[{re.escape(breaks)}]" if breaks else "")).findall
        self.words: dict[str, bytes] = {}

    def _merge_tables(self, pieces: dict[str, int], scores: list[float]) -> None:
        symbol = lambda s: pieces.get(s, OTHER + ord(s) if len(s) == 1 else None)
        levels = {s: r for r, s in enumerate(sorted({scores[i] for i in pieces.values()}, reverse=True))}
        rank = {p: levels[scores[i]] for p, i in pieces.items()}
        self.characters = np.arange(0x110000, dtype=np.int32) + OTHER
        pairs, inside, early = {}, set(), set()
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
            for k in range(1, len(piece)):
                left, right = piece[:k], piece[k:]
                inside.add(self._key(symbol(piece[k - 1]), symbol(piece[k])))
                # A piece that outranks one of its own ends may have to be built before that end's next occurrence.
                early.update(rank[x] for x in (left, right) if x in rank and rank[piece] <= rank[x])
                if (a := symbol(left)) is not None and (b := symbol(right)) is not None:
                    pairs[self._key(a, b)] = (rank[piece], i)
        self.characters[ord(" ")] = self.characters[ord(SPACE)]
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.merged = (np.array([pairs[k][j] for k in self.keys.tolist()], np.int32) for j in (0, 1))
        self.inside = np.array(sorted(inside), np.int64)
        self.one_by_one = np.zeros(len(levels) + 1, bool)
        self.one_by_one[list(early)] = True

    @staticmethod
    def _key(a, b):
        return (a << 22) | b

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = self._key(left.astype(np.int64), right.astype(np.int64))
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE), self.merged[at]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words after the last merge, and the index behind each word's last symbol."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        sym, place = self.characters[text], np.arange(len(text))
        last = np.zeros(len(text), bool)
        last[ends - 1] = True
        rank, merged = np.full(len(text), NONE, np.int32), np.zeros(len(text), np.int32)
        rank[:-1], merged[:-1] = self._pairs(sym[:-1], sym[1:])
        # Two characters that stand side by side in no piece are never joined: the array is cut there too.
        loose = np.flatnonzero((rank == NONE) & ~last)
        key = self._key(sym[loose].astype(np.int64), sym[loose + 1].astype(np.int64))
        last[loose[self.inside[np.minimum(np.searchsorted(self.inside, key), len(self.inside) - 1)] != key]] = True
        rank[last] = NONE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(sym):
            starts = np.flatnonzero(np.concatenate(([True], last[:-1])))
            sizes = np.diff(starts, append=len(sym))
            best = np.minimum.reduceat(rank, starts)
            if (best == NONE).any():
                live = np.repeat(best != NONE, sizes)
                done.append((place[~live], sym[~live]))
                sym, place, last, rank, merged = (x[live] for x in (sym, place, last, rank, merged))
                best, sizes = best[best != NONE], sizes[best != NONE]
                if not len(sym):
                    break
            word = np.repeat(np.arange(len(best)), sizes)
            hit = np.flatnonzero(rank == best[word])
            first = np.concatenate(([True], word[hit[1:]] != word[hit[:-1]]))
            run = first | np.concatenate(([True], hit[1:] != hit[:-1] + 1))
            since = np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            hit = hit[np.where(self.one_by_one[best[word[hit]]], first, since % 2 == 0)]
            sym[hit] = merged[hit]
            last[hit] = last[hit + 1]
            keep = np.ones(len(sym), bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))  # where the merged symbols lie after compaction
            sym, place, last, rank, merged = (x[keep] for x in (sym, place, last, rank, merged))
            before = at[at > 0] - 1
            changed = np.concatenate((at, before))
            rank[changed] = NONE
            changed = changed[~last[changed]]
            rank[changed], merged[changed] = self._pairs(sym[changed], sym[changed + 1])
        place, sym = (np.concatenate([d[k] for d in done]) for k in (0, 1))
        order = np.argsort(place, kind="stable")
        return sym[order], np.searchsorted(place[order], ends)

    def _fall_back(self, sym: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(sym >= OTHER)
        if not len(odd):
            return sym, ends
        code = sym[odd] - OTHER
        size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        counts = np.ones(len(sym), np.int64)
        counts[odd] = size
        stops = np.cumsum(counts)
        out = np.repeat(sym, counts)
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])
        for k in range(4):
            has = size > k
            shift = 6 * (size[has] - 1 - k)
            byte = (code[has] >> shift) & (0x3F if k else 0x1FFFFF) | (0x80 if k else lead[size[has]])
            out[(stops[odd] - size)[has] + k] = self.byte_ids[byte]
        return out, np.concatenate(([0], stops))[ends]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end ids, packed as little-endian unsigned 32-bit integers."""
        split = [self.split(" " + t) if t else [] for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list(set().union(*split).difference(self.words))
        if new:
            ids, ends = self._fall_back(*self.merge_words(new))
            self.words.update(zip(new, packed(ids.astype("<u4"), ends)))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.bos, self.eos))
        return [b"".join((begin, *map(self.words.__getitem__, words), end)) for words in split]

    def decode(self, ids: bytes) -> str:
        """Text of packed ids: control ids vanish, byte pieces are joined, the leading space goes."""
        text = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(2)
def load_model(blob: bytes) -> PieceModel:
    """The tables of a model file's content, built once per Python process."""
    return PieceModel(blob)


def encode_and_decode(docs: DataFrame, text: str, model_path: str) -> DataFrame:
    """Append ``ids`` (binary, packed little-endian unsigned 32-bit) and ``decoded`` (string) to ``docs``.

    ``ids`` are those of the model in ``model_path`` with begin and end ids;
    ``decoded`` is the text they decode to. A null text counts as empty: its
    ids are the begin and end id, and it decodes to an empty text. Columns of
    ``docs`` already named ``ids`` or ``decoded`` are replaced; all others stay.
    The model file is read once, where the job is started.
    """
    with open(model_path, "rb") as file:
        blob = file.read()
    kept = docs.drop("ids", "decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.BinaryType()),
                           T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(blob)
        for rows, texts in text_chunks(batches, text):
            ids = model.encode(texts)
            decoded = [model.decode(i) for i in ids]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                             names=[*rows.schema.names, "ids", "decoded"])

    return kept.mapInArrow(run, schema)
