"""Small helpers for Arrow batches of text inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4_000_000


def text_chunks(batches: Iterator[pa.RecordBatch], column: str,
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches holding about ``chunk_bytes`` of text each (one row at least), with their texts.

    A null text comes out as an empty string. Working slice by slice keeps
    the memory of a task bounded whatever the length of the texts.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        block = (np.cumsum(sizes) - sizes) // chunk_bytes
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            part = batch.slice(start, end - start)
            yield part, [t or "" for t in texts.slice(start, end - start).to_pylist()]


def text_blocks(texts: pd.Series, size: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """Consecutive texts of about ``size`` characters together; nulls as empty strings."""
    block, held = [], 0
    for text in texts:
        block.append(text or "")
        held += len(block[-1])
        if held >= size:
            yield block
            block, held = [], 0
    yield block


def packed(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of consecutive runs of ``values`` that stop at ``ends``."""
    data, width = values.tobytes(), values.itemsize
    stops = (ends * width).tolist()
    return [data[a:b] for a, b in zip([0, *stops], stops)]
