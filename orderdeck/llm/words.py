"""Words of Arrow text columns, cut with numpy over whole batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE = b" \t\n\v\f\r"
SLICE_BYTES = 4 << 20


def byte_table(signs: bytes) -> np.ndarray:
    """For each byte value, whether it is one of ``signs``."""
    return np.isin(np.arange(256), np.frombuffer(signs, np.uint8))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``size`` bytes of text; a longer text stands alone."""
    ends = np.cumsum(np.diff(text_buffer(batch[column])[1]))
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column (NULL: none) and where each row begins, with the end of the last."""
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


@dataclass
class Words:
    """The words of several texts in a row."""

    words: pa.StringArray
    #: Number of the first word of each text, with the end of the last.
    first: np.ndarray
    #: Byte where each word begins.
    starts: np.ndarray


def split_words(data: np.ndarray, ends: np.ndarray, between: np.ndarray) -> Words:
    """Cut texts at every byte that the table ``between`` marks."""
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    texts = ends[:-1][ends[:-1] < len(data)]
    begins[texts] = inside[texts]
    starts = np.flatnonzero(begins)
    offsets = np.zeros(len(starts) + 1, np.int32)
    if len(starts):
        np.cumsum(np.add.reduceat(inside, starts, dtype=np.int32), out=offsets[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return Words(words, np.searchsorted(starts, ends), starts)


def text_lists(values: pa.Array, first: np.ndarray) -> pa.ListArray:
    """The values of each text as a list."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), values)
