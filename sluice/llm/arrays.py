"""Arrow text columns as flat byte arrays, with words and their 64-bit fingerprints.

The Python operators here work on whole Arrow batches with numpy. Texts are
handled in runs of rows of bounded size, so memory does not depend on how many
rows a batch holds; one long text is always a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

_U = np.uint64
_MASK = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=_U)

#: Lower-cases A-Z and leaves every other byte, so UTF-8 stays intact.
ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@dataclass
class Texts:
    """Consecutive rows ``first`` to ``last`` (exclusive) of a column as UTF-8 bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of about ``run_bytes``; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, at, raw = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def find_words(texts: Texts, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes that ``is_word`` (256 flags) accepts, never across two texts.

    Returns each word's start and end in ``texts.data``, and for each text
    the index of its first word (one more entry than texts).
    """
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = is_word[texts.data]
    border = np.zeros(len(texts.data) + 1, dtype=bool)
    border[texts.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return starts, ends, np.searchsorted(starts, texts.offsets)


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each byte string ``data[start:end]``, eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    out = mix((eight[starts] & _MASK[np.minimum(left, 8)]) + mix(left.astype(_U)))
    rest = np.flatnonzero(left > 8)
    at = starts[rest] + 8
    while rest.size:
        left = ends[rest] - at
        out[rest] = mix((eight[at] & _MASK[np.minimum(left, 8)]) + out[rest] * _U(0x9E3779B97F4A7C15))
        more = left > 8
        rest, at = rest[more], at[more] + 8
    return out


def runs_of(counts: np.ndarray) -> np.ndarray:
    """0..count-1 for each count, one after another."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


def list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column from flat values and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)
