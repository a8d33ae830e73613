"""Arrow and numpy helpers shared by the operators that read whole texts.

Texts are split and counted as Arrow columns, so the work per word runs in
compiled code and Python sees each distinct word of a batch only once.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """For functions of Arrow batches: give back what a worker holds in reserve once a task ends.

    Workers live on between tasks and beside the executor's own memory.  The C
    library keeps freed memory unless it is asked to trim it.
    """

    @functools.wraps(run)
    def wrapped(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)

    return wrapped


def text_slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def filled(texts: pa.Array) -> pa.Array:
    """The texts with nulls as empty strings, in 64-bit offsets."""
    return pc.fill_null(texts.cast(pa.large_string()), "")


def flat_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All items of a list column without nulls, and how many each row has."""
    return lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)


def ragged_take(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[start[i] : start[i] + size[i]]`` over all i."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(start - (ends - size), size) + np.arange(total)]


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive runs of the given sizes (zero sizes allowed)."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


class IdTable:
    """Token ids of distinct strings, kept between the batches of a Python worker.

    ``encode`` turns a list of new strings into (flat ids, ids per string).  The
    table starts anew once it holds ``limit`` strings, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.flat = np.empty(0, np.int32)
        self.start = np.empty(0, np.int64)
        self.size = np.empty(0, np.int64)

    def ids(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(flat ids, ids per string) for every string in order, repeats included."""
        coded = strings.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.rows) > self.limit:
            self.clear()
        rows = self.rows
        new = [s for s in distinct if s not in rows]
        if new:
            flat, size = self.encode(new)
            self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(size) - size])
            self.size = np.concatenate([self.size, size])
            self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
            rows.update(zip(new, range(len(rows), len(rows) + len(new)), strict=True))
        known = np.fromiter(map(rows.__getitem__, distinct), np.int64, len(distinct))
        rows = known[coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else known
        return ragged_take(self.flat, self.start[rows], self.size[rows]), self.size[rows]
