"""Numpy helpers for columns of word hashes that Arrow hands over in batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, as arrays made along the way are several times as large."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of 64-bit lists one after the other, and where each list starts and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.concatenate([[0], np.cumsum(lengths)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits; no two values meet."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def run_hashes(values: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """A hash of every run of ``length`` values, in order, from those of runs of half the length."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    total, done, at = None, 0, 0
    power, size, factor = mixed(values ^ np.uint64(base)), 1, base | 1
    while length >> at:
        if length >> at & 1:
            total = power if total is None else total[: len(total) - size] * np.uint64(factor) + power[done:]
            done += size
        at += 1
        if length >> at:
            power = power[: len(power) - size] * np.uint64(factor) + power[size:]
            size, factor = size * 2, factor * factor % (1 << 64)
    return mixed(total)


def run_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values."""
    if len(values) < length:
        return values[:0]
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[: len(values) - size], values[size:])
        size *= 2
    rest = length - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Rows sorted by ``keys``, cut only where a group ends: each table holds whole groups."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        other = np.flatnonzero(np.logical_or.reduce([c != c[-1] for c in columns]))
        cut = int(other[-1]) + 1 if len(other) else 0
        goes_on = waiting and all(waiting[-1].column(k)[-1].as_py() == c[0] for k, c in zip(keys, columns))
        if cut or (waiting and not goes_on):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)
