"""Counts and moments by the levels of many categoricals at once, added up inside tasks.

Every function here takes a chunk of lines as an Arrow table. Only the sums of a chunk
leave its task, so that lines are never repeated for each categorical or pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Lines that are summed together: more of them leave fewer partial sums, but take more memory.
CHUNK_LINES = 200_000


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, lines = [], 0
    for batch in batches:
        held.append(batch)
        lines += batch.num_rows
        if lines >= CHUNK_LINES:
            yield pa.Table.from_batches(held)
            held, lines = [], 0
    if lines:
        yield pa.Table.from_batches(held)


def coded(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """A code per line and the level of each code; null is a level."""
    encoded = column.combine_chunks().dictionary_encode("encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def tally(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes (all below ``size``) that occur, in ascending order, and how often."""
    if size > 4 * len(codes):
        return np.unique(codes, return_counts=True)
    counts = np.bincount(codes, minlength=size)
    found = np.flatnonzero(counts)
    return found, counts[found]


def pair_counts(table: pa.Table, pairs: list[tuple[int, int]]) -> Iterator[tuple[int, int, pa.Array, pa.Array, np.ndarray]]:
    """For each pair of columns: their positions, and the levels and count of each cell."""
    columns = [coded(c) for c in table.columns]
    for i, j in pairs:
        (a, first), (b, second) = columns[i], columns[j]
        cell, n = tally(a * len(second) + b, len(first) * len(second))
        yield i, j, first.take(pa.array(cell // len(second))), second.take(pa.array(cell % len(second))), n


def grouped(group: pa.ChunkedArray, column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """A code per line for its group and level together, and the group and level of each code."""
    (a, groups), (b, levels) = coded(group), coded(column)
    both = a * len(levels) + b
    found, _ = tally(both, len(groups) * len(levels))
    return np.searchsorted(found, both), groups.take(pa.array(found // len(levels))), levels.take(pa.array(found % len(levels)))


def moments(code: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """By code and column of ``x``: lines, values, their mean, squared distances from it, least and greatest; NaN is no value."""
    order = np.argsort(code, kind="stable")
    code, x = code[order], x[order]
    starts = np.flatnonzero(np.diff(code, prepend=-1))
    lines = np.diff(starts, append=len(code))
    there = ~np.isnan(x)
    with np.errstate(all="ignore"):
        n = np.add.reduceat(there, starts, axis=0, dtype=np.int64)
        mean = np.add.reduceat(np.where(there, x, 0.0), starts, axis=0) / n
        off = np.where(there, x - mean[code], 0.0)
        return (np.broadcast_to(lines[:, None], n.shape), n, mean, np.add.reduceat(off * off, starts, axis=0),
                np.fmin.reduceat(x, starts, axis=0), np.fmax.reduceat(x, starts, axis=0))


def value_counts(code: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each code and value that occur together, and how often."""
    order = np.lexsort((x, code))
    code, x = code[order], x[order]
    starts = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (x[1:] != x[:-1]))[:len(x)])
    return code[starts], x[starts], np.diff(starts, append=len(x))
