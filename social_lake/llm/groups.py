"""Whole key groups out of sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows gathered before a step works on them; a larger group comes whole.
STEP_ROWS = 200_000


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, step_rows: int = STEP_ROWS) -> Iterator[pa.Table]:
    """Tables in which no group of equal ``key`` is cut, from batches sorted by it.

    At most ``step_rows`` rows, a batch and one group are held at a time.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < step_rows:
            continue
        last = batch.column(key)[batch.num_rows - 1]
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, last.as_py()))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            rows = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal keys, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
