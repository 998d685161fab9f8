"""Reading a sorted partition group by group, without holding more than one group in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int, rows: int = 1) -> Iterator[pa.Table]:
    """Yield runs of whole groups of at least ``rows`` rows from batches sorted by their first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        last = table.slice(table.num_rows - 1)
        same = np.ones(table.num_rows, dtype=bool)
        for i in range(keys):
            same &= table.column(i).to_numpy() == last.column(i).to_numpy()[0]
        cut = int(same.argmax())  # where the last, perhaps unfinished group begins
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            count = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table, keys: int) -> np.ndarray:
    """Row numbers at which the groups of a sorted table begin, and its length."""
    change = np.zeros(table.num_rows, dtype=bool)
    change[0] = True
    for i in range(keys):
        values = table.column(i).to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(change), table.num_rows)
