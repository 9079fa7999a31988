"""Groups of ordered rows, worked on many at a time."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship this module's functions to the Python workers by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of ``batches``, which are ordered by ``keys``, in tables that never end inside a group."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        last = np.ones(len(batch), bool)
        for key in keys:
            last &= pc.equal(batch[key], batch[key][-1]).to_numpy(zero_copy_only=False)
        cut = len(batch) - int(last.sum())
        if cut:
            yield pa.Table.from_batches([*held, batch[:cut]]).combine_chunks()
            held = []
        held.append(batch[cut:])
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Whether a group begins at each row."""
    starts = np.zeros(len(table), bool)
    starts[0] = True
    for key in keys:
        column = table[key].chunk(0)
        starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return starts
