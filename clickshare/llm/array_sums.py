"""Add up arrays of a fixed size over all partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_VALUES = 1 << 14
SLICES = "slice int, part binary"


def _cut(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    parts = [] if total is None else [total[i: i + SLICE_VALUES].tobytes() for i in range(0, len(total), SLICE_VALUES)]
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                     names=["slice", "part"])


def array_sum(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """The sum of ``measure(batch)`` over all batches of ``rows``; empty if there are no rows.

    ``measure`` returns arrays of one size, which bounds what a task holds and
    what the driver gets.  Each task adds up its own batches; slices of these sums
    are then added up in parallel.
    """

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch).astype(kind, copy=False)
                total = part if total is None else total + part
        yield from _cut(total)

    def across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch.column("slice").to_pylist(), batch.column("part").to_pylist()):
                sums[number] = sums.get(number, 0) + np.frombuffer(part, kind)
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         names=["slice", "part"])

    parts = dict(rows.mapInArrow(within_task, SLICES).repartition("slice").mapInArrow(across_tasks, SLICES).collect())
    return np.frombuffer(b"".join(bytes(parts[number]) for number in sorted(parts)), kind)
