"""Sums of fixed-size counter tables over all documents."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 64


def sum_counters(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], counters: int) -> np.ndarray:
    """Count the keys (0 to ``counters`` - 1) that ``keys_of`` finds in the rows.

    Each task adds up its own table and ships it in compressed slices, which are summed
    slice by slice; ``counters`` (a multiple of 64) bounds what reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, np.uint32)
        for batch in batches:
            for keys in keys_of(batch):
                np.add.at(total, keys, np.uint32(1))
        parts = [zlib.compress(part.tobytes(), 1) for part in total.reshape(SLICES, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = np.zeros(counters // SLICES, np.uint64), 0
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    result = np.zeros((SLICES, counters // SLICES), np.int64)
    for row in rows.mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect():
        result[row["slice"]] = np.frombuffer(row["counts"], np.uint64)
    return result.reshape(-1)
