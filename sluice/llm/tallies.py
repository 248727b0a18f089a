"""Tables of counters of fixed size, filled from all texts of a column."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.arrays import Texts, text_runs

_PART = 1 << 16


def tally(texts: DataFrame, size: int, places: Callable[[Texts], np.ndarray]) -> np.ndarray:
    """How often ``places`` returns each number below ``size`` over all rows of a one-column DataFrame.

    Every task counts on its own. The counters are then summed in parts on
    executors, so only sums reach the caller, ``size`` numbers in all. Parts
    travel in the fewest bytes that hold their counts.
    """
    schema = "part bigint, width bigint, counts binary"

    def rows(parts):
        for k, counts in parts:
            small = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([small.itemsize]), pa.array([small.tobytes()], pa.binary())], ["part", "width", "counts"])

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for run in text_runs(batch.column(0)):
                at = places(run)
                if len(at) * 8 > size:
                    total += np.bincount(at, minlength=size)
                else:
                    np.add.at(total, at, 1)
        yield from rows((k, total[k * _PART : (k + 1) * _PART]) for k in range(-(-size // _PART)))

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, width, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts, f"u{width}").astype(np.int64)
        yield from rows(sums.items())

    out = np.zeros(size, np.int64)
    for row in texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toLocalIterator():
        part = np.frombuffer(row["counts"], f"u{row['width']}")
        out[row["part"] * _PART :][: len(part)] = part
    return out
