"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.session import job_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared job folder and read them back.

    What follows starts from files that every executor can read, so a lost executor
    costs one task and not the whole history. The table's size is then known to the
    planner, which broadcasts it only below its own threshold.
    """
    spark = rows.sparkSession
    path = job_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def free_name(rows: DataFrame, base: str) -> str:
    """A column name that ``rows`` does not use yet."""
    taken = {c.lower() for c in rows.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def sorted_blocks(batches: Iterable[pa.RecordBatch], key: Sequence[str], rows: int) -> Iterator[pa.Table]:
    """Cut a partition sorted by ``key`` into tables of about ``rows`` rows.

    A cut never separates rows with equal keys, so a table outgrows ``rows`` only by
    the length of one key's run.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < 2 * rows:
            continue
        table = pa.Table.from_batches(held)
        starts = np.flatnonzero(key_changes(table, key))
        begin = 0
        while table.num_rows - begin >= 2 * rows:
            later = starts[np.searchsorted(starts, begin + rows):]
            if not len(later):
                break
            yield table.slice(begin, int(later[0]) - begin)
            begin = int(later[0])
        held = table.slice(begin).combine_chunks().to_batches()
        count = table.num_rows - begin
    if count:
        yield pa.Table.from_batches(held)


def key_changes(table: pa.Table, key: Sequence[str]) -> np.ndarray:
    """True where a row's integer key differs from the row before it; the first row is True."""
    changed = np.zeros(table.num_rows, dtype=bool)
    changed[:1] = True
    for name in key:
        values = table.column(name).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return changed


def smallest_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links ``left[i]``-``right[i]``: the smallest node each can reach."""
    label = np.arange(n)
    while True:
        lower = label.copy()
        np.minimum.at(lower, left, label[right])
        np.minimum.at(lower, right, label[left])
        lower = lower[lower]
        if np.array_equal(lower, label):
            return label
        label = lower
