"""Sort fixed-width numeric records across the cluster and look at each next to its neighbours.

Records are rows of unsigned 64-bit numbers: a key, then what tells records of one key apart.
They travel as binary blocks, a few per map task and partition, which costs a small part of
what one row per record would. Splitters sampled from the records cut their order into
ranges, so a key that very many records share spreads over several partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

MOST = np.uint64(2**64 - 1)
RECORDS_PER_PARTITION = 2_000_000
_SAMPLE_ROWS = 2_000          # input rows that splitters are sampled from
_SAMPLE_RECORDS = 200_000     # records of them that the driver sees, at most
_SIGN = np.uint64(1 << 63)


def ordered(ids: np.ndarray) -> np.ndarray:
    """Signed ids as unsigned numbers in the same order."""
    return ids.astype(np.int64).view(np.uint64) ^ _SIGN


def signed(ids: np.ndarray) -> np.ndarray:
    return (ids ^ _SIGN).view(np.int64)


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """The order that sorts records by the first column, then the next, and so on.

    A multikey quicksort whose characters are 64-bit numbers: only records that are still tied go on
    to the next column.
    """
    order = np.argsort(columns[0], kind="stable")
    run = np.zeros(len(order), np.int64)
    if len(order):
        run[1:] = np.cumsum(columns[0][order][1:] != columns[0][order][:-1])
    for column in columns[1:]:
        tied = np.zeros(len(order), bool)
        same = run[1:] == run[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        at = np.flatnonzero(tied)
        if not len(at):
            break
        values = column[order[at]]
        within = np.lexsort((values, run[at]))
        order[at] = order[at][within]
        values, runs = values[within], run[at]
        fresh = np.zeros(len(order), np.int64)
        fresh[at[1:]] = (values[1:] != values[:-1]) & (runs[1:] == runs[:-1])
        run = run + np.cumsum(fresh)
    return order


def changes(columns: list[np.ndarray], before: tuple | None) -> np.ndarray:
    """Where sorted records differ from the one before; the first is compared with the end of the previous partition."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        new[0] = before is None or any(c[0] != b for c, b in zip(columns, before))
    return new


def _partition(columns: list[np.ndarray], splitters: np.ndarray) -> np.ndarray:
    """How many splitters each record is above; equal keys are told apart by the next column."""
    low = np.searchsorted(splitters[:, 0], columns[0], "left")
    high = np.searchsorted(splitters[:, 0], columns[0], "right")
    place = low.copy()
    unsure = np.flatnonzero(high > low)
    if len(unsure) and len(columns) > 1:
        for start in np.unique(low[unsure]).tolist():
            rows = unsure[low[unsure] == start]
            place[rows] = start + _partition([c[rows] for c in columns[1:]], splitters[start:high[rows[0]], 1:])
    return place


def pack_block(columns: list[np.ndarray]) -> list[bytes]:
    """Records as blocks to store or pass on, a row for each 65,536."""
    data = np.stack(columns) if len(columns[0]) else np.zeros((len(columns), 0), np.uint64)
    return [np.ascontiguousarray(data[:, i:i + 65_536]).tobytes() for i in range(0, data.shape[1], 65_536)]


def unpack_blocks(width: int) -> Callable[[pa.RecordBatch], list[np.ndarray]]:
    """The records of a table that has blocks in its first column."""
    def make(batch: pa.RecordBatch) -> list[np.ndarray]:
        blocks = [np.frombuffer(b.as_buffer(), np.uint64).reshape(width, -1) for b in batch.column(0)]
        return list(np.concatenate(blocks, 1)) if blocks else [np.zeros(0, np.uint64)] * width

    return make


def compare_sorted(rows: DataFrame, make: Callable[[pa.RecordBatch], list[np.ndarray]], width: int,
                   look: Callable[[list[np.ndarray], tuple | None, tuple | None], list], schema: str,
                   together: int | None = None, even: bool = False) -> DataFrame:
    """Turn batches of ``rows`` into records by ``make``, sort these, and apply ``look`` to each range of them.

    ``look(columns, before, after)`` gets a range's sorted columns, the last record of the range before it, and its
    own upper bound, and returns the columns of ``schema``. ``after`` is None in the last range. Records that agree in
    their first ``together`` columns (all but the last, if not given) always share a range; ``before`` and ``after``
    have the highest number in the other columns. ``even`` says that the first column is a hash of which no value is
    frequent: ranges are then cut evenly, without a sample.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    together = width - 1 if together is None else together

    def blocks(columns: list[np.ndarray], place: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(place, kind="stable")
        places, starts = np.unique(place[order], return_index=True)
        ends = [*starts[1:], len(order)]
        data = np.stack(columns)[:, order]
        return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(
            [np.ascontiguousarray(data[:, a:b]).tobytes() for a, b in zip(starts, ends)], pa.binary())], ["range", "block"])

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = make(batch)
            if len(columns[0]):
                spread = np.random.default_rng(len(columns[0])).permutation(len(columns[0]))[:max(1, _SAMPLE_RECORDS * batch.num_rows // _SAMPLE_ROWS)]
                some = [c[spread] for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([len(columns[0])], pa.int32()), pa.array([np.stack(some).tobytes()], pa.binary())], ["range", "block"])

    if even:
        splitters = np.full((ranges - 1, width), MOST)
        splitters[:, 0] = np.arange(1, ranges, dtype=np.uint64) * np.uint64(2**64 // ranges)
    else:
        total = rows.count()
        share = min(1.0, _SAMPLE_ROWS / max(1, total))
        chosen = rows if share == 1 else rows.where(F.rand(11) < share)
        found = chosen.mapInArrow(sampled, "range int, block binary").collect()
        ranges = max(ranges, int(sum(r["range"] for r in found) / share // RECORDS_PER_PARTITION) + 1)
        sample = np.concatenate([np.zeros((width, 0), np.uint64), *(np.frombuffer(r["block"], np.uint64).reshape(width, -1) for r in found)], 1)
        sample = sample[:, multikey_order(list(sample))]
        places = np.linspace(0, sample.shape[1], ranges + 1)[1:-1].astype(int)
        splitters = sample[:, places].T.copy() if sample.shape[1] else np.zeros((0, width), np.uint64)
        splitters[:, together:] = MOST
        splitters = np.unique(splitters, axis=0)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = make(batch)
            if len(columns[0]):
                yield blocks(columns, _partition(columns, splitters))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts = None, []
        for batch in batches:
            for where, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                place = where
                parts.append(np.frombuffer(block.as_buffer(), np.uint64).reshape(width, -1))
        if parts:
            data = np.concatenate(parts, 1)
            parts.clear()
            order = multikey_order(list(data))
            bound = lambda i: tuple(splitters[i]) if 0 <= i < len(splitters) else None
            out = look([c[order] for c in data], bound(place - 1), bound(place))
            yield from pa.table([pa.array(c) for c in out], [c.split()[0] for c in schema.split(", ")]).to_batches(max_chunksize=100_000)

    return (rows.mapInArrow(spread, "range int, block binary")
            .repartitionById(len(splitters) + 1, F.col("range")).mapInArrow(compare, schema))
