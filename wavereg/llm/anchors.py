"""Places that equal passages choose alike.

Of the short windows inside a long one, the one with the smallest hash is its
anchor.  The choice depends on the long window's content alone, so two equal
passages have equal anchors, and neighbouring windows mostly share theirs.  To
find long repeats it is enough to look for repeated anchors first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE_BITS = 24
STRETCH = 1 << 20
NO_RUNS = np.zeros((3, 0), np.int64)


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest (leftmost of equal) hash in each window of
    ``width``, for at most STRETCH windows."""
    n = len(hashes)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    keys = np.full(-(-n // width) * width, 2**64 - 1, np.uint64)
    keys[:n] = (hashes & ~mask) | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return (np.minimum(behind[:n - width + 1], ahead[width - 1:n]) & mask).astype(np.int64)


def anchor_runs(hashes: np.ndarray, width: int, ranges: bytes | None = None) -> np.ndarray:
    """Rows (first start, last start, anchor) of consecutive long windows with
    one anchor.  ``hashes`` are those of all short windows, ``width`` of which
    are in a long one.  ``ranges`` limits the starts (see ``pack_ranges``)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return NO_RUNS
    if width == 1:
        at = np.arange(n)
    else:
        at = np.concatenate([_smallest(hashes[i:i + STRETCH + width - 1], width) + i for i in range(0, n, STRETCH)])
    new = np.r_[True, at[1:] != at[:-1]]
    if ranges is None:
        first = np.flatnonzero(new)
        return np.stack([first, np.r_[first[1:] - 1, n - 1], at[first]])
    edge = np.zeros(n + 1, np.int32)
    low, high = np.frombuffer(ranges, "<i4").reshape(-1, 2).T
    np.add.at(edge, np.minimum(low, n), 1)
    np.add.at(edge, np.minimum(high + 1, n), -1)
    inside = np.cumsum(edge[:-1]) > 0
    first = np.flatnonzero(new | np.r_[True, inside[1:] != inside[:-1]])
    last = np.r_[first[1:] - 1, n - 1]
    keep = inside[first]
    return np.stack([first[keep], last[keep], at[first[keep]]])


def pack_ranges(low: np.ndarray, high: np.ndarray) -> bytes:
    """Ranges of starts, ends included, merged where they touch."""
    order = np.argsort(low, kind="stable")
    low, high = low[order], np.maximum.accumulate(high[order])
    new = np.r_[True, low[1:] > high[:-1] + 1]
    return np.stack([low[new], high[np.r_[np.flatnonzero(new)[1:] - 1, len(low) - 1]]], 1).astype("<i4").tobytes()


def ranges_by_document(rows: DataFrame) -> DataFrame:
    """(doc_id, ranges) from (doc_id, low, high) rows."""
    def merge(batches):
        for batch in batches:
            packed = [pack_ranges(np.array(a), np.array(b)) for a, b in zip(batch.column("low").to_pylist(), batch.column("high").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "ranges"])
    kind = rows.schema["doc_id"].dataType.simpleString()
    pairs = rows.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("r"))
    return pairs.select("doc_id", "r.low", "r.high").mapInArrow(merge, f"doc_id {kind}, ranges binary")


def covered(ranges: bytes | None, length: int, size: int) -> tuple[np.ndarray, int]:
    """Which of ``size`` items are in a window of ``length`` that starts in
    ``ranges``, and the number of such stretches."""
    edge = np.zeros(size + 1, np.int32)
    if ranges:
        low, high = np.frombuffer(ranges, "<i4").reshape(-1, 2).T
        np.add.at(edge, np.minimum(low, size), 1)
        np.add.at(edge, np.minimum(high + length, size), -1)
    inside = np.cumsum(edge[:-1]) > 0
    return inside, int((inside & ~np.r_[False, inside[:-1]]).sum()) if size else 0
