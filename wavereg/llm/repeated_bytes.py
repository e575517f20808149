"""Remove byte strings that occur more than once in a corpus.

A sparse suffix array: of all suffixes, those that begin at the anchors of
long windows are enough to find every repeated window.  Anchors that occur once
are dropped first.  The other suffixes, each with the few bytes before it that
its windows cover, are range-partitioned by their leading bytes with sampled
splitters and sorted within each range, so that equal ones lie side by side.

Windows are compared within slices of the sorted rows.  An anchor whose
suffixes may go on in a neighbouring slice or range has its windows compared
across the boundary in one more aggregate, which also splits anchors that very
many documents share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .anchors import anchor_runs, covered, ranges_by_document
from .common import beside, load, slices, stored, text_copies
from .words import mixed, windows

WINDOW, ANCHOR = 200, 32
#: A hash of each byte value.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _hashes(data: bytes, n: int) -> np.ndarray:
    return windows(BYTES[np.frombuffer(data, np.uint8)], n)


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _anchors(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """(hash, doc_id, low, high): every anchor and the windows it stands for."""
    def emit(batches):
        for batch in slices(batches):
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            values, runs = [], []
            for text in texts:
                h = _hashes(text_bytes(text), anchor)
                r = anchor_runs(h, window - anchor + 1)
                values.append(h[r[2]])
                runs.append(r)
            owner = np.repeat(np.arange(len(runs)), [r.shape[1] for r in runs])
            r = np.concatenate(runs, 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).view(np.int64)), ids.take(pa.array(owner)),
                                              pa.array(r[0], pa.int32()), pa.array(r[1], pa.int32())], ["hash", "doc_id", "low", "high"])
    return docs.select("doc_id", "text").mapInArrow(emit, f"hash long, doc_id {_kind(docs)}, low int, high int")


def _suffixes(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """(suffix, before, doc_id, low): for each repeated anchor the text from it
    to the end of its last window, and from the start of its first one to it."""
    def emit(batches):
        for batch in slices(batches):
            ids = batch.column("doc_id")
            texts, ranges = batch.column("text").to_pylist(), batch.column("ranges").to_pylist()
            suffix, before, low, owner = [], [], [], []
            for i, text in enumerate(texts):
                data = text_bytes(text)
                for a, b, at in anchor_runs(_hashes(data, anchor), window - anchor + 1, ranges[i]).T.tolist():
                    suffix.append(data[at:b + window])
                    before.append(data[a:at])
                    low.append(a)
                    owner.append(i)
            yield pa.RecordBatch.from_arrays([pa.array(suffix, pa.binary()), pa.array(before, pa.binary()), ids.take(pa.array(owner, pa.int64())),
                                              pa.array(low, pa.int32())], ["suffix", "before", "doc_id", "low"])
    return docs.select("doc_id", "text", "ranges").mapInArrow(emit, f"suffix binary, before binary, doc_id {_kind(docs)}, low int")


def compare_slice(suffix: list[bytes], before: list[bytes], window: int, anchor: int):
    """Compare all windows of sorted rows.

    Returns, over all windows of the slice, (row, start within the row, hash,
    repeated here, open): open windows belong to the first or last anchor and
    may also be in another slice.
    """
    texts = [b + s for b, s in zip(before, suffix)]
    sizes = np.array([len(t) for t in texts])
    counts = sizes - window + 1
    row = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    h = _hashes(b"".join(texts), window)[np.repeat(np.cumsum(sizes) - sizes, counts) + start]
    order = np.argsort(h, kind="stable")
    same = h[order][1:] == h[order][:-1]
    repeated = np.zeros(len(h), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = {suffix[0][:anchor], suffix[-1][:anchor]}
    at_edge = np.array([s[:anchor] in edges for s in suffix])
    return row, start, h, repeated, at_edge[row]


def _compared(suffixes: DataFrame, window: int, anchor: int) -> DataFrame:
    """(doc_id, low, high) of starts repeated within a slice; with ``hash``, a
    window to compare across slices, which ``n`` rows of this slice have."""
    def compare(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                part = batch.slice(at, 10_000)
                row, start, h, repeated, at_edge = compare_slice(part.column("suffix").to_pylist(), part.column("before").to_pylist(), window, anchor)
                place = part.column("low").to_numpy()[row] + start
                new = np.r_[True, (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])]
                first = np.flatnonzero(new)
                last = np.r_[first[1:] - 1, len(row) - 1]
                here = repeated[first]
                first, last = first[here], last[here]
                single = np.flatnonzero(at_edge & ~repeated)
                shared = np.flatnonzero(at_edge & repeated)
                shared = shared[np.unique(h[shared], return_index=True)[1]]
                ids, none = part.column("doc_id"), len(shared)
                take = np.r_[row[first], row[single], row[shared]]
                hashes = np.r_[np.zeros(len(first), np.uint64), h[single], h[shared]].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes, mask=np.arange(len(take)) < len(first)), ids.take(pa.array(take)),
                     pa.array(np.r_[place[first], place[single], place[shared]], pa.int32()),
                     pa.array(np.r_[place[last], place[single], place[shared]], pa.int32()),
                     pa.array(np.r_[np.zeros(len(first)), np.ones(len(single)), np.full(none, 2)], pa.int32())],
                    ["hash", "doc_id", "low", "high", "n"])
    order = ["suffix", "before", "doc_id", "low"]
    return suffixes.repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(compare, f"hash long, doc_id {_kind(suffixes)}, low int, high int, n int")


def repeated_windows(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, ranges): the starts of windows that also start elsewhere in
    ``docs``, in the same document or another."""
    anchors = stored(_anchors(docs, window, anchor), "anchors")
    repeated = anchors.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    places = stored(ranges_by_document(anchors.join(repeated, "hash")), "anchor-ranges")
    left = beside(docs.select("doc_id", "text"), places).filter(F.col("ranges").isNotNull())
    rows = stored(_compared(_suffixes(left, window, anchor), window, anchor), "compared")
    across = rows.filter("hash is not null")
    common = across.groupBy("hash").agg(F.sum("n").alias("all")).filter("all > 1").drop("all")
    found = rows.filter("hash is null").select("doc_id", "low", "high") \
        .unionByName(across.filter("n = 1").join(common, "hash").select("doc_id", "low", "high"))
    return stored(ranges_by_document(found), "repeated-starts")


def without_repeated_bytes(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Texts are their UTF-8 bytes (none for null).  A byte goes if it is in a
    string of ``window`` bytes that also starts elsewhere, in this document or
    another; overlapping occurrences count, and all are judged on the input.
    ``n_spans`` counts the runs removed, and ``kept`` holds the other bytes.
    doc_id names a document: a row without one stays whole.  Columns with the
    new names are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept", "first_id", "ranges")
    marked = beside(docs, text_copies(docs))
    # One document stands for all with its text; all of them go if long enough.
    ranges = repeated_windows(marked.filter("doc_id is not null and (first_id is null or first_id = doc_id)"), window, anchor)
    columns = docs.columns

    def cut(batches):
        for batch in slices(batches):
            out = []
            for text, copied, starts in zip(*(batch.column(c).to_pylist() for c in ("text", "first_id", "ranges"))):
                data = text_bytes(text)
                if copied is not None and len(data) >= window:
                    out.append((len(data), len(data), 1, b""))
                elif starts is None:
                    out.append((len(data), 0, 0, data))
                else:
                    gone, spans = covered(starts, window, len(data))
                    out.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            new = [pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *new], [*columns, "n_bytes", "n_removed", "n_spans", "kept"])
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])
    return beside(marked, ranges).mapInArrow(cut, schema)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document without byte strings that recur."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
