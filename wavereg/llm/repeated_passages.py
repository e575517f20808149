"""Remove passages of words that an earlier document has too.

Passages are found level by level, each level with windows of twice the length
of the last (13, 25 and 50 words for a passage of 50).  At each level only
windows inside passages whose shorter windows repeated are hashed and counted,
so that most of a corpus leaves after the first.  Below the full length one
window stands for all passages that choose it as their anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .anchors import anchor_runs, covered, ranges_by_document
from .common import beside, load, slices, stored, text_copies
from .words import WordHashes, spaced_words, windows

PASSAGE, SHORTEST = 50, 12


def levels(passage: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths in rising order, each half of the next, rounded up."""
    lengths = [passage]
    while lengths[0] // 2 >= shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _windows(docs: DataFrame, passage: int, length: int) -> DataFrame:
    """(hash, doc_id, low, high): the windows of ``length`` words that stand
    for the passages starting from word ``low`` to word ``high``."""
    def emit(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            ranges = batch.column("ranges").to_pylist()
            values, runs, counts = [], [], []
            for text, allowed in zip(batch.column("text").to_pylist(), ranges):
                h = windows(hashes.of(spaced_words(text)), length)
                r = anchor_runs(h, passage - length + 1, allowed)
                values.append(h[r[2]])
                runs.append(r)
                counts.append(r.shape[1])
            r = np.concatenate(runs, 1)
            docs_of = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).view(np.int64)), docs_of,
                                              pa.array(r[0], pa.int32()), pa.array(r[1], pa.int32())], ["hash", "doc_id", "low", "high"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "ranges").mapInArrow(emit, f"hash long, doc_id {kind}, low int, high int")


def repeated_starts(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """(doc_id, ranges): where passages start that also start in a document
    with a smaller doc_id."""
    ranges = None
    for length in levels(passage):
        if ranges is None:
            left = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("ranges"))
        else:
            left = beside(docs.select("doc_id", "text"), ranges).filter(F.col("ranges").isNotNull())
        rows = stored(_windows(left, passage, length), f"windows-{length}")
        repeated = rows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
            .filter("first < last").drop("last")
        found = rows.join(repeated, "hash")
        if length == passage:
            found = found.filter("doc_id > first")
        ranges = stored(ranges_by_document(found), f"ranges-{length}")
    return ranges


def without_repeats(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    Words are runs of characters other than space and ASCII 9 to 13, compared
    unchanged.  A word goes if it is in a passage of ``passage`` words that
    also starts in a document with a smaller doc_id; all passages are judged on
    the input.  ``kept_text`` joins the rest by single spaces; null texts have
    no words.  doc_id names a document: a row without one stays whole.  Columns
    with the new names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text", "first_id", "ranges")
    copies = text_copies(docs).filter("first_id < doc_id")
    marked = beside(docs, copies)
    ranges = repeated_starts(marked.filter("first_id is null and doc_id is not null"), passage)
    names = [*docs.columns, "n_words", "n_removed", "kept_text"]

    def cut(batches):
        for batch in slices(batches):
            out = []
            for text, copied, starts in zip(*(batch.column(c).to_pylist() for c in ("text", "first_id", "ranges"))):
                words = spaced_words(text)
                if copied is not None and len(words) >= passage:
                    out.append((len(words), len(words), b""))
                    continue
                gone = covered(starts, passage, len(words))[0] if starts else np.zeros(len(words), bool)
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            new = [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int64()),
                   pa.array([x[2] for x in out], pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in docs_columns), *new], names)
    docs_columns = docs.columns
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return beside(marked, ranges).mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document without the passages of earlier ones."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
