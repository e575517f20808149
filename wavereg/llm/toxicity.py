"""Score texts for toxicity with a sparse linear model.

Logistic regression over hashed words, word pairs and pairs with one word
between, fitted by FTRL-proximal: every weight has its own learning rate, and
an L1 term keeps weights without evidence at zero.  The weights that remain
are few and are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import load, set_aside, slices, with_field
from .words import WordHashes, mixed, plain_words

BITS = 20
BIAS = 0


def features(hashes: np.ndarray) -> np.ndarray:
    """Feature numbers of a text's words, pairs and skip-pairs, with repeats."""
    k = np.uint64(0x9E3779B97F4A7C15)
    parts = [mixed(hashes), mixed(hashes[:-1] * k + hashes[1:]), mixed(hashes[:-2] * k - hashes[2:])]
    return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int32)


def fit_ftrl(examples: list[tuple[np.ndarray, int]], alpha: float = 2.0, beta: float = 1.0, l1: float = 5.0,
             l2: float = 0.0, passes: int = 4) -> np.ndarray:
    """Weights fitted to (distinct features, label) examples in order."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at):
        zi = z[at]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[at])) / alpha + l2))
    for _ in range(passes):
        for at, label in examples:
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - rate * w
            n[at] += g * g
    return weights(slice(None)).astype(np.float32)


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of about ``most`` labelled documents at most,
    chosen by a hash of the id."""
    labels = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 12_000) -> dict[int, float]:
    """Nonzero weights by feature number.

    The model is fitted in one task, to a sample of ``most`` labelled documents
    (all, if there are fewer).  Without labels there are no weights, and every
    score is 0.5.
    """
    def train(batches):
        hashes, examples = WordHashes(), []
        for batch in slices(batches):
            for doc, text, y in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "label"))):
                examples.append((doc, np.append(np.unique(features(hashes.of(plain_words(text)))), BIAS), int(y > 0)))
        examples.sort(key=lambda x: (int(mixed(np.array([x[0]], np.int64).view(np.uint64))[0]), x[2]))
        w = fit_ftrl([x[1:] for x in examples]) if examples else np.zeros(0, np.float32)
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_pydict({"feature": at.astype(np.int32), "weight": w[at]})
    rows = training_rows(docs, labels, label, most).repartition(1).mapInArrow(train, "feature int, weight float").collect()
    return {r.feature: r.weight for r in rows}


def with_score(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``docs`` with ``score`` between 0 and 1, of the whole text.  A text that
    is null or has no words gets the score of the bias alone.  A column named
    ``score`` is replaced."""
    numbers, values = np.array(list(weights), np.int32), np.array(list(weights.values()), np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((numbers, values))
    docs = docs.drop("score")

    def scores(texts: Iterator) -> Iterator:
        w = np.zeros(1 << BITS, np.float32)
        w[shared.value[0]] = shared.value[1]
        hashes = WordHashes()
        for text in texts:
            at = features(hashes.of(plain_words(text)))
            at = np.unique(at[w[at] != 0])
            total = float(w[at[at != BIAS]].sum() + w[BIAS])
            yield 1 / (1 + np.exp(-np.clip(total, -30.0, 30.0)))

    def score(batches):
        for batch in slices(batches):
            yield batch.append_column("score", pa.array(scores(batch.column("text").to_pylist()), pa.float64()))
    return docs.mapInArrow(score, with_field(docs, "score", T.DoubleType()))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A score for every stored document.  A third of the documents, chosen by
    the crc32 of their id, is held out of the fit."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = fit(docs, labels.filter(~held_out))
    return with_score(docs.select("doc_id", "text", held_out.alias("held_out")), weights) \
        .select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that a model fitted to ``labels`` scores at
    ``threshold`` or more."""
    rows = set_aside(docs, ["score"])
    return with_score(rows, fit(docs, labels)).filter(F.col("score") < threshold).select(rows.columns).toDF(*docs.columns)
