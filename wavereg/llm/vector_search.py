"""Exact top-k search by inner product over vector-approximation files.

Vectors are split into cells of rows and cells of queries, and every pair of
cells is one task's work.  In it each row's components are quantised to a few
intervals.  The intervals alone bound the row's score for a query, and exact
vectors are read in the order of their bounds only until the k-th best score
is above every bound that is left.  The bests of all cells are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import load

ROWS_PER_CELL, QUERIES_PER_CELL = 8192, 2048
LEVELS = 16


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): components as floor(scale * x).  Vectors that are null or
    empty or hold a null, infinite or NaN component are left out."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return embeddings.filter((F.size(x) > 0) & finite & F.col("vec_id").isNotNull()) \
        .select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("v"))


def quantise(rows: np.ndarray, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """For every row and component the lower and upper end of its interval."""
    low, high = rows.min(0), rows.max(0)
    edges = low + (high - low) * np.arange(levels + 1)[:, None] / levels
    edges[-1] = high
    code = np.stack([np.searchsorted(e[1:-1], c, side="right") for e, c in zip(edges.T, rows.T)], 1).astype(np.uint8)
    columns = np.arange(rows.shape[1])
    return edges[code, columns], edges[code + 1, columns]


def best_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> list[tuple]:
    """(query_id, vec_id, score) of each query's k best rows but itself, ties
    to the smaller id."""
    lower, upper = quantise(rows)
    found = []
    for at in range(0, len(queries), 64):
        q = queries[at:at + 64]
        # The half is above what rounding of the interval ends can take away.
        bounds = np.maximum(q, 0) @ upper.T + np.minimum(q, 0) @ lower.T + 0.5
        for vector, own, bound in zip(q, query_ids[at:at + 64], bounds):
            read, step, order = [], 4 * k, None
            first = np.argpartition(-bound, min(step, len(bound) - 1))[:step]
            chosen = first[np.argsort(-bound[first])]
            done = 0
            while len(chosen):
                read += [(-int(s), int(i)) for s, i in zip(rows[chosen] @ vector, row_ids[chosen]) if i != own]
                read = sorted(read)[:k]
                done += len(chosen)
                if order is None:
                    order = np.argsort(-bound, kind="stable") if done < len(bound) else []
                    order = order[~np.isin(order, first)] if len(order) else order
                    at_order = 0
                chosen = order[at_order:at_order + 4 * step]
                at_order += len(chosen)
                if len(chosen) and len(read) == k and bound[chosen[0]] < -read[-1][0]:
                    break
            found += [(int(own), i, -s) for s, i in read]
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest integer inner products of
    each query with all other vectors, ties to the smaller vec_id.

    Both inputs have (vec_id, v).  Vectors of different lengths don't meet;
    queries with fewer than k partners get all of them.
    """
    n_rows, n_queries = vectors.count(), queries.count()
    row_cells, query_cells = -(-n_rows // ROWS_PER_CELL) or 1, -(-n_queries // QUERIES_PER_CELL) or 1

    def dealt(df, own, cells, other, others, asked):
        return df.select(F.size("v").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(cells)).alias(own), "vec_id", "v",
                         F.lit(asked).alias("asked"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)) \
            .select("length", F.col("row_cell").cast("int"), F.col("query_cell").cast("int"), "vec_id", "v", "asked")
    both = dealt(vectors, "row_cell", row_cells, "query_cell", query_cells, False).unionByName(
        dealt(queries, "query_cell", query_cells, "row_cell", row_cells, True))

    def search(table: pa.Table) -> pa.Table:
        ids, asked = table["vec_id"].to_numpy(), table["asked"].to_numpy()
        v = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = best_rows(v[asked], ids[asked], v[~asked], ids[~asked], k) if 0 < asked.sum() < len(ids) else []
        return pa.table({n: pa.array([x[i] for x in found], pa.int64()) for i, n in enumerate(("query_id", "vec_id", "score"))})
    found = both.groupBy("length", "row_cell", "query_cell").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every stored vector whose id is divisible by 50."""
    vectors = integer_vectors(load(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"))
