"""Exact top-k search by inner product with MaxScore.

Each dimension is a query term and its column of vector components a posting list. A query's terms
are ordered by the most that each can add to a score. The essential ones, without which no vector
can reach the current k-th best score, are traversed for all vectors; the others are probed only
for vectors that stay competitive. Vectors and queries meet in blocks of bounded size; inside a block
a query goes from part to part with the best found so far, and the best of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.session import ensure_importable

PROBED_AT_ONCE = 8
PART = 2048  # vectors after which a query's k-th best score is raised
EXACT = 2.0**53  # below it, sums of whole numbers are exact in double precision


def top_of_part(query: np.ndarray, postings: np.ndarray, ids: np.ndarray, own: int, k: int, high: np.ndarray, low: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (scores, ids) of ``best`` and one part of a block, ties to smaller ids.

    ``postings`` has a row per dimension; ``high`` and ``low`` are its largest and smallest values."""
    bounds = np.maximum(query * high, query * low)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0.0)  # what the terms from each place on can add
    least = best[0][-1] if len(best[0]) == k else -np.inf
    if rest[0] < least:
        return best
    essential = max(1, int(np.count_nonzero(rest[:-1] >= least)))
    terms = order[:essential]
    scores = query[terms] @ postings[terms]
    alive = np.flatnonzero((scores + rest[essential] >= least) & (ids != own))
    scores = scores[alive]
    for at in range(essential, len(order), PROBED_AT_ONCE):
        terms = order[at : at + PROBED_AT_ONCE]
        scores = scores + query[terms] @ postings[np.ix_(terms, alive)]
        competitive = scores + rest[min(at + PROBED_AT_ONCE, len(order))] >= least
        alive, scores = alive[competitive], scores[competitive]
    if len(alive) > k:
        line = np.partition(scores, len(scores) - k)[len(scores) - k]
        alive, scores = alive[scores >= line], scores[scores >= line]
    scores, found = np.concatenate([best[0], scores]), np.concatenate([best[1], ids[alive]])
    first = np.lexsort((found, -scores))[:k]
    return scores[first], found[first]


def whole(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    """Vectors as rows of floor(scale * component); shorter ones are filled up with zeros."""
    lists = vectors.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def search_block(queries: pa.Table, vectors: pa.Table, k: int, scale: float, part: int = PART) -> pa.Table:
    """The ``k`` best vectors of one block for each query of another."""
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and vectors.num_rows:
        q, v = whole(queries["vector"], scale), whole(vectors["vector"], scale)
        dims = min(q.shape[1], v.shape[1])
        q, ids = q[:, :dims], vectors["vec_id"].to_numpy()
        exact = np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * max(dims, 1) < EXACT
        parts = []
        for at in range(0, len(v), part):
            postings = np.ascontiguousarray(v[at : at + part, :dims].T)
            parts.append((postings, ids[at : at + part], postings.max(axis=1), postings.min(axis=1)))
        for own, query in zip(queries["vec_id"].to_pylist(), q):
            if exact and dims:
                best = (np.empty(0), np.empty(0, np.int64))
                for postings, part_ids, high, low in parts:
                    best = top_of_part(query, postings, part_ids, own, k, high, low, best)
                ranked = [(int(s), int(i)) for s, i in zip(*best)]
            else:  # whole numbers beyond double precision: sum them as Python integers
                terms = [int(x) for x in query]
                sums = [(sum(a * int(b) for a, b in zip(terms, row)), int(i)) for row, i in zip(v, ids) if i != own]
                ranked = sorted(((max(-(2**63), min(s, 2**63 - 1)), i) for s, i in sums), key=lambda x: (-x[0], x[1]))[:k]
            found["query_id"] += [own] * len(ranked)
            found["score"] += [s for s, _ in ranked]
            found["vec_id"] += [i for _, i in ranked]
    return pa.table({name: pa.array(column, pa.int64()) for name, column in found.items()})


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id", vector_col: str = "embedding", vectors_in_block: int = 8192, queries_in_block: int = 2048) -> DataFrame:
    """For each query its ``k`` best vectors by inner product, ties to smaller ids: ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``.

    Components count as floor(``scale`` * component). A query's own id is no candidate for it.
    Rows without an id, and vectors that are null or hold null or non-finite components, take no
    part. Of queries that share an id, one counts (the largest vector); repeated vectors each count."""
    usable = lambda rows: rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    )
    q, v = usable(queries).groupBy("vec_id").agg(F.max("vector").alias("vector")), usable(vectors)
    ensure_importable(vectors.sparkSession)
    columns, rows = max(1, math.ceil(v.count() / vectors_in_block)), max(1, math.ceil(q.count() / queries_in_block))
    placed = lambda df, n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    q = q.withColumn("row", placed(q, rows)).withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))))
    v = v.withColumn("column", placed(v, columns)).withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))))
    found = q.groupBy("row", "column").cogroup(v.groupBy("row", "column")).applyInArrow(
        lambda left, right: search_block(left, right, k, scale), "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every embedding whose id is divisible by 100, among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
