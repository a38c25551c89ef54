"""Exact top-k search by inner product, with MaxScore pruning.

Every dimension is a query term, whose posting list holds the components of a block
of vectors there.  For a query, a term can add at most its bound: the larger of the
products with the greatest and the least component of the block.  Terms whose bounds
together cannot lift a vector into the results are non-essential.  The essential
lists are traversed in full; the others are probed, largest bound first, only for
vectors that can still compete.

Queries and vectors are cut into blocks, and a task searches one block of queries in
one shard of the vectors.  The best of all shards are merged by Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and vectors that one task compares.
QUERIES, VECTORS = 2048, 20_000
#: Vectors that are scored before their best scores set a new threshold.
BLOCK = 4096


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Components as ``floor(scale * x)``; null unless all are finite numbers."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


def search_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` best of a shard for every query: rows of query id, vector id and score.

    Of equal scores, the smaller id comes first.  A query does not find itself.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    if largest < 2**53:  # then sums of doubles are exact, and their products fast
        queries, vectors = queries.astype(float), vectors.astype(float)
    elif largest >= 2**63:
        raise OverflowError("a score may not fit in 64 bits; use a smaller scale")
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    blocks = []
    for start in range(0, len(ids), BLOCK):
        block = vectors[start : start + BLOCK]
        blocks.append((np.ascontiguousarray(block.T), block.max(axis=0), block.min(axis=0), ids[start : start + BLOCK]))
    found = []
    for query, own in zip(queries, query_ids):
        best_scores, best_ids = np.empty(0, vectors.dtype), np.empty(0, np.int64)
        for postings, high, low, members in blocks:
            bounds = np.maximum(query * high, query * low)
            terms = np.argsort(-bounds, kind="stable")
            rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # what the terms from here on can add
            threshold = best_scores[-1] if len(best_scores) == k else None
            # Essential: the terms without which the bounds of the others stay below the threshold.
            essential = len(terms) if threshold is None else int(np.argmax(rest < threshold)) if (rest < threshold).any() else len(terms)
            scores = query[terms[:essential]] @ postings[terms[:essential]]
            rows = np.flatnonzero(members != own)
            scores = scores[rows]
            for at in range(essential, len(terms), 8):
                near = scores + rest[at] >= threshold
                rows, scores = rows[near], scores[near]
                if not len(rows):
                    break
                probed = terms[at : at + 8]
                scores = scores + query[probed] @ postings[probed][:, rows]
            if threshold is not None:
                rows, scores = rows[scores >= threshold], scores[scores >= threshold]
            scores, names = np.append(best_scores, scores), np.append(best_ids, members[rows])
            top = np.lexsort((names, -scores))[:k]
            best_scores, best_ids = scores[top], names[top]
        found += [(own, name, score) for name, score in zip(best_ids.tolist(), best_scores.tolist())]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of highest inner product for every query among all others.

    ``is_query`` tells which rows are queries.  Returns ``query_id``, ``rank`` (from 1),
    the id column and ``score``.  Ties go to the smaller id.  Rows with a null id, a null
    vector or one with a null or non-finite component take no part; all others must have
    as many components as each other.  Repeated ids count as rows of their own, but a
    query finds none of its own id.  A query has fewer results if there are fewer rows.
    """
    rows = vectors.where(is_query.isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"), whole_numbers(F.col(vector_col), scale).alias("v")
    )
    rows = rows.where("id is not null and v is not null").checkpoint()
    queries = rows.where("is_query")
    shards = max(1, -(-rows.count() // VECTORS))
    groups = max(1, -(-queries.count() // QUERIES))

    def spread(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(column), "id"), F.lit(parts)).cast("int").alias(column)

    def every(column: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(column)

    left = queries.select("id", "v", spread("group", groups), every("shard", shards))
    right = rows.select("id", "v", spread("shard", shards), every("group", groups))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            found = search_shard(np.stack(asked["v"]), asked["id"].to_numpy(), np.stack(held["v"]), held["id"].to_numpy(), k)
        result = pd.DataFrame(found, columns=["query_id", "id", "score"])
        return result.astype("int64")

    best = left.groupBy("group", "shard").cogroup(right.groupBy("group", "shard"))
    best = best.applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
