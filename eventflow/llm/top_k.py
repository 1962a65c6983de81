"""Exact top-k search by inner product, with columnar branch and bound.

Queries and candidates meet in tiles of bounded size.  A tile holds its
candidates dimension by dimension and adds up scores one block of dimensions
at a time.  What the remaining dimensions can still add is at most the product
of both vectors' remaining mass (Cauchy-Schwarz), so candidates that can't
reach a query's k-th best score any more are dropped after every block and the
survivors are compacted.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.common import stored
from eventflow.session import ship_package

#: Candidates and queries in a tile.
CANDIDATES, QUERIES = 16_384, 4_096
#: Dimensions that are added up between two cuts.
DIMENSIONS = 16


def search_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                k: int) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's ``k`` best candidates other than itself.

    ``queries`` has a row per query, ``vectors`` a column per candidate; both hold integers.
    """
    dims = len(vectors)
    if not dims or not len(ids):
        return [(int(q), int(v), 0) for q in query_ids for v in np.sort(ids[ids != q])[:k]]
    # Floating point adds integers exactly up to 2**53.
    largest = float(np.abs(queries.astype(float)).max()) * float(np.abs(vectors.astype(float)).max()) * dims
    exact = np.float64 if largest < 2**53 else np.int64
    order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=1), kind="stable")
    vectors, queries = np.ascontiguousarray(vectors[order], exact), np.ascontiguousarray(queries[:, order], exact)
    cuts = [*range(0, dims, DIMENSIONS), dims]
    rest = np.sqrt([(vectors[c:].astype(float) ** 2).sum(axis=0) for c in cuts])
    query_rest = np.sqrt([(queries[:, c:].astype(float) ** 2).sum(axis=1) for c in cuts])
    slack = 1e-9 * largest + 1e-6
    found = []
    for start in range(0, len(queries), 64):
        first_block = queries[start:start + 64, :cuts[1]] @ vectors[:cuts[1]]
        for i, scores in enumerate(first_block, start):
            live = np.flatnonzero(ids != query_ids[i])
            scores = scores[live]
            if len(live) > k:
                # Completing the most promising candidates gives a score that the k best must reach.
                hopeful = live[np.argpartition(-(scores + query_rest[1, i] * rest[1, live]), k - 1)[:k]]
                least = (queries[i] @ vectors[:, hopeful]).min()
                for b in range(1, len(cuts) - 1):
                    keep = scores + query_rest[b, i] * rest[b, live] >= least - slack
                    live, scores = live[keep], scores[keep]
                    scores = scores + queries[i, cuts[b]:cuts[b + 1]] @ vectors[cuts[b]:cuts[b + 1], live]
            else:
                scores = queries[i] @ vectors[:, live]
            best = np.lexsort((ids[live], -scores))[:k]
            found += [(int(query_ids[i]), int(ids[live[j]]), int(scores[j])) for j in best]
    return found


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` best other vectors: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding, and ``is_query`` is a condition on it.
    Components become floor(scale * x); the score is their inner product, and
    ties go to the smaller vec_id.  Vectors that are null or hold a null or
    non-finite component, or that have no id, take no part.  Rows that repeat an id are one
    vector, the smallest of them.  Only vectors of equal length are compared.  A
    query without others has no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    x = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = stored(
        vectors.where(F.coalesce(usable, F.lit(False)))
               .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
               .select(F.col("vec_id").cast("bigint").alias("vec_id"), is_query.alias("is_query"),
                       F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("bigint")).alias("v"),
                       F.size("embedding").alias("dims")), "whole-vectors")
    counts = whole.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("q")).collect()[0]
    across, down = max(1, math.ceil(counts["n"] / CANDIDATES)), max(1, math.ceil(counts["q"] / QUERIES))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("vec_id", "v", "dims", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(m - 1).cast("bigint"))).alias(other))

    tile = ["dims", "across", "down"]

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(candidates):
            rows = search_tile(np.stack(queries.v), queries.vec_id.to_numpy(), np.stack(candidates.v).T,
                               candidates.vec_id.to_numpy(), k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    best = (dealt(whole.where("is_query"), "down", down, "across", across).groupBy(*tile)
            .cogroup(dealt(whole, "across", across, "down", down).groupBy(*tile))
            .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))
