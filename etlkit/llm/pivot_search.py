"""Exact search for the largest inner products, with candidates ruled out by pivot distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlkit.llm.common import Stages
from etlkit.llm.vectors import best_matches, first_by_score, matrix, usable_vectors


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def scan_by_bound(query: np.ndarray, rows: np.ndarray, bounds: np.ndarray, k: int,
                  step: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest inner products, evaluated from the highest upper bound down.

    It stops at the first bound below the k-th best score: no later row can be among the best.
    """
    order = np.argsort(-bounds, kind="stable")
    at, scores = np.zeros(0, dtype=int), np.zeros(0)
    for first in range(0, len(rows), step):
        now = order[first:first + step]
        if len(scores) == k and bounds[now[0]] < scores.min():
            break
        at = np.concatenate([at, now])
        scores = np.concatenate([scores, rows[now] @ query])
        by_id = np.argsort(at)
        best = by_id[first_by_score(scores[by_id], k)]
        at, scores = at[best], scores[best]
    return at, scores


def largest_products(df: DataFrame, stages: Stages, is_query: Column, k: int = 5, scale: int = 256,
                     pivots: int = 32, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """For each query, the ``k`` other rows with the largest integer inner product.

    Components are turned into ``floor(scale * x)``. Every vector's distances to ``pivots`` vectors
    are stored once. By the triangle inequality, the widest gap between a query's and a row's
    distances is the least that the two can lie apart, which caps their inner product. Rows are
    evaluated in the order of that cap until it falls below the k-th best score, so the result is
    exact (while products stay under 2**53).

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``. Vectors that are NULL, empty or hold NULL or
    non-finite components take no part; with fewer than ``k`` other rows all are returned. A
    repeated id never matches itself, but each of its rows is a candidate.
    """
    whole = usable_vectors(df, id_col, vector_col).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    table = np.array([r["vector"] for r in chosen])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(to_pivots=list(distances(matrix(batch["vector"]), table)))

    rows = stages.store(whole.mapInPandas(
        measure, "vec_id long, vector array<double>, to_pivots array<double>")
        .withColumn("cell", F.lit(0)))
    queries = (rows.filter(is_query).groupBy("cell", F.col("vec_id").alias("query_id"))
               .agg(F.min(F.struct("vector", "to_pivots")).alias("own"))
               .select("cell", "query_id", "own.*"))

    def search(own: pd.DataFrame, among: pd.DataFrame) -> Iterator[tuple]:
        ids, points = among["vec_id"].to_numpy(), matrix(among["vector"])
        table, squares = matrix(among["to_pivots"]), (points ** 2).sum(1)
        for query, point, to_pivots in zip(own["query_id"], matrix(own["vector"]),
                                           matrix(own["to_pivots"])):
            apart = np.maximum(np.abs(table - to_pivots).max(1) - 1e-4, 0)
            bounds = (squares + point @ point - apart ** 2) / 2 + 1e-3
            other = np.flatnonzero(ids != query)
            at, scores = scan_by_bound(point, points[other], bounds[other], k)
            yield other[at], scores.astype(np.int64)

    return best_matches(queries, rows, k, search, "long")
