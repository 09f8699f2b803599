"""Shared ground of the vector searches: clean vectors and best matches block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector has finite components only.

    Of vectors of several lengths, those of the most frequent length take part.
    """
    rows = (df.select(F.col(id_col).cast("long").alias("vec_id"),
                      F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0)
                    & F.forall("vector", lambda x: F.abs(x) < float("inf"))))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (length["n"] if length else 0))


def best_matches(queries: DataFrame, rows: DataFrame, k: int, search: Callable, score_type: str,
                 block_rows: int = 8192, block_queries: int = 2048) -> DataFrame:
    """The ``k`` best rows of each query, from blocks of bounded size.

    Both tables have an integer ``cell``; a query only meets rows of its cell. ``search`` gets a
    block of each as pandas tables and returns, for each query of the block, its best positions
    among the rows and their scores. Cells of any size are split by a hash of the id, and the best
    of all blocks are ranked by falling score, then by ``vec_id``.
    """
    # One row per cell; the number of cells is a parameter of the index.
    cells = (queries.groupBy("cell").agg(F.ceil(F.count("*") / block_queries).alias("q"))
             .join(rows.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("r")), "cell")
             .collect())
    blocks = {name: F.create_map(*(F.lit(x) for c in cells for x in (c["cell"], c[name])))
              if cells else F.lit(None).cast("map<int,bigint>") for name in "qr"}

    def deal(df: DataFrame, own: str, other: str, id_col: str) -> DataFrame:
        """Each row in its own block, once for every block of the other table."""
        own_count, other_count = (F.element_at(blocks[name], F.col("cell")) for name in (own, other))
        return (df.filter(other_count.isNotNull())
                .withColumn(f"{own}_block", F.pmod(F.xxhash64(id_col), own_count))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), other_count - 1))))

    keys = ["cell", "q_block", "r_block"]

    def match(own: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(among):
            among = among.sort_values("vec_id", ignore_index=True)
            ids = among["vec_id"].to_numpy()
            for query, (at, scores) in zip(own["query_id"], search(own, among)):
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []})

    found = (deal(queries, "q", "r", "query_id").groupBy(*keys)
             .cogroup(deal(rows, "r", "q", "vec_id").groupBy(*keys))
             .applyInPandas(match, f"query_id long, vec_id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def first_by_score(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first; of equal scores the first positions."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.argsort(-scores[near], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")
