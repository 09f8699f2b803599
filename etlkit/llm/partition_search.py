"""Approximate nearest neighbours by learned partitions.

A neighbour graph of a sample is cut into balanced parts. A small classifier learns which part a
vector's neighbours lie in, places every row in its most probable part, and sends each query to
several of the most probable ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlkit.llm.common import Stages
from etlkit.llm.vectors import best_matches, first_by_score, matrix, usable_vectors


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def neighbour_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """For each point the positions of its ``degree`` nearest others by cosine."""
    out = []
    for first in range(0, len(points), 256):
        near = points[first:first + 256] @ points.T
        near[np.arange(len(near)), first + np.arange(len(near))] = -np.inf
        out.append(np.argpartition(-near, degree - 1, axis=1)[:, :degree])
    return np.concatenate(out)


def balanced_parts(points: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12,
                   slack: float = 1.1) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few edges between them.

    Points start with the nearest of ``parts`` spread seeds. In each round every point asks for the
    part of most of its neighbours; those with the clearest preference are served first, until
    the part is full.
    """
    n, rng = len(points), np.random.default_rng(7)
    seeds = [int(rng.integers(n))]
    near = points @ points[seeds[0]]
    for _ in range(parts - 1):
        seeds.append(int(near.argmin()))
        near = np.maximum(near, points @ points[seeds[-1]])
    votes = points @ points[seeds].T
    most = int(np.ceil(slack * n / parts))
    for turn in range(rounds + 1):
        if turn:
            votes = np.zeros((n, parts))
            np.add.at(votes, (np.repeat(np.arange(n), graph.shape[1]), label[graph].ravel()), 1)
            np.add.at(votes, (graph.ravel(), np.repeat(label, graph.shape[1])), 1)
            votes[np.arange(n), label] += 0.5
        label, free = np.full(n, -1), np.full(parts, most)
        wish = votes.copy()
        while (label < 0).any():
            open_ = np.flatnonzero(label < 0)
            choice = wish[open_].argmax(1)
            order = np.argsort(-wish[open_, choice], kind="stable")
            for part in np.unique(choice):
                taken = open_[order[choice[order] == part][:free[part]]]
                label[taken] = part
                free[part] -= len(taken)
            wish[:, free == 0] = -np.inf
    return label


@dataclass
class Router:
    """A network with one hidden layer, from unit vectors to part probabilities."""

    weights: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, targets: np.ndarray, hidden: int = 128, epochs: int = 40,
            rate: float = 0.01) -> Router:
        rng = np.random.default_rng(11)
        shapes = (points.shape[1], hidden), (1, hidden), (hidden, targets.shape[1]), (1, targets.shape[1])
        w = [rng.normal(size=s) * (s[0] > 1) * np.sqrt(2 / s[0]) for s in shapes]
        mean, square = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(points))
            for first in range(0, len(points), 256):
                x, y = points[order[first:first + 256]], targets[order[first:first + 256]]
                h = np.maximum(x @ w[0] + w[1], 0)
                error = (cls.softmax(h @ w[2] + w[3]) - y) / len(x)
                back = (error @ w[2].T) * (h > 0)
                step += 1
                for i, g in enumerate((x.T @ back, back.sum(0, keepdims=True),
                                       h.T @ error, error.sum(0, keepdims=True))):
                    mean[i] = 0.9 * mean[i] + 0.1 * g
                    square[i] = 0.999 * square[i] + 0.001 * g * g
                    w[i] -= (rate * mean[i] / (1 - 0.9 ** step)
                             / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8))
        return cls(w)

    @staticmethod
    def softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        w = self.weights
        return self.softmax(np.maximum(unit(points) @ w[0] + w[1], 0) @ w[2] + w[3])


def fit_router(points: np.ndarray, parts: int, k: int, recall: float) -> tuple[Router, int]:
    """The classifier, and the number of parts to search so that the sample reaches ``recall``."""
    points = unit(points)
    degree = min(10, len(points) - 1)
    if parts < 2 or degree < 1:
        return Router([np.zeros(s) for s in ((points.shape[1], 1), (1, 1), (1, 1), (1, 1))]), 1
    graph = neighbour_graph(points, degree)
    label = balanced_parts(points, graph, parts)
    targets = np.zeros((len(points), parts))
    np.add.at(targets, (np.repeat(np.arange(len(points)), degree), label[graph].ravel()), 1 / degree)
    # A tenth stays out of the fit and tells how many parts a query has to visit.
    held = np.arange(len(points)) % 10 == 0
    router = Router.fit(points[~held], targets[~held])
    ranks = np.argsort(np.argsort(-router.probabilities(points[held]), axis=1), axis=1)
    home = router.probabilities(points).argmax(1)
    needed = np.take_along_axis(ranks, home[graph[held][:, :max(k, degree)]], axis=1)
    return router, int(np.quantile(needed, recall, method="higher")) + 1


def nearest_by_parts(df: DataFrame, stages: Stages, is_query: Column, k: int = 5, parts: int = 32,
                     recall: float = 0.98, sample: int = 4096, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """For each query, the ``k`` other rows with the largest cosine among the parts it visits.

    The index is fitted on at most ``sample`` vectors, chosen by a hash of their ids; every row is
    then placed in a part. A query visits as many parts as ``recall`` of the sample's neighbours
    called for. Within those parts all rows are compared, in double precision.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``. Vectors that are NULL, empty or zero, or that hold
    NULL or non-finite components, take no part. If the visited parts hold fewer than ``k`` other
    rows, only those are returned unless the table itself is that small. A repeated id never
    matches itself, but each of its rows is a candidate.
    """
    clean = usable_vectors(df, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    chosen = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    if not chosen:
        return df.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    parts = max(1, min(parts, len(chosen) // 64))
    router, visits = fit_router(np.array([r["vector"] for r in chosen]), parts, k, recall)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-router.probabilities(matrix(batch["vector"])), axis=1)
                yield batch.assign(cells=list(order[:, :visits].astype(np.int32)))

    placed = stages.store(clean.mapInPandas(place, "vec_id long, vector array<double>, cells array<int>"))
    rows = placed.select("vec_id", "vector", F.col("cells")[0].alias("cell"))
    queries = (placed.filter(is_query).groupBy(F.col("vec_id").alias("query_id"))
               .agg(F.min(F.struct("vector", "cells")).alias("own"))
               .select("query_id", "own.vector", F.explode("own.cells").alias("cell")))

    def search(own: pd.DataFrame, among: pd.DataFrame) -> Iterator[tuple]:
        ids, points = among["vec_id"].to_numpy(), matrix(among["vector"])
        norms = np.linalg.norm(points, axis=1)
        for query, point in zip(own["query_id"], matrix(own["vector"])):
            scores = (points @ point) / (norms * np.linalg.norm(point))
            scores[ids == query] = -np.inf
            at = first_by_score(scores, k)
            at = at[scores[at] > -np.inf]
            yield at, scores[at]

    return best_matches(queries, rows, k, search, "double")
