"""Rank documents for text queries, one term at a time with a limited set of accumulators.

A posting says how often a document holds a term. A query's terms are taken from the rarest to the
most frequent. A document gets an accumulator with its first posting, as long as the terms still to
come could lift a new document among the best; from then on only documents with an accumulator are
updated. Nothing is estimated: the ranking equals that of scoring every posting.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlkit.llm.byte_words import word_lists
from etlkit.llm.common import Stages

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def index_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and which of the ``known`` ones it holds how often."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                length, found = 0, Counter()
                for words in word_lists((text.as_py() or b"").translate(TERM_BYTES)):
                    length += len(words)
                    found.update(map(known.get, words))
                found.pop(None, None)
                lengths.append(length)
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(index, "doc_id long, length long, terms array<int>, counts array<long>")


class BestDocuments:
    """The ``k`` best documents of each query among the blocks of postings seen so far."""

    def __init__(self, queries: list[list[int]], k: int):
        self.queries = queries
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def least(self, query: int) -> int:
        """The score that a document has to reach."""
        scores = self.found[query][1]
        return int(scores[-1]) if len(scores) == self.k else 1

    def add_block(self, ids: np.ndarray, terms: np.ndarray, owners: np.ndarray, gains: np.ndarray) -> None:
        """Take postings (term, position of the document in ``ids``, what it adds to the score)."""
        order = np.argsort(terms, kind="stable")
        terms, owners, gains = terms[order], owners[order], gains[order]
        held, starts = np.unique(terms, return_index=True)
        ends = np.append(starts[1:], len(terms))
        ceilings = np.maximum.reduceat(gains, starts) if len(terms) else gains
        lists = {int(t): (owners[a:b], gains[a:b], int(c))
                 for t, a, b, c in zip(held, starts, ends, ceilings)}
        for query, wanted in enumerate(self.queries):
            scores = self.accumulate([lists[t] for t in wanted if t in lists], len(ids), self.least(query))
            near = np.flatnonzero(scores >= self.least(query))
            if len(near):
                self.keep_best(query, ids[near], scores[near])

    def accumulate(self, lists: list[tuple[np.ndarray, np.ndarray, int]], docs: int, least: int) -> np.ndarray:
        """Scores of a block's documents; those that can't reach ``least`` may be too low."""
        scores = np.zeros(docs, np.int64)
        to_come = sum(ceiling for _, _, ceiling in lists)
        reached = 0
        for owners, gains, ceiling in lists:
            if reached > to_come >= least:
                partial = scores[scores > 0]
                if len(partial) >= self.k:
                    least = max(least, int(np.partition(partial, -self.k)[-self.k]))
            if to_come < least:
                old = scores[owners] > 0
                owners, gains = owners[old], gains[old]
            scores[owners] += gains
            to_come -= ceiling
            reached += ceiling
        return scores

    def keep_best(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = (np.concatenate(pair) for pair in zip(self.found[query], (ids, scores)))
        first = np.lexsort((ids, -scores))[:self.k]
        self.found[query] = ids[first], scores[first]


def rank_documents(docs: DataFrame, items: DataFrame, stages: Stages, k: int = 50,
                   items_at_once: int = 5000, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item, as (item, rank, id, score).

    Terms are runs of ASCII letters, digits and non-ASCII characters, without regard to the case of
    ASCII letters. A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``; a document with tf of it
    gets that times ``10^9 tf div (1000 tf + 20 m)``, with ``m = 50 + 50 n N div L`` for its n terms,
    where N documents have L terms. Equal scores rank by id.

    Rows that share an item id are one item with all their terms. NULL or empty texts match nothing,
    items without terms get no row, documents without an id are left out of the ranking but count in
    the statistics, and repeated document rows are ranked each. Items are searched in blocks of about
    ``items_at_once``, each against all documents, so what a task holds doesn't grow with their number.
    """
    corpus = docs.select(docs[id_col].cast("long").alias("doc_id"),
                         docs[text_col].cast("binary").alias("text"))
    asked = items.select(items[item_col].alias("item"), items[item_text_col].alias("text"))
    blocks = max(1, -(-asked.count() // items_at_once))
    found = [rank_block(corpus, asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), stages, k)
             for block in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(F.col("item").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")


def rank_block(corpus: DataFrame, items: DataFrame, stages: Stages, k: int) -> DataFrame:
    """:func:`rank_documents` for items that fit in memory with their terms."""
    terms_of: dict = {}
    for item, text in items.collect():
        own = terms_of.setdefault(item, set())
        for words in word_lists((text or "").encode().translate(TERM_BYTES)):
            own.update(words)
    known = {term: i for i, term in enumerate(sorted(set().union(*terms_of.values())))}
    index = stages.store(index_terms(corpus, known))
    texts, length = index.filter("length > 0").agg(F.count("*"), F.sum("length")).first()
    holders = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * holders.get(i, 0) + 1)))
                        for i in range(len(known))], dtype=np.int64)
    wanted = [sorted((known[t] for t in own), key=lambda t: (holders.get(t, 0), t))
              for own in terms_of.values()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(wanted, k)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            held = batch.column("terms")
            owners = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy(zero_copy_only=False))
            terms = held.flatten().to_numpy(zero_copy_only=False)
            often = batch.column("counts").flatten().to_numpy(zero_copy_only=False)
            size = 50 + 50 * batch.column("length").to_numpy(zero_copy_only=False) * texts // length
            gains = weights[terms] * (1_000_000_000 * often // (1000 * often + 20 * size[owners]))
            best.add_block(ids, terms, owners, gains)
        for i, (ids, scores) in enumerate(best.found):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * len(ids), pa.int32()), pa.array(ids), pa.array(scores)],
                    ["place", "doc_id", "score"])

    def best_of(rows: DataFrame, *groups: Column | str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
        return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    matches = index.filter("doc_id is not null and size(terms) > 0").mapInArrow(
        search, "place int, doc_id long, score long")
    # In two steps, so that the best of very many tasks never meet in one.
    some = best_of(matches.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), "place", "part")
    names = items.sparkSession.createDataFrame(
        list(enumerate(terms_of)), f"place int, item {items.schema['item'].dataType.simpleString()}")
    return best_of(some, "place").join(F.broadcast(names), "place")
