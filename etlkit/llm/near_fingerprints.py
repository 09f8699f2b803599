"""Link texts whose SimHash fingerprints differ in few bits, by a generalised pigeonhole search.

The 64 bits are dealt to parts, correlated bits together. If every part i may differ in fewer than
u_i bits and the u_i add up to one more than the allowed distance, two near fingerprints agree in at
least one part but for fewer than u_i bits. Parts that tell texts apart badly get a small u_i or none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.llm.byte_words import word_lists
from etlkit.llm.common import Stages
from etlkit.llm.near_duplicates import compare_groups, components

BITS = 64
SEED = 42


def to_bits(values: np.ndarray) -> np.ndarray:
    """One row per value, bit 0 first."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


class Votes:
    """For each text, how many of its shingles' hashes have each bit set."""

    def __init__(self, texts: int, most: int = 1 << 17):
        self.set = np.zeros((texts, BITS), np.int64)
        self.all = np.zeros(texts, np.int64)
        self.most = most
        self.hashes: list[int] = []
        self.runs: list[tuple[int, int]] = []

    def add(self, text: int, shingles: list[bytes]) -> None:
        if shingles:
            self.runs.append((text, len(self.hashes)))
            self.hashes += map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
            self.all[text] += len(shingles)
            if len(self.hashes) >= self.most:
                self.count()

    def count(self) -> None:
        if self.runs:
            texts, starts = zip(*self.runs)
            sums = np.add.reduceat(to_bits(np.array(self.hashes, np.uint64)), starts, axis=0, dtype=np.int64)
            np.add.at(self.set, list(texts), sums)
            self.hashes, self.runs = [], []

    def fingerprints(self) -> np.ndarray:
        self.count()
        ones = 2 * self.set > self.all[:, None]
        return np.packbits(ones, axis=1, bitorder="little").view("<u8").ravel()


def fingerprint_texts(texts: Iterator[bytes | None], count: int, size: int) -> np.ndarray:
    """SimHash of each text's ``size``-word shingles, repeats included."""
    votes = Votes(count)
    for i, text in enumerate(texts):
        before: list[bytes] = []
        for words in word_lists((text or b"").lower()):
            words = before + words
            votes.add(i, list(map(b" ".join, zip(*(words[j:] for j in range(size))))))
            before = words[max(0, len(words) - size + 1):]
        if before and not votes.all[i]:
            votes.add(i, [b" ".join(before)])
    return votes.fingerprints()


def agreement(prints: DataFrame) -> np.ndarray:
    """The chance that two fingerprints agree in bit j and in bit k, for all j and k."""
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            ones = to_bits(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float64)
            both, rows = both + ones.T @ ones, rows + len(ones)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1), pa.int32()),
                                          pa.array(np.append(both.ravel(), rows).astype(np.int64))],
                                         ["cell", "n"])

    counts = dict(prints.select("fingerprint").mapInArrow(together, "cell int, n long")
                  .groupBy("cell").agg(F.sum("n")).collect())
    *both, rows = (counts.get(i, 0) for i in range(BITS * BITS + 1))
    both = np.array(both, dtype=np.float64).reshape(BITS, BITS) / max(1, rows)
    one = np.diag(both)
    only = one[:, None] - both
    return both ** 2 + only ** 2 + only.T ** 2 + (1 - both - only - only.T) ** 2


def deal_bits(agree: np.ndarray, parts: int) -> list[list[int]]:
    """Parts of equal size; each takes the bits that depend most on those it already has."""
    single = np.diag(agree)
    depend = agree / (single[:, None] * single)
    np.fill_diagonal(depend, 0)
    left, out = list(range(BITS)), []
    for part in range(parts):
        own = [max(left, key=lambda b: (depend[b, left].max(), -b))]
        left.remove(own[0])
        while len(own) < (part + 1) * BITS // parts - part * BITS // parts:
            own.append(max(left, key=lambda b: (depend[b, own].mean(), -b)))
            left.remove(own[-1])
        out.append(own)
    return out


def chance_to_agree(agree: np.ndarray, bits: list[int]) -> float:
    """That two fingerprints agree in all ``bits``: each given the one it depends on most."""
    single = np.diag(agree)
    chance = single[bits[0]]
    for i, bit in enumerate(bits[1:], 1):
        chance *= max(agree[bit, b] / single[b] for b in bits[:i])
    return float(chance)


def allot(agree: np.ndarray, rows: int, distance: int, row_cost: float = 1000.0,
          most_keys: int = 256) -> list[tuple[list[int], int]]:
    """Parts of the bits with how many of them may differ, at the least estimated cost.

    For each number of parts, dynamic programming shares ``distance + 1`` units among them; u units
    let u - 1 bits differ. A part's cost are its candidate pairs, and ``row_cost`` for every row sent.
    """
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(2, 2 * distance + 3):
        plans: dict[int, tuple[float, int, list]] = {0: (0.0, 0, [])}
        for bits in deal_bits(agree, parts):
            chance, grown = chance_to_agree(agree, bits), dict(plans)
            for had, (cost, keys, chosen) in plans.items():
                for free in range(min(distance - had, len(bits) - 1) + 1):
                    ways = comb(len(bits), free)
                    pairs = chance ** (1 - free / len(bits)) * rows * rows / 2
                    plan = cost + ways * (pairs + row_cost * rows), keys + ways, [*chosen, (bits, free)]
                    if plan[1] <= most_keys and plan[0] < grown.get(had + free + 1, best)[0]:
                        grown[had + free + 1] = plan
            plans = grown
        if distance + 1 in plans:
            cost, _, chosen = plans[distance + 1]
            best = min(best, (cost, chosen), key=lambda plan: plan[0])
    return best[1]


def near_components(df: DataFrame, stages: Stages, distance: int = 3, words: int = 3, block: int = 2048,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's fingerprint (16 hex digits) and the smallest id that it reaches through links.

    Words are parted by white space, with ASCII letters in lower case. A bit of the fingerprint is 1
    if more than half of the hashes (XXH64) of the text's ``words``-word shingles have it. A shorter text is
    one shingle; one without words, or NULL, has fingerprint 0, which links like any other. Two rows
    are linked if their fingerprints differ in at most ``distance`` bits. Equal fingerprints are
    compared once, and large groups block by block. A row without an id gets the component of its
    fingerprint, NULL if no row with an id has it.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            found = fingerprint_texts(texts, batch.num_rows, words)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))],
                                             ["id", "fingerprint"])

    docs = df.select(df[id_col].cast("long").alias("id"), df[text_col].cast("binary").alias("text"))
    prints = stages.store(docs.mapInArrow(sketch, "id long, fingerprint long"))
    texts = stages.store(prints.filter("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")))

    plan = allot(agreement(texts), texts.count(), distance)
    keys = []
    for part, (bits, free) in enumerate(plan):
        for open_bits in combinations(bits, free):
            mask = sum(1 << b for b in bits if b not in open_bits)
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            keys.append(F.struct(F.lit(len(keys)).alias("part"),
                                 F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("value")))
    seats = texts.select("id", "fingerprint", F.inline(F.array(*keys)))

    def near(values: np.ndarray) -> np.ndarray:
        own = values.astype(np.int64).view(np.uint64)
        return np.stack([np.bitwise_count(own ^ value) <= distance for value in own])

    links = compare_groups(seats, ["part", "value"], near, "fingerprint", block)
    reached = components(stages.store(links.select("id", "root").distinct()), stages)
    classes = texts.join(reached, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("first"))
    return prints.join(classes, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first").alias("component_id"))
