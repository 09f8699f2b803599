"""Join documents whose word n-grams overlap: bands of MinHash values propose, exact sets decide."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlkit.llm.common import Stages, WordCache, text_chunks

WORDS = re.compile(r"\w+")


def hash_words(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def shingles(texts: list[str], size: int, cache: WordCache) -> Iterator[tuple[list[list[str]],
                                                                              np.ndarray, np.ndarray]]:
    """Word lists, hashes of their word n-grams and where each text's hashes begin, by chunks.

    A text of fewer words than ``size`` has one n-gram of all its words, one without words none.
    """
    for part in text_chunks(texts, most_chars=500_000):
        words = [WORDS.findall(text.lower()) for text in texts[part]]
        cache.learn(set().union(*words))
        lengths = np.array([len(own) for own in words])
        flat = np.fromiter((cache[w] for own in words for w in own), np.uint64, int(lengths.sum()))
        flat = np.concatenate([flat, np.zeros(size, np.uint64)])
        owner = np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths)
        at = np.arange(len(owner))
        out = np.zeros(len(owner), np.uint64)
        with np.errstate(over="ignore"):
            for i in range(size):
                inside = at + i < ends[owner]
                out = (out ^ np.where(inside, flat[i:i + len(owner)], 0)) * np.uint64(0x9E3779B97F4A7C15)
                out ^= out >> np.uint64(31)
        starts = ends - lengths
        keep = (at + size <= ends[owner]) | (at == starts[owner])
        counts = np.bincount(owner[keep], minlength=len(words))
        yield words, out[keep], np.concatenate([[0], np.cumsum(counts)])


def forest_depth(trees: int, deepest: int, least: float, recall: float) -> int:
    """Shorten the matched prefix until pairs of similarity ``least`` meet with chance ``recall``."""
    depth = deepest
    while depth > 1 and 1 - (1 - least ** depth) ** trees < recall:
        depth -= 1
    return depth


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it is linked with, directly or not."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label, len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.zeros((len(sets), len(sets)))
    for first in range(0, len(values), 2048):
        here = (column >= first) & (column < first + 2048)
        held = np.zeros((len(sets), min(2048, len(values) - first)), dtype=np.float32)
        held[row[here], column[here] - first] = 1
        out += held @ held.T
    return out


def compare_groups(rows: DataFrame, key: list[str], compare: Callable, value: str, block: int,
                   most_bytes: int = 8_000_000) -> DataFrame:
    """Compare the rows of each key with one another, in blocks of bounded size.

    A key with more than ``block`` rows is cut into blocks by a hash of the id, and every two blocks
    meet in a unit of their own, so no task holds a whole large key. Small units go to Python together,
    about ``most_bytes`` at a time. ``compare`` gets the values of a unit and returns the matrix of links. The result has, for each id and unit, the first id that it
    is linked with, directly or not (``root``), and its number of direct links (``links``). Links
    within a block count once.
    """
    sizes = (rows.groupBy(*key).agg(F.count("*").alias("n"), F.sum(F.octet_length(value)).alias("bytes"))
             .filter("n > 1").withColumn("blocks", F.ceil(F.col("n") / block).cast("int")))
    own, other = F.col("own"), F.col("other")
    dealt = (rows.join(sizes.drop("n", "bytes"), key)
             .withColumn("own", F.pmod(F.xxhash64("id", F.lit(5)), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("unit", F.xxhash64(*key, F.least(own, other), F.greatest(own, other)))
             .withColumn("paired", (F.col("blocks") > 1) & (F.least(own, other) != F.greatest(own, other)))
             .select("unit", "paired", "own", "id", value))

    def each(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["unit", "id"], ignore_index=True)
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        paired, values = table["paired"].to_numpy(), table[value].to_numpy()
        edges = np.flatnonzero(np.diff(table["unit"].to_numpy(), prepend=0, append=0) != 0)
        edges = np.unique(np.concatenate([[0], edges, [len(table)]]))
        out = []
        for first, end in zip(edges[:-1], edges[1:]):
            if end - first < 2:
                continue
            linked = compare(values[first:end])
            np.fill_diagonal(linked, False)
            if paired[first]:
                linked &= own[first:end, None] != own[first:end]
            links = linked.sum(1)
            some = np.flatnonzero(links)
            if len(some):
                out.append((ids[first:end][some], ids[first:end][spanning_links(linked)[some]],
                            links[some]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pd.DataFrame(dict(zip(("id", "root", "links"), columns)))

    tasks = F.pmod("unit", F.lit(portions(sizes, most_bytes)))
    return dealt.groupBy(tasks).applyInPandas(each, "id long, root long, links long")


def portions(sizes: DataFrame, most_bytes: int) -> int:
    """How many portions of ``most_bytes`` the rows of all keys make, once each block has met the others.

    A row counts 200 bytes besides its value.
    """
    total = sizes.agg(F.sum((F.col("bytes") + 200 * F.col("n")) * F.col("blocks"))).first()[0]
    return -(-(total or 1) // most_bytes)


def components(links: DataFrame, stages: Stages) -> DataFrame:
    """The smallest id (``root``) that each linked ``id`` reaches through links (id, root)."""
    pairs = links.filter("id != root").select("id", F.col("root").alias("near")).distinct()
    pairs = stages.store(pairs.union(pairs.select("near", "id")))
    labels = stages.store(pairs.groupBy("id").agg(F.min("near").alias("near")).select(
        "id", F.least("id", "near").alias("root")))
    while True:
        near = (pairs.join(labels.select(F.col("id").alias("near"), "root"), "near")
                .groupBy("id").agg(F.min("root").alias("seen")))
        step = labels.join(near, "id").select(
            "id", F.col("root").alias("was"), F.least("root", "seen").alias("via"))
        jump = labels.select(F.col("id").alias("via"), "root")
        new = stages.store(step.join(jump, "via").select("id", "was", F.least("via", "root").alias("root")))
        if not new.filter("was != root").limit(1).count():
            return new.select("id", "root")
        labels = new.select("id", "root")


def similar_documents(df: DataFrame, stages: Stages, words: int = 5, least: float = 0.8,
                      trees: int = 16, deepest: int = 8, recall: float = 0.999, block: int = 512,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's class of near duplicates and its number of links.

    Two texts are linked if the sets of their ``words``-word n-grams, in lower case and without
    punctuation, have a Jaccard similarity of at least ``least``. Texts with the same words are
    compared once. Texts that share one of ``trees`` bands of MinHash values are proposed. A band has at
    most ``deepest`` hashes, and so few that linked pairs meet with chance ``recall``.
    Groups of proposed texts then have their whole n-gram sets compared, block against block,
    so that even a group of very many near copies is counted exactly without listing its pairs.

    Returns one row per row of ``df``: ``doc_id``; ``class_id``, the smallest id among all documents
    linked directly or through others; ``text_id``, the smallest id with the same words; ``n_copies``
    with the same words, itself included; ``n_links``, the other texts that it is linked with.
    A text without words, or NULL, is its own class. Rows without an id are left out; rows that
    repeat an id with other texts share a class.
    """
    depth = forest_depth(trees, deepest, least, recall)
    factors = np.random.default_rng(3).integers(1, 1 << 63, trees * depth, dtype=np.uint64) | np.uint64(1)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = WordCache(hash_words, most=100_000)
        for batch in batches:
            keys: list[bytes | None] = []
            signs: list[bytes | None] = []
            for own, grams, starts in shingles(batch["text"].tolist(), words, cache):
                keys += [hashlib.blake2b(" ".join(w).encode(), digest_size=16).digest() if w else None
                         for w in own]
                some = np.flatnonzero(np.diff(starts))
                least_hash = np.zeros((len(own), len(factors)), dtype=np.uint32)
                with np.errstate(over="ignore"):
                    for i, factor in enumerate(factors if len(some) else ()):
                        mixed = ((grams * factor) >> np.uint64(32)).astype(np.uint32)
                        least_hash[some, i] = np.minimum.reduceat(mixed, starts[:-1][some])
                signs += [s.tobytes() if w else None for s, w in zip(least_hash, own)]
            yield pd.DataFrame({"id": batch["id"], "words": keys, "signature": signs})

    def texts_of(table: DataFrame) -> Column:
        return F.coalesce(table[text_col], F.lit("")).alias("text")

    docs = df.select(df[id_col].cast("long").alias("id"), texts_of(df)).filter("id is not null")
    prints = stages.store(docs.mapInPandas(sketch, "id long, words binary, signature binary"))
    texts = stages.store(prints.filter("words is not null").groupBy("words").agg(
        F.min("id").alias("id"), F.count("*").alias("n_copies"), F.first("signature").alias("signature")))

    width = 4 * depth
    bands = F.array(*(F.xxhash64(F.lit(tree), F.substring("signature", width * tree + 1, width))
                      for tree in range(trees)))
    seats = texts.select("id", F.explode(bands).alias("prefix"))
    # Few texts share a band with another, so only theirs are joined with their signatures.
    shared = seats.groupBy("prefix").agg(F.count("*").alias("n")).filter("n > 1").select("prefix")
    seats = seats.join(shared, "prefix", "left_semi")
    seats = stages.store(seats.join(texts.select("id", "signature"), "id"))
    # Four standard deviations below ``least``: what agrees on fewer hashes is no candidate.
    enough = least - 4 * (least * (1 - least) / len(factors)) ** 0.5

    def alike(signatures: np.ndarray) -> np.ndarray:
        hashes = np.frombuffer(b"".join(signatures), dtype=np.uint32).reshape(len(signatures), -1)
        same = np.zeros((len(hashes), len(hashes)), dtype=np.int16)
        for column in hashes.T:
            same += column[:, None] == column
        return same >= enough * hashes.shape[1]

    near = compare_groups(seats, ["prefix"], alike, "signature", block)
    groups = components(stages.store(near.select("id", "root").distinct()), stages)

    def gram_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = WordCache(hash_words, most=100_000)
        for batch in batches:
            done = 0
            for own, grams, starts in shingles(batch["text"].tolist(), words, cache):
                some = batch.iloc[done:done + len(own)]
                done += len(own)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(starts[:-1], starts[1:])]
                yield pd.DataFrame({"id": some["id"], "group": some["root"], "grams": sets})

    members = docs.join(groups, "id").groupBy("id", "root").agg(F.min("text").alias("text"))
    sets = stages.store(members.mapInPandas(gram_sets, "id long, group long, grams binary"))

    def overlap(values: np.ndarray) -> np.ndarray:
        own = [np.frombuffer(v, dtype=np.uint64) for v in values]
        common, size = common_counts(own), np.array([len(s) for s in own])
        return common >= least * (size[:, None] + size - common) - 1e-9

    links = stages.store(compare_groups(sets, ["group"], overlap, "grams", block))
    classes = components(links.select("id", "root"), stages)
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    known = (texts.select("words", F.col("id").alias("text_id"), "n_copies")
             .join(classes.select(F.col("id").alias("text_id"), "root"), "text_id", "left")
             .join(counts.select(F.col("id").alias("text_id"), "n_links"), "text_id", "left"))
    return prints.select("id", "words").join(known, "words", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("root", "text_id", "id").alias("class_id"),
        F.coalesce("text_id", "id").alias("text_id"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
