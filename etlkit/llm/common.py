"""Helpers that several operators share: stored stages, bounded batches, cached word encodings."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterator

from pyspark.sql import DataFrame, SparkSession

from etlkit.session import run_dir


class Stages:
    """Intermediate tables of one run, written to the folder that the whole cluster shares.

    A stored table cuts the lineage: a lost executor costs at most the stage that was running.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)
        self.count = 0

    def store(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = os.path.join(self.folder, f"stage-{self.count:03d}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def text_chunks(texts: list[str], most_chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of ``texts`` of about ``most_chars`` characters; a longer text gets its own slice."""
    first = total = 0
    for i, text in enumerate(texts):
        if i > first and total + len(text) > most_chars:
            yield slice(first, i)
            first, total = i, 0
        total += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


class WordCache(dict):
    """What ``encode`` returns for each distinct word, kept between documents of a task.

    ``encode`` takes a list of words. At ``most`` words the cache keeps only those needed next,
    so that its memory stays bounded however many different words a corpus has.
    """

    def __init__(self, encode: Callable[[list[str]], list], most: int = 400_000):
        super().__init__()
        self.encode = encode
        self.most = most

    def __missing__(self, word: str):
        self[word] = value = self.encode([word])[0]
        return value

    def learn(self, words: Collection[str]) -> None:
        """Encode what is new among the distinct ``words`` in one go."""
        if len(self) > self.most:
            needed = {w: self[w] for w in words if w in self}
            self.clear()
            self.update(needed)
        if missing := [w for w in words if w not in self]:
            self.update(zip(missing, self.encode(missing)))
