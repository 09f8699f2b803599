"""Language identification by Bloom filters that hold every language's frequent n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
NO_LETTER = re.compile(r"[\W\d_]")


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def slices(texts: list[str], most: int = 250_000) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts in groups of about ``most`` characters, each with its position. Long ones are cut between words."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            gap = NO_LETTER.search(text, start + most)
            end = gap.start() if gap else len(text)
            owners.append(i)
            parts.append(text[start:end])
            size += end - start
            start = end
            if size >= most:
                yield np.array(owners), parts
                owners, parts, size = [], [], 0
    if parts:
        yield np.array(owners), parts


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lower-cased trigrams around each letter, and the text that each belongs to.

    What is no letter counts as a space, so a trigram may hold the start or end of a word.
    """
    lower = [text.lower() for text in texts]
    codes = np.frombuffer(f" {' '.join(lower)} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    is_letter = letters()[codes]
    codes = np.where(is_letter, codes, 0).astype(np.int64)
    at = np.flatnonzero(is_letter)
    keys = (codes[at - 1] << 42) | (codes[at] << 21) | codes[at + 1]
    ends = np.cumsum([len(text) + 1 for text in lower])
    return keys, np.searchsorted(ends, at, side="left")


def slots(keys: np.ndarray, size: int, hashes: int) -> np.ndarray:
    """The places of each key in a filter: one row per hash function."""
    out = []
    with np.errstate(over="ignore"):
        for i in range(hashes):
            x = (keys.astype(np.uint64) + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            out.append((x >> np.uint64(32)) % np.uint64(size))
    return np.stack(out).astype(np.int64)


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters: a row per slot, with one bit for each language."""

    languages: list[str]
    rows: np.ndarray
    hashes: int

    @classmethod
    def build(cls, grams: dict[str, list[int]], hashes: int = 3) -> LanguageFilters:
        size = max(1024, 16 * max(map(len, grams.values()), default=0))
        languages = sorted(grams)
        rows = np.zeros((size, (len(languages) + 7) // 8), dtype=np.uint8)
        for i, language in enumerate(languages):
            places = slots(np.array(grams[language], dtype=np.int64), size, hashes)
            rows[np.unique(places), i // 8] |= np.uint8(1 << i % 8)
        return cls(languages, rows, hashes)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and score of each text; ties go to the first name in order."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        total = np.zeros(len(texts))
        hits = np.zeros((len(self.languages), len(texts)))
        for owners, parts in slices(texts):
            keys, part = trigrams(parts)
            owner = owners[part]
            total += np.bincount(owner, minlength=len(texts))
            places = slots(keys, len(self.rows), self.hashes)
            held = self.rows[places[0]]
            for more in places[1:]:
                held &= self.rows[more]
            for i in range(len(self.languages)):
                own = (held[:, i // 8] & np.uint8(1 << i % 8)) > 0
                hits[i] += np.bincount(owner, own, minlength=len(texts))
        bits = np.unpackbits(self.rows, axis=1, bitorder="little")[:, :len(self.languages)]
        false = bits.mean(axis=0)[:, None] ** self.hashes
        share = (hits / np.maximum(total, 1) - false) / (1 - false)
        best = share.argmax(axis=0)
        score = np.clip(share.max(axis=0), 0, 1)
        return [(self.languages[b], float(s)) if n else (UNKNOWN, 0.0)
                for b, s, n in zip(best, score, total)]


def learn_filters(df: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  least_rate: float = 2e-5, least_share: float = 0.6) -> LanguageFilters:
    """Learn the filters from every row that has a text and a language.

    A language's filter takes each trigram that makes up at least ``least_rate`` of the language's
    trigrams, and whose rate is at least ``least_share`` of its highest rate in any language. So no
    filter holds more than ``1 / least_rate`` trigrams, whatever the size of the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang", sort=False)["text"]:
                for _, parts in slices(own.tolist(), most=500_000):
                    grams, n = np.unique(trigrams(parts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    rows = df.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = (rows.mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    kept = (counts.join(totals, "lang").withColumn("rate", rate)
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .filter((F.col("rate") >= least_rate)
                    & (F.col("rate") >= least_share * F.col("highest"))))
    grams: dict[str, list[int]] = {}
    for row in kept.select("lang", "gram").collect():
        grams.setdefault(row["lang"], []).append(row["gram"])
    return LanguageFilters.build(grams)


def identify_language(df: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row, judged by its whole text.

    The score is the share of the text's trigrams that the language's filter holds, less those that
    it would seem to hold by chance. A NULL text, or one without a letter, gives ``und`` and 0.
    Existing columns keep their names and values; those named like the new ones are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(filters.predict(texts.fillna("").tolist()), columns=["lang_pred", "score"])

    found = df.withColumn("__language", predict(F.col(text_col)))
    return found.withColumns({c: F.col(f"__language.{c}") for c in ("lang_pred", "score")}
                             ).drop("__language")


def bucket(column: Column, of: int) -> Column:
    """A stable bucket of an id, to set rows aside for a fair trial."""
    return F.crc32(column.cast("string").cast("binary")) % of
