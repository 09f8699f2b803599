"""Score documents by the probability of all ways to build their words from subword pieces."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlkit.llm.byte_words import word_lists
from etlkit.llm.common import Stages

#: Stands for the end of a text among its words; white space is never part of a word.
END = "\n"
WORD_START = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)


@dataclass
class Pieces:
    """Vocabulary pieces with their log probabilities, found by the hash of their characters.

    A character that no piece covers has the probability of one unseen character.
    """

    names: list[str]
    scores: np.ndarray
    unknown: float

    def __post_init__(self) -> None:
        prefixes: dict[int, int] = {}
        for number, piece in enumerate(self.names):
            h = np.uint64(0)
            with np.errstate(over="ignore"):
                for i, code in enumerate(codes(piece)):
                    h = (h + code + np.uint64(1)) * BASE
                    if i + 1 < len(piece):
                        prefixes.setdefault(int(h), -1)
            prefixes[int(h)] = number
        order = sorted(prefixes)
        self.hashes = np.array(order or [0], dtype=np.uint64)
        self.numbers = np.array([prefixes[h] for h in order] or [-1])

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """The pieces of a vocabulary that can occur in text without capitals A to Z.

        Scores start from the pieces' lengths alone, so that at first all segmentations count alike.
        """
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        names = [n for n in names if n.strip(WORD_START) or n == WORD_START]
        names = [n for n in names if not any("A" <= c <= "Z" for c in n)]
        return cls(names, np.array([-4.0 * len(n) for n in names]), -20.0)

    def edges(self, text: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Matches in texts of equal length: start, end, the rows and the piece numbers."""
        for start in range(text.shape[1]):
            rows = np.arange(len(text))
            h = np.zeros(len(text), dtype=np.uint64)
            for end in range(start + 1, text.shape[1] + 1):
                with np.errstate(over="ignore"):
                    h = (h + text[rows, end - 1] + np.uint64(1)) * BASE
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                alive = self.hashes[at] == h
                numbers = np.where(alive, self.numbers[at], -1)
                if end == start + 1:
                    yield start, end, rows, numbers
                elif (numbers >= 0).any():
                    yield start, end, rows[numbers >= 0], numbers[numbers >= 0]
                rows, h = rows[alive], h[alive]
                if not len(rows):
                    break

    def forward(self, text: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Log probability of every prefix, summed over all segmentations."""
        total = np.full((len(text), text.shape[1] + 1), -np.inf)
        total[:, 0] = 0
        for start, end, rows, numbers in self.edges(text):
            score = np.where(numbers >= 0, self.scores[numbers], self.unknown)
            total[rows, end] = np.logaddexp(total[rows, end], total[rows, start] + score)
            if keep is not None:
                keep.append((start, end, rows, numbers, score))
        return total

    def expected(self, text: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations weighted by their probability."""
        kept: list = []
        before = self.forward(text, kept)
        after = np.full(before.shape, -np.inf)
        after[:, -1] = 0
        uses = np.zeros(len(self.names) + 1)
        for start, end, rows, numbers, score in reversed(kept):
            rest = score + after[rows, end]
            after[rows, start] = np.logaddexp(after[rows, start], rest)
            share = np.exp(before[rows, start] + rest - before[rows, -1])
            uses += np.bincount(numbers, share, minlength=len(uses)) if (numbers >= 0).all() else \
                np.bincount(np.where(numbers < 0, len(self.names), numbers), share, minlength=len(uses))
        return uses


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and characters of words of equal length, each with the mark of a word's start."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        for first in range(0, len(at), max(1, 2_000_000 // int(length))):
            some = at[first:first + max(1, 2_000_000 // int(length))]
            text = codes("".join(WORD_START + words[i] for i in some))
            yield some, text.reshape(len(some), length + 1)


def gathered(batches: Iterator[pd.DataFrame], rows: int = 60_000) -> Iterator[pd.DataFrame]:
    """Join small batches, so that array work pays."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def refine(words: DataFrame, pieces: Pieces) -> Pieces:
    """One step of expectation maximisation over the distinct words of ``words``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses = np.zeros(len(pieces.names) + 1)
        for batch in gathered(batches):
            for _, text in by_length(batch["word"].tolist()):
                uses += pieces.expected(text)
        some = np.flatnonzero(uses)
        yield pd.DataFrame({"piece": some, "uses": uses[some]})

    # One row per piece of the vocabulary at most.
    found = (words.select("word").mapInPandas(count, "piece long, uses double")
             .groupBy("piece").agg(F.sum("uses").alias("uses")).collect())
    uses = np.full(len(pieces.names) + 1, 0.01)
    for row in found:
        uses[row["piece"]] += row["uses"]
    scores = np.log(uses / uses.sum())
    return Pieces(pieces.names, scores[:-1], float(scores[-1] - np.log(0x110000)))


def words_of(text: Column) -> Column:
    """Words between ASCII white space, with A to Z in lower case, and the end."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.regexp_extract_all(lower, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)),
                    F.array(F.lit(END)))


def score_documents(df: DataFrame, learn: Column, vocabulary: str, stages: Stages, steps: int = 3,
                    discount: float = 0.5, most_frequent: int = 300_000,
                    text_col: str = "text") -> DataFrame:
    """Log10 probability of each text under a subword lattice, beside that of plain word counts.

    The rows where ``learn`` holds teach the model. A word's probability is the sum over all its
    segmentations: into pieces of ``vocabulary``, whose scores are fitted to the distinct training
    words in ``steps`` steps, and into itself as one piece where training has it. Known words give up
    ``discount`` of each count for the pieces, so the probabilities of all words add up to at most 1.

    Returns the columns of ``df`` but the text and those named like the new ones, with ``n_tokens`` (words and the end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (add-one word counts) and ``score``. NULL counts
    as an empty text, which has only its end. Each row is scored by itself, repeated ones too.

    Words are counted over all rows. The word table meets the texts in two parts: words that make up
    at least 1 in ``most_frequent`` tokens, so at most that many, are summed where the text is read; only
    the rest are sent and joined.
    """
    tokens = df.select(learn.cast("long").alias("learn"), F.explode(words_of(F.col(text_col))).alias("word"))
    counts = stages.store(tokens.groupBy("word").agg(F.count("*").alias("n"), F.sum("learn").alias("c")))
    n_all, n, v, ends = counts.agg(
        F.sum("n"), F.sum("c"), F.count(F.when(F.col("c") > 0, 1)),
        F.sum(F.when(F.col("word") == END, F.col("c")))).first()
    n_all, n, ends = n_all or 0, n or 0, ends or 0

    pieces = Pieces.load(vocabulary)
    known = counts.filter((F.col("c") > 0) & (F.col("word") != END))
    for _ in range(steps):
        pieces = refine(known, pieces)
    in_words, kinds = n - ends, v - (ends > 0)
    end_score = np.log10((ends + 0.5) / (n + 1))
    word_score = np.log10((in_words + 0.5) / (n + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in gathered(batches):
            words, c = batch["word"].tolist(), batch["c"].to_numpy()
            spelled = np.zeros(len(words))
            for at, text in by_length(words):
                spelled[at] = pieces.forward(text)[:, -1]
            total = max(in_words, 1)
            left = discount * kinds / total if in_words else 1.0
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(c - discount, 0) / total)
            both = np.logaddexp(whole, spelled + np.log(left)) / np.log(10) + word_score
            both[[w == END for w in words]] = end_score
            yield batch.assign(score=both)

    table = stages.store(counts.mapInPandas(score, "word string, n long, c long, score double"))
    table = table.select("word", "n", (F.col("c") > 0).cast("long").alias("seen"),
                         F.log10(F.col("c") + 1).alias("base"), "score")
    often = F.col("n") >= max(1, n_all / most_frequent)
    # At most ``most_frequent`` rows.
    frequent = table.filter(often).drop("n").toPandas()
    places = {word.encode(): i for i, word in enumerate(frequent["word"])}
    values = np.vstack([frequent[["seen", "base", "score"]].to_numpy(dtype=float), np.zeros(3)])

    @F.pandas_udf("n_tokens long, seen double, base double, score double, rare array<string>")
    def add_frequent(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            n_tokens, total, rare = 0, np.zeros(3), []
            for words in (*word_lists((text or b"").lower()), [END.encode()]):
                at = [places.get(word, -1) for word in words]
                rare += [word.decode() for word, i in zip(words, at) if i < 0]
                n_tokens += len(words)
                total += values[at].sum(axis=0)
            out.append((n_tokens, *total, rare))
        return pd.DataFrame(out, columns=["n_tokens", "seen", "base", "score", "rare"])

    added = {text_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"}
    kept = [c for c in df.columns if c not in added]
    rows = stages.store(df.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("key"),
                                  add_frequent(F.col(text_col).cast("binary")).alias("own")))
    rare = (rows.select("key", F.explode("own.rare").alias("word")).join(table.filter(~often), "word")
            .groupBy("key").agg(*(F.sum(c).alias(c) for c in ("seen", "base", "score"))))

    def total(name: str) -> Column:
        return F.col(f"own.{name}") + F.coalesce(rare[name], F.lit(0.0))

    return rows.join(rare, "key", "left").select(
        "row.*", F.col("own.n_tokens").alias("n_tokens"), total("seen").cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (total("base") - F.col("own.n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        total("score").alias("score"))
