"""Pack tokenized examples into training sequences under several limits at once."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlkit.llm.common import WordCache, text_chunks

PIECES = ("doc_id long, start long, length long, doc_tokens long, loss_tokens long, "
          "sequence_id long, offset long, token_ids binary")


#: Where lower case or a space before a comma or full stop could change a text's ids: punctuation in
#: runs, special tokens, and letters whose lower case depends on their neighbours.
DELICATE = re.compile("[|.,\u0130-\U0010ffff]"
                      "(?:(?<=[^\\w \n][|.,])|(?<=_[.,])|(?<=[\u0130-\U0010ffff]))")


#: Letters in lower case, which the tokenizer neither rewrites nor splits, then perhaps marks, which it
#: takes off as one piece.
PLAIN_WORD = re.compile("([a-zß-öø-ÿа-яё]+)([!-/:-@\\[-`{-~]*)")
WORD_END = "</w>"


@cache
def word_encoder(tokenizer_file: str) -> WordCache:
    """Ids of space-free words as little-endian 32-bit integers.

    Plain words skip what the tokenizer does before it merges and go through it many at a time:
    only the last id of a word, and of the marks after it, stands for a piece that ends in ``WORD_END``.

    Spark runs a task per core, so the tokenizer gets no threads of its own, each of which would hold memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, normalizers, pre_tokenizers
    tokenizer, merger = (Tokenizer.from_file(tokenizer_file) for _ in range(2))
    merger.normalizer = normalizers.Sequence([])
    merger.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    ends = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    ends[[i for piece, i in tokenizer.get_vocab().items() if piece.endswith(WORD_END)]] = True

    def encode(words: list[str]) -> list[bytes]:
        plain = [(i, *match.groups()) for i, match in enumerate(map(PLAIN_WORD.fullmatch, words))
                 if match] if ends.any() else []
        out: list = [None] * len(words)
        for first in range(0, len(plain), 10_000):
            some = plain[first:first + 10_000]
            lines = [" ".join(f"{letters} {marks}" for _, letters, marks in some[at:at + 100])
                     for at in range(0, len(some), 100)]
            ids = np.concatenate([np.array(e.ids, dtype="<u4")
                                  for e in merger.encode_batch_fast(lines, add_special_tokens=False)])
            last = np.cumsum([2 if marks else 1 for _, _, marks in some]) - 1
            data, edges = ids.tobytes(), [0, *(4 * np.flatnonzero(ends[ids])[last] + 4).tolist()]
            for (i, _, _), start, end in zip(some, edges[:-1], edges[1:], strict=True):
                out[i] = data[start:end]
        others = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(others, tokenizer.encode_batch_fast([words[i] for i in others],
                                                            add_special_tokens=False)):
            out[i] = struct.pack(f"<{len(e)}I", *e.ids)
        return out
    return WordCache(encode, most=200_000)


def spaced_words(text: str) -> str:
    """The text, with the same ids, made ready to be cut at spaces into few different words.

    Merging new words is the slow part. So case and a comma or full stop at a word's end, which the
    tokenizer would take off itself, are taken off first where that is safe.
    """
    if not DELICATE.search(text):
        text = f"{text} ".lower().replace("\n", " ").replace(". ", " . ").replace(", ", " , ")
    return text


def encode_texts(texts: list[str], tokenizer_file: str) -> Iterator[bytes]:
    """Token ids of each text, four bytes each. A slice of texts looks up each distinct word once."""
    words = word_encoder(tokenizer_file)
    for part in text_chunks(texts, most_chars=1_000_000):
        # The tokenizer drops white space before it merges, so texts can be cut at spaces.
        split = pc.split_pattern(pa.array(map(spaced_words, texts[part]), pa.large_string()), " ")
        places = split.values.dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        words.learn(distinct)
        ids = pa.array(map(words.__getitem__, distinct), pa.large_binary()).take(places.indices)
        joined = pc.binary_join(type(split).from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary()))
        yield from joined.to_pylist()


class SequencePacker:
    """Fills one sequence after another from a bounded pool of waiting examples.

    An example needs tokens, one segment and loss-bearing tokens. Of the examples that fit, the one
    whose needs have the largest dot product with what is left of the limits goes next. Where none
    fits whole, the best one is cut to fill the gap; its rest waits on.

    A sequence is started once more than ``pool`` examples wait that can fill it, or so many that its
    segments run out first.
    """

    def __init__(self, tokens: int, segments: int, loss_tokens: int, pool: int = 256):
        self.limits = np.array([tokens, segments, loss_tokens], dtype=float)
        self.pool = pool
        self.waiting: list[list] = []
        self.needs = np.zeros((pool + segments + 2, 3))
        self.tokens = 0

    def add(self, doc: int, ids: bytes, prompt_tokens: int) -> Iterator[tuple]:
        """Take an example; yield the pieces of every sequence that became full."""
        example = [doc, ids, prompt_tokens, 0]
        self.needs[len(self.waiting)] = self._need(example)
        self.waiting.append(example)
        self.tokens += len(ids) // 4
        while (self.tokens >= self.limits[0] and len(self.waiting) > self.pool
               or len(self.waiting) > self.pool + self.limits[1]
               or self.tokens > self.pool * self.limits[0]):
            yield self._fill()

    def finish(self) -> Iterator[tuple]:
        while self.waiting:
            yield self._fill()

    def _need(self, example: list) -> list[int]:
        _, ids, prompt, start = example
        total = len(ids) // 4
        return [total - start, 1, total - max(start, prompt)]

    def _fill(self) -> list[tuple]:
        left, pieces, offset = self.limits.copy(), [], 0
        while self.waiting and left.min() > 0:
            needs = self.needs[:len(self.waiting)]
            value = needs @ (left / self.limits ** 2)
            fits = (needs <= left).all(axis=1)
            at = int(np.argmax(np.where(fits, value, -1.0) if fits.any() else value))
            doc, ids, prompt, start = example = self.waiting[at]
            length = int(min(needs[at, 0], left[0], max(0, prompt - start) + left[2]))
            loss = max(0, start + length - max(start, prompt))
            pieces.append((doc, start, length, len(ids) // 4, loss, offset,
                           ids[4 * start:4 * (start + length)]))
            left -= (length, 1, loss)
            offset += length
            example[3] += length
            self.tokens -= length
            if example[3] * 4 == len(ids):
                needs[at], self.waiting[at] = needs[-1], self.waiting[-1]
                self.waiting.pop()
            else:
                needs[at] = self._need(example)
        return pieces


def pack_examples(df: DataFrame, tokenizer_file: str, end_id: int, tokens: int = 4096,
                  segments: int = 1024, loss_tokens: int | None = None, id_col: str = "doc_id",
                  text_col: str = "text", prompt: Column | None = None, keep_words: bool = True) -> DataFrame:
    """Tokenize examples and pack them into sequences of at most ``tokens`` tokens.

    A sequence also holds at most ``segments`` pieces and ``loss_tokens`` tokens that bear loss
    (default: as many as tokens). An example is its ``prompt``, whose tokens bear none, then its
    text and ``end_id``. NULL counts as empty, so every row gives at least one token; repeated rows
    are packed as often as they occur; an empty table gives no sequence; other columns are ignored.

    Each scan task packs its own rows, without a shuffle, and leaves at most one sequence partly
    filled. Only a bounded pool of examples is in memory. Sequence ids are unique, not dense.

    Python workers outlive their tasks. With ``keep_words`` they keep encoded words for the next task,
    which saves time; without it they leave the memory to other jobs of the application.
    """
    limits = tokens, segments, tokens if loss_tokens is None else loss_tokens

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], dtype="<u4").tobytes()
        packer = SequencePacker(*limits)
        sequence = TaskContext.get().partitionId() << 32

        def rows(sequences: list[list[tuple]]) -> pd.DataFrame:
            nonlocal sequence
            out = []
            for pieces in sequences:
                out += [(*p[:5], sequence, *p[5:]) for p in pieces]
                sequence += 1
            return pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            full: list[list[tuple]] = []
            prompts = encode_texts(batch["prompt"].tolist(), tokenizer_file)
            texts = encode_texts(batch["text"].tolist(), tokenizer_file)
            for doc, before, ids in zip(batch["doc_id"].tolist(), prompts, texts):
                full.extend(packer.add(doc, before + ids + end, len(before) // 4))
                if len(full) >= 100:
                    yield rows(full)
                    full = []
            yield rows(full)
        yield rows(list(packer.finish()))
        if not keep_words:
            word_encoder(tokenizer_file).clear()

    examples = df.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                         F.coalesce(F.lit("") if prompt is None else prompt, F.lit("")).alias("prompt"))
    return examples.mapInPandas(pack, PIECES)
