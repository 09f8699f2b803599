"""Token counts that follow edits: only what an edit touches is encoded again."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlkit.llm.common import WordCache, text_chunks

#: Unicode white space, as the tokenizer's split pattern sees it.
SPACE = r"\t-\r \x85\xa0  -     　"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

COUNTS = "doc_id long, n_tokens long, n_edits long, edited_tokens long, encoded_chars long"


@cache
def word_counter(tokenizer_file: str) -> WordCache:
    """Token counts of words with the white space before them.

    The split pattern never joins a word to the white space after it, so counts of such words add
    up to the count of the text, whatever stands around them.
    """
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return WordCache(lambda words: [len(e.ids) for e in tokenizer.encode_batch_fast(
        words, add_special_tokens=False)])


class CountTree:
    """A text in leaves of whole words, under a binary tree of character and token sums."""

    def __init__(self, text: str, words: WordCache, leaf_chars: int = 512):
        self.words, self.leaf_chars, self.encoded = words, leaf_chars, 0
        self.leaves = self._cut(text)
        self.size = 1 << max(0, (len(self.leaves) - 1).bit_length())
        self.sums = [(0, 0)] * (2 * self.size)
        for i, leaf in enumerate(self.leaves):
            self.sums[self.size + i] = (len(leaf), self._count(leaf))
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``.

        The leaves of the characters just before and after take part, since a word may now reach
        across an edge of the edit.
        """
        first, before = self._leaf_at(max(0, start - 1))
        last, until = self._leaf_at(max(0, min(end, self.sums[1][0] - 1)))
        old = "".join(self.leaves[first:last + 1])
        new = old[:start - before] + text + old[end - before:]
        for i in range(first, last + 1):
            self._set(i, new if i == first else "")

    def _set(self, i: int, leaf: str) -> None:
        self.leaves[i] = leaf
        i += self.size
        self.sums[i] = (len(leaf), self._count(leaf))
        while i > 1:
            i //= 2
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        (a, b), (c, d) = self.sums[2 * i], self.sums[2 * i + 1]
        self.sums[i] = (a + c, b + d)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        i, before = 1, 0
        while i < self.size:
            i *= 2
            if position >= before + self.sums[i][0] and self.sums[i + 1][0]:
                before += self.sums[i][0]
                i += 1
        return i - self.size, before

    def _count(self, text: str) -> int:
        words = WORDS.findall(text)
        self.words.learn(set(words))
        self.encoded += len(text)
        return sum(map(self.words.__getitem__, words))

    def _cut(self, text: str) -> list[str]:
        leaves, first = [], 0
        edge = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
        while found := edge.search(text, first + self.leaf_chars):
            leaves.append(text[first:found.start()])
            first = found.start()
        return [*leaves, text[first:]]


def count_with_edits(df: DataFrame, tokenizer_file: str, edits: Column, id_col: str = "doc_id",
                     text_col: str = "text", leaf_chars: int = 512) -> DataFrame:
    """Token counts of each text before and after its edits.

    ``edits`` is an array of (start, end, text): code points of the original text, end exclusive,
    sorted and without overlap. ``encoded_chars`` says how many characters the edits made it encode
    again. NULL text counts as empty, NULL edits as none; repeated rows give repeated results, and
    other columns are ignored. Each row is worked on by itself, without a shuffle.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_counter(tokenizer_file)
        for batch in batches:
            out = []
            texts, ids, edited = (batch[c].tolist() for c in ("text", "doc_id", "edits"))
            for part in text_chunks(texts):
                split = [WORDS.findall(text) for text in texts[part]]
                words.learn(set().union(*split))
                for doc, text, changes, own in zip(ids[part], texts[part], edited[part], split):
                    n = after = sum(map(words.__getitem__, own))
                    again = 0
                    if len(changes):
                        tree = CountTree(text, words, leaf_chars)
                        built = tree.encoded
                        for change in reversed(changes):
                            tree.replace(change["start"], change["end"], change["text"])
                        after, again = tree.tokens, tree.encoded - built
                    out.append((doc, n, len(changes), after, again))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in COUNTS.split(", ")])

    none = F.array().cast("array<struct<start:int,end:int,text:string>>")
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                     F.coalesce(edits.cast("array<struct<start:int,end:int,text:string>>"),
                                none).alias("edits"))
    return rows.mapInPandas(count, COUNTS)
