"""Exact token counts of every prefix of a text.

Subword pieces never run past the end of a word, so the count of a prefix that ends with
a word is the count of the prefix before it plus that word's own. Inside a word, the
last piece of each prefix follows from those of shorter prefixes. Every text's table of
counts at the ends of its words is returned with it, so questions about truncation and
budgets need no further encoding.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F, types as T
from sentencepiece import SentencePieceProcessor

from lodgeflow.llm.batches import text_runs, with_fields
from lodgeflow.llm.word_cache import WordCache

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"  # stands for a space inside pieces
SPACED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
COUNTS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
                       T.StructField("over_limit", T.BooleanType()), T.StructField("fitting_chars", T.LongType()),
                       T.StructField("prefix_chars", T.ArrayType(T.IntegerType())), T.StructField("prefix_tokens", T.ArrayType(T.IntegerType()))])


class PrefixCounter:
    """Token counts for a BPE model of the sentencepiece library."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.pieces = {self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                       if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.longest = max(map(len, self.pieces))
        self.words = WordCache(self._counts)
        self.follows = lru_cache(100_000)(self._follows)

    def split(self, text: str) -> list[str]:
        """Words without the one space before each; more spaces stay with the word after them."""
        parts = text.replace(" ", SPACE).split(SPACE) if text else []
        return parts if "" not in parts else [w[1:] for w in SPACED_WORD.findall(SPACE + text.replace(" ", SPACE))] if text else []

    def _counts(self, words: list[str]) -> list[int]:
        """Encoding adds the space that a word begins with, but not to an empty string."""
        return [len(ids) or 1 for ids in self.model.encode([w.replace(SPACE, " ") for w in words], num_threads=1)]

    def _follows(self, left: str, right: str) -> bool:
        """Whether encoding keeps the two pieces apart; a line break keeps the added space away from them."""
        return self.model.encode("\n" + left + right, out_type=str)[2:] == [left, right]

    def within_word(self, word: str) -> list[int]:
        """Counts of all prefixes of one word, the empty one first.

        The last piece of a prefix is the one that the last piece before it can precede.
        """
        counts, last = [0], [""]
        for end in range(1, len(word) + 1):
            for begin in range(max(0, end - self.longest), end):
                piece = word[begin:end]
                if piece in self.pieces and (not begin or not last[begin] or self.follows(last[begin], piece)):
                    counts.append(counts[begin] + 1)
                    last.append(piece)
                    break
            else:  # a character without a piece is written as its bytes
                counts.append(counts[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass")))
                last.append("")
        return counts

    def tables(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, (characters, tokens) up to the end of each word, from the empty prefix on."""
        split = [self.split(t) for t in texts]
        self.words.learn(split)
        found = []
        for words in split:
            chars = np.cumsum([0, *map(len, words)], dtype=np.int32)
            chars[1:] += np.arange(len(words), dtype=np.int32)  # the spaces between words
            found.append((chars, np.cumsum([0, *map(self.words.__getitem__, words)], dtype=np.int32)))
        return found

    def fitting(self, text: str, limit: int, table: tuple[np.ndarray, np.ndarray]) -> int:
        """Characters of the longest prefix that has at most ``limit`` tokens."""
        chars, tokens = table
        # A longer prefix can have fewer tokens, but only inside the same word.
        word = int(np.searchsorted(tokens, limit, side="right")) - 1
        if word == len(tokens) - 1:
            return len(text)
        at = int(chars[word])
        inside = self.within_word(SPACE + text[at + (word > 0):int(chars[word + 1])].replace(" ", SPACE))
        best = max(i for i, n in enumerate(inside) if tokens[word] + n <= limit)
        return max(at, at + best - (word == 0))


def add_token_counts(docs: DataFrame, model_file: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add token counts of every whole text, without begin, end or other added tokens.

    ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more tokens than ``limit``) and
    ``fitting_chars``, the length of the longest prefix within the limit. ``prefix_chars`` and
    ``prefix_tokens`` are the table that these come from: the length and the tokens of the empty
    prefix and of each one that ends with a word. Null counts as the empty text. Columns of
    these names are replaced, all others kept.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    @F.pandas_udf(COUNTS)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(model)
        for texts in batches:
            rows = []
            for run in text_runs(texts):
                for t, table in zip(run, counter.tables(run), strict=True):
                    n = int(table[1][-1])
                    rows.append((len(t.encode("utf-8", "surrogatepass")), n, n > limit, counter.fitting(t, limit, table), *table))
            yield pd.DataFrame(rows, columns=COUNTS.names)

    return with_fields(docs, count(F.col(text)), COUNTS)


def chars_within(limit: int) -> Column:
    """Length of the longest prefix that ends with a word and has at most ``limit`` tokens, from the stored table."""
    return F.element_at("prefix_chars", F.size(F.filter("prefix_tokens", lambda n: n <= limit)))
