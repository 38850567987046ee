"""Aligns the tokens of two tokenizers: which tokens of one cover the same text as which of the other.

Tokenizer A is a byte-level one of the tokenizers library, B a model of the sentencepiece
library; both read a text with a space before it. The character offsets that the libraries
give are coarse cuts. Where tokens end inside a character, its decoded bytes place the cut.

Neither tokenizer has tokens that run from one word over a space into the next, so a
different word is aligned once and its alignment used for all its occurrences.
"""

from __future__ import annotations

import gc
import os
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F, types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodgeflow.llm.batches import text_runs, with_fields
from lodgeflow.llm.byte_level import WordEncoder, byte_of_character
from lodgeflow.llm.word_cache import WordCache, held_by_worker
from lodgeflow.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_CUT = re.compile(r"(?<=\S) ")
MOST_WORDS = 500_000  # to keep aligned; about 350 bytes each
WORDS_AT_ONCE = 5_000
PIECE_CHARS = 1_000_000  # a text is aligned in pieces of about this length
FREQUENT = 100_000  # a pair is frequent if it has more than this fraction (1 / FREQUENT) of all links
ALIGNMENT = T.StructType([T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")] + [
    T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.LongType())),
    T.StructField("times", T.ArrayType(T.IntegerType()))])


def cut_words(text: str) -> Iterator[list[str]]:
    """The words of a text, without the space before each, in lists of limited size; further white space stays with a word."""
    at = 0
    while at <= len(text):
        cut = WORD_CUT.search(text, at + PIECE_CHARS)
        words = WORD_CUT.split(text[at:cut.start() if cut else len(text)])
        at = cut.end() if cut else len(text) + 1
        if at == len(text):  # sentencepiece gives an empty text no tokens, so a last space stays with the word before it
            words[-1], at = words[-1] + " ", at + 1
        elif not cut and words[-1] == "" and len(words) > 1:
            words[-2:] = [words[-2] + " "]
        yield words


class Vocabulary:
    """Decoded bytes of each id, and the id as text before a comma and before the sign that ends its side of a group."""

    def __init__(self, token_bytes: list[bytes], end: str):
        self.sizes = np.array([len(t) for t in token_bytes])
        self.token_bytes = np.array([*token_bytes, None], object)[:-1]
        self.text = np.array([[f"{i}," for i in range(len(token_bytes))], [f"{i}{end}" for i in range(len(token_bytes))]], object)


class Aligner:
    """Aligns words: counts of tokens of A and B and of groups, the groups as text, and linked id pairs as raw 64-bit numbers."""

    def __init__(self, a_json: str, b_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(a_json)
        tokenizer.encode_special_tokens = True
        self.encoder = WordEncoder(tokenizer)
        self.b = SentencePieceProcessor(model_proto=b_model)
        byte = byte_of_character()
        a_tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.in_a = Vocabulary([bytes(byte.get(c, 0) for c in t or "") for t in a_tokens], "|")
        self.in_b = Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))], ";")
        self.words = WordCache(self.align_words, MOST_WORDS)

    def align_words(self, words: list[str]) -> Iterator[tuple[int, int, int, str, bytes] | None]:
        """The alignment of each word; None where a tokenizer doesn't keep its bytes."""
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at:at + WORDS_AT_ONCE]
            a_ids, a_ends = self.encoder.spans(part)
            b_ids, b_ends = [[]] * len(part), [[]] * len(part)
            for plain in (True, False):  # offsets serve words in ASCII only, and cost more than the ids
                own = [i for i, w in enumerate(part) if w.isascii() == plain]
                tokens = self.b.encode([part[i] for i in own], return_type="offset_mapping" if plain else int, num_threads=1)
                for i, t in zip(own, tokens, strict=True):
                    b_ids[i] = t["ids"] if plain else t
                    b_ends[i] = [end + 1 for _, end in t["offsets"]] if plain else [0] * len(t)  # offsets leave out the first space
            yield from self.align([" " + w for w in part], a_ids, a_ends, b_ids, b_ends)

    def align(self, words: list[str], a_ids: list, a_ends: list, b_ids: list, b_ends: list) -> Iterator:
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        word_ends, ascii_only = np.cumsum([len(r) for r in raw]), np.array([w.isascii() for w in words])
        a, a_ends, a_words, a_kept = token_ends(self.in_a, a_ids, a_ends, raw, word_ends, ascii_only)
        b, b_ends, b_words, b_kept = token_ends(self.in_b, b_ids, b_ends, raw, word_ends, ascii_only)
        kept = a_kept & b_kept
        a, a_ends, b, b_ends = a[kept[a_words]], a_ends[kept[a_words]], b[kept[b_words]], b_ends[kept[b_words]]
        # Between two neighbouring ends of either side lies the text that one token of A and one of B share.
        ends = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        shown = np.empty(len(a) + len(b), object)
        shown[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = self.in_a.text[np.isin(a_ends, cuts).astype(int), a]
        shown[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = self.in_b.text[np.isin(b_ends, cuts).astype(int), b]
        limits = [np.searchsorted(x, word_ends, side="right").tolist() for x in (a_ends, b_ends, cuts, ends)]
        shown, links = shown.tolist(), links.astype("<i8").tobytes()
        i = j = g = n = 0
        for keep, i_end, j_end, g_end, n_end in zip(kept.tolist(), *limits, strict=True):
            yield (i_end - i, j_end - j, g_end - g, "".join(shown[i + j:i_end + j_end])[:-1], links[8 * n:8 * n_end]) if keep else None
            i, j, g, n = i_end, j_end, g_end, n_end

    def rows(self, texts: list[str]) -> list[tuple]:
        """The fields of ``ALIGNMENT`` for each whole text; a text above ``PIECE_CHARS`` comes alone."""
        short = [next(cut_words(t)) if 0 < len(t) <= PIECE_CHARS else None for t in texts]
        self.words.learn(filter(None, short))
        return [self.row([words] if words else self.learned(t) if t else ()) for t, words in zip(texts, short, strict=True)]

    def learned(self, text: str) -> Iterator[list[str]]:
        for words in cut_words(text):
            self.words.learn([words])
            yield words

    def row(self, pieces: Iterable[list[str]]) -> tuple:
        n_a = n_b = n_groups = 0
        groups, counts = [], []
        for words in pieces:
            found = list(map(self.words.__getitem__, words))
            if None in found:
                return 0, 0, 0, 0, "", [], []
            a, b, n, own, links = zip(*found, strict=True)
            n_a, n_b, n_groups = n_a + sum(a), n_b + sum(b), n_groups + sum(n)
            groups.append(";".join(own))
            counts.append(np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True))
        links, times = counts[0] if counts else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        if len(counts) > 1:
            links, place = np.unique(np.concatenate([pairs for pairs, _ in counts]), return_inverse=True)
            times = np.bincount(place, np.concatenate([n for _, n in counts])).astype(np.int64)
        return n_a, n_b, n_groups, int(times.sum()), ";".join(groups), links, times.astype(np.int32)


def token_ends(vocabulary: Vocabulary, ids: list[list[int]], ends: list[list[int]], raw: list[bytes], word_ends: np.ndarray,
               ascii_only: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all tokens, where they end in bytes, their words, and which words the tokens' bytes make up.

    In a word of ASCII characters, the libraries' offsets are the ends. In other words a token can
    end inside a character, and the sizes of the decoded tokens count.
    """
    counts = np.array([len(i) for i in ids])
    word = np.repeat(np.arange(len(ids)), counts)
    flat, coarse = (np.fromiter(chain.from_iterable(x), np.int64, len(word)) for x in (ids, ends))
    reached = np.append(0, np.cumsum(vocabulary.sizes[flat]))
    begun = np.append(0, np.cumsum(counts))
    fine = reached[1:] - reached[begun[:-1]][word]
    tokens, starts = vocabulary.token_bytes[flat].tolist(), begun.tolist()
    if b"".join(tokens) == b"".join(raw) and np.array_equal(reached[begun[1:]], word_ends):
        kept = np.ones(len(raw), bool)
    else:
        kept = np.array([b"".join(tokens[i:j]) == r for i, j, r in zip(starts, starts[1:], raw, strict=False)], bool)
    return flat, np.append(0, word_ends[:-1])[word] + np.where(ascii_only[word], coarse, fine), word, kept


def align_tokens(docs: DataFrame, a_file: str, b_file: str, text: str = "text") -> DataFrame:
    """Add the alignment of every whole text.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the smallest groups of tokens that cover the same
    text, ``n_links`` the pairs of tokens that share a byte. ``groups`` lists the groups as
    ``a1,a2|b1;a3|b2,b3`` in token ids. ``links`` has each linked pair of ids once, as A's id times
    2**32 plus B's, and ``times`` how often the text links it. Null and empty texts, and texts that
    a tokenizer doesn't keep to the byte, have no tokens: zeros and empty values. Columns of these
    names are replaced, all others kept.
    """
    with open(a_file, encoding="utf-8") as f:
        a_json = f.read()
    with open(b_file, "rb") as f:
        b_model = f.read()

    @F.pandas_udf(ALIGNMENT)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = held_by_worker(("alignment", zlib.crc32(a_json.encode()), zlib.crc32(b_model)), lambda: Aligner(a_json, b_model))
        gc.disable()  # it would walk the cached words over and over, and nothing here has cycles
        try:
            for run in (run for texts in batches for run in text_runs(texts, PIECE_CHARS)):
                yield pd.DataFrame(aligner.rows(run), columns=ALIGNMENT.names)
        finally:
            gc.enable()

    return with_fields(docs, align(F.col(text)), ALIGNMENT)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(``link``, ``count``, ``best``) of every linked pair of ids over all texts; ``best`` if no pair with the same B id has more."""
    counts = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("l")).groupBy(F.col("l.links").alias("link")).agg(
        F.sum("l.times").alias("count"))
    same_b = Window.partitionBy(F.expr("link & 4294967295"))  # at most as many rows as A has ids
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_b))


def score_links(aligned: DataFrame) -> DataFrame:
    """Adds ``n_best``, the links whose pair is the best for its B id, and ``count_sum``, the sum of all links' counts.

    ``aligned`` must be stored, as it is read several times. Frequent pairs, of which there are
    at most ``FREQUENT``, are sent to all tasks; the rest meet their counts by a shuffle.
    """
    rows = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "token_alignments").frame
    counts = materialize(link_counts(rows), "link_counts").frame
    total = F.lit(rows.agg(F.coalesce(F.sum("n_links"), F.lit(0))).first()[0])
    frequent = F.broadcast(counts.filter(F.col("count") * FREQUENT > total))
    links = rows.select("_row", F.explode(F.arrays_zip("links", "times")).alias("l")).select(
        "_row", F.col("l.links").alias("link"), F.col("l.times").alias("times"))

    def sums(counted: DataFrame) -> DataFrame:
        return counted.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                           F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    rare = links.join(frequent.select("link"), "link", "left_anti").join(counts.filter(F.col("count") * FREQUENT <= total).hint("merge"), "link")
    scored = sums(links.join(frequent, "link")).unionByName(sums(rare)).groupBy("_row").agg(
        F.sum("n_best").alias("_best"), F.sum("count_sum").alias("_sum"))
    return rows.join(scored, "_row", "left").withColumns(
        {"n_best": F.coalesce("_best", F.lit(0)), "count_sum": F.coalesce("_sum", F.lit(0))}).drop("_row", "_best", "_sum")
