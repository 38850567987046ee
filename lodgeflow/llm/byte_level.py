"""Byte-level vocabularies of the tokenizers library."""

from __future__ import annotations

import string
import sys
from array import array

from pyspark import cloudpickle
from tokenizers import Tokenizer

from lodgeflow.llm.word_cache import RecentWords

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "Ġ"  # a space in the vocabulary
MARKS = ".,;:!?"


def byte_of_character() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones stand for themselves, others follow from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Tokens of words that have a space before them.

    The tokenizer cuts between letters and the marks after them and does nothing else to such
    words, so its model reads them directly, which takes a fifth of the time. All other words go
    through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, code: str = "I", most_words: int | None = None):
        self.tokenizer, self.model, self.code = tokenizer, tokenizer.model, code  # ``code`` is the array type of an id
        self.shown = {b: c for c, b in byte_of_character().items()}
        self.marks = {m: self.model.tokenize(m)[0].id for m in MARKS}
        self.known = RecentWords(self.word, most_words)
        self.as_is = RecentWords(lambda text: self.whole([text])[0], 10_000)  # marks and line feeds

    def letters(self, letters: str, before: str = SPACE) -> list:
        """The model's tokens of letters alone."""
        return self.model.tokenize(before + (letters if letters.isascii() else
                                             letters.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.shown)))

    def plain(self, word: str) -> tuple[list, int | None] | None:
        """The model's tokens of a word's letters and the id of the mark after them, or None for any other word."""
        letters, mark = (word, None) if word.isalpha() else (word[:-1], self.marks.get(word[-1:]))
        if not letters.isalpha() or (mark is None and letters is not word):
            return None
        return self.letters(letters), mark

    def whole(self, texts: list[str]) -> list[bytes]:
        """Raw ids of texts as they are."""
        return [array(self.code, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def word(self, word: str) -> bytes:
        """Raw ids of a word. One that begins with a line feed has no space before it."""
        start, before, own = (self.as_is["\n"], "", word[1:]) if word[:1] == "\n" else (b"", SPACE, word)
        letters = own.rstrip(string.punctuation)
        if not letters.isalpha():
            return self.whole([word if start else " " + word])[0]
        ids = array(self.code, [t.id for t in self.letters(letters, before)]).tobytes()
        return start + ids + (self.as_is[own[len(letters):]] if len(letters) < len(own) else b"")

    def words(self, words: list[str]) -> list[bytes]:
        """Raw ids of words, each encoded once while it recurs."""
        return list(map(self.known.__getitem__, words))

    def spans(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of words, and where their tokens end in characters; the ends are right for words in ASCII only."""
        found = list(map(self.plain, words))
        others = iter(self.tokenizer.encode_batch([" " + w for w, own in zip(words, found, strict=True) if own is None], add_special_tokens=False))
        ids, ends = [], []
        for word, own in zip(words, found, strict=True):
            if own is None:
                whole = next(others)
                ids.append(whole.ids)
                ends.append([end for _, end in whole.offsets])
            else:
                ids.append([t.id for t in own[0]])
                ends.append([t.offsets[1] - 1 for t in own[0]])  # the sign for the space has two bytes
                if own[1] is not None:
                    ids[-1].append(own[1])
                    ends[-1].append(len(word) + 1)
        return ids, ends
