"""Encodes texts word by word, each different word once."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from types import ModuleType
from typing import Any

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_WORDS = 500_000
LONGEST_KEPT = 100  # characters
HOLDER = "lodgeflow_worker_state"


def held_by_worker(name: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept for later tasks of the same Python worker until one asks for another name.

    Tasks receive this package by value, each with globals of its own, so a module of the
    worker's process holds the object.
    """
    held = vars(sys.modules.setdefault(HOLDER, ModuleType(HOLDER)))
    if held.get("name") != name:
        held.update(name=None, value=None)  # frees the old one first
        held.update(name=name, value=make())
    return held["value"]


def release_held() -> None:
    """Free what earlier tasks of this worker kept, for tasks that need the memory and not the object."""
    vars(sys.modules.get(HOLDER, ModuleType(HOLDER))).update(name=None, value=None)


class WordCache(dict):
    """What ``encode`` returns for each word met so far. It starts anew once it holds ``most_words`` words."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Any]], most_words: int | None = None):
        super().__init__()
        self.encode, self.most_words = encode, most_words or MOST_WORDS

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Encode all words of ``texts`` that are new."""
        if len(self) > self.most_words:
            self.clear()
        new = list(set().union(*texts).difference(self))
        self.update(zip(new, self.encode(new), strict=True))


class RecentWords(dict):
    """What ``encode`` returns for a word, found when first asked for and kept while the word recurs.

    It holds at most ``most_words``: once half as many are new or asked for again, the others
    go. Long words aren't kept, so memory follows the number of words.
    """

    def __init__(self, encode: Callable[[str], Any], most_words: int | None = None):
        super().__init__()
        self.encode, self.most_words, self.older = encode, most_words or MOST_WORDS, {}

    def __missing__(self, word: str) -> Any:
        found = self.older.get(word)
        if found is None:
            found = self.encode(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.most_words // 2:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found
