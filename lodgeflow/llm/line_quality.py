"""Line-first cleaning: rules judge each line, failing lines go, and documents that lose too much go too.

Three rules apply to a line that has words. It fails as *punctuation* if a large share of
its words carries symbols or repeated punctuation marks, as *navigation* if separators cut
it into short labels, and as *boilerplate* if it repeats an earlier line, consists of
repeats, or has a phrase that sites put on every page.
"""

from __future__ import annotations

import re
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from lodgeflow.llm.batches import text_runs, with_fields

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = "#*$%&|<>"
MARKS = (*SYMBOLS, "!!", "??", ",,", ";;")  # not "..", which ordinary writing has
SPACES = " \t\n\v\f\r"
SEPARATOR = re.compile(r"[|>»•·]")
# Phrases of page furniture in English, French, German and Spanish, in lower case.
PHRASES = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "uses cookies",
    "enable javascript", "click here", "read more", "sign up", "log in", "share this",
    "tous droits réservés", "politique de confidentialité", "mentions légales", "lire la suite",
    "alle rechte vorbehalten", "datenschutzerklärung", "impressum", "weiterlesen",
    "todos los derechos reservados", "política de privacidad", "aviso legal", "leer más"))) + r")(?!\w)")
WINDOW = 5
RESULT = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_failed_words")] + [
    T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()), T.StructField("clean_text", T.StringType())])


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any run of ``window`` words that occurs more than once."""
    runs = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times, covered, until = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if times[run] > 1:
            covered += at + window - max(at, until)
            until = at + window
    return covered


def line_fails(line: str) -> bool:
    """Whether a line breaks one of the rules that look at it alone."""
    words = line.split()
    if any(m in line for m in MARKS) and 3 * sum(any(m in w for m in MARKS) for w in words) > len(words):
        return True
    parts = SEPARATOR.split(line)
    if len(parts) > 2 and len(words) <= 4 * len(parts):
        return True
    if len(words) >= 10 and len(set(words)) * 5 <= len(words):
        return True
    return len(words) <= 20 and PHRASES.search(line.lower()) is not None


def judge(text: str, most_lost: float) -> tuple:
    """Counts of a whole text, the verdict, and the text without failed lines."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines, seen, repeats, failed, kept = text.split("\n"), set(), 0, 0, []
    for line in lines:
        if not line.strip(SPACES):
            kept.append(line)
            continue
        again = line in seen
        seen.add(line)
        repeats += again
        if again or line_fails(line):
            failed += len(line.encode("utf-8", "surrogatepass").split())
        else:
            kept.append(line)
    n, repeated = len(words), repeated_words(words)
    base_failed = n < 10 or 100 * repeated > 20 * n
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeats, repeated, failed,
            base_failed, not base_failed and failed <= most_lost * n, "\n".join(kept))


def clean_lines(docs: DataFrame, text: str = "text", most_lost: float = 0.5) -> DataFrame:
    """Add line-rule results of every whole text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in five-word runs that recur), ``n_failed_words`` (in removed
    lines), ``base_failed`` (under ten words, or over a fifth of them repeated), ``kept`` (not
    ``base_failed``, and at most ``most_lost`` of the words removed) and ``clean_text``, the text
    without failed lines. Null counts as the empty text and fails. Columns of these names are
    replaced, all others kept.
    """
    @F.pandas_udf(RESULT)
    def rules(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t, most_lost) for run in text_runs(texts) for t in run], columns=RESULT.names)

    return with_fields(docs, rules(F.col(text)), RESULT)
