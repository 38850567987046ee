"""Document quality scores from supervised subword embeddings.

Hashed vectors of words and of character triples and quadruples are averaged per
document and fed to a softmax layer; both are trained together by stochastic gradient
descent. Once trained, a feature's vector matters only through its share of the output,
so scoring needs one number per bucket.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from lodgeflow.llm.batches import text_runs, training_sample, with_fields

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 17
REPEATED = 0  # bucket of any word that repeats the word before it
BLANKS = " \t\n\v\f\r"
BLANK = re.compile(f"[{BLANKS}]")
SPACE = np.isin(np.arange(256), list(BLANKS.encode()))
POWERS = np.cumprod(np.full(64, 0x01000193, np.uint32), dtype=np.uint32)
SCORE = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


def bucket_of(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return 1 + (h >> np.uint32(12)).astype(np.int64) % (BUCKETS - 1)


def subword_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all texts and, for each, the number of its text.

    White space may begin or end a gram but never lies inside one, so the features of
    a text don't depend on the texts around it.
    """
    parts = [t.lower().encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    raw = np.frombuffer(b"\n" + b"".join(parts) + b"\n\n", np.uint8)
    space = SPACE[raw]
    b = np.where(space, np.uint32(32), raw.astype(np.uint32))
    at = np.flatnonzero(~space)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.cumsum([len(p) for p in parts])
    text = np.searchsorted(ends, at - 1, side="right")

    begins = space[at - 1]
    place = at - at[begins][np.cumsum(begins) - 1]
    words = np.add.reduceat(b[at] * POWERS[np.minimum(place, 63)], np.flatnonzero(begins), dtype=np.uint32)
    again = np.append(False, (words[1:] == words[:-1]) & (np.diff(text[begins]) == 0))
    triples = b[at - 1] * np.uint32(0x9E3779B1) + b[at] * np.uint32(0x85EBCA77) + b[at + 1] * np.uint32(0xC2B2AE3D)
    longer = ~space[at + 1]
    quads = triples[longer] * np.uint32(0x27D4EB2F) + b[at[longer] + 2] * np.uint32(0x165667B1)
    buckets = np.concatenate([np.where(again, REPEATED, bucket_of(words)), bucket_of(triples), bucket_of(quads)])
    return buckets, np.concatenate([text[begins], text, text[longer]])


def pieces_after_words(text: str, most_chars: int) -> Iterator[tuple[str, str]]:
    """The text cut at white space, each piece with the word before it."""
    start, before = 0, ""
    while start < len(text):
        blank = BLANK.search(text, start + most_chars)
        end = blank.end() if blank else len(text)
        yield before, text[start:end]
        words = text[start:end].rstrip(BLANKS)
        before = words[max(map(words.rfind, BLANKS)) + 1:] or before
        start = end


@dataclass
class QualityModel:
    shares: np.ndarray  # by bucket: what one feature adds to the log odds of label 1
    bias: float

    def sums(self, texts: list[str]) -> np.ndarray:
        """What each text's features add up to, and how many there are."""
        buckets, text = subword_features(texts)
        return np.stack([np.bincount(text, w, minlength=len(texts)) for w in (self.shares[buckets], None)])

    def scores(self, texts: list[str], most_chars: int = 2_000_000) -> np.ndarray:
        if sum(map(len, texts)) <= most_chars:
            total, features = self.sums(texts)
        else:  # piece by piece; the word before a piece tells whether its first word repeats it
            each = [sum(self.sums([f"{before} {piece}"]) - self.sums([before]) for before, piece in pieces_after_words(t, most_chars))
                    if t else np.zeros((2, 1)) for t in texts]
            total, features = np.concatenate(each, axis=1)
        odds = total / np.maximum(features, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train_quality_model(rows: list[tuple[str, int]], positive_share: float, epochs: int = 4, dims: int = 8,
                        rate: float = 20.0) -> QualityModel:
    """Fit on (text, 0 or 1) rows, then move the odds to the label mix of all labelled rows."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(0, 0.1, (BUCKETS, dims))
    out, bias = np.zeros((dims, 2)), np.zeros(2)
    docs = []
    for text, label in rows:
        buckets, counts = np.unique(subword_features([text])[0], return_counts=True)
        if len(buckets):
            docs.append((buckets, counts / counts.sum(), int(label)))
    steps, done = max(1, epochs * len(docs)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            buckets, share, label = docs[i]
            step, done = rate * (1 - done / steps), done + 1
            mean = share @ vectors[buckets]
            e = np.exp((logits := mean @ out + bias) - logits.max())
            error = e / e.sum()
            error[label] -= 1
            back = out @ error
            out -= 0.05 * step * np.outer(mean, error)
            bias -= 0.005 * step * error
            vectors[buckets] -= step * share[:, None] * back
    sampled = np.clip(np.mean([y for _, y in rows]) if rows else 0.5, 1e-3, 1 - 1e-3)
    true = np.clip(positive_share, 1e-3, 1 - 1e-3)
    prior = np.log(true / (1 - true)) - np.log(sampled / (1 - sampled))
    return QualityModel(vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0] + prior))


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                      per_class: int = 1000) -> QualityModel:
    """Train on up to ``per_class`` whole texts of either label; the label mix is counted over all ``labels``."""
    share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
    return train_quality_model(training_sample(docs, labels, key, text, label, per_class), 0.5 if share is None else share)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher for label 1) and ``predicted`` (1 from ``threshold`` on).

    Null and wordless texts get the score of the bias alone. Columns of these names are
    replaced, all others kept.
    """
    @F.pandas_udf(SCORE)
    def score(texts: pd.Series) -> pd.DataFrame:
        scores = np.concatenate([model.scores(run) for run in text_runs(texts)] or [np.zeros(0)])
        return pd.DataFrame({"score": scores, "predicted": (scores >= threshold).astype("int32")})

    return with_fields(docs, score(F.col(text)), SCORE)
