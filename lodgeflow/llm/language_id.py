"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character pairs and triples, scaled to sum to one
per document. Weights are trained with follow-the-regularised-leader and elastic-net
penalties, which leaves most of them at zero; a temperature fitted on held-back rows
then calibrates the probabilities.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from lodgeflow.llm.batches import text_runs, training_sample, with_fields
from lodgeflow.llm.word_cache import release_held

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
BUCKETS = 1 << 16
MOST_CHARS = 200_000  # weighed at once; each takes about 100 bytes
LATIN_LETTERS = np.array([chr(c).isalpha() for c in range(0x250)] + [True])
PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def framed_pieces(text: str, most_grams: int = 1_000_000) -> list[str]:
    """The text in lower case between spaces, in pieces that together have each of its grams once."""
    framed = f" {text.lower()}  "
    return [framed[at:at + most_grams + 2] for at in range(0, len(framed) - 2, most_grams)]


def hashed_grams(framed: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character pairs and triples of framed pieces, and where each one's buckets begin.

    Everything but letters counts as a space. The last two characters of a piece only
    complete the grams before them, so grams don't depend on the next piece.
    """
    codes = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(LATIN_LETTERS[np.minimum(codes, 0x250)], codes, np.uint32(32))
    lengths = np.array([len(t) for t in framed])
    ends = np.cumsum(lengths)
    second, third = np.roll(codes, -1), np.roll(codes, -2)
    pairs = codes * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA77)
    triples = pairs * np.uint32(0xC2B2AE3D) + third * np.uint32(0x27D4EB2F)
    grams = np.stack([pairs >> np.uint32(16), triples >> np.uint32(16)], axis=1)
    grams[np.concatenate([ends - 1, ends - 2])] = 0  # those that reach into the next text
    return grams.ravel(), (ends - lengths) * 2


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # one row per bucket: IDF times the weight of each label, then IDF
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        pieces = [framed_pieces(t) for t in texts]
        parts = []
        for run in text_runs(chain.from_iterable(pieces), MOST_CHARS):
            grams, starts = hashed_grams(run)
            parts.append(np.add.reduceat(self.weights[grams], starts, axis=0, dtype=np.float64))
        first = np.cumsum([0, *map(len, pieces[:-1])])
        sums = np.add.reduceat(np.concatenate(parts), first, axis=0)
        logits = (sums[:, :-1] / np.maximum(sums[:, -1:], 1e-9) + self.bias) / self.temperature
        return softmax(logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_language_model(rows: list[tuple[str, str]], epochs: int = 2, alpha: float = 0.5, beta: float = 1.0,
                         l1: float = 1e-3, l2: float = 1e-3, scale: float = 30.0) -> LanguageModel:
    """Fit on (text, language) rows; every tenth row is held back for the temperature.

    ``l1`` and ``l2`` are the elastic-net penalties, ``alpha`` and ``beta`` set the
    per-weight step, and ``scale`` is what a document's TF-IDF weights sum to.
    """
    labels = sorted({label for _, label in rows})
    if not labels:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32), np.zeros(0), 1.0)
    features = []
    for text, label in rows:
        counts = sum(np.bincount(hashed_grams([piece])[0], minlength=BUCKETS) for piece in framed_pieces(text))
        buckets = np.flatnonzero(counts[1:]) + 1
        features.append((buckets, counts[buckets], labels.index(label)))
    seen = np.zeros(BUCKETS)
    for buckets, _, _ in features:
        seen[buckets] += 1
    idf = np.log((1 + len(rows)) / (1 + seen)) + 1
    idf[0] = 0

    z, n = np.zeros((BUCKETS, len(labels))), np.zeros((BUCKETS, len(labels)))

    def weights_of(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    def values(buckets, counts):
        x = counts * idf[buckets]
        return scale * x / x.sum()

    kept_back = [f for i, f in enumerate(features) if i % 10 == 9 and len(f[0])]
    order = np.random.default_rng(7)
    fit = [f for i, f in enumerate(features) if i % 10 != 9 and len(f[0])]
    for _ in range(epochs):
        for i in order.permutation(len(fit)):
            buckets, counts, label = fit[i]
            x, zs, ns = values(buckets, counts), z[buckets], n[buckets]
            w = weights_of(zs, ns)
            error = softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            grown = ns + g * g
            z[buckets] = zs + g - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[buckets] = grown
    w = weights_of(z, n)
    temperature = 1.0
    if kept_back:
        logits = np.array([values(b, c) @ w[b] for b, c, _ in kept_back])
        truth = np.array([y for _, _, y in kept_back])
        loss = {t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
                for t in np.geomspace(0.5, 8, 41)}
        temperature = float(min(loss, key=loss.get))
    table = np.concatenate([idf[:, None] * w * scale, idf[:, None]], axis=1).astype(np.float32)
    return LanguageModel(labels, table, np.zeros(len(labels)), temperature)


def fit_language_model(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                       per_language: int = 500) -> LanguageModel:
    """Train on up to ``per_language`` labelled documents of each language, whole texts."""
    return train_language_model(training_sample(docs, docs, key, text, label, per_language))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, from the whole text alone.

    Null, empty and letterless texts get ``und`` and score 0, as does every text when the
    model has seen no language. Columns of these names are replaced, all others kept.
    """
    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        release_held()
        langs, scores = [], []
        for run in text_runs(texts):
            p = model.probabilities(run) if model.labels else np.zeros((len(run), 1))
            for t, best, score in zip(run, p.argmax(axis=1), p.max(axis=1), strict=True):
                known = bool(model.labels) and any(map(str.isalpha, t))
                langs.append(model.labels[best] if known else UNDETERMINED)
                scores.append(float(score) if known else 0.0)
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    return with_fields(docs, predict(F.col(text)), PREDICTION)
