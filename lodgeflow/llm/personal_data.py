"""Finds email and network addresses, card and phone numbers, by patterns and a skip-chain random field.

Patterns with checks give sure spans. They miss what is written otherwise, such as a phone
number whose country code stands only at its first mention. Every word with a digit or an @
is therefore a node of a conditional random field: neighbouring words share a potential, and
so do equal or similar words however far apart. Loopy message passing then carries what the
sure spans tell to the other mentions in the document.

The field learns from the corpus itself: words in sure spans are examples of their kind, and
the rest are examples of no kind.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from lodgeflow.llm.batches import text_runs, with_fields

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
NONE, OPEN = 0, -1  # labels besides the kinds, which count from 1: no personal data, and not known
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
EDGES = re.compile(r"^[^\w+(@]+|[^\w)]+$")  # punctuation around a word
FEATURES, BUCKETS = 4, 1 << 12
NEXT, SAME, ALIKE = range(3)  # kinds of edges
SPANS = T.StructType([T.StructField("spans", T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("sure", T.BooleanType())])))])
EXAMPLE = T.StructType([T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("features", "labels", "edges")])


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, @ and a dotted domain, found from the @ so that long words cost no more than others."""
    begin, at = 0, text.find("@")
    while at >= 0:
        start, domain = begin + len(text[begin:at].rstrip(LOCAL)), DOMAIN.match(text, at + 1)
        begin = at + 1
        if start < at and domain:
            begin = domain.end()
            yield start, begin
        at = text.find("@", begin)


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Sure spans (start, kind, end) in order, and matches that have a card's or an address's form but fail its check."""
    sure, failed = [(start, 1, end) for start, end in emails(text)], []
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            sure.append((m.start(), 2, m.end()))
        else:
            failed.append(m.span())
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19:
            if passes_luhn(digits):
                sure.append((m.start(), 3, m.end()))
            else:
                failed.append(m.span())
    sure += [(m.start(), 4, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(sure), failed


def word_features(word: str, before: str) -> list[int]:
    """Buckets of a word's form, its number of digits, its first and last characters, and the word before it."""
    form = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", "9", word[:40]))
    digits = min(sum(c.isdigit() for c in word), 20)
    named = (f"form {form}", f"digits {digits}", f"ends {form[:1]}{form[-1:]} {digits > 6}", f"before {before}")
    return [zlib.crc32(n.encode("utf-8", "surrogatepass")) % BUCKETS for n in named]


@dataclass
class Field:
    """The random field of one text: its words, what is known of them, and the edges between them."""
    sure: list[tuple[int, int, int]]
    words: list[tuple[int, int]]
    features: list[list[int]]
    labels: list[int]
    edges: list[tuple[int, int, int]]


def field_of(text: str) -> Field:
    sure, failed = pattern_spans(text)
    known = sorted([(start, end, kind) for start, kind, end in sure] + [(start, end, NONE) for start, end in failed])
    field, firsts, at = Field(sure, [], [], [], []), {}, 0
    for i, match in enumerate(WORD.finditer(text)):
        core = EDGES.sub("", match[0]) or match[0]
        start = match.start() + match[0].index(core)
        while at < len(known) and known[at][1] <= match.start():
            at += 1
        covered = [kind for begin, end, kind in known[at:at + 4] if begin < match.end() and end > match.start()]
        before = text[max(0, match.start() - 30):match.start()].split()
        if i and text[field.words[-1][1]:start].strip(" .,;()") == "":
            field.edges.append((i - 1, i, NEXT))
        bare = re.sub(r"\W", "", core.lower())
        digits = re.sub(r"\D", "", bare)
        # Each word is joined to the first of its like, so no two of them are more than two edges apart.
        for edge, name in ((SAME, bare), (ALIKE, core.split("@")[0].lower() if "@" in core else digits[-7:] if len(digits) > 6 else "")):
            first = firsts.setdefault((edge, name), i) if name else i
            if first != i:
                field.edges.append((first, i, edge))
        field.words.append((start, start + len(core)))
        field.features.append(word_features(core, before[-1].lower() if before else ""))
        field.labels.append(max(covered) if covered else OPEN)
    return field


@dataclass
class FieldModel:
    weights: np.ndarray  # by feature bucket and label
    pairs: np.ndarray  # by kind of edge and the labels at its two ends

    def beliefs(self, features: np.ndarray, labels: np.ndarray, edges: np.ndarray, rounds: int = 10) -> np.ndarray:
        """Probability of each label at each word, by loopy message passing; known labels stay."""
        own = self.weights[features].sum(axis=1)
        known = labels != OPEN
        own[known] = np.where(np.arange(len(KINDS) + 1) == labels[known, None], 0.0, -30.0)
        a, b, kind = edges.T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        shared = np.concatenate([self.pairs[kind], self.pairs[kind].transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(a))
        sent = np.zeros((len(source), len(KINDS) + 1))

        def total() -> np.ndarray:
            return own + np.stack([np.bincount(target, column, minlength=len(own)) for column in sent.T], axis=1)

        for _ in range(rounds if len(edges) else 0):
            rest = total()[source] - sent[back]
            new = np.logaddexp.reduce(rest[:, :, None] + shared, axis=1)
            sent = (sent + new - np.logaddexp.reduce(new, axis=1, keepdims=True)) / 2
        return softmax(total())


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_field_model(examples: list[tuple[list[int], list[int], list[int]]], epochs: int = 150, rate: float = 0.5,
                      penalty: float = 1e-3) -> FieldModel:
    """Fit on (features, labels, edges) of texts by pseudo-likelihood.

    A word outside all sure spans is an example of no kind, unless its like elsewhere in the
    text is in one. In every epoch, half the features and edges are left out at random, so that
    each learns to decide alone.
    """
    n_labels = len(KINDS) + 1
    prior = np.zeros((3, n_labels, n_labels))
    prior[[SAME, ALIKE]] = 2 * np.eye(n_labels)  # without examples, equal and similar words are taken to agree
    model = FieldModel(np.zeros((BUCKETS, n_labels)), prior.copy())
    counts = np.array([len(labels) for _, labels, _ in examples], np.int64)
    if not counts.sum():
        model.weights[:, NONE] = 1.0
        return model
    features = np.concatenate([np.reshape(f, (-1, FEATURES)) for f, _, _ in examples]).astype(np.int64)
    labels = np.concatenate([np.asarray(own, np.int64) for _, own, _ in examples])
    edges = np.concatenate([np.reshape(e, (-1, 3)) + [at, at, 0] for (_, _, e), at in
                            zip(examples, np.cumsum(counts) - counts, strict=True)]).astype(np.int64)
    a, b, kind = edges.T
    far = kind != NEXT
    unsure = np.zeros(len(labels), bool)
    for one, other in ((a[far], b[far]), (b[far], a[far])):
        unsure[one[(labels[one] == OPEN) & (labels[other] > NONE)]] = True
    truth, used = np.where(labels == OPEN, NONE, labels), ~unsure
    both = used[a] & used[b]
    a, b, kind = a[both], b[both], kind[both]
    rng, wanted, agree = np.random.default_rng(5), np.eye(n_labels)[truth], np.eye(n_labels, dtype=bool)
    seen = [np.full_like(model.weights, 1e-6), np.full_like(model.pairs, 1e-6)]
    for _ in range(epochs):
        keep, on = rng.random(features.shape) < 0.5, rng.random(len(a)) < 0.5
        logits = (model.weights[features] * keep[:, :, None]).sum(axis=1)
        np.add.at(logits, b[on], model.pairs[kind[on], truth[a[on]]])
        np.add.at(logits, a[on], model.pairs[kind[on], :, truth[b[on]]])
        error = (softmax(logits) - wanted) * used[:, None]
        slopes = [penalty * model.weights * len(labels) / BUCKETS, penalty * (model.pairs - prior) * len(labels)]
        np.add.at(slopes[0], features[keep], np.repeat(error, keep.sum(axis=1), axis=0))
        np.add.at(slopes[1], (kind[on], truth[a[on]]), error[b[on]])
        np.add.at(slopes[1].transpose(0, 2, 1), (kind[on], truth[b[on]]), error[a[on]])
        for edge in (SAME, ALIKE):  # distant words share how much agreement counts, whatever the label
            slopes[1][edge] = np.where(agree, slopes[1][edge][agree].mean(), slopes[1][edge][~agree].mean())
        for values, slope, square in zip((model.weights, model.pairs), slopes, seen, strict=True):
            square += slope ** 2
            values -= rate * slope / np.sqrt(square)
    return model


def fit_field_model(docs: DataFrame, text: str = "text", most_read: int = 50_000, most_texts: int = 5_000, most_words: int = 50) -> FieldModel:
    """Train on a sample of the corpus: of about ``most_read`` texts, up to ``most_texts`` that have a digit or an @.

    Texts are chosen by their hash, equal ones count once, and each gives its first ``most_words``
    words of the field.
    """
    @F.pandas_udf(EXAMPLE)
    def example(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for own in map(field_of, texts):
            n = min(len(own.words), most_words)
            rows.append((sum(own.features[:n], []), own.labels[:n], [x for edge in own.edges if max(edge[:2]) < n for x in edge]))
        return pd.DataFrame(rows, columns=EXAMPLE.names)

    share = min(1.0, most_read / max(1, docs.count()))
    drawn = docs.select(F.col(text).alias("_text"), F.xxhash64(text).alias("_hash")).filter(
        (F.pmod("_hash", F.lit(1_000_000)) < share * 1_000_000) & F.col("_text").rlike(TELLING.pattern))
    rows = (drawn.select("_hash", example("_text").alias("e")).groupBy("_hash").agg(F.first("e").alias("e"))
            .orderBy("_hash").limit(most_texts).select("e.*").collect())
    return train_field_model([tuple(r) for r in rows])


def add_spans(texts: list[str], model: FieldModel, least: float) -> list[list[tuple[str, int, int, bool]]]:
    fields = [field_of(t) if TELLING.search(t) else None for t in texts]
    open_ = [f for f in fields if f and OPEN in f.labels]
    found = {}
    if open_:
        starts = np.cumsum([0, *(len(f.words) for f in open_)])
        edges = [np.array(f.edges, np.int64).reshape(-1, 3) + [at, at, 0] for f, at in zip(open_, starts, strict=False)]
        beliefs = model.beliefs(np.array([x for f in open_ for x in f.features]), np.array([x for f in open_ for x in f.labels]),
                                np.concatenate(edges))
        found = {id(f): beliefs[at:at + len(f.words)] for f, at in zip(open_, starts, strict=False)}
    out = []
    for f in fields:
        spans = [(start, kind, end, True) for start, kind, end in f.sure] if f else []
        if id(f) in found:
            more, joined = [], {b for _, b, edge in f.edges if edge == NEXT}
            kinds = np.where(found[id(f)][:, 1:].max(axis=1) >= least, found[id(f)].argmax(axis=1), NONE)
            for i in np.flatnonzero((kinds > NONE) & (np.array(f.labels) == OPEN)):
                if more and more[-1][0] == i - 1 and i in joined and more[-1][2] == kinds[i]:
                    more[-1] = (i, more[-1][1], kinds[i], f.words[i][1])
                else:
                    more.append((i, f.words[i][0], kinds[i], f.words[i][1]))
            spans = sorted(spans + [(start, int(kind), end, False) for _, start, kind, end in more])
        out.append([(KINDS[kind - 1], start, end, sure) for start, kind, end, sure in spans])
    return out


def find_personal_data(docs: DataFrame, model: FieldModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """Add ``spans``, the personal data in every whole text.

    A span has its ``kind`` (one of ``KINDS``), ``start`` and ``end`` in characters, the end
    exclusive, and ``sure``, which tells a pattern's match from a word that the field gives a
    probability of ``least`` or more. Spans stand in order of start, then kind; those of
    different kinds can overlap. Null and empty texts have none. A column of this name is
    replaced, all others are kept.
    """
    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [dict(spans=[dict(zip(("kind", "start", "end", "sure"), s, strict=True)) for s in spans])
                for run in text_runs(texts) for spans in add_spans(run, model, least)]
        return pd.DataFrame(rows, columns=["spans"])

    return with_fields(docs, find(F.col(text)), SPANS)


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each (kind, start, end) replaced by its kind in brackets; one that overlaps an earlier one only adds to what is cut."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace the ``spans`` of a text by their kinds; null stays null."""
    @F.pandas_udf(T.StringType())
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else mask(t, [(s["kind"], s["start"], s["end"]) for s in own])
                          for t, own in zip(texts, spans, strict=True)], dtype=object)

    return found.withColumn(text, masked(text, "spans"))
