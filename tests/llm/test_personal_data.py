import random
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from lodgeflow.llm import queries
from lodgeflow.llm.personal_data import (KINDS, FieldModel, add_spans, find_personal_data, fit_field_model, mask_personal_data,
                                         pattern_spans)

# All addresses and numbers in this file are made up for the tests.
PARTS = ["a", "é", "@", ".", "..", "-", " ", "  ", "+", "(", ")", "1", "42", "255", "256", "0", "b.org", "x@y.de", "10.1.2.3",
         "4111111111111111", "4111 1111-1111 1112", "+1 (743) 555-3824", "\n", "_", "%", "5555"]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    """The patterns as stated, with their checks."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (rule, check) in enumerate(rules, 1) for m in re.finditer(rule, text) if check(m))


def test_sure_spans_equal_the_plain_patterns():
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
        assert pattern_spans(text)[0] == plain_spans(text), repr(text)


def number(rng):
    return f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"


def phone_texts(rng, n):
    """Texts with a phone number, which some name again without its codes, and texts with part numbers of the same form."""
    out = []
    for i in range(n):
        own, words = number(rng), rng.choices(["ring", "shop", "we", "sell", "lamps", "the"], k=12)
        phone = i % 2
        first = f"+1 ({rng.randint(200, 999)}) {own}" if phone else own
        out.append((i, " ".join([*words[:6], first, *words[6:], own, "again"]), own, phone))
    return out


def test_later_mentions_follow_the_first(spark):
    rng = random.Random(1)
    schema = "doc_id int, text string, number string, phone int"
    model = fit_field_model(spark.createDataFrame(phone_texts(rng, 400), schema))
    rows = find_personal_data(spark.createDataFrame(phone_texts(rng, 200), schema), model).collect()
    found = [any(r.text[s.start:s.end] == r.number and not s.sure and s.kind == "phone" for s in r.spans) for r in rows]
    assert np.mean([f == bool(r.phone) for f, r in zip(found, rows, strict=True)]) > 0.95
    assert all(sum(s.sure for s in r.spans) == r.phone for r in rows)


def test_messages_on_a_tree_give_exact_probabilities():
    rng = np.random.default_rng(3)
    model = FieldModel(rng.normal(size=(1 << 12, 5)), rng.normal(size=(3, 5, 5)))
    features, labels = rng.integers(0, 1 << 12, (4, 4)), np.array([-1, -1, 3, -1])
    edges = np.array([(0, 1, 0), (0, 2, 1), (2, 3, 2)])
    got = model.beliefs(features, labels, edges, rounds=60)
    own, want = model.weights[features].sum(axis=1), np.zeros((4, 5))
    for y in np.ndindex(5, 5, 5, 5):
        if y[2] == 3:
            weight = np.exp(sum(own[i, y[i]] for i in (0, 1, 3)) + sum(model.pairs[k, y[a], y[b]] for a, b, k in edges))
            for i in range(4):
                want[i, y[i]] += weight
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True), atol=1e-6)


def test_spans_of_odd_rows(spark, odd_documents, no_documents):
    more = odd_documents.filter("doc_id = 1").withColumn("text", F.lit("é write to ann@b.org, 10.0.0.1"))
    docs = odd_documents.unionByName(more)
    found = find_personal_data(docs, fit_field_model(docs))
    rows = found.collect()
    assert len(rows) == 13 and sum(len(r.spans) for r in rows if not (r.text or "").startswith("é")) == 0
    assert {"é write to [email], [ip]", None} <= {r.text for r in mask_personal_data(found).collect()}
    assert find_personal_data(no_documents, fit_field_model(no_documents)).count() == 0
    assert len(add_spans(["9" * 300_000, "x" * 300_000 + "@", "1.2." * 100_000, "+1" + " " * 300_000], fit_field_model(no_documents), 0.9)) == 4


def test_query_lists_spans_in_order(spark, data_root):
    rows = {r.doc_id: r for r in queries.personal_data_spans(spark, f"{data_root}/sf0.001").collect()}
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    assert len(rows) == len(docs)
    for d in docs:
        spans, row = plain_spans(d.text or ""), rows[d.doc_id]
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s[1] == i for s in spans) for i in range(1, 5)]
        base = [f"{KINDS[kind - 1]}:{start}:{end}" for start, kind, end in spans]
        assert row.base_sha256 == sha256(",".join(base).encode()).hexdigest() and set(base) <= set(row.spans.split(",")) | {""}
