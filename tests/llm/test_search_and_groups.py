import random
import re

import numpy as np
import pytest
import xxhash

from lodgeflow.llm.components import connected_components
from lodgeflow.llm.decontaminate import Passages, find_benchmark_passages, remove_spans, search_shard
from lodgeflow.llm.fm_index import FMIndex
from lodgeflow.llm.simhash_dedup import anchor_copies, fingerprint_links, near_duplicate_groups, star_links

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(5)
    for size in (1, 2, 40, 300):
        text = rng.integers(1, 4, size)
        phrases = [rng.integers(1, 5, n) for n in rng.integers(1, 5, 30)]
        table = np.array([np.pad(p, (0, 4 - len(p))) for p in phrases])
        found = set(zip(*(x.tolist() for x in FMIndex(text, 4).find(table, np.array([len(p) for p in phrases]))), strict=True))
        assert found == {(i, at) for i, p in enumerate(phrases) for at in range(size - len(p) + 1) if (text[at:at + len(p)] == p).all()}


def plain_hits(text, items, window):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, names = set(), set()
    for name, item in items:
        own = WORD.findall((item or "").lower())
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i:i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_a_passage_of_many_items_is_searched_once():
    passage = " ".join(f"w{i}" for i in range(20))
    passages = Passages.of([(i, passage) for i in range(4000)] + [(None, passage), ("own", "short one")], 13)
    assert len(passages.windows) == 9 and len(passages.item_groups) == 2
    found = search_shard([f"before {passage} after", "a short one", ""], passages, [None] * 3)
    assert [(n, hit, len(items)) for n, hit, items, _ in found] == [(22, 20, 4000), (3, 2, 1), (0, 0, 0)]


@pytest.mark.parametrize("block_bytes", [1_000_000, 40])
def test_passages_equal_a_plain_search(spark, block_bytes):
    rng = random.Random(9)
    sentence = lambda n: " ".join(rng.choices(["a", "b", "C", "dé", "e-f"], k=n))
    items = [(i, sentence(rng.randint(1, 9))) for i in range(8)] + [(90, None), (91, "!!")]
    texts = [(i, sentence(rng.randint(0, 80))) for i in range(40)] + [(99, None)]
    found = find_benchmark_passages(spark.createDataFrame(texts, "doc_id int, text string"),
                                    spark.createDataFrame(items, "item_id int, text string"), window=4, block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, r.n_hit, list(r.item_ids)) for r in found.collect()}
    assert got == {i: plain_hits(t, items, 4) for i, t in texts}


def test_passages_of_odd_rows(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "the old bridge every week"), (None, "zu")], "item_id int, text string")
    rows = {r.doc_id: r for r in find_benchmark_passages(odd_documents, items).collect()}
    assert rows[1].n_hit == 5 and list(rows[1].item_ids) == ["1"] and rows[8].n_hit == 1 and not rows[8].item_ids
    assert "old bridge" not in remove_spans(rows[1].text, [(s["first"], s["last"]) for s in rows[1].spans])
    assert find_benchmark_passages(no_documents, items).count() == 0
    assert {r.n_hit for r in find_benchmark_passages(odd_documents, items.limit(0)).collect()} == {0}


def near_prints(rng, n):
    """Fingerprints in tight clusters, as near copies have them."""
    centres = rng.integers(0, 1 << 63, 5, dtype=np.uint64)
    out = rng.choice(centres, n)
    for _ in range(4):
        out = out ^ (rng.integers(0, 2, n, dtype=np.uint64) << rng.integers(0, 64, n, dtype=np.uint64))
    return np.unique(out)


def test_anchors_bring_all_near_fingerprints_together(spark):
    prints = near_prints(np.random.default_rng(2), 400)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    copies = anchor_copies(table).groupBy("fingerprint").count().agg({"count": "max"}).first()[0]
    assert copies <= 32
    near = [(int(a), int(b)) for i, a in enumerate(prints) for b in prints[i + 1:] if (int(a) ^ int(b)).bit_count() <= 2]
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in fingerprint_links(table).collect()]
    nodes = [int(p) for p in prints]
    assert groups_of(nodes, links) == groups_of(nodes, near)


def test_many_rows_at_one_anchor_link_like_few():
    prints = near_prints(np.random.default_rng(4), 3000)
    a, b = star_links(np.zeros(len(prints), np.int64), prints)
    near = [(int(x), int(y)) for i, x in enumerate(prints) for y in prints[i + 1:][np.bitwise_count(prints[i + 1:] ^ x) <= 2]]
    nodes = [int(p) for p in prints]
    assert groups_of(nodes, zip(a.tolist(), b.tolist(), strict=True)) == groups_of(nodes, near) and len(a) < len(prints)


def test_rows_stay_linked_when_a_neighbour_finds_a_lower_root():
    # Rows 0, 6, 4, 5 and 7 form a ring, and 3, 2 and 1 a chain from row 4; only neighbours are within two bits.
    bits = {0: [], 6: [0, 3], 4: [0, 1, 3, 4], 5: [1, 2, 3, 4], 7: [2, 4],
            3: [0, 1, 3, 4, 5, 6], 2: [0, 1, 3, 4, 5, 6, 7, 8], 1: [0, 1, 3, 4, 5, 6, 7, 8, 9, 10]}
    prints = np.array([sum(1 << b for b in bits[row]) for row in range(8)], np.uint64)
    near = {(i, j) for j in range(8) for i in range(j) if (int(prints[i]) ^ int(prints[j])).bit_count() <= 2}
    assert near == {(1, 2), (2, 3), (3, 4), (4, 5), (4, 6), (5, 7), (0, 6), (0, 7)}
    a, b = star_links(np.zeros(8, np.int64), prints)
    assert a.tolist() == prints[1:].tolist() and set(b.tolist()) == {0}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges for n in e}
    assert got == groups_of(nodes, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    rows = near_duplicate_groups(odd_documents).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 12 and group[2] == 1 and group[4] == group[5] == group[6] == 4 and group[8] == 8
    prints = {r.doc_id: r.fingerprint % (1 << 64) for r in rows}
    assert prints[4] == 0 and prints[8] == xxhash.xxh64_intdigest(b"zu", 42)
    assert near_duplicate_groups(no_documents).count() == 0
