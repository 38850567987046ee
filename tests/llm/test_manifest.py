import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import merkle_manifest, queries


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_proofs(leaves):
    """(branch, key, digest) rows to (subroot, siblings) of each, and the root, by walking one tree after another."""
    branches = sorted({b for b, _, _ in leaves}, key=lambda b: (b is not None, (b or "").encode()))
    trees = {b: sorted([r for r in leaves if r[0] == b], key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for b in branches}
    levels = {b: levels_of([d for _, _, d in trees[b]]) for b in branches}
    top = levels_of([levels[b][-1][0] for b in branches])
    out = []
    for n, b in enumerate(branches):
        for i, row in enumerate(trees[b]):
            path = []
            for level, at in [*((lv, i >> k) for k, lv in enumerate(levels[b][:-1])), *((lv, n >> k) for k, lv in enumerate(top[:-1]))]:
                path += level[at ^ 1:(at ^ 1) + 1]
            out.append((row, levels[b][-1][0], "".join(path)))
    return out, top[-1][0]


@pytest.mark.parametrize("levels", [2, 10])
@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 37, None: 1, "é": 5, "de": 16, "z": 2}])
def test_proofs_equal_plain_trees(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    rows = [(b, key % 30 or None, h(str(b), str(key))) for b, n in sizes.items() for key in range(n)]
    leaves = spark.createDataFrame(rows, "branch string, key long, leaf string").withColumn("digest", F.unhex("leaf"))
    proofs, root = merkle_manifest.merkle_proofs(leaves, "branch", ["key"])
    got = proofs.select("branch", "key", "leaf", F.lower(F.hex("subroot")), merkle_manifest.siblings(F.col("path")),
                        F.lower(F.hex(merkle_manifest.folded(F.col("digest"), F.col("path"))))).collect()
    want, top = plain_proofs(rows)
    assert root.hex() == top and {r[5] for r in got} == {top}
    assert sorted(((r[0], r[1], r[2]), r[3], r[4]) for r in map(tuple, got) if r[0] and r[1]) == sorted(
        w for w in want if w[0][0] and w[0][1])
    assert len(got) == len(want) and {r[4] for r in got} == {w[2] for w in want}


def test_changed_documents_are_found(spark, odd_documents, no_documents, tmp_path):
    docs = odd_documents.select("doc_id", "text", "lang", "source", "n_chars")
    docs.unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.manifest_proofs(spark, str(tmp_path)).collect()
    by_leaf = {}
    for d in spark.read.parquet(f"{tmp_path}/documents.parquet").collect():
        value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
        by_leaf[h(*map(value, (d.doc_id, d.source, d.lang, d.n_chars, d.text)))] = d
    assert len(rows) == 15 and {r.leaf for r in rows} == set(by_leaf)
    for r in rows:
        changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and by_leaf[r.leaf].n_chars is not None
        assert r.verified == (not changed) == (r.folded_root == r.root)
    no_documents.select(docs.columns).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.manifest_proofs(spark, f"{tmp_path}/none").count() == 0
