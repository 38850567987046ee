"""SimHash near-duplicate groups through anchor points.

Two 64-bit fingerprints that differ in at most two bits differ in at most one bit of
one half. For each half, the words of a perfect Hamming code serve as anchors: every
half lies within one bit of an anchor, so with one more bit of difference both
fingerprints lie within two bits of it. Each fingerprint is copied to the anchors within
that distance, about 16 a half, and compared with the others found there.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from lodgeflow.llm.batches import text_runs
from lodgeflow.llm.components import connected_components
from lodgeflow.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DISTANCE = 2
CODE_BITS = 31
PAIRWISE = 256


def shingle_hashes(text: str, shingle: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``shingle`` words, A-Z in lower case, joined by single spaces."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) <= shingle:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else []
    shifted = [words[i:len(words) - shingle + 1 + i] for i in range(shingle)]
    digest = xxhash.xxh64_intdigest
    return [digest(s, 42) for s in map(b" ".join, zip(*shifted, strict=True))]


def fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    """One fingerprint per text: a bit is 1 where over half the shingle hashes have it; 0 without words."""
    hashes = [shingle_hashes(t, shingle) for t in texts]
    counts = np.array([len(h) for h in hashes])
    out = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        every = np.array([x for h in hashes for x in h], np.uint64)
        starts = (np.cumsum(counts) - counts)[filled]
        two_bits = np.uint64((1 << 32) + 1)
        for k in range(32):  # bits k and 32 + k are counted in the two halves of one sum
            sums = np.add.reduceat((every >> np.uint64(k)) & two_bits, starts)
            for bit, ones in ((k, sums & np.uint64(0xFFFFFFFF)), (32 + k, sums >> np.uint64(32))):
                out[filled] |= (2 * ones > counts[filled].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def simhash(docs: DataFrame, text: str = "text", shingle: int = 3) -> Column:
    """Fingerprint of the whole text as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        runs = [fingerprints(run, shingle) for run in text_runs(texts)]
        return pd.Series(np.concatenate(runs or [np.zeros(0, np.uint64)]).view(np.int64))

    return of(docs[text])


def anchor_copies(prints: DataFrame) -> DataFrame:
    """Each different fingerprint with every ``anchor`` within two bits of either half.

    Of a half, the lower 31 bits count. The positions of its set bits, combined by XOR,
    give ``off``: the one position to flip to reach the nearest code word, or 0. Flipping
    two positions leads to a code word if they combine to ``off``.
    """
    low = F.lit((1 << CODE_BITS) - 1)
    halves = prints.select("fingerprint").distinct().select("fingerprint", F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(low), F.shiftrightunsigned("fingerprint", 32).bitwiseAND(low))).alias("half", "word"))
    masks = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> b & 1) for b in range(5)]
    off = " + ".join(f"{1 << b} * (bit_count(word & {mask}L) % 2)" for b, mask in enumerate(masks))
    bit = "shiftright(shiftleft(1L, {}), 1)"  # of a position counted from 1; none for 0
    words = F.expr(f"""array_distinct(transform(filter(sequence(0, {CODE_BITS}), i -> i <= (i ^ off)),
                       i -> word ^ {bit.format('i')} ^ {bit.format('i ^ off')}))""")
    return (halves.withColumn("off", F.expr(f"cast({off} as int)"))
            .select("fingerprint", "half", F.explode(words).alias("word"))
            .select("fingerprint", F.expr(f"word + half * {1 << 40}L").alias("anchor")))


def star_links(anchor: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within two bits at the same anchor; rows are sorted by anchor.

    Few rows at an anchor are compared with each other. More rows are matched by the
    values one bit away from each: two fingerprints within two bits share such a value.
    That takes time in proportion to their number. Each row is linked to one other at most.
    """
    edge = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    sizes = np.diff(np.append(edge, len(anchor)))
    size = np.repeat(sizes, sizes)
    pairs, at, step = [], np.flatnonzero((size > 1) & (size <= PAIRWISE)), 1
    while len(at):
        at = at[at + step < len(anchor)]
        at = at[anchor[at] == anchor[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= MAX_DISTANCE]
        pairs.append((near, near + step))
        step += 1
    flips = np.append(np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64))
    for first, n in zip(edge[sizes > PAIRWISE], sizes[sizes > PAIRWISE], strict=True):
        own = prints[first:first + n]
        parts = np.uint64(1 + n // 50_000)
        for part in range(int(parts)):
            row, value = [], []
            for flip in flips:
                here = np.flatnonzero((own ^ flip) % parts == part)
                row.append(here)
                value.append(own[here] ^ flip)
            row, value = np.concatenate(row), np.concatenate(value)
            order = np.argsort(value, kind="stable")
            row, value = row[order], value[order]
            same = np.flatnonzero(value[1:] == value[:-1])
            links = np.unique(np.stack([row[same], row[same + 1]]), axis=1) + first
            pairs.append((links[0], links[1]))
    a = np.concatenate([p[0] for p in pairs] or [np.zeros(0, np.int64)])
    b = np.concatenate([p[1] for p in pairs] or [np.zeros(0, np.int64)])
    root = np.arange(len(anchor))
    while len(a):  # links join roots only, so rows that once have a root in common keep one
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def compare_at_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links among the fingerprints of each anchor; rows arrive sorted by anchor.

    An anchor's rows may span batches. They wait as eight bytes for each fingerprint,
    all of them different.
    """
    def links(anchor, prints):
        a, b = star_links(anchor, prints.view(np.uint64))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch["anchor"].iloc[-1]
        if waiting and waiting[-1]["anchor"].iloc[-1] == last and batch["anchor"].iloc[0] == last:
            waiting.append(batch)
            continue
        whole = pd.concat([*waiting, batch[batch["anchor"] != last]])
        yield links(whole["anchor"].to_numpy(), whole["fingerprint"].to_numpy())
        open_before = pd.concat([*waiting, batch])
        waiting = [open_before[open_before["anchor"] == last]]
    if waiting:
        whole = pd.concat(waiting)
        yield links(whole["anchor"].to_numpy(), whole["fingerprint"].to_numpy())


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of a table within two bits of each other."""
    return (anchor_copies(prints).repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare_at_anchors, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(key, ``fingerprint``, ``component_id``) of every document.

    ``component_id`` is the smallest key reachable over links of at most two differing
    bits, the document itself included. Null, empty and wordless texts have fingerprint 0
    and link like any other. Equal fingerprints count once until the last join. A repeated
    key gives a row each time. Documents with a null key are grouped too, but name no group.
    """
    own = docs.select(F.col(key), simhash(docs, text, shingle).alias("fingerprint"))
    signed = materialize(own, "fingerprints").frame
    groups = connected_components(fingerprint_links(signed))
    firsts = signed.groupBy("fingerprint").agg(F.min(key).alias("first"))
    rooted = firsts.join(groups, firsts["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return signed.join(members, "fingerprint").select(key, "fingerprint", "component_id")
