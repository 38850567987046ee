"""A Merkle manifest of a dataset: one digest for all rows, and a proof for every row.

Rows are the leaves of one tree per branch (a column such as the language), in key order;
the branches' roots are in turn the leaves of a top tree. Proofs come from pointer jumping:
every node holds the siblings on a stretch of its way up and a pointer to where the stretch
ends. Joining the nodes with themselves doubles the stretches, so a few joins take every
leaf to the root, whatever the number of rows.

A digest is the SHA-256 of its inputs' text; digests enter it as lower-case hex. They are kept
as 32 bytes.
"""

from __future__ import annotations

import sys
from hashlib import sha256

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, functions as F

from lodgeflow.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVELS = 10  # levels that one pass builds; a task holds the nodes above 2 ** LEVELS leaves at a time
TOP = "top"  # branches are tagged "-" (null) or "=" and their value, so this is none of them
STEP_BYTES = 33  # a step up: the sibling's side ("L", "R", or "-" for none) and its digest
BUILT = "tree string, level int, place long, digest binary, step binary, size long"
SMALL_TABLE_ROWS = 50_000  # nodes have about 200 bytes, so such a table fits any executor


def digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def hexed(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, ``:`` and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def placed(rows: DataFrame, tree: str, order: list[str], purpose: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``tree`` in ``order``, and the tree's ``size``.

    Rows are sorted in ranges, so a tree may spread over any number of tasks. A range then
    only needs to know how many rows of its tree the ranges before it have.
    """
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumns(
        {"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    stored = materialize(ranged, purpose).frame
    every = Window.partitionBy(tree)
    before = every.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (stored.groupBy(tree, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .withColumn("size", F.sum("_rows").over(every)).drop("_rows"))
    return (stored.join(ranges, [tree, "_range"]).withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_range", "_at", "_first", "_before"))


def build_block(level: int):
    """Builds the nodes over one block of up to 2 ** LEVELS neighbours of a tree's ``level``."""
    def build(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        tree, size, first = block["tree"].iloc[0], int(block["size"].iloc[0]), int(block["place"].iloc[0])
        nodes, rows = block["digest"].tolist(), []
        for up in range(LEVELS):
            if size == 1:
                break
            for i, node in enumerate(nodes):
                other = i ^ 1
                side = b"-" if other >= len(nodes) else b"L" if other < i else b"R"
                step = side + (bytes(32) if side == b"-" else nodes[other])
                rows.append((tree, level + up, first + i, node, step, size))
            nodes = [sha256("".join(n.hex() for n in nodes[i:i + 2]).encode()).digest() for i in range(0, len(nodes), 2)]
            first, size = first // 2, (size + 1) // 2
        else:
            up = LEVELS
        rows.append((tree, level + up, first, nodes[0], None, size))
        return pd.DataFrame(rows, columns=["tree", "level", "place", "digest", "step", "size"])

    return build


def build_trees(leaves: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trees over ``leaves`` (``tree``, ``place``, ``digest``, ``size``), and the roots.

    ``largest`` is the size of the largest tree. A root has no ``step``. Each pass builds
    ``LEVELS`` levels, block by block.
    """
    nodes, roots, level, open_ = None, None, 0, leaves
    while True:
        block = F.floor(F.col("place") / (1 << LEVELS))
        built = materialize(open_.select("tree", "place", "digest", "size").groupBy("tree", block.alias("_block"))
                            .applyInPandas(build_block(level), BUILT), "merkle_nodes").frame
        ended = built.filter("step is null and size = 1")
        nodes = built.filter("step is not null") if nodes is None else nodes.unionByName(built.filter("step is not null"))
        roots = ended if roots is None else roots.unionByName(ended)
        if largest <= 1 << LEVELS:
            return nodes, roots
        level, largest = level + LEVELS, -(-largest >> LEVELS)
        open_ = built.filter("step is null and size > 1")


def pointer(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def sent_whole(table: DataFrame, rows: int) -> DataFrame:
    """``table`` marked for a broadcast if its counted ``rows`` are few enough."""
    return F.broadcast(table) if rows <= SMALL_TABLE_ROWS else table


def jumped(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Takes the ``up`` pointer of ``rows`` one stretch of ``nodes`` further, and appends its steps to ``path``."""
    ahead = nodes.select(F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("path").alias("_path"))
    return (rows.join(ahead, F.col("up") == F.col("_node"), "left")
            .withColumns({"up": F.col("_up"), "path": F.concat("path", F.coalesce("_path", F.lit(b""))) })
            .drop("_node", "_up", "_path"))


def merkle_proofs(leaves: DataFrame, branch: str, order: list[str]) -> tuple[DataFrame, bytes | None]:
    """Adds the proof of every leaf to ``leaves``, and returns the root of all.

    ``leaves`` has a ``digest``, the column ``branch`` and those of ``order``. The leaves of a
    branch stand in that order, null first; rows that tie stand in the order of their digests.
    Each two neighbours make a node of the next level, and a last one without neighbour is
    hashed alone, until one remains. Branches are in byte order, null first.

    Added are ``subroot``, the root of the branch, and ``path``: one step of ``STEP_BYTES`` for
    every hash between the leaf and the root. Columns of these names, and ``tree``, ``place``,
    ``size`` and ``up``, are replaced or dropped. Without leaves the root is None.
    """
    tag = F.coalesce(F.concat(F.lit("="), F.col(branch).cast("string")), F.lit("-"))
    tagged = leaves.drop("place", "size", "up", "path", "subroot").withColumn("tree", tag)
    # Stored first, so that finding the ranges doesn't hash every row a second time.
    own = placed(materialize(tagged, "merkle_digests").frame, "tree", [*order, "digest"], "merkle_leaves")
    largest = own.agg(F.max("size")).first()[0]
    if largest is None:
        return own.drop("tree", "place", "size").withColumns({"subroot": F.col("digest"), "path": F.lit(b"")}), None
    nodes, roots = build_trees(own, largest)
    branches = placed(roots.select(F.col("tree").alias("branch"), "digest", F.lit(TOP).alias("tree")), "tree", ["branch"], "merkle_branches")
    widest = branches.agg(F.max("size")).first()[0]
    top_nodes, top_root = build_trees(branches, widest)

    steps = nodes.unionByName(top_nodes).select(
        pointer(F.col("tree"), F.col("level"), F.col("place")).alias("node"),
        pointer(F.col("tree"), F.col("level") + 1, F.floor(F.col("place") / 2)).alias("up"), F.col("step").alias("path"))
    # The root of a branch is also a leaf of the top tree; going from one to the other takes no hash.
    crossings = roots.join(branches.select(F.col("branch").alias("tree"), F.col("place").alias("_place")), "tree").select(
        pointer(F.col("tree"), F.col("level"), F.col("place")).alias("node"),
        pointer(F.lit(TOP), F.lit(0), F.col("_place")).alias("up"), F.lit(b"").alias("path"))

    rows = own.withColumns({"up": pointer(F.col("tree"), F.lit(0), F.col("place")), "path": F.lit(b"")})
    stretches, climbed, reach = steps.unionByName(crossings), 0, 1
    height = (largest - 1).bit_length() + 1 + (widest - 1).bit_length()
    while climbed < height:
        stored = materialize(stretches, "merkle_stretches")
        nodes = sent_whole(stored.frame, stored.rows)
        rows, climbed = jumped(rows, nodes), climbed + reach
        # Every leaf points at least ``climbed`` levels up by now, or into the top tree.
        higher = (F.col("node.level") >= climbed) | (F.col("node.tree") == TOP)
        stretches, reach = jumped(stored.frame.filter(higher), nodes), 2 * reach
    # One row per branch; a branch may hold most rows, which a shuffle by branch would bring to one task.
    subroots = sent_whole(roots.select("tree", F.col("digest").alias("subroot")), widest)
    return rows.join(subroots, "tree").drop("tree", "place", "size", "up"), bytes(top_root.first()["digest"])


def steps_of(path: Column) -> Column:
    """The steps of a path as an array."""
    count = F.octet_length(path) / STEP_BYTES
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count.cast("int")), lambda i: F.substring(
        path, (i - 1) * STEP_BYTES + 1, F.lit(STEP_BYTES)))).otherwise(F.array().cast("array<binary>"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to; it is the tree's own only if neither was changed."""
    def up(node: Column, step: Column) -> Column:
        side, sibling = F.substring(step, 1, 1).cast("string"), hexed(F.substring(step, 2, STEP_BYTES - 1))
        return digest(F.when(side == "L", sibling).otherwise(""), hexed(node), F.when(side == "R", sibling).otherwise(""))

    return F.aggregate(steps_of(path), leaf, up)


def siblings(path: Column) -> Column:
    """The digests that a path adds on the way up, as one hex text."""
    known = F.filter(steps_of(path), lambda step: F.substring(step, 1, 1).cast("string") != "-")
    return F.array_join(F.transform(known, lambda step: hexed(F.substring(step, 2, STEP_BYTES - 1))), "")
