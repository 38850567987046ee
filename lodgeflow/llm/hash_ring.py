"""Shards rows on a consistent-hash ring whose shards have a bounded load.

Every shard has many places on a ring of cells, and a key belongs to the next place
clockwise from its cell. No shard holds more than its share of the rows: keys that find
their shard full continue clockwise to the next place whose shard has room. Counts thus
differ by one at most, and another shard count moves few rows that a plain ring would not.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window, functions as F

CELLS = 1 << 14
PLACES = 64


def ring_places(shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of every place on the ring, clockwise; a shard's places don't depend on the others."""
    def cell(shard, place):
        return int.from_bytes(hashlib.sha256(f"{shard}/{place}".encode()).digest()[:8], "big") % CELLS

    return sorted((cell(shard, place), shard) for shard in range(shards) for place in range(PLACES))


def assign_cells(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Divides the rows of each cell among shards: (cell, first row, end row, shard, first slot).

    Keys first fill their own shards in ring order; those left over then go clockwise.
    """
    places = ring_places(shards)
    total, taken = sum(counts.values()), [0] * shards
    room = [total // shards + (s < total % shards) for s in range(shards)]
    parts, left, place = [], [], 0

    def put(cell, first, rows, shard):
        rows = min(rows, room[shard] - taken[shard])
        if rows:
            parts.append((cell, first, first + rows, shard, taken[shard]))
            taken[shard] += rows
        return first + rows

    for cell in sorted(counts):
        while place < len(places) and places[place][0] < cell:
            place += 1
        first = put(cell, 0, counts[cell], places[place % len(places)][1])
        if first < counts[cell]:
            left.append((cell, first, place))
    following = list(range(1, len(places) + 1))  # next place that may have room; full ones are skipped for good
    for cell, first, place in left:
        at = place % len(places)
        while first < counts[cell]:
            passed = []
            while taken[places[at][1]] == room[places[at][1]]:
                passed.append(at)
                at = following[at] % len(places)
            for p in passed:
                following[p] = at
            first = put(cell, first, counts[cell] - first, places[at][1])
    return parts


def shard_rows(docs: DataFrame, shards: int, key: str = "doc_id", order: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0.

    The outcome depends on keys and shard count alone. Rows that share a key, null
    included, share a cell, where ``order`` ranks them. The driver sees one count per ring
    cell, at most 16,384 of them for any number of rows, and the division of the cells has
    few rows more, so it may be broadcast. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int")
    counts = {r[0]: r[1] for r in docs.select(cell.alias("cell")).groupBy("cell").count().collect()}
    parts = spark.createDataFrame(assign_cells(counts, shards), "_cell int, _first long, _end long, _shard int, _slot long")
    ranked = docs.withColumn("_in", cell).withColumn("_row", F.row_number().over(Window.partitionBy("_in").orderBy(key, *order)) - 1)
    met = (F.col("_in") == F.col("_cell")) & (F.col("_row") >= F.col("_first")) & (F.col("_row") < F.col("_end"))
    placed = ranked.join(F.broadcast(parts), met)
    return (placed.withColumns({"shard": F.col("_shard"), "slot": F.col("_slot") + F.col("_row") - F.col("_first")})
            .drop("_in", "_row", "_cell", "_first", "_end", "_shard", "_slot"))
