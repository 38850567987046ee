"""Mixes sources to target weights by drawing fixed-length blocks of words.

The words of each source, document after document, are packed into blocks. Each source
gets as many output slots as its target needs, and every slot falls into an output shard
at random: a shard's counts by source are thus multinomial draws whose totals are held to
the targets. A slot finds its block through a pseudorandom permutation of the source's
block numbers; further passes over a source use further permutations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lodgeflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 64
MOST_PASSES = 3
SHARD_SLOTS = 8192
CELLS = 4096
ROUNDS = 16


def permuted(index: str, count: str, seed: str) -> Column:
    """``index`` under a pseudorandom permutation of 0 to ``count`` - 1 that ``seed`` selects.

    Each round pairs the numbers off at random and swaps a pair or not by a hash of it,
    so every round, and with it the whole, is a permutation for any ``count``.
    """
    partner = f"pmod(pmod(xxhash64({seed}, r), {count}) - x, {count})"
    return F.expr(f"""aggregate(sequence(1, {ROUNDS}), {index},
        (x, r) -> if(pmod(xxhash64({seed}, r, greatest(x, {partner})), 2) = 1, {partner}, x))""")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Adds ``number`` and ``target`` to (``tag``, ``source_size``) rows, one per source.

    Sources in code point order, null last, take the weights in turn. Together they share
    the size of all sources; what a source would get beyond ``most_passes`` times its own
    size is shared again by weight among the others. In order of size to weight, the sources
    up to some point are full, and the rest get the same amount per unit of weight.
    """
    by_name = Window.orderBy(F.col("tag") == "", "tag")
    numbered = sizes.withColumn("number", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
    full = F.col("source_size") * most_passes
    in_turn = Window.orderBy(full / F.col("weight"), "number")
    earlier = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    total = Window.orderBy(F.lit(0)).rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rated = numbered.withColumn("rate", (
        F.sum("source_size").over(total) - F.coalesce(F.sum(full).over(earlier), F.lit(0)))
        / (F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    fits = F.when(F.col("rate") <= full / F.col("weight"), F.struct(full / F.col("weight"), "number", "rate"))
    level = F.min(fits).over(total)["rate"]
    return rated.withColumn("target", F.least(full.cast("double"), level * F.col("weight"))).drop("rate", "weight")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """The pieces of documents that the mix takes, and what it leaves.

    One row for each piece of a document that lies in one block, and for each pass that
    takes it: key, ``text_hash``, ``size`` (words), ``source_size``, ``target``, ``start`` (place among the
    source's words), ``first_word`` and ``words`` of the piece, ``pass`` and ``shard``. A
    piece that no pass takes has null in the last two, and so has the one row of a
    document without words. Null is a source of its own. Repeated rows are documents of
    their own. The outcome depends on the rows and ``seed`` alone.
    """
    tag = F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source).cast("string")))
    own = docs.select(F.col(key), F.xxhash64(text).alias("text_hash"), tag.alias("tag"),
                      F.pmod(F.xxhash64(key), F.lit(CELLS)).alias("cell"),
                      F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = materialize(own, "mix_sizes").frame
    # A source's documents are laid out cell by cell, so that no task has to order a whole source.
    cells = sized.groupBy("tag", "cell").agg(F.sum("size").alias("cell_size"))
    sources = source_targets(cells.groupBy("tag").agg(F.sum("cell_size").alias("source_size"))).withColumn(
        "blocks", F.ceil(F.col("source_size") / block_words))
    sources = materialize(sources, "mix_sources").frame
    before = Window.partitionBy("tag").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cells.withColumn("offset", F.coalesce(F.sum("cell_size").over(before), F.lit(0)))
               .join(sources, "tag").select("tag", "cell", "offset", "number", "source_size", "target"))
    within = Window.partitionBy("tag", "cell").orderBy(key, "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(offsets, ["tag", "cell"]).withColumn("start", F.col("offset") + F.col("ahead"))
              .select(key, "text_hash", "size", "number", "source_size", "target", "start"))
    last = F.when(F.col("size") > 0, F.floor((F.col("start") + F.col("size") - 1) / block_words))
    begin, end = F.col("block") * block_words, F.col("start") + F.col("size")
    pieces = (placed.withColumn("block", F.explode_outer(F.sequence(F.floor(F.col("start") / block_words), last)))
              .withColumn("first_word", F.greatest(begin, "start") - F.col("start"))
              .withColumn("words", F.coalesce(F.least(begin + block_words, end) - F.greatest(begin, "start"), F.lit(0)))
              # Documents without words meet no slot; numbers below zero spread them over the tasks.
              .withColumn("block", F.coalesce("block", -1 - F.pmod(F.xxhash64(key), F.lit(1 << 30)))))

    slots = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * F.col("blocks"))).cast("long")
    runs = (sources.withColumn("slots", slots).filter("slots > 0")
            .withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SHARD_SLOTS))))
            .select("number", "blocks", "slots", "run")
            # A stated count keeps these few rows, which become many slots, spread over all tasks.
            .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "run"))
    slot = (runs.withColumn("slot", F.explode(F.sequence(
        F.col("run") * SHARD_SLOTS, F.least((F.col("run") + 1) * SHARD_SLOTS, "slots") - 1)))
        .withColumn("pass", F.floor(F.col("slot") / F.col("blocks")))
        .withColumn("place", F.col("slot") % F.col("blocks")).withColumn("seed", F.xxhash64(F.lit(seed), "number", "pass")))
    all_slots = sources.agg(F.sum(slots)).first()[0] or 0
    shards = 1 + all_slots // SHARD_SLOTS
    drawn = slot.select("number", permuted("place", "blocks", "seed").alias("block"), "pass",
                        F.pmod(F.xxhash64("seed", "place"), F.lit(shards)).alias("shard"))
    # Slots look few to the optimiser, which would broadcast them; their number grows with the corpus.
    return pieces.join(drawn.hint("merge"), ["number", "block"], "left").drop("block", "number")


def words_taken(mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``size``, ``source_size``, ``target``, ``taken`` and ``shards``.

    ``taken`` counts the words taken, with repeats; ``shards`` lists the output shards that they were drawn for.

    Repeated rows without words can't be told apart, so they are counted and written out again.
    """
    words = F.when(F.col("pass").isNotNull(), F.col("words")).otherwise(0)
    rows = F.when(F.col("size") == 0, F.count(F.lit(1))).otherwise(1)
    grouped = mix.groupBy(key, "text_hash", "size", "source_size", "target", "start").agg(
        F.sum(words).alias("taken"), F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("shard")).alias("shards"))
    copies = F.when(F.col("size") == 0, F.col("n")).otherwise(1)
    return grouped.select(key, "size", "source_size", "target", "taken", "shards", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).drop("col")


def mixed_documents(docs: DataFrame, mix: DataFrame, key: str = "doc_id", text: str = "text", shard: str | None = None) -> DataFrame:
    """The text that the mix takes, with the columns of ``docs``.

    A document gives one row for each pass that takes any of it; its text is cut to the
    words taken, with the white space after each. What no pass takes is left out.

    With ``shard``, a column of that name holds the output shard that the text was drawn for,
    and a document gives one row for each pass and shard. Writing the rows partitioned by it
    gives shards that each hold the mix of sources drawn for them.
    """
    drawn = ["shard"] if shard else []
    taken = (mix.filter(F.col("pass").isNotNull()).groupBy(key, F.col("text_hash").alias("_text_hash"), "start", "pass", *drawn)
             .agg(F.struct(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("pieces"),
                           F.sum("words").alias("words"), F.first("size").alias("size"), *(F.first(c).alias(c) for c in drawn)).alias("_taken"))
             .select(F.col(key).alias("_key"), F.col("_text_hash").alias("_hash"), "_taken"))
    texts = docs.withColumn("_text_hash", F.xxhash64(text)).dropDuplicates([key, "_text_hash"])
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.transform(F.array(words), lambda all_words: F.array_join(F.flatten(F.transform(  # splits the text once
        "_taken.pieces", lambda p: F.slice(all_words, (p["first_word"] + 1).cast("int"), p["words"].cast("int")))), ""))[0]
    whole = F.col("_taken.words") == F.col("_taken.size")
    return (texts.join(taken, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text_hash") == F.col("_hash")))
            .withColumn(text, F.when(whole, F.col(text)).otherwise(cut))
            .select(*(F.col(c) for c in docs.columns if c != shard), *(F.col("_taken.shard").alias(shard) for _ in drawn)))
