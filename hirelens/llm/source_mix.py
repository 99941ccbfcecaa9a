"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks of words.

1. Sources share the corpus's words by weight, none beyond ``MOST_REPEATS`` times its own.
2. The mix is a row of equal blocks, cut into shards. Each block goes to the source
   with the highest quotient target / (2 * blocks it has + 1). Blocks once given stay
   when more are dealt, so a source's quota of a shard is what it gains from one shard's end to the next.
3. A source's documents, in an order drawn from the seed, form one stream of words, and its
   next blocks are the next words of that stream, from the start again where it ends.

Every step is a join, window or aggregation over rows without text. Running sums go over
cells of the order and then within a cell, so no task holds a large source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.session import checkpoint_root

MOST_REPEATS = 3
BLOCK_WORDS = 1024
LEAST_BLOCKS = 4096  # a small corpus has smaller blocks instead of fewer
SHARD_BLOCKS = 1 << 16
CELL_ROWS = 10_000
BROADCAST_SOURCES = 100_000  # up to that many, a few MB, source figures go to the documents instead of the reverse
ORDER_RANGE = 1 << 31


def repeating_weight(place: Column) -> Column:
    """1, 2, 3 and again 1, 2, 3 for sources at places 0, 1, 2 and on."""
    return place % 3 + 1


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column] = repeating_weight) -> DataFrame:
    """``place``, ``source``, ``source_size``, ``n_rows`` and ``target`` words of each source, from ``source`` and ``size``.

    ``place`` counts sources by code point, null last. One row per source goes through one window.
    """
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    sources = sources.withColumn("weight", weight(F.col("place")).cast("double")).withColumn("most", MOST_REPEATS * F.col("source_size"))
    # By rising limits for a unit of weight: the level that is left for a source once all before it are at their limits
    # rises up to the first source that stays below its own, whose level holds for all the rest.
    before = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    spoken_for = [F.coalesce(F.sum(name).over(before), F.lit(0)) for name in ("most", "weight")]
    level = (F.sum("source_size").over(everything) - spoken_for[0]) / (F.sum("weight").over(everything) - spoken_for[1])
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("place", "source", "source_size", "n_rows", "target")
    )


def shard_quotas(targets: DataFrame, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """``place``, ``shard``, ``block_words`` and the source's blocks in that shard, from ``first_block`` up to ``next_block``.

    The k-th block of a source with a share p comes at time (k - 1/2) / p; blocks are
    dealt by time, which is the order of the quotients. Up to any time t each source has
    its blocks rounded to within a half, so only the blocks around t need ranking.
    """
    everything = Window.partitionBy()
    words = F.sum("target").over(everything)
    shares = (
        targets.where("target > 0")
        .select("place", (F.col("target") / words).alias("share"), words.alias("words"), F.count("*").over(everything).alias("sources"))
        .withColumn("block_words", F.expr(f"greatest(1, least({BLOCK_WORDS}, cast(words as long) div {LEAST_BLOCKS}))"))
        .withColumn("blocks", F.round(F.col("words") / F.col("block_words")).cast("long"))
        .withColumn("shard", F.explode(F.expr(f"sequence(0, (blocks - 1) div {shard_blocks})")))
        .withColumn("dealt", F.expr(f"least(blocks, (shard + 1) * {shard_blocks})"))
        .withColumn("sure", F.expr("greatest(0, floor(share * (dealt - sources / 2 - 1) + 0.5))"))
        .withColumn("possible", F.expr("greatest(sure, floor(share * (dealt + sources / 2 + 1) + 0.5))"))
    )
    by_time = Window.partitionBy("shard").orderBy(F.expr("(block - 0.5D) / share"), "place")
    each = Window.partitionBy("shard")
    # Each source's row for block "sure" stands for all its blocks up to there and takes no rank of its own.
    ranked = (
        shares.withColumn("left", F.col("dealt") - F.sum("sure").over(each))
        .withColumn("block", F.explode(F.expr("sequence(sure, possible)")))
        .withColumn("open", F.col("block") > F.col("sure"))
        .withColumn("turn", F.sum(F.col("open").cast("long")).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .where("not open or turn <= left")
    )
    quotas = ranked.groupBy("place", "shard").agg(F.first("block_words").alias("block_words"), F.max("block").alias("next_block"))
    earlier = F.lag("next_block", 1, 0).over(Window.partitionBy("place").orderBy("shard"))
    return quotas.withColumn("first_block", earlier).where("next_block > first_block")


def figures(sources: DataFrame) -> DataFrame:
    """A stored table with a row per source, ready to be joined without gathering a source's documents in one task."""
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def streams(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Each document's place in its source's stream: the words ``start`` up to ``start + size``.

    Rows that are equal in all columns are counted together and told apart again at the end.
    """
    placed = sizes.join(figures(targets), sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    cells = F.expr(f"cast(turn * (n_rows div {CELL_ROWS} + 1) div {ORDER_RANGE} as long)")
    rows = placed.withColumn("cell", cells).groupBy("place", "cell", "turn", "doc_id", "size").agg(F.count("*").alias("copies"))
    words = F.col("size") * F.col("copies")
    earlier_cells = Window.partitionBy("place").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("place", "cell").agg(F.sum(words).alias("words"))
    starts = starts.select("place", "cell", F.coalesce(F.sum("words").over(earlier_cells), F.lit(0)).alias("cell_start"))
    earlier_rows = Window.partitionBy("place", "cell").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("before", F.coalesce(F.sum(words).over(earlier_rows), F.lit(0)))
        .join(starts, ["place", "cell"])
        .withColumn("copy", F.explode(F.expr("sequence(0, copies - 1)")))
        .select("place", "doc_id", "size", (F.col("cell_start") + F.col("before") + F.col("copy") * F.col("size")).alias("start"))
    )


def mixed_pieces(documents: DataFrame, targets: DataFrame, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """What each shard takes: ``place``, ``start``, ``doc_id``, ``shard``, and ``n_words`` of the document from ``first_word`` on.

    ``documents`` are the rows of :func:`streams`. Shards and documents meet in cells of a source's stream that are about
    as wide as its part of a shard.
    """
    quotas = shard_quotas(targets, shard_blocks)
    ends = quotas.select("place", "shard", *[(F.col(name) * F.col("block_words")).alias(name) for name in ("first_block", "next_block")])
    ends = ends.withColumn("width", F.max(F.col("next_block") - F.col("first_block")).over(Window.partitionBy("place")))
    widths = ends.groupBy("place").agg(F.first("width").alias("width")).join(targets.select("place", "source_size"), "place").checkpoint()
    spans = ends.withColumn("cell", F.explode(F.expr("sequence(first_block div width, (next_block - 1) div width)")))
    rounds = (
        documents.where("size > 0").join(figures(widths), "place")
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
        .withColumn("begin", F.col("start") + F.col("round") * F.col("source_size"))
        .withColumn("cell", F.explode(F.expr("sequence(begin div width, (begin + size - 1) div width)")))
    )
    met = rounds.join(spans.drop("width"), ["place", "cell"])
    # Two that meet in several cells count in the first one that both reach.
    return (
        met.withColumn("from", F.greatest("begin", "first_block")).withColumn("to", F.least(F.expr("begin + size"), "next_block"))
        .where("from < to AND cell = from div width")
        .select("place", "start", "doc_id", "shard", (F.col("from") - F.col("begin")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"))
    )


def mix_sources(documents: DataFrame, seed: int = 1, shard_blocks: int = SHARD_BLOCKS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix of ``documents`` as three tables: source targets, document streams, and the pieces that shards take.

    Reads ``doc_id``, ``text`` and ``source``; other columns play no part. A document's size is its number of words in the
    whole text. Null and empty texts have none and are never taken. Documents without a source form a source of their
    own. Repeated rows take places of their own. An empty table gives empty tables. The same rows and seed give the same mix
    in whatever order they are stored.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sizes = documents.select(
        F.col("doc_id"), F.col("source"), F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", text), F.lit(ORDER_RANGE)).alias("turn"),
    ).checkpoint()
    targets = source_targets(sizes).checkpoint()
    placed = streams(sizes, targets).checkpoint()
    return targets, placed, mixed_pieces(placed, targets, shard_blocks)


def mix_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every document its size, its source's size and target, and how many of its words the mix takes, repeats counted."""
    targets, placed, pieces = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
    taken = pieces.groupBy("place", "start").agg(F.sum("n_words").alias("taken"))
    filled = placed.where("size > 0").join(taken, ["place", "start"], "left")
    empty = placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return filled.unionByName(empty).join(figures(targets), "place").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
