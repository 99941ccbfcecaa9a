"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many nodes on a ring. A row falls on the ring by a hash of its
key and belongs to the shard of the next node clockwise. No shard takes more
than its even share: rows past it continue clockwise to the next shard with
room. Row counts then differ by one at most, and with one more shard few rows
move besides those that the new one takes.

The ring has a fixed number of cells. Rows are counted by cell, the counts alone
decide which ranks go where, and each row finds its shard by its rank. Only ids,
sizes and checksums are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 16
VIRTUAL_NODES = 64  # of each shard
CELL_BITS = 16


def ring_cell(*key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - CELL_BITS)


def ring_cells(counts: DataFrame, shards: int) -> DataFrame:
    """Every cell of the ring with its owner and what its rows need to find their place.

    ``counts`` has ``cell`` and ``n``. ``room`` is the owner's even share,
    ``earlier`` the owner's rows in cells before this one, ``spilled`` the rows
    of this cell past the owner's share, and ``queued`` such rows before it.
    """
    spark = counts.sparkSession
    around = Window.orderBy("cell")
    before = around.rowsBetween(Window.unboundedPreceding, -1)
    backwards = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = Window.partitionBy("owner").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    next_node, first_node = F.last("node", ignorenulls=True).over(backwards), F.first("node", ignorenulls=True).over(whole)
    nodes = spark.range(shards * VIRTUAL_NODES).select(
        ring_cell(F.lit("node"), F.col("id")).alias("cell"), F.expr(f"int(id div {VIRTUAL_NODES})").alias("node")
    )
    return (
        spark.range(1 << CELL_BITS).withColumnRenamed("id", "cell")
        .join(nodes.groupBy("cell").agg(F.min("node").alias("node")), "cell", "left")
        .join(counts, "cell", "left")
        .fillna(0, ["n"])
        .withColumn("owner", F.coalesce(next_node, first_node))
        .withColumn("total", F.sum("n").over(whole))
        .withColumn("room", F.expr(f"total div {shards} + int(owner < total % {shards})"))
        .withColumn("earlier", F.coalesce(F.sum("n").over(own), F.lit(0)))
        .withColumn("spilled", F.greatest(F.lit(0), F.expr("earlier + n - greatest(earlier, room)")))
        .withColumn("queued", F.coalesce(F.sum("spilled").over(before), F.lit(0)))
    )


def moves(cells: DataFrame) -> DataFrame:
    """One row with the list of moves: ``count`` queued rows from ``start`` on go to ``shard``, from ``slot`` on.

    Two turns around the ring: at each node the shard takes as many of the rows
    queued so far as it has room for.
    """
    shares = cells.groupBy("owner").agg(F.expr("max(room) - least(sum(n), max(room))").alias("spare"))
    stops = cells.where(F.col("node").isNotNull()).join(shares, "owner")
    rows = stops.agg(
        F.sort_array(F.collect_list(F.struct("cell", "owner", "room", (F.col("queued") + F.col("spilled")).alias("seen")))).alias("stops"),
        F.map_from_entries(F.collect_set(F.struct("owner", "spare"))).alias("spare"),
        F.max(F.col("queued") + F.col("spilled")).alias("all"),
    )
    return rows.select(F.expr("""
        aggregate(
            concat(stops, transform(stops, s -> named_struct(
                'cell', s.cell, 'owner', s.owner, 'room', s.room, 'seen', all))),
            named_struct(
                'next', 0L,
                'spare', spare,
                'moves', cast(array() AS array<struct<shard:int,start:bigint,count:bigint,slot:bigint>>)),
            (now, stop) -> if(
                now.spare[stop.owner] = 0 OR stop.seen = now.next,
                now,
                named_struct(
                    'next', now.next + least(now.spare[stop.owner], stop.seen - now.next),
                    'spare', transform_values(now.spare, (shard, places) ->
                        if(shard = stop.owner, places - least(places, stop.seen - now.next), places)),
                    'moves', array_append(now.moves, named_struct(
                        'shard', stop.owner,
                        'start', now.next,
                        'count', least(now.spare[stop.owner], stop.seen - now.next),
                        'slot', stop.room - now.spare[stop.owner])))),
            done -> done.moves)
    """).alias("moves"))


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard from 0 on without gaps.

    ``key`` should tell rows apart: rows with the same key, or none, share a cell
    and are ranked there in no particular order.
    """
    placed = rows.select(F.struct("*").alias("row"), ring_cell(F.col(key)).alias("cell"), F.xxhash64(key).alias("place"))
    cells = ring_cells(placed.groupBy("cell").agg(F.count("*").alias("n")), shards)
    within = Window.partitionBy("cell").orderBy("place", f"row.{key}")
    ranked = (
        placed.withColumn("rank", F.row_number().over(within) - 1)
        .join(cells.select("cell", "owner", "room", "earlier", "queued"), "cell")
        .withColumn("rank", F.col("rank") + F.col("earlier"))
        .withColumn("turn", F.expr("queued + rank - greatest(earlier, room)"))
        .withColumn("moves", moves(cells).scalar())
        .withColumn("move", F.expr("if(rank < room, null, filter(moves, m -> turn >= m.start AND turn < m.start + m.count)[0])"))
    )
    return ranked.select(
        "row.*",
        F.coalesce("move.shard", "owner").alias("shard"),
        F.coalesce(F.expr("move.slot + turn - move.start"), "rank").cast("long").alias("slot"),
    )


def shard_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard, with row counts that differ by one at most; a null text has size 1."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sized = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
