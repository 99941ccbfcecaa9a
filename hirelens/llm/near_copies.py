"""Near copies: an exact join of word-shingle sets by Jaccard similarity, and the groups that its links make.

Comparing all pairs is out of the question, and so is comparing all pairs within
a group of copies. The join is organised by a matrix of tokens (shingles) and groups:

1. Texts with the same shingles are one set from here on.
2. Two similar sets share several of their rarest shingles. Sets of similar size that share one
   form a group around the member that shares most. The group's matrix column, the
   tokens that several members hold, bounds what a member can share with any other; members that have too
   few in common with it leave. The others are compared with the centre.
3. A member that is not linked to the centre may still be linked to another one. Members
   are then described by how they differ from what most of the group hold: shingles that they add or lack. Those that differ
   little are all linked to the one that differs least. Any other two that are linked share most of their
   differences, also some of the rarest in the group. Only such pairs are opened and compared. Where many share a difference,
   they are a smaller group, and this step is repeated for it.

No link is lost: every comparison that is left out is ruled out by a bound, or
joins two sets that other links join already.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.llm.words import mix, shingle_set, slices, word_hashes
from hirelens.session import checkpoint_root, shuffles_freed_early

SHINGLE_WORDS = 4
MIN_PERCENT = 85
FREQUENCY_SLOTS = 1 << 16  # shingles are ordered by how often their slot occurs: rare ones first
MIN_SHARED = 4  # rare shingles that two similar sets have in common at least; chance seldom gives so many
SHARED_PART = 8  # large sets have one in so many in common: more than a shared passage or licence gives

DIFFERENCES = 8  # that two members must share to be opened, if their sizes demand as many
ORDER_MEMBERS = 100  # of a group that has more: they show which differences are frequent there
LARGE_GROUP = 32  # more members that share a difference are not compared with each other, but described anew
HOT_PART = 1000  # a set held by one in so many documents, or more of them, is looked up without a shuffle


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for start, end in slices(texts):
        hashes, offsets = word_hashes(texts.slice(start, end - start))
        for first, last in zip(offsets, offsets[1:]):
            yield shingle_set(hashes[first:last], words)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def _batched(column: Callable[[pa.Array], pa.Array], kind: T.DataType) -> Callable[[Column], Column]:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield column(texts)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)


def slot_frequencies(documents: DataFrame, words: int) -> np.ndarray:
    """How many shingles of the whole corpus fall into each slot; the array's size is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            for shingles in _sets(batch.column(0), words):
                np.add.at(totals, shingles >> np.uint64(48), 1)
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals[slots])], ["slot", "n"])

    frequencies = np.zeros(FREQUENCY_SLOTS, np.int64)
    for row in documents.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        frequencies[row.slot] = row.n
    return frequencies


def shared_rare(size: int) -> int:
    """How many of its rarest shingles a set of this size is described by beyond those that a similar set may lack."""
    return max(MIN_SHARED, size // SHARED_PART)


def profile(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` shingles, ``set_id``, the ``rare`` ones, and how many of these it shares with a similar set at ``least``.

    Similar sets have at least ``percent`` of the larger one in common, and what is left out of ``rare``
    can hold all but :func:`shared_rare` of these at most. The smaller set's number holds for both.
    """
    frequencies = documents.sparkSession.sparkContext.broadcast(slot_frequencies(documents, words))

    def column(texts: pa.Array) -> pa.Array:
        sizes, ids, rare, least = [], [], [], []
        for shingles in _sets(texts, words):
            order = np.lexsort((shingles, frequencies.value[shingles >> np.uint64(48)]))
            size = len(shingles)
            common = -(-percent * size // 100)
            sizes.append(size)
            ids.append(_set_id(shingles))
            rare.append(shingles[order[:size - common + shared_rare(size)]].view(np.int64))
            least.append(shared_rare(common))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(rare, pa.list_(pa.int64())), pa.array(least, pa.int32())],
            ["n", "set_id", "rare", "least"],
        )

    described = _batched(column, T.StructType([
        T.StructField("n", T.LongType()), T.StructField("set_id", T.LongType()), T.StructField("rare", T.ArrayType(T.LongType())),
        T.StructField("least", T.IntegerType()),
    ]))
    return documents.select("doc_id", described(F.col("text")).alias("found")).select("doc_id", "found.*")


def with_common_tokens(tokens: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows ``id``, ``token`` whose token others hold too, of ids with ``least`` such tokens or more.

    Every id that goes takes holders away from its tokens, so this is done three
    times; what chance has brought together is mostly gone by then.
    """
    for _ in range(3):
        holders = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
        tokens = tokens.select("id", "token").join(holders, "token").checkpoint()
        common = tokens.groupBy("id").agg(F.count("*").alias("common"))
        likely = common.join(sets.select("id", "least"), "id").where("common >= least")
        tokens = tokens.join(likely.select("id"), "id", "left_semi")
    return tokens


def with_company(groups: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows ``a``, ``b`` of ``groups`` whose ``a`` has ``least`` rare tokens or more that others in the group around ``b`` hold.

    Two linked sets share that many, and every group that has both of them sees it.
    """
    held = groups.join(members.select(F.col("id").alias("a"), "token"), "a")
    column = held.groupBy("b", "token").agg(F.count("*").alias("holders")).where("holders > 1").select("b", "token")
    common = held.join(column, ["b", "token"]).groupBy("a", "b").agg(F.count("*").alias("common"))
    return common.join(sets.select(F.col("id").alias("a"), "least"), "a").where("common >= least").select("a", "b")


def set_ids(texts: Column, words: int) -> Column:
    return _batched(lambda texts: pa.array(map(_set_id, _sets(texts, words)), pa.int64()), T.LongType())(texts)


def shingles_of_set(texts: Column, ids: Column, words: int) -> Column:
    """All shingles of each text; null where they aren't the set of that id."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ids in batches:
            found = zip(_sets(texts, words), ids.to_pylist())
            yield pa.array([one.view(np.int64) if _set_id(one) == wanted else None for one, wanted in found], pa.list_(pa.int64()))

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, T.ArrayType(T.LongType()))(texts, ids)


def similar(shared: str, first: str, second: str, percent: int) -> Column:
    return F.expr(f"100 * {shared} >= {percent} * ({first} + {second} - {shared})")


def size_bands(size: Column, percent: int) -> Column:
    """Two bands for each size, so that sets of which one can be similar to the other have a band in common."""
    band = F.floor(F.log(size) / math.log(100.001 / percent))
    return F.array(band, band + 1)


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets with ``linked``, from their shingles."""
    sized = (
        pairs.select("a", "b")
        .join(sets.select(F.col("id").alias("a"), F.col("n").alias("n_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("n").alias("n_b")), "b")
    )
    # Only sets of similar size can be similar; the others' shingles need not travel.
    near = sized.where(similar("least(n_a, n_b)", "n_a", "n_b", percent))
    linked = (
        near.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
        .where(similar("shared", "n_a", "n_b", percent))
        .select("a", "b", F.lit(True).alias("linked"))
    )
    return sized.join(linked, ["a", "b"], "left").select("a", "b", "n_a", F.coalesce("linked", F.lit(False)).alias("linked"))


def differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """What each member ``a`` adds to the centre ``b`` (the shingle) or lacks (its complement)."""
    return (
        members.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .withColumn("lacks", F.transform(F.array_except("of_b", "of_a"), lambda shingle: F.bitwise_not(shingle)))
        .select("b", "a", "n", "home", F.concat(F.array_except("of_a", "of_b"), "lacks").alias("differences"))
    )


def from_majority(members: DataFrame) -> DataFrame:
    """Members described by how they differ from what most of their group hold, rare differences first.

    What most hold and the order come from a few members of each large group. They decide how many pairs are
    opened, never which are linked. ``size`` is the group's.
    """
    sizes = members.groupBy("b").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    shown = (
        members.join(sizes.where(F.col("size") > LARGE_GROUP), "b")
        .where(f"pmod(xxhash64(a), greatest(1, size div {ORDER_MEMBERS})) = 0")
    )
    counts = shown.select("b", F.explode("differences").alias("key")).groupBy("b", "key").agg(F.count("*").alias("n"))
    usual = (
        counts.join(shown.groupBy("b").agg(F.count("*").alias("shown")), "b").where("20 * n >= shown")
        .withColumn("most", F.expr("2 * n > shown"))
        .withColumn("place", F.expr("if(most, struct(shown - n AS n, ~key AS key), struct(n, key))"))
        .groupBy("b").agg(F.array_sort(F.collect_list("place"))["key"].alias("usual"), F.collect_list(F.expr("if(most, key, null)")).alias("most"))
    )
    none = F.array().cast("array<bigint>")
    known = members.join(sizes, "b").join(usual, "b", "left").withColumns({name: F.coalesce(name, none) for name in ("usual", "most")})
    turned = F.transform(F.array_except("most", "differences"), lambda key: F.bitwise_not(key))
    moved = known.withColumn("differences", F.concat(F.array_except("differences", "most"), turned))
    rare = F.sort_array(F.array_except("differences", "usual"))
    return moved.select("b", "size", "a", "n", "home", F.concat(rare, F.array_intersect("usual", "differences")).alias("differences"))


def around_nearest(members: DataFrame, percent: int) -> DataFrame:
    """Members with the one ``nearest`` to the majority, whether they are ``apart`` from it, and the ``keys`` that others find them by.

    Two sets are linked when they differ in at most a certain part of their sizes. ``excess`` is what a
    member differs from the majority beyond its own part of that. Where two members' sum is not above 0, they are linked, whatever
    they differ in; then both are linked to the nearest one too. All others share differences with every set that they are
    linked to: all but ``most`` of their own at least, and the one with fewer differences all but half as many. ``needed``
    of these are among the first ``asks`` of that one and the other's ``keys``.
    """
    measured = members.withColumn("excess", F.expr(f"{100 + percent} * size(differences) - {100 - percent} * n")).checkpoint()
    nearest = measured.groupBy("b").agg(F.min(F.struct("excess", "a", "home")).alias("nearest"))
    return (
        measured.join(nearest, "b")
        .withColumn("apart", F.expr("excess + nearest.excess > 0"))
        .withColumn("most", F.expr(f"n * {100 - percent} div {percent}"))
        .withColumn("least", F.expr(f"greatest(1, cast(ceil((excess + nearest.excess) / {2 * (100 + percent)}) as int))"))
        .withColumn("common", F.expr("greatest(least, size(differences) - most)"))
        .withColumn("keys", F.expr(f"slice(differences, 1, greatest(0, cast(size(differences) - common + least(common, {DIFFERENCES}) as int)))"))
        .withColumn("common", F.expr("greatest(least, size(differences) - most div 2)"))
        .withColumn("needed", F.least("common", F.lit(DIFFERENCES)))
        .withColumn("asks", F.expr("size(differences) - common + needed"))
        .withColumn("joins", F.expr("NOT apart AND home != nearest.home"))
        .withColumn("home", F.expr("if(apart, home, nearest.home)"))
    )


def open_groups(checked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs to compare within groups, so that all links that the centres leave open are found or joined by others.

    ``checked`` has every member ``a`` of the group around ``b`` with its size and
    whether it is linked to ``b``. Members that are known to be joined have the same ``home`` and are not compared.
    Of the others, those that share a difference meet. Where many share one, they are a
    group of their own, described anew by what most of them hold. It has about half the members at most, so this comes to an end.
    """
    others = checked.where("a != b")
    unsettled = others.groupBy("b").agg(F.count_if(~F.col("linked")).alias("apart"), F.count("*").alias("others"))
    members = others.join(unsettled.where("apart > 0 AND others > 1").select("b"), "b")
    members = differences(members.select("a", "b", F.col("n_a").alias("n"), F.expr("if(linked, b, a)").alias("home")), sets).checkpoint()
    opened = []
    while not members.isEmpty():
        placed = around_nearest(from_majority(members), percent).checkpoint()
        opened.append(placed.where("joins").select("a", F.col("nearest.a").alias("b")))
        held = placed.select("b", "size", "a", "n", "home", "apart", "needed", "asks", F.size("differences").alias("d"),
                             F.expr("size(differences) - size(keys)").alias("unseen"), F.posexplode("keys").alias("place", "key"))
        shared = held.groupBy("b", "key").agg(
            F.count("*").alias("holders"), F.count_if(F.expr("place < asks")).alias("asking"), F.first("size").alias("size"), F.bit_xor(F.xxhash64("a")).alias("who"),
            F.bool_or("apart").alias("open"), F.min("home").alias("least"), F.max("home").alias("most"),
        ).where("open AND asking > 0 AND least != most").withColumn("large", F.expr(f"asking > {LARGE_GROUP} AND 4 * holders <= 3 * size")).checkpoint()
        opened.append(met(held.join(shared.where("NOT large").select("b", "key"), ["b", "key"]), percent))
        # Differences that the same members share make one group.
        large = shared.where("large").groupBy("b", "holders", "who").agg(F.min("key").alias("key")).select("b", "key")
        inside = held.select("b", "key", "a").join(large, ["b", "key"])
        members = (
            placed.select("b", "a", "n", "home", "differences").join(inside, ["b", "a"])
            .select(F.xxhash64("b", "key").alias("b"), "a", "n", "home", "differences").checkpoint()
        )
    pairs = [some.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) for some in opened]
    return reduce(DataFrame.union, pairs, checked.select("a", "b").limit(0)).distinct()


def met(held: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of members of one group that share enough of their keys to be linked."""
    names = ["a", "n", "home", "apart", "d", "unseen"]
    one = held.where("place < asks").select("b", "key", "needed", "asks", *names)
    other = held.select("b", "key", *(F.col(name).alias(f"other_{name}") for name in names))
    fewer = "home != other_home AND (apart OR other_apart) AND (d < other_d OR d = other_d AND a < other_a)"
    # The members differ from each other where only one differs from the majority; linked ones do so in few places.
    most = f"(n + other_n) * {100 - percent} div {100 + percent}"
    return (
        one.join(other, ["b", "key"]).where(fewer).where(f"other_d - d <= {most}")
        .groupBy("b", "needed", "asks", *names, *(f"other_{name}" for name in names)).agg(F.count("*").alias("shared"))
        .where("shared >= needed")
        .where(f"d + other_d - 2 * (shared + greatest(0, d - asks) + other_unseen) <= {most}")
        .select("a", F.col("other_a").alias("b")).distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id of its component, for every id with a link.

    Two kinds of steps take turns until nothing changes: each node hands its
    larger neighbours to the smallest one, then its smaller ones.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = links.union(least.where("root < a").select("a", F.col("root").alias("b"))).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = links.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = links.union(least.select("a", F.col("root").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now


def with_names(profiles: DataFrame, names: DataFrame) -> DataFrame:
    """Documents with the columns of their set; sets with very many copies don't gather them in one task."""
    hot = F.broadcast(names.where(F.col("copies") * HOT_PART >= profiles.count()))  # HOT_PART rows at most
    return profiles.join(hot, "set_id").unionByName(
        profiles.join(hot, "set_id", "left_anti").join(names, "set_id", "left"))


def grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` shingles, ``set_id``, and the ``root`` set and ``component_id`` of every document's group."""
    if percent < 80:
        raise ValueError("near copies are at least 80 % similar")
    checkpoint_root(documents.sparkSession)
    profiles = profile(documents.select("doc_id", "text"), words, percent).checkpoint()
    named = profiles.where("n > 0 AND doc_id IS NOT NULL").groupBy(F.col("set_id").alias("id"))
    sets = named.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("least").alias("least")).checkpoint()
    # Up to three shingles, and not the same ones: never 80 % similar.
    large = profiles.where(F.col("n") >= MIN_SHARED).where("doc_id IS NOT NULL").groupBy("set_id").agg(F.first("rare").alias("rare"))
    tokens = large.select(F.col("set_id").alias("id"), F.explode("rare").alias("token"))
    members = with_common_tokens(tokens, sets).checkpoint()
    weight = members.groupBy("id").agg(F.sum("holders").alias("weight"))
    sized = members.join(sets.select("id", "n"), "id").withColumn("band", F.explode(size_bands(F.col("n"), percent)))
    centres = sized.join(weight, "id").groupBy("token", "band").agg(F.max(F.struct("weight", "id"))["id"].alias("centre"))
    groups = sized.join(centres, ["token", "band"]).select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct().checkpoint()
    groups = with_company(groups, members, sets).checkpoint()
    needed = groups.select("a").union(groups.select("b")).distinct().withColumnRenamed("a", "id")
    needed = sets.join(needed, "id").select("id", F.col("first_id").alias("doc_id"))
    shingled = (
        documents.select("doc_id", "text").join(needed, "doc_id").select("id", shingles_of_set(F.col("text"), F.col("id"), words).alias("shingles"))
        .where("shingles IS NOT NULL")  # other texts may have the same doc_id
        .withColumn("n", F.size("shingles").cast("long"))
        .checkpoint()
    )
    checked = compared(groups, shingled, percent).checkpoint()
    opened = compared(open_groups(checked, shingled, percent).checkpoint(), shingled, percent)
    links = checked.where("linked").union(opened.where("linked")).select("a", "b")
    rooted = sets.join(components(links), "id", "left").withColumn("root", F.coalesce("root", "id"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = rooted.join(first, "root").select(F.col("id").alias("set_id"), "copies", "root", "component_id").checkpoint()
    found = with_names(profiles.select("doc_id", "n", "set_id"), names)
    return found.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def near_copies(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """For every document ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Sets are linked when their Jaccard similarity reaches ``percent``, 80 or more. A text with
    fewer than ``words`` words is one shingle; null and empty texts have none and
    stand alone. A document without an id is compared but never stands for others.
    Intermediate results go to the session's checkpoint folder.
    """
    with shuffles_freed_early(documents.sparkSession):
        return grouped(documents, words, percent).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def near_copy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near copies."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))


def one_of_each_group(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each group of near copies, with all its columns; documents without an id stay.

    Different texts with one ``doc_id`` are told apart by their shingles. Of rows without any words that have the same id one stays.
    """
    with shuffles_freed_early(documents.sparkSession):
        rows = grouped(documents, words, percent).where("doc_id IS NOT NULL").checkpoint()
        first = rows.where("n > 0 AND doc_id = component_id").groupBy("root").agg(F.min(F.struct("doc_id", "set_id")).alias("kept")).select("kept.*")
        kept = first.union(rows.where("n = 0").select("doc_id", "set_id").distinct())
        repeated = rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
        alone = documents.join(kept.join(repeated, "doc_id", "left_anti"), "doc_id", "left_semi")
        names = documents.columns
        told_apart = (
            documents.join(kept.join(repeated, "doc_id", "left_semi"), "doc_id", "left_semi")
            .select(F.struct(*names).alias("row"), "doc_id", set_ids(F.col("text"), words).alias("set_id"))
            .join(kept, ["doc_id", "set_id"], "left_semi").dropDuplicates(["doc_id", "set_id"]).select("row.*")
        )
        return alone.select(*names).union(told_apart.select(*names)).union(documents.where("doc_id IS NULL"))
