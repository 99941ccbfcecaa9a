"""Spelling variants: words of a corpus that differ by one letter, and the form that each one goes back to.

Two words one edit apart have nearly the same letters: their letter counts differ by
a squared distance of two at most. All distances between the words of a block come from one
matrix product, ``|a|^2 + |b|^2 - 2ab``; only pairs within two are read letter by letter.

Blocks hold words that can be near at all. One edit leaves the first or the last half of
the shorter word as it is, so words meet by length and half. A half that many words share is cut into
parts, and every two parts meet in a block of their own. Each pair meets once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import checkpoint_root

LEAST_LETTERS = 5
LEAST_TIMES = 3
TYPO_EVERY = 97
PART_WORDS = 1000  # words of one half that go into a block together
BLOCK_WORDS = 512  # smaller blocks share a matrix up to this size
LETTER_COLUMNS = 32  # letters beyond fall on the same columns, which never makes words seem farther apart
COUNTED_WORDS = 200_000  # distinct words that a task counts before it hands them on

_LOWER = bytes(range(256)).lower()
_RUN = re.compile("[a-zÀ-ÿ]+")


def misspelt(doc_id: int | None, run: str) -> str:
    """The run as this document writes it: one in ``TYPO_EVERY`` loses a letter, always the same one."""
    drawn = zlib.crc32(f"{doc_id}:{run}".encode())
    if doc_id is None or drawn % TYPO_EVERY:
        return run
    place = drawn % len(run)
    return run[:place] + run[place + 1:]


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of some length that occur a few times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return rows

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                runs = Counter(_RUN.findall((text.as_py() or "").encode().translate(_LOWER).decode()))
                for run, times in runs.items():
                    word = misspelt(doc_id.as_py(), run)
                    if len(word) >= LEAST_LETTERS:
                        total[word] += times
                if len(total) > COUNTED_WORDS:
                    yield handed_on()
        yield handed_on()

    counted = documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES)


def blocks_of(words: DataFrame) -> DataFrame:
    """Each word in all blocks where it can meet a near one.

    ``size`` is the length of the shorter words of the block, ``side`` and ``half`` what they share. ``part`` is
    the word's own part, ``first`` and ``second`` the two that meet.
    """
    length = F.char_length("word")
    halves = words.withColumn("size", F.explode(F.array(length, length - 1))).withColumn("side", F.explode(F.array(F.lit("start"), F.lit("end"))))
    half = F.expr("if(side = 'start', left(word, size div 2), right(word, size - size div 2))")
    keyed = halves.withColumn("half", half)
    key = ["size", "side", "half"]
    crowds = keyed.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
    parted = (
        keyed.join(crowds, key)
        .withColumn("parts", F.expr(f"(members - 1) div {PART_WORDS} + 1"))
        .withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    )
    return parted.select(*key, "word", "n", "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))


def letter_counts(words: list[str]) -> np.ndarray:
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % LETTER_COLUMNS
    owners = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.bincount(owners * LETTER_COLUMNS + letters, minlength=len(words) * LETTER_COLUMNS)
    return counts.reshape(len(words), LETTER_COLUMNS).astype(np.float64)


def one_edit_apart(short: str, long: str) -> bool:
    """One replaced letter, or one more in ``long``; the words differ, and by one letter in length at most."""
    at = next((place for place, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[at + (len(short) == len(long)):] == long[at + 1:]


def near_in_block(rows: pa.Table) -> Iterator[tuple[int, int]]:
    """Places of near words among whole blocks that lie one after another."""
    words, sizes = rows["word"].to_pylist(), rows["size"].to_numpy()
    counts = letter_counts(words)
    squares = (counts * counts).sum(axis=1)
    short = np.flatnonzero(np.array([len(word) for word in words]) == sizes)
    distances = squares[short, None] + squares[None, :] - 2 * counts[short] @ counts.T
    block, part = rows["block"].to_numpy(), rows["part"].to_numpy()
    at_start = np.array(rows["side"].to_pylist()) == "start"
    crossing = rows["first"].to_numpy() != rows["second"].to_numpy()
    a, b = np.nonzero((distances <= 2) & (block[short, None] == block[None, :]))
    a = short[a]
    is_short = np.zeros(len(words), bool)
    is_short[short] = True
    # Two parts meet to compare their words with each other's only; two short words are compared once.
    fits = (~crossing[a] | (part[a] != part[b])) & (~is_short[b] | (a < b))
    for one, other in zip(a[fits].tolist(), b[fits].tolist()):
        half = sizes[one] // 2
        if not at_start[one] and words[one][:half] == words[other][:half]:
            continue  # these met by their first half
        if one_edit_apart(words[one], words[other]):
            yield one, other


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two near words of ``words``, both ways round."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            held = pa.Table.from_batches(waiting).combine_chunks()
            yield from compared(held, last=False)
            waiting = unfinished(held)
        if waiting:
            yield from compared(pa.Table.from_batches(waiting).combine_chunks(), last=True)

    def edges(held: pa.Table) -> np.ndarray:
        """Where blocks begin."""
        return np.append(0, np.flatnonzero(np.diff(held["block"].to_numpy())) + 1) if len(held) else np.zeros(1, np.int64)

    def unfinished(held: pa.Table) -> list[pa.RecordBatch]:
        return held.slice(int(edges(held)[-1])).to_batches()

    def compared(held: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
        begins = edges(held)
        ends = np.append(begins[1:], len(held)) if last else begins[1:]
        start = 0
        for place, end in enumerate(ends):
            following = ends[place + 1] if place + 1 < len(ends) else None
            if following is not None and following - start <= BLOCK_WORDS:
                continue
            rows = held.slice(start, int(end) - start)
            start = int(end)
            pairs = np.array(list(near_in_block(rows)), np.int64).reshape(-1, 2)
            one, other = np.concatenate([pairs, pairs[:, ::-1]]).T
            yield pa.RecordBatch.from_arrays(
                [rows["word"].take(one).combine_chunks(), rows["word"].take(other).combine_chunks(), rows["n"].take(other).combine_chunks()],
                ["word", "near", "near_n"],
            )

    dealt = blocks_of(words).withColumn("block", F.xxhash64("size", "side", "half", "first", "second"))
    dealt = dealt.drop("half").repartition("block").sortWithinPartitions("size", "block")
    return dealt.mapInArrow(compare, "word string, near string, near_n long")


def with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``s, for words that have a form.

    Every round doubles the steps that a row has taken. A form occurs twice as often as its word at least, so chains are short.
    """
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of the corpus.

    Reads whole texts of ``doc_id`` and ``text``; other columns play no part. Null and empty texts have no words; an
    empty table gives no rows. Repeated rows count as often as they occur. Ties for a word's form go to the first by code
    point. Texts without an id are read without the misspelling that :func:`misspelt` draws from the id.
    """
    checkpoint_root(documents.sparkSession)
    words = count_words(documents).checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), F.col("near").alias("form"))).alias("best"))
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("best.rarity"))
    good = F.col("form_n") >= 2 * F.col("n")
    known = known.select(
        "word", F.when(good, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(good, F.col("form_n")).alias("form_n")
    ).checkpoint()
    roots = with_roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variant_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every word of the corpus with its near words and the spelling that it goes back to."""
    return spelling_variants(spark.read.parquet(f"{tables}/documents.parquet"))
