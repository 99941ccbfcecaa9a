"""Benchmark decontamination: documents that hold a benchmark passage, edited a little or not at all.

Edit distance between word sequences is costly, Hamming distance is not. The CGK
embedding walks along a sequence and repeats or passes each word by random bits
that depend on the word and the step; after an edit two walks soon fall into step
again, so that few edits leave most steps equal. Sampled steps of the walk are
the keys of a locality-sensitive hash. Windows of the documents that share a key
with a passage are then compared with it exactly.

A window can only match if enough of its words occur in some passage at all.
This bound loses nothing and spares most windows the walk.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.llm.words import mix, run_hashes, slices, word_hashes

EDITS_PERCENT = 10  # of a passage's words
MIN_ITEM_WORDS = 8  # shorter passages count only word for word
LENGTH_RATIO = 1.35  # between the longest and the shortest passage of one search
WALKS = 12
SAMPLED_STEPS = 3
MAX_BENCHMARK_BYTES = 256 << 20


@dataclass(frozen=True)
class Search:
    """Passages of similar length, and their keys in each walk."""

    words: int  # in the shortest passage: the part of a window that is walked
    edits: int  # allowed in the longest one
    vocabulary: np.ndarray
    steps: list[tuple[int, ...]]
    keys: list[np.ndarray]
    key_items: list[list[int]]


@dataclass(frozen=True)
class Benchmark:
    ids: list[int | None]
    passages: list[np.ndarray]
    searches: list[Search]
    short: dict[int, dict[int, list[int]]]  # by number of words: the passages with each hash


def walk_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, walk: int, steps: tuple[int, ...]) -> np.ndarray:
    """Keys of the windows from ``starts`` to ``ends``: a hash of the words met at the sampled steps of the walk."""
    salt = mix(np.array([walk + 1], np.uint64))[0]
    bits = mix(words ^ salt)
    at, keys = starts.copy(), np.full(len(starts), salt)
    for step in range(steps[-1] + 1):
        here = np.minimum(at, len(words) - 1)
        if step in steps:
            keys = mix(keys ^ np.where(at < ends, words[here], np.uint64(0)))
        at = at + (bits[here] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64)
    return keys


def edit_distance(passage: list[int], text: list[int], most: int) -> int:
    """Fewest word edits between a passage and any beginning of ``text``; ``most + 1`` if there are more."""
    row = list(range(len(text) + 1))
    for done, word in enumerate(passage, 1):
        diagonal, row[0] = row[0], done
        for at, other in enumerate(text, 1):
            diagonal, row[at] = row[at], min(diagonal + (other != word), row[at] + 1, row[at - 1] + 1)
        if min(row) > most:
            return most + 1
    return min(row)


def prepare(items: list[tuple[int | None, str | None]]) -> Benchmark:
    """Searches for all passages: with edits from ``MIN_ITEM_WORDS`` words on, exact ones for the shorter."""
    items = sorted({(number, text) for number, text in items if text}, key=lambda item: (item[0] is None, item[0] or 0, item[1]))
    words, offsets = word_hashes(pa.array([text for _, text in items], pa.string()))
    passages = [words[a:b] for a, b in zip(offsets, offsets[1:])]
    order = sorted((i for i in range(len(items)) if len(passages[i]) >= MIN_ITEM_WORDS), key=lambda i: len(passages[i]))
    searches, random = [], np.random.default_rng(11)
    while order:
        shortest = len(passages[order[0]])
        group = [i for i in order if len(passages[i]) <= shortest * LENGTH_RATIO]
        order = order[len(group):]
        steps = [tuple(sorted(random.choice(shortest * 3 // 2, SAMPLED_STEPS, replace=False).tolist())) for _ in range(WALKS)]
        keys, key_items = [], []
        for walk in range(WALKS):
            found = defaultdict(list)
            for i in group:
                key = walk_keys(passages[i], np.zeros(1, np.int64), np.array([shortest]), walk, steps[walk])[0]
                found[int(key)].append(i)
            keys.append(np.array(sorted(found), np.uint64))
            key_items.append([found[key] for key in sorted(found)])
        edits = len(passages[group[-1]]) * EDITS_PERCENT // 100
        searches.append(Search(shortest, edits, np.unique(np.concatenate([passages[i] for i in group])), steps, keys, key_items))
    short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
    for i, passage in enumerate(passages):
        if 0 < len(passage) < MIN_ITEM_WORDS:
            short[len(passage)][int(run_hashes(passage, len(passage))[0])].append(i)
    return Benchmark([number for number, _ in items], passages, searches, {size: dict(found) for size, found in short.items()})


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)] == values


def finder(benchmark: Benchmark) -> Callable[[pa.Array], list[list[int]]]:
    """A function from a slice of texts to the ids of the passages that each text holds."""
    slots = [np.zeros(1 << 16, bool) for _ in benchmark.searches]
    for search, slot in zip(benchmark.searches, slots):
        slot[search.vocabulary >> np.uint64(48)] = True

    short = [(size, np.array(sorted(items), np.uint64), items) for size, items in benchmark.short.items()]
    most_edits = max((search.edits for search in benchmark.searches), default=0)

    def find(texts: pa.Array) -> list[list[int]]:
        words, offsets = word_hashes(texts)
        # A passage that lost words may end the last text: its window needs room as it has before another text.
        words = np.concatenate([words, np.zeros(most_edits, np.uint64)])
        found: list[set[int]] = [set() for _ in range(len(texts))]
        for search, slot in zip(benchmark.searches, slots):
            known = slot[words >> np.uint64(48)]
            likely = np.flatnonzero(known)
            known[likely] = contains(search.vocabulary, words[likely])
            sums = np.concatenate([[0], np.cumsum(known)])
            size = search.words
            starts = np.flatnonzero(sums[size:] - sums[:-size] >= size - search.edits) if len(words) >= size else np.empty(0, int)
            rows = np.searchsorted(offsets, starts, "right") - 1
            inside = starts + size - search.edits <= offsets[rows + 1]
            starts, rows = starts[inside], rows[inside]
            ends = np.minimum(starts + size, offsets[rows + 1])
            for walk in range(WALKS if len(starts) else 0):
                keys = walk_keys(words, starts, ends, walk, search.steps[walk])
                for hit in np.flatnonzero(contains(search.keys[walk], keys)):
                    row, start = rows[hit], starts[hit]
                    for i in search.key_items[walk][np.searchsorted(search.keys[walk], keys[hit])]:
                        if i not in found[row] and matches(benchmark.passages[i], words[start:offsets[row + 1]]):
                            found[row].add(i)
        for size, keys, items in short:
            hashes = run_hashes(words[:offsets[-1]], size)
            for start in np.flatnonzero(contains(keys, hashes)):
                row = np.searchsorted(offsets, start, "right") - 1
                if start + size <= offsets[row + 1]:
                    found[row].update(items[int(hashes[start])])
        return [sorted({benchmark.ids[i] for i in some}, key=lambda number: (number is None, number or 0)) for some in found]

    return find


def matches(passage: np.ndarray, text: np.ndarray) -> bool:
    most = len(passage) * EDITS_PERCENT // 100
    return edit_distance(passage.tolist(), text[:len(passage) + most].tolist(), most) <= most


def leak_finder(benchmark: DataFrame) -> Callable[[Column], Column]:
    """A column function from a text to the ids of the benchmark passages in it, null for those without an id.

    The benchmark goes to every executor, so its size is checked first: past
    ``MAX_BENCHMARK_BYTES`` of text, search for it in parts.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search for it in parts of {MAX_BENCHMARK_BYTES}")
    items = [(row.item_id, row.text) for row in benchmark.select("item_id", "text").collect()]
    prepared = benchmark.sparkSession.sparkContext.broadcast(prepare(items))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = finder(prepared.value)
        for texts in batches:
            found = [ids for start, end in slices(texts) for ids in find(texts.slice(start, end - start))]
            yield pa.array(found, pa.list_(pa.int64()))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, T.ArrayType(T.LongType()))


def leak_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the benchmark passages it holds; null and empty texts hold none."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    found = leak_finder(spark.read.parquet(f"{tables}/benchmark.parquet"))
    return documents.select("doc_id", found(F.col("text")).alias("item_ids")).withColumn("contaminated", F.size("item_ids") > 0)


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return documents.where(F.size(leak_finder(benchmark)(documents["text"])) == 0)
