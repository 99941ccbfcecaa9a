"""Ranked lexical search: every document scored against every item of a stated query set.

A document's score sums, over the terms of an item, the term's weight (rarer is
heavier) times an impact that grows with the term's frequency and shrinks with
the document's length. Length enters as a whole number ``m`` only, so the index
is built in strata of equal ``m``:

1. Each document keeps the frequencies of the terms that items ask for.
2. The index is dealt by ``m``, so a task holds whole strata or even parts of a large one.
3. Within a stratum an impact is worked out once for each frequency, not for each posting.
4. The highest frequencies of a stratum bound what an item can score there. Strata
   are visited from the highest bound down, and left out for an item once their
   bound is below the last of its best documents so far.

No document is lost: what is left out can't reach the ranking.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.session import checkpoint_root

TOP = 20
ITEM_BYTES = 16 << 20  # text of the items that are searched in one pass; more items take further passes
TASK_POSTINGS = 4_000_000  # of the index in one task

_TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; only A-Z lose their case."""
    return text.encode().translate(_TERM_BYTES).split()


def item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Items with their term counts, in blocks of ``ITEM_BYTES`` of text; a longer item stands alone."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").where("text IS NOT NULL").distinct().toLocalIterator():
        if block and size + len(text) > ITEM_BYTES:
            yield block
            block, size = [], 0
        block.append((item_id, Counter(terms_of(text))))
        size += len(text)
    if block:
        yield block


def build_index(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` terms in the whole text, and ``term``, ``tf`` arrays for the terms of ``vocabulary``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            sizes, terms, frequencies = [], [], []
            for text in batch.column(1):
                found = terms_of(text.as_py() or "")
                asked = [(numbers[term], tf) for term, tf in Counter(found).items() if term in numbers]
                sizes.append(len(found))
                terms.append([term for term, _ in asked])
                frequencies.append([tf for _, tf in asked])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(frequencies, pa.list_(pa.int64()))],
                ["doc_id", "n", "term", "tf"],
            )

    columns = documents.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(index, "doc_id long, n long, term array<int>, tf array<long>")


class Stratum:
    """Postings of documents with one ``m``, by term, with the impact of each frequency."""

    def __init__(self, m: int, ids: np.ndarray, terms: np.ndarray, frequencies: np.ndarray, owners: np.ndarray, vocabulary: int):
        order = np.argsort(terms, kind="stable")
        self.ids, self.owners = ids, owners[order]
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        distinct, place = np.unique(frequencies[order], return_inverse=True)
        impacts = 1_000_000_000 * distinct // (1000 * distinct + 12 * m)
        self.impacts = impacts[place]
        self.highest = np.zeros(vocabulary, np.int64)  # impacts grow with the frequency
        np.maximum.at(self.highest, terms[order], self.impacts)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.ids), np.int64)
        for term, weight in zip(terms, weights):
            here = slice(self.starts[term], self.starts[term + 1])
            total[self.owners[here]] += weight * self.impacts[here]  # a document has one posting of a term
        return total


def strata_of(rows: pa.Table, vocabulary: int) -> list[Stratum]:
    """The strata among index rows ``doc_id``, ``m``, ``term``, ``tf``."""
    rows = rows.sort_by("m").combine_chunks()
    if not len(rows):
        return []
    m, ids = rows["m"].to_numpy(), rows["doc_id"].to_numpy()
    sizes = np.array(rows["term"].combine_chunks().value_lengths())
    ends = np.cumsum(sizes)
    terms = np.array(rows["term"].combine_chunks().flatten())
    frequencies = np.array(rows["tf"].combine_chunks().flatten())
    found = []
    edges = [0, *(np.flatnonzero(np.diff(m)) + 1), len(m)]
    for first, last in zip(edges, edges[1:]):
        here = slice(ends[first] - sizes[first], ends[last - 1])
        owners = np.repeat(np.arange(last - first), sizes[first:last])
        found.append(Stratum(int(m[first]), ids[first:last], terms[here], frequencies[here], owners, vocabulary))
    return found


def best_of(strata: list[Stratum], terms: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``top`` documents for one item, best first, equal scores by id."""
    bounds = np.array([weights @ stratum.highest[terms] for stratum in strata], np.int64)
    ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for place in np.argsort(-bounds, kind="stable"):
        if bounds[place] <= 0 or len(scores) == top and bounds[place] < scores[-1]:
            break
        found = strata[place].scores(terms, weights)
        good = np.flatnonzero(found >= (scores[-1] if len(scores) == top else 1))
        ids, scores = np.append(ids, strata[place].ids[good]), np.append(scores, found[good])
        order = np.lexsort((ids, -scores))[:top]
        ids, scores = ids[order], scores[order]
    return ids, scores


def search_block(documents: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """``item`` (its place in ``items``), ``rank``, ``doc_id`` and ``score`` of the best documents."""
    spark = documents.sparkSession
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    index = build_index(documents, vocabulary).checkpoint()
    totals = index.agg(F.count_if(F.col("n") > 0), F.sum("n"), F.sum(F.size("term"))).first()
    texts, length, postings = (value or 0 for value in totals)
    held = np.zeros(len(vocabulary), np.int64)
    for term, count in index.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weight = np.floor(1000 * np.log((2 * texts + 2) / (2 * held + 1))).astype(np.int64)
    queries = []
    for _, counts in items:
        terms = np.array([vocabulary[term] for term in counts], np.int64)
        queries.append((terms, weight[terms] * np.array(list(counts.values()), np.int64)))
    shared = spark.sparkContext.broadcast(queries)
    size = len(vocabulary)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_here = list(batches)
        strata = strata_of(pa.Table.from_batches(held_here), size) if held_here else []
        for number, (terms, weights) in enumerate(shared.value if strata else []):
            ids, scores = best_of(strata, terms, weights, top)
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids), pa.int32()), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    # Ids part a stratum that is too large for one task.
    dealt = (
        index.where("doc_id IS NOT NULL AND size(term) > 0")
        .select("doc_id", F.expr(f"75 + (25 * n * {texts}L) div {max(length, 1)}L").alias("m"), "term", "tf")
        .repartitionByRange(postings // TASK_POSTINGS + spark.sparkContext.defaultParallelism, "m", "doc_id")
    )
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (
        dealt.mapInArrow(rank, "item int, doc_id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("item", "rank", "doc_id", "score")
    )


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    play no part. Whole texts are read, however long. Null and empty texts have no terms: such
    documents are never found, such items find nothing. Repeated documents are ranked each;
    repeated items are searched once, different texts with one ``item_id`` each on their own. A document without an id counts in
    the statistics, but can't be named in a ranking. Intermediate results go to the
    session's checkpoint folder.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    kind = items.schema["item_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in item_blocks(items):
        names = spark.createDataFrame([(number, item_id) for number, (item_id, _) in enumerate(block)], f"item int, item_id {kind}")
        ranked = ranked.union(search_block(documents, block, top).join(names, "item").select(ranked.columns))
    return ranked


def search_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))


# The same ranking in DuckDB's SQL.
RANKED_SEARCH_SQL = r"""
WITH t AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
q AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
p AS (SELECT doc_id, term, count(*) AS tf FROM t GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM t GROUP BY ALL),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
m AS (SELECT doc_id, 75 + (25 * n * docs) // words AS m FROM lengths, totals),
w AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM p, totals GROUP BY term, docs),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
  FROM q JOIN w USING (term) JOIN p USING (term) JOIN m USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
