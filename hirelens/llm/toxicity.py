"""Toxicity by compression distance: which of two dictionaries shortens a text's windows more?

One zstandard dictionary is trained on ordinary text. Most of a toxic text is
ordinary too, so the toxic dictionary holds that same base and, on top, the
passages that toxic texts share and ordinary ones lack. A window that compresses
to fewer bytes with the toxic dictionary holds such a passage, whole or in part.
How many bytes make a text toxic is calibrated on labelled texts that neither
dictionary has seen.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.columns import text_function

WINDOW_BYTES = 64
OVERLAP_BYTES = 14
DICTIONARY_BYTES = 8192
GRAM_BYTES = 5
MIN_SHARE = 0.03  # of the toxic texts, that must hold a passage
MIN_RATIO = 10  # times as common in toxic texts as in ordinary ones
TURNS = 5
MAX_LABELLED = 1_600  # toxic texts to learn from, and twice as many ordinary ones: the first by a hash of their id


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def folded(text: str) -> bytes:
    return text.lower().encode()


def windows(data: bytes) -> list[bytes]:
    """Overlapping windows from the start of the text to its end."""
    step = WINDOW_BYTES - OVERLAP_BYTES
    return [data[at:at + WINDOW_BYTES] for at in range(0, max(len(data) - OVERLAP_BYTES, 1), step)]


def compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Compression by a dictionary; only its matches of five bytes or more shorten a window."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=WINDOW_BYTES, dict_size=len(dictionary), min_match=5,
        strategy=zstandard.STRATEGY_LAZY, search_log=4, write_content_size=0, write_dict_id=0,
    )
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=settings).compress


def evidence(data: bytes, ordinary: Callable, toxic: Callable) -> list[float]:
    """The bytes that the toxic dictionary saves, window by window, in numbers that suit texts of any length."""
    saved = sorted((len(ordinary(window)) - len(toxic(window)) for window in windows(data)), reverse=True)
    top = saved[:3] + [0, 0, 0]
    strong = sum(size >= 4 for size in saved)
    return [1, top[0], top[1], top[2], sum(saved) / len(saved), strong / len(saved), min(strong, 8)]


def grams(texts: Iterable[bytes]) -> Counter:
    """In how many texts each run of ``GRAM_BYTES`` bytes occurs."""
    counts: Counter = Counter()
    for text in texts:
        counts.update({text[at:at + GRAM_BYTES] for at in range(len(text) - GRAM_BYTES + 1)})
    return counts


def joined(counts: dict[bytes, int]) -> list[tuple[int, bytes]]:
    """Passages made by extending the commonest runs with neighbours at least half as common."""
    following, preceding = defaultdict(list), defaultdict(list)
    for gram in counts:
        following[gram[:-1]].append(gram)
        preceding[gram[1:]].append(gram)
    used: set[bytes] = set()
    passages = []
    for gram in sorted(counts, key=lambda gram: (-counts[gram], gram)):
        if gram in used:
            continue
        used.add(gram)
        passage = gram
        for forwards in (True, False):
            while near := [
                other
                for other in (following[passage[1 - GRAM_BYTES:]] if forwards else preceding[passage[:GRAM_BYTES - 1]])
                if other not in used and 2 * counts[other] >= counts[gram]
            ]:
                best = max(near, key=lambda other: (counts[other], other))
                used.add(best)
                passage = passage + best[-1:] if forwards else best[:1] + passage
        passages.append((counts[gram], passage))
    return passages


def toxic_passages(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """What toxic texts share and ordinary texts lack, commonest first.

    Each turn takes the clearest passages and blanks them, so that the next one
    doesn't find them again together with the words beside them.
    """
    usual = grams(ordinary)
    least = max(3, MIN_SHARE * len(toxic))
    found: list[bytes] = []
    for _ in range(TURNS):
        counts = {
            gram: count
            for gram, count in grams(toxic).items()
            if count >= least and b"\0" not in gram
            and count * len(ordinary) > MIN_RATIO * (usual[gram] + 1) * len(toxic)
        }
        if not counts:
            break
        passages = [passage for count, passage in joined(counts) if 2 * count >= max(counts.values())]
        found += passages
        blank = re.compile(b"|".join(map(re.escape, passages)))
        toxic = [blank.sub(b"\0", text) for text in toxic]
    return found


def ordinary_dictionary(texts: list[bytes]) -> bytes:
    """Trained by zstandard; where there is too little text for that, the text itself."""
    samples = [window for text in texts for window in windows(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\0" * 8


def calibrated(rows: np.ndarray, labels: np.ndarray, decay: float = 1.0) -> np.ndarray:
    """Logistic weights by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        odds = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - odds) - decay * weights
        bend = (rows * (odds * (1 - odds))[:, None]).T @ rows + decay * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Dictionaries from every other text of each class, thresholds from the rest."""
    bad, good = [folded(text) for text in toxic], [folded(text) for text in ordinary]
    base = ordinary_dictionary(good[::2])
    extended = base + b"".join(reversed(toxic_passages(bad[::2], good[::2])))
    measures = compressor(base), compressor(extended)
    rest = bad[1::2] + good[1::2]
    rows = np.array([evidence(text, *measures) for text in rest] or [[0.0] * 7])
    labels = np.array([1.0] * len(bad[1::2]) + [0.0] * len(good[1::2]) or [0.0])
    return ToxicityModel(base, extended, calibrated(rows, labels))


def scorer(model: ToxicityModel) -> Callable[[str], tuple[float]]:
    """A function from a text to its score between 0 and 1; an empty text scores as one without evidence."""
    measures = compressor(model.ordinary), compressor(model.toxic)

    def score(text: str) -> tuple[float]:
        total = float(np.dot(evidence(folded(text), *measures), model.weights))
        return (float(1 / (1 + np.exp(-np.clip(total, -30, 30)))),)

    return score


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> tuple[list[str], list[str]]:
    """Toxic and ordinary texts to learn from, at most ``limit`` and twice ``limit``, none of them held out."""
    usable = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [usable.where(F.col("toxic") == kind).orderBy(*order).limit(limit * (2 - kind)) for kind in (1, 0)]
    ids = F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["doc_id"]))  # at most 3 * limit ids
    rows = documents.select("doc_id", "text").join(ids, "doc_id").where(F.col("text").isNotNull()).collect()
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return [row.text for row in rows if row.toxic], [row.text for row in rows if not row.toxic]


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's score, from a model trained on the labelled documents outside the held-out fifth."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = train(*labelled_texts(documents, labels))
    score = text_function(lambda: scorer(model), {"score": "double"})
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"))["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
