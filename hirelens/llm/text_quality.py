"""Quality rules for texts: word rules first, then bands of compression ratios.

Text that repeats itself compresses far better than prose, random characters
far worse. How well prose compresses depends on its length, so each length has
its own limits, for the whole text and for chunks of a fixed size: a long text
can look ordinary as a whole while most of its chunks are filler.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.columns import text_function

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"

# Longest text in bytes, lowest and highest share of its size that ordinary prose compresses to.
RATIO_BANDS = (
    (256, 0.42, 1.10),
    (512, 0.42, 0.90),
    (1024, 0.40, 0.82),
    (2048, 0.38, 0.75),
    (4096, 0.36, 0.70),
    (8192, 0.34, 0.66),
    (16384, 0.32, 0.64),
    (float("inf"), 0.28, 0.62),
)
CHUNK_BYTES = 2048
CHUNK_BAND = (0.38, 0.75)
MAX_BAD_CHUNKS_PERCENT = 40
COMPRESSION_LEVEL = 3


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window occurring at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for place, window in enumerate(windows):
        if counts[window] > 1:
            covered[place:place + 3] = b"\1\1\1"
    return sum(covered)


def compression_judge() -> Callable[[bytes], tuple[float, int, int, bool]]:
    """A function from a text's bytes to (ratio, chunks, chunks outside their band, passed)."""
    compress = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress

    def judge(data: bytes) -> tuple[float, int, int, bool]:
        if not data:
            return 0.0, 0, 0, False
        ratio = len(compress(data)) / len(data)
        low, high = next((low, high) for longest, low, high in RATIO_BANDS if len(data) <= longest)
        chunks = [data[at:at + CHUNK_BYTES] for at in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
        if chunks and len(data) % CHUNK_BYTES:
            chunks.append(data[-CHUNK_BYTES:])  # no end of a text goes unjudged
        shares = [len(compress(chunk)) / CHUNK_BYTES for chunk in chunks]
        bad = sum(not CHUNK_BAND[0] <= share <= CHUNK_BAND[1] for share in shares)
        return ratio, len(chunks), bad, low <= ratio <= high and 100 * bad <= MAX_BAD_CHUNKS_PERCENT * len(chunks)

    return judge


def _measure() -> Callable[[str], tuple]:
    judge = compression_judge()

    def measure(text: str) -> tuple:
        data = text.encode()
        words = data.split()  # bytes split at exactly the six ASCII spaces
        lines = [line for line in data.split(b"\n") if line.strip()]
        repeats = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
        ratio, chunks, bad, passed = judge(data)
        return (
            len(words),
            len(text) - (len(data) - len(data.translate(None, SPACES))),
            len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeats,
            failed,
            not failed and passed,
            ratio,
            chunks,
            bad,
        )

    return measure


text_quality = text_function(_measure, {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "compression_ratio": "double",
    "n_chunks": "bigint",
    "n_bad_chunks": "bigint",
})


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict for every document; a null or empty text has no words and is rejected."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return documents.select("doc_id", text_quality(F.col("text")).alias("found")).select("doc_id", "found.*")


def keep_good_text(documents: DataFrame) -> DataFrame:
    """The documents whose text passes every rule, with all their columns."""
    return documents.where(text_quality(documents["text"])["kept"])
