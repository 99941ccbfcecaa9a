"""Token counts of a byte-level BPE vocabulary without making the tokens.

Each piece of text between two splits starts as one symbol a byte. Merging the
adjacent pair of lowest rank again and again, with a heap for the next pair and
a linked list for the neighbours, leaves as many tokens as there were symbols
less the merges made; no identifier is looked up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.columns import text_function

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_PIECES = 1_000_000
TOKEN_LIMIT = 512


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in plain else next(spare)) for byte in range(256)]


@dataclass(frozen=True)
class Merges:
    """``ranks`` has the rank of each mergeable pair, ``merged`` the symbol made at each rank.

    Symbols are numbers, 0 to 255 for the bytes; a pair's key is its left symbol
    times 2**20 plus its right one.
    """

    ranks: dict[int, int]
    merged: list[int]
    specials: list[str]


def load_merges(path: str) -> Merges:
    """The merges and the special strings of a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    numbers = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks, merged = {}, []
    for left, right in content["model"]["merges"]:
        ranks.setdefault(numbers[left] << 20 | numbers[right], len(merged))
        merged.append(numbers.setdefault(left + right, len(numbers)))
    return Merges(ranks, merged, [token["content"] for token in content["added_tokens"]])


def count_tokens(piece: bytes, merges: Merges) -> int:
    """Tokens that one piece ends in: its bytes less the merges made."""
    rank_of, merged = merges.ranks.get, merges.merged
    size = count = len(piece)
    symbols = list(piece)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    # A heap entry is rank times 2**32 plus the place of the pair's left symbol.
    heap = [
        rank << 32 | at
        for at, pair in enumerate(zip(piece, piece[1:]))
        if (rank := rank_of(pair[0] << 20 | pair[1])) is not None
    ]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        rank, left = entry >> 32, entry & 0xFFFFFFFF
        right = after[left]
        if right >= size or symbols[left] < 0 or rank_of(symbols[left] << 20 | symbols[right]) != rank:
            continue  # one of the two has been merged with another neighbour since
        symbol = symbols[left] = merged[rank]
        symbols[right] = -1
        count -= 1
        following = after[left] = after[right]
        if following < size:
            before[following] = left
            if (rank := rank_of(symbol << 20 | symbols[following])) is not None:
                heappush(heap, rank << 32 | left)
        previous = before[left]
        if previous >= 0 and (rank := rank_of(symbols[previous] << 20 | symbol)) is not None:
            heappush(heap, rank << 32 | previous)
    return count


class _Counts(dict):
    """Tokens of the pieces seen so far; a new piece is counted when it is first asked for."""

    def __init__(self, merges: Merges) -> None:
        super().__init__()
        self.merges = merges

    def __missing__(self, piece: str) -> int:
        count = self[piece] = count_tokens(piece.encode(), self.merges)
        return count


def token_counter(merges: Merges) -> Callable[[str], int]:
    """A function from a text to its number of tokens; a special string in it is one token."""
    split = regex.compile(PIECES).findall
    apart = regex.compile("|".join(map(regex.escape, merges.specials))) if merges.specials else None
    counts = _Counts(merges)

    def count(text: str) -> int:
        if len(counts) > REMEMBERED_PIECES:
            counts.clear()
        parts = apart.split(text) if apart else [text]
        return len(parts) - 1 + sum(sum(map(counts.__getitem__, split(part))) for part in parts)

    return count


def with_token_counts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, UTF-8 bytes, tokens and whether a text exceeds the limit; null texts count as empty.

    ``vocabulary`` is a byte-level BPE tokenizer file (JSON), read once and sent
    to the executors; its size does not depend on the documents.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_merges(vocabulary))
    counted = text_function(lambda: _row(shared.value), {"n_bytes": "bigint", "n_tokens": "bigint"})
    rows = documents.select("doc_id", counted(documents["text"]).alias("found")).select("doc_id", "found.*")
    return rows.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _row(merges: Merges) -> Callable[[str], tuple[int, int]]:
    count = token_counter(merges)
    return lambda text: (len(text.encode()), count(text))


def token_count_report(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document under the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return with_token_counts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
