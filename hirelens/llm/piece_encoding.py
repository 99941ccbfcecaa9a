"""SentencePiece encoding and decoding with a Viterbi search over many words at once.

Words of equal length advance together, one character at a time. Hashes of their
substrings are looked up among the sorted hashes of the vocabulary's pieces, and
for each character the piece that ends the best path there is kept as a back
pointer. The ids are those that the model's own merging gives: a step to a piece
weighs 1 where merging would leave it beside the piece before it, else 0, and
exactly one path of such steps spans a word.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.llm.words import slices

SPACE = "▁"
LETTERS_AT_ONCE = 16_384
REMEMBERED_WORDS = 500_000
_BASE = 0x9E3779B97F4A7C15
_NEVER = 1 << 40
_SLOT_BITS = 20
_LETTER = r"[^\W\d_]"


class SortedKeys:
    """Numbers looked up by 64-bit keys, many at once.

    A key is searched among the sorted ones only if one of them falls into its slot.
    """

    def __init__(self, values: dict[int, int]) -> None:
        ordered = sorted(values.items())
        self.keys = np.array([key for key, _ in ordered], np.uint64)
        self.values = np.array([value for _, value in ordered], np.int64)
        self.slots = np.zeros(1 << _SLOT_BITS, bool)
        self.slots[self.keys >> np.uint64(64 - _SLOT_BITS)] = True

    def find(self, keys: np.ndarray, default: int) -> np.ndarray:
        result = np.full(keys.shape, default)
        likely = np.nonzero(self.slots[keys >> np.uint64(64 - _SLOT_BITS)])
        wanted = keys[likely]
        places = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        result[likely] = np.where(self.keys[places] == wanted, self.values[places], default)
        return result


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary, ready for batched search. Priorities order merges, lowest first."""

    file: bytes
    pieces: list[str]
    plain: dict[str, int]  # pieces that text can turn into: no control or byte pieces
    byte_zero: int  # id of the piece for byte 0
    priority: np.ndarray  # of the merge that makes each piece, -1 for single characters
    left: np.ndarray  # the two pieces of that merge
    right: np.ndarray
    by_hash: SortedKeys  # pieces by the hash of their letters
    merges: SortedKeys  # priorities by the pair that merges
    word_parts: str  # pattern of the runs that no merge leaves


def merge(word: str, plain: dict[str, int], scores: list[float]) -> tuple[list[str], tuple[int, int]]:
    """Merge the best neighbours until none can merge; also the ids of the last two merged.

    The plain statement of the rule, to take the vocabulary's own pieces apart.
    """
    parts, last = list(word), (-1, -1)
    while options := [
        (-scores[plain[a + b]], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in plain
    ]:
        at = min(options)[1]
        last = plain.get(parts[at], -1), plain.get(parts[at + 1], -1)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts, last


def load_model(path: str) -> PieceModel:
    """Read a BPE .model file with byte fallback that leaves text unnormalised."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    pieces = [processor.id_to_piece(i) for i in ids]
    plain = {
        pieces[i]: i for i in ids
        if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))
    }
    if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in plain):
        raise ValueError("pieces that continue past the end of a word are not supported")
    scores = [processor.get_score(i) for i in ids]
    priority = np.full(len(pieces), _NEVER)
    left, right = np.full(len(pieces), -1), np.full(len(pieces), -1)
    rank = {number: place for place, number in enumerate(sorted(ids, key=lambda i: (-scores[i], i)))}
    pairs = {}
    for piece, number in plain.items():
        for cut in range(1, len(piece)):
            parts = plain.get(piece[:cut]), plain.get(piece[cut:])
            if None not in parts:
                pairs[(parts[0] << 20 | parts[1]) * _BASE % 2**64] = rank[number]
        parts, last = merge(piece, plain, scores)
        if len(parts) == 1:  # else merging never arrives at this piece
            priority[number] = rank[number] if len(piece) > 1 else -1
            left[number], right[number] = last
    reached = {_hash(piece): number for piece, number in plain.items() if priority[number] < _NEVER}
    other_signs = {c for piece in plain for c in piece if re.fullmatch(_LETTER, c) and not c.isalpha()}  # such as raised digits
    after_letters = {b for piece in plain for a, b in zip(piece, piece[1:]) if a.isalpha()}
    return PieceModel(
        processor.serialized_model_proto(), pieces, plain, pieces.index("<0x00>"),
        priority, left, right, SortedKeys(reached), SortedKeys(pairs), word_pattern(after_letters, other_signs),
    )


def word_pattern(after_letters: set[str], other_signs: set[str]) -> str:
    """Pattern of the parts of a text that no merge leaves.

    A part ends before a space, at a line break, and between a letter and a
    punctuation mark where no piece has that mark after a letter. ``other_signs`` are no letters, though
    regular expressions take them for some.
    """
    marks = "".join(mark for mark in ".,;:!?" if mark not in after_letters) or "\n"
    rest = f"[^{SPACE}\n{marks}]"
    letter = _LETTER[:-1] + re.escape("".join(sorted(other_signs))) + "]"
    return rf"{SPACE}*(?:[{marks}]+{rest}*|{rest}+)(?:(?<!{letter})[{marks}]+{rest}*)*|{SPACE}+|\n"


def _hash(piece: str) -> int:
    return sum((ord(character) + 1) * pow(_BASE, at, 2**64) for at, character in enumerate(piece)) % 2**64


def stay_apart(first: np.ndarray, second: np.ndarray, model: PieceModel) -> np.ndarray:
    """Whether merging leaves each pair of neighbouring pieces as they are.

    Going back in time, the piece beside the boundary that was made last is
    taken apart again. At each moment the two pieces then touching must not have
    a merge that comes before the next one on either side; of equal merges the
    left one comes first.
    """
    apart = np.ones(len(first), bool)
    rows = np.arange(len(first))
    next_left, next_right = np.full(len(first), _NEVER), np.full(len(first), _NEVER)
    while len(rows):
        across = model.merges.find((first << 20 | second).astype(np.uint64) * np.uint64(_BASE), _NEVER)
        merged = (across < next_left) & (across <= next_right) & (across < _NEVER)
        apart[rows[merged]] = False
        made_left, made_right = model.priority[first], model.priority[second]
        undo_left = made_left > made_right
        next_left, next_right = np.where(undo_left, made_left, next_left), np.where(undo_left, next_right, made_right)
        going = ~merged & (np.maximum(made_left, made_right) >= 0)
        first = np.where(undo_left, model.right[first], first)[going]
        second = np.where(undo_left, second, model.left[second])[going]
        next_left, next_right, rows = next_left[going], next_right[going], rows[going]
    return apart


def encode_equal(words: list[str], model: PieceModel) -> np.ndarray:
    """Piece ids of words of one length, a row each, filled up with -1 in front."""
    length = len(words[0])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64) + np.uint64(1)
    longest = min(length, max(map(len, model.plain)))
    found = np.full((longest, len(words), length), -1)  # by length of piece and its first character
    hashes, power = np.zeros_like(letters), 1
    for size in range(1, longest + 1):
        hashes = hashes[:, :length - size + 1] + letters[:, size - 1:] * np.uint64(power)
        power = power * _BASE % 2**64
        found[size - 1, :, :length - size + 1] = model.by_hash.find(hashes, -1)
    last = np.full((len(words), length + 1), -1)  # the piece that ends the path to each character
    back = np.zeros((len(words), length + 1), int)
    for end in range(1, length + 1):
        sizes = np.arange(1, min(end, longest) + 1)
        pieces = found[sizes - 1, :, end - sizes].T
        before = last[:, end - sizes]
        weights = (pieces >= 0) & ((before >= 0) | (sizes == end))
        rows, columns = np.nonzero(weights & (sizes < end))
        weights[rows, columns] = stay_apart(before[rows, columns], pieces[rows, columns], model)
        best = weights.argmax(axis=1)
        every = np.arange(len(words))
        reached = weights[every, best]
        last[reached, end] = pieces[every, best][reached]
        back[:, end] = end - sizes[best]
    ids = np.full((len(words), length), -1)
    at = np.full(len(words), length)
    for column in range(length - 1, -1, -1):
        going = at > 0
        ids[going, column] = last[going, at[going]]
        at[going] = back[going, at[going]]
    return ids


class Encoder:
    """Encodes and decodes texts, remembering the words seen lately."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.characters = {piece for piece in model.plain if len(piece) == 1}
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model.file)
        self.split = re.compile(model.word_parts).findall
        self.forget()
        self.written = [piece.replace(SPACE, " ").encode() for piece in model.pieces]
        self.written[model.byte_zero:model.byte_zero + 256] = [bytes([value]) for value in range(256)]

    def forget(self) -> None:
        self.known: dict[str, int] = {}  # numbers of words
        self.ids = np.empty(0, np.int32)  # of all known words, one after another
        self.ends = np.zeros(1, np.int64)  # of each word's ids; the first entry is no word's

    def learn(self, words: set[str]) -> None:
        """Encode new words, those of one length together.

        Runs of spaces, whose merges can tie, and characters that the
        vocabulary lacks are rare; the library encodes words with them.
        """
        by_length = defaultdict(list)
        ids, sizes = [self.ids], [0]
        for word in words:
            if word.startswith(SPACE * 2) or not self.characters.issuperset(word):
                # The line break keeps the library's leading space apart from the word.
                ids.append(np.array(self.library.encode("\n" + word)[2:], np.int32))
                sizes.append(len(ids[-1]))
                self.known[word] = len(self.known) + 1
            else:
                by_length[len(word)].append(word)
        for length, equal in by_length.items():
            step = max(1, LETTERS_AT_ONCE // length)
            for start in range(0, len(equal), step):
                some = equal[start:start + step]
                found = encode_equal(some, self.model)
                ids.append(found[found >= 0].astype(np.int32))
                sizes += (found >= 0).sum(axis=1).tolist()
                self.known.update(zip(some, range(len(self.known) + 1, len(self.known) + 1 + len(some))))
        self.ids = np.concatenate(ids)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes[1:], dtype=np.int64))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [self.split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        if new := set().union(*words) - self.known.keys():
            self.learn(new)
        counts = np.array([len(some) for some in words])
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        starts, sizes = self.ends[numbers - 1], self.ends[numbers] - self.ends[numbers - 1]
        reached = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(starts - reached[:-1], sizes) + np.arange(reached[-1])]
        return np.split(ids, reached[np.cumsum(counts)[:-1]])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space put before the first word."""
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def with_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the piece ids of the text, their number, and whether they decode to the text again.

    Null and empty texts have no ids. A text that holds the vocabulary's own
    mark for a space decodes to a space there.
    """
    model = documents.sparkSession.sparkContext.broadcast(load_model(model_file))
    fields = [pa.field("piece_ids", pa.list_(pa.int32())), pa.field("decodes_back", pa.bool_())]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model.value)
        for texts in batches:
            ids, same = [], []
            for start, end in slices(texts):
                some = [text or "" for text in texts.slice(start, end - start).to_pylist()]
                encoded = encoder.encode(some)
                same += [encoder.decode(one) == text for one, text in zip(encoded, some)]
                ids.append(pa.array(encoded, pa.list_(pa.int32())))
            column = pa.concat_arrays(ids) if ids else pa.array([], pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([column, pa.array(same, pa.bool_())], fields=fields)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    encoded = F.arrow_udf(run, T.StructType([
        T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("decodes_back", T.BooleanType()),
    ]))
    rows = documents.select("doc_id", encoded(documents["text"]).alias("found")).select("doc_id", "found.*")
    return rows.withColumn("n_pieces", F.size("piece_ids"))


def piece_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as ids of the 32k piece vocabulary in ``$TOKENIZER_DIR``."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return with_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
