"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The field scores whole candidate spans (runs of up to six tokens) with features
of the span as a unit, such as its number of digits or whether its check digit
holds. Dynamic programming over a stretch of tokens then picks boundaries and
types together. Only tokens with a digit or an at sign can belong to a span, so
every stretch without one has a single, empty labelling and costs nothing.

No table has labelled spans; the field is trained on examples generated from
the written forms of each kind, next to look-alikes such as dates, versions,
prices and serial numbers.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.columns import text_function
from hirelens.llm.spans import Span, digest, free_of, written

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 6
TRAINING_EXAMPLES = 1_500

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def is_byte(number: str) -> bool:
    significant = number.lstrip("0")
    return len(significant) < 4 and int(significant or 0) < 256


def emails(text: str) -> list[Span]:
    """Addresses, each found from its at sign outwards, so that long runs of letters cost nothing."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, domain.end(), "email"))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return spans


def patterned(text: str) -> list[Span]:
    """Spans that the fixed patterns find, kind by kind."""
    spans = emails(text)
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(is_byte(part) for part in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := digits_of(match[0])) <= 19 and passes_luhn(digits):
            spans.append((*match.span(), "card"))
    spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return spans


def features(span: str, tokens: int) -> list[float]:
    """What a whole candidate span looks like; the first entry is constant."""
    digits = digits_of(span)
    count = len(digits)
    letters = any(c.isalpha() for c in span)
    groups = [len(group) for group in re.findall(r"[0-9]+", span)]
    return [
        1,
        tokens - 1,
        "@" in span,
        bool(re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", span)),
        bool(re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", span)),
        letters,
        count < 7,
        7 <= count <= 9,
        10 <= count <= 11,
        12 <= count <= 13,
        14 <= count <= 19,
        count > 19,
        14 <= count <= 19 and passes_luhn(digits),
        span.startswith("+"),
        bool(re.search(r"\([0-9]{2,4}\)", span)),
        groups[-2:] == [3, 4],
        len(groups) >= 3,
        bool(re.search(r"[^0-9\s().+-]", span)),
        groups[:1] == [4] and len(set(groups)) == 1,
    ]


def stretches(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring tokens with a digit or an at sign, stripped of punctuation around them."""
    found: list[list[tuple[int, int]]] = []
    last = -9
    for match in _TOKEN.finditer(text):
        start, end = match.span()
        token = match[0]
        start += len(token) - len(token.lstrip("\"'<[{;:,"))
        end -= len(token) - len(token.rstrip("\"'>]};:,.!?"))
        if text[last:match.start()] == " " and found:
            found[-1].append((start, end))
        else:
            found.append([(start, end)])
        last = match.end()
    return found


def candidates(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, list[float]]]:
    """Every run of up to ``MAX_TOKENS`` tokens: first token, token after the last, features."""
    return [
        (first, last, features(text[tokens[first][0]:tokens[last - 1][1]], last - first))
        for first in range(len(tokens))
        for last in range(first + 1, min(first + MAX_TOKENS, len(tokens)) + 1)
    ]


def best_labelling(text: str, tokens: list[tuple[int, int]], weights: np.ndarray) -> list[Span]:
    """The spans of the highest-scoring segmentation; a token outside any span scores 0."""
    runs = candidates(text, tokens)
    scores = np.array([values for _, _, values in runs], float) @ weights.T
    kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
    best = [0.0] + [-np.inf] * len(tokens)
    back: list[tuple[int, int | None]] = [(0, None)] * (len(tokens) + 1)
    for (first, last, _), kind, top in zip(runs, kinds.tolist(), tops.tolist()):  # runs come by their first token
        if last == first + 1 and best[first] > best[last]:
            best[last], back[last] = best[first], (first, None)
        if best[first] + top > best[last]:
            best[last], back[last] = best[first] + top, (first, kind)
    spans, at = [], len(tokens)
    while at:
        first, kind = back[at]
        if kind is not None:
            spans.append((tokens[first][0], tokens[at - 1][1], KINDS[kind]))
        at = first
    return spans


def made_up_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Short texts with personal data in its usual written forms, and with look-alikes that are none."""
    pick = random.Random(seed)

    def number(size: int) -> str:
        return "".join(pick.choices("0123456789", k=size))

    def word(size: int = 6) -> str:
        return "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=size))

    def card() -> str:
        digits = number(15)
        digits += next(last for last in "0123456789" if passes_luhn(digits + last))
        return digits if pick.random() < 0.5 else " ".join(re.findall("....", digits))

    forms = {
        "email": lambda: f"{word()}{pick.choice(['', '.', '_'])}{number(2)}@{word()}.{pick.choice(['com', 'org', 'co.uk'])}",
        "ip": lambda: ".".join(str(pick.randrange(256)) for _ in range(4)),
        "card": card,
        "phone": lambda: pick.choice(["+1 ({}) {}-{}", "({}) {}-{}", "+44 {} {} {}", "{}-{}-{}"]).format(number(3), number(3), number(4)),
        "": lambda: pick.choice([
            lambda: f"20{number(2)}-0{number(1)}-1{number(1)}",
            lambda: f"{pick.randrange(20)}.{pick.randrange(20)}.{pick.randrange(99)}",
            lambda: f"{number(pick.randrange(1, 14))}",
            lambda: f"{number(2)},{number(3)}.{number(2)}",
            lambda: f"{word(2)}{number(8)}{word(3)}{number(5)}",
            lambda: f"AK{word(3).upper()}{number(9)}",
            lambda: f"{word()}={''.join(pick.choices('0123456789abcdef', k=18))}",
            lambda: f"@{word()}",
            lambda: next(x for x in iter(lambda: number(16), None) if not passes_luhn(x)),
        ])(),
    }
    examples = []
    for _ in range(count):
        text, spans = word(), []
        for kind in pick.choices(list(forms), weights=[1, 1, 1, 1, 4], k=pick.randrange(1, 4)):
            value = forms[kind]()
            text += " "
            if kind:
                spans.append((len(text), len(text) + len(value), kind))
            text += value
            if pick.random() < 0.5:
                text += " " + word()
        examples.append((text, spans))
    return examples


def train(examples: list[tuple[str, list[Span]]], steps: int = 150, rate: float = 1.0, decay: float = 1e-4) -> np.ndarray:
    """Weights (kinds x features) that make the given segmentations likely, by gradient ascent.

    The expected use of each candidate comes from sums over all segmentations
    before it and after it.
    """
    rows, stretches_at, wanted = [], [], []
    for text, spans in examples:
        labels = {(start, end): KINDS.index(kind) for start, end, kind in spans}
        for tokens in stretches(text):
            runs = candidates(text, tokens)
            stretches_at.append((len(tokens), len(rows), [(first, last) for first, last, _ in runs]))
            for first, last, values in runs:
                rows.append(values)
                wanted.append(labels.get((tokens[first][0], tokens[last - 1][1]), -1))
    inputs = np.array(rows, float)
    observed = np.zeros((len(rows), len(KINDS)))
    for row, kind in enumerate(wanted):
        if kind >= 0:
            observed[row, kind] = 1
    weights, moments = np.zeros((len(KINDS), inputs.shape[1])), np.zeros((len(KINDS), inputs.shape[1]))
    for _ in range(steps):
        odds = np.exp(np.clip(inputs @ weights.T, -30, 30))
        totals = odds.sum(axis=1).tolist()
        expected = np.zeros(len(rows))
        for size, offset, runs in stretches_at:
            ahead, behind = [1.0] + [0.0] * size, [0.0] * size + [1.0]
            for place, (first, last) in enumerate(runs):
                ahead[last] += ahead[first] * (totals[offset + place] + (last == first + 1))
            for place in range(len(runs) - 1, -1, -1):
                first, last = runs[place]
                behind[first] += behind[last] * (totals[offset + place] + (last == first + 1))
            for place, (first, last) in enumerate(runs):
                expected[offset + place] = ahead[first] * behind[last] / ahead[size]
        slope = (observed - odds * expected[:, None]).T @ inputs / len(examples) - decay * weights
        moments = 0.9 * moments + 0.1 * slope**2
        weights = weights + rate * slope / (np.sqrt(moments) + 1e-3) * 0.1
    return weights


def find_personal_data(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and those that only the field finds."""
    fixed = patterned(text)
    learned = [span for tokens in stretches(text) for span in best_labelling(text, tokens, weights)]
    return fixed, free_of(learned, fixed)


def scan(text: str, weights: np.ndarray) -> tuple:
    """Counts of the patterned spans by kind, their digest, and all spans as text."""
    fixed, learned = find_personal_data(text, weights)
    counts = [sum(kind == span[2] for span in fixed) for kind in KINDS]
    return *counts, digest(fixed, KINDS), written(fixed + learned, KINDS)


def personal_data_functions() -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Two column functions with a newly trained field: what a text holds, and the text without it."""
    weights = train(made_up_examples(TRAINING_EXAMPLES, seed=7))

    def scanner() -> Callable[[str], tuple]:
        return lambda text: scan(text, weights)

    def redacter() -> Callable[[str], tuple]:
        def redact(text: str) -> tuple:
            fixed, learned = find_personal_data(text, weights)
            parts, at = [], 0
            for start, end, kind in sorted(fixed + learned):
                if start >= at:
                    parts += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            return ("".join(parts) + text[at:],)

        return redact

    counts = {f"n_{kind}": "bigint" for kind in KINDS}
    return (
        text_function(scanner, {**counts, "base_sha256": "string", "spans": "string"}),
        text_function(redacter, {"text": "string"}),
    )


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts, digest and places; null and empty texts have none."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    found, _ = personal_data_functions()
    return documents.select("doc_id", found(F.col("text")).alias("found")).select("doc_id", "found.*")


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; a null text stays null."""
    _, redact = personal_data_functions()
    text = F.when(documents["text"].isNotNull(), redact(documents["text"])["text"])
    return documents.withColumn("text", text)
