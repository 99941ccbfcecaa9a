"""Secrets in texts: patterns for stated credentials, and structural proof for encoded keys and tokens.

A long run of base64 or hex characters may be anything. It is reported only
when its decoded bytes have the structure of a secret: a DER key whose nested
lengths all add up, a key in SSH's length-prefixed form, or a token of three
parts whose header names a signature algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.columns import text_function
from hirelens.llm.spans import Span, digest, free_of, written

STATED = ("assign", "access", "hex")
KINDS = (*STATED, "key", "signed_token")

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+=*+")
_KEY_START = re.compile(r"(?<![A-Za-z0-9])(?:M[A-P]|AAAA[BCE]|b3BlbnNza|30[0-9a-fA-F]|000000|6[fF]70656[eE])")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+_.-])ey[A-Za-z0-9+/_-]++=*+\.[A-Za-z0-9+/_-]++=*+\.[A-Za-z0-9+/_-]++=*+(?!\.[A-Za-z0-9+/_=-])")
_ARMOURED = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\[nr/])*+)-----END \1-----")
_LINE_BREAKS = re.compile(r"\\[nr]|[\s\\]")  # as they are, or written out as in JSON
_INTEGER, _OCTETS, _OBJECT, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def stated_secrets(text: str) -> list[Span]:
    """Assignments to secret-sounding names, access key ids and long lower-case hex runs."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return spans


def der_elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER elements that fill ``data`` exactly, else None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 0x80:
            width = size & 0x7F
            if width > 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        elif size == 0x80:
            return None
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_der_key(data: bytes) -> bool:
    """One sequence that holds a version number or an algorithm and then key material, lengths all exact."""
    outer = der_elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    parts = der_elements(outer[0][1])
    if not parts or len(parts) < 2:
        return False
    tags = [tag for tag, _ in parts]
    nested = [der_elements(content) for tag, content in parts if tag == _SEQUENCE]
    if None in nested:
        return False
    names_algorithm = any(inner and inner[0][0] == _OBJECT for inner in nested)
    numbers = tags.count(_INTEGER)
    return names_algorithm or numbers >= 5 or (tags[0] == _INTEGER and tags[1] == _OCTETS)


def is_ssh_key(data: bytes) -> bool:
    """SSH's own private key file, or length-prefixed fields that begin with an algorithm and fill the data."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-"))


def is_hex(body: str) -> bool:
    return len(body) % 2 == 0 and bool(re.fullmatch(r"[0-9a-fA-F]+", body))


def decoded(run: str, in_hex: bool | None = None) -> bytes | None:
    """The bytes that a run of hex or base64 characters (either alphabet) stands for."""
    body = run.rstrip("=")
    try:
        if is_hex(body) if in_hex is None else in_hex:
            return bytes.fromhex(body)
        return base64.b64decode(body.translate({45: 43, 95: 47}) + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def is_signed_token(run: str) -> bool:
    """Three dot-separated base64url parts, the first a JSON object that names its algorithm."""
    parts = run.split(".")
    if len(parts) != 3 or not parts[0].startswith("ey"):
        return False
    header, payload = decoded(parts[0]), decoded(parts[1])
    try:
        return bool(payload) and isinstance(json.loads(header or b"")["alg"], str)
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def may_be_key(head: bytes, size: int) -> bool:
    """Whether data of ``size`` bytes that begins with ``head`` can be a key, by the lengths stated there."""
    if head.startswith(b"openssh-key-v1\0"):
        return True
    if head[:1] == bytes([_SEQUENCE]) and len(head) > 1:
        width = max(0, head[1] - 0x80)
        stated = int.from_bytes(head[2:2 + width], "big") if width else head[1]
        return width <= 4 and 2 + width + stated == size
    second = 4 + int.from_bytes(head[:4], "big")
    return head[4:].startswith((b"ssh-", b"ecdsa-")) and second + 4 + int.from_bytes(head[second:second + 4], "big") <= size


def key_in(run: str) -> int | None:
    """Where in a run of encoded characters a key starts that ends with the run.

    A path or name before the key may consist of the same characters, so there can be
    many places to start from. Most are ruled out by their first bytes.
    """
    body = run.rstrip("=")
    hex_from = len(body.rstrip("0123456789abcdefABCDEF"))
    for match in _KEY_START.finditer(body):
        start = match.start()
        length = len(body) - start
        in_hex = start >= hex_from and length % 2 == 0
        head = decoded(body[start:start + 64], in_hex)
        if head and may_be_key(head, length // 2 if in_hex else length * 3 // 4):
            data = decoded(body[start:], in_hex)
            if data and (is_der_key(data) or is_ssh_key(data)):
                return start
    return None


def proven_secrets(text: str) -> list[Span]:
    """Encoded keys and signed tokens whose decoded structure proves what they are."""
    spans = []
    if "-----BEGIN " in text:
        for match in _ARMOURED.finditer(text):
            data = decoded(_LINE_BREAKS.sub("", match[2]))
            if data and (is_der_key(data) or is_ssh_key(data)):
                spans.append((*match.span(), "key"))
    if "ey" in text:
        spans += [(*match.span(), "signed_token") for match in _TOKEN.finditer(text) if is_signed_token(match[0])]
    for match in _ENCODED.finditer(text):
        start = key_in(match[0])
        if start is not None:
            spans.append((match.start() + start, match.end(), "key"))
    return spans


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Stated secrets, and the proven ones that don't overlap them."""
    stated = stated_secrets(text)
    return stated, free_of(proven_secrets(text), stated)


def _scan() -> Callable[[str], tuple]:
    def scan(text: str) -> tuple:
        stated, proven = find_secrets(text)
        counts = [sum(kind == span[2] for span in stated) for kind in STATED]
        return *counts, digest(stated, KINDS), written(stated + proven, KINDS)

    return scan


secret_scan = text_function(_scan, {
    "n_assign": "bigint",
    "n_access": "bigint",
    "n_hex": "bigint",
    "base_sha256": "string",
    "spans": "string",
})


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts, digest and places; null and empty texts have none."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return documents.select("doc_id", secret_scan(F.col("text")).alias("found")).select("doc_id", "found.*")
