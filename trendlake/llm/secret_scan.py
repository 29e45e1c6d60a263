"""Find credentials in texts by pattern, and confirm encoded keys by their structure.

Assignments, access keys and long hex runs are reported by pattern alone. A long base64 or hex run
is reported as a key or token only when it decodes to one: a private key in DER whose nested lengths
fill it exactly, an OpenSSH private key whose length-prefixed fields do, or a signed token whose header
is JSON that names an algorithm. Public keys and certificates are no secrets and stay. Keys may be broken into lines, also by written-out line breaks as in JSON files;
as the text around a key can look like base64 too, a key may begin and end with any line of a run.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "der", "ssh", "jwt")
BASE_KINDS = KINDS[:3]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{30,}")
# Base64 runs, also broken into the lines of a PEM block.
ENCODED = re.compile(r"[A-Za-z0-9+/]{32,}(?:[\\\r]*\n[A-Za-z0-9+/]+)*={0,2}")
ENCODED_LINE = re.compile(r"[A-Za-z0-9+/]+")
ENCODED_LEAST = 32
INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30
SSH_PRIVATE = b"openssh-key-v1\0"
SIGNED = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
LONG_RUN = 20
REDACTED = "[secret]"


def _decoded(text: str) -> bytes:
    plain = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain[: len(plain) - (len(plain) % 4 == 1)] + "=" * (-len(plain) % 4 % 3))
    except (binascii.Error, ValueError):
        return b""


def _der_end(data: bytes, at: int, end: int) -> int:
    """Where the DER value at ``at`` ends, or -1 if its length is malformed or leads past ``end``."""
    if at + 2 > end:
        return -1
    size, at = data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > end:
            return -1
        size, at = int.from_bytes(data[at:at + width], "big"), at + width
    return at + size if at + size <= end else -1


def is_private_der(data: bytes) -> bool:
    """Whether ``data`` is a private key in DER: one sequence, filled exactly by the values such keys begin with.

    A private key names its version first: then comes the key itself (elliptic curves), an algorithm and
    the key (PKCS #8), or five or more numbers (RSA, DSA). An encrypted one is an algorithm and the
    key. Public keys and certificates hold bit strings, or numbers without a version.
    """
    if len(data) < 16 or data[0] != SEQUENCE or _der_end(data, 0, len(data)) != len(data):
        return False
    at = 2 + (data[1] & 0x7F if data[1] >= 0x80 else 0)
    version = data[at:at + 2] == b"\x02\x01" and data[at + 2] <= 3
    tags = []
    while at < len(data):
        tags.append(data[at])
        at = _der_end(data, at, len(data))
        if at < 0:
            return False
    if not version:
        return tags == [SEQUENCE, OCTETS]
    return tags[1:2] == [OCTETS] or tags[1:3] == [SEQUENCE, OCTETS] or tags[1:6] == [INTEGER] * 5


def _field_end(data: bytes, at: int) -> int:
    """Where the length-prefixed field at ``at`` ends; past the end of ``data`` if it is cut off."""
    return at + 4 + int.from_bytes(data[at:at + 4], "big") if at + 4 <= len(data) else len(data) + 1


def _ssh_end(data: bytes, at: int) -> int:
    """Where an OpenSSH private key that begins at ``at`` ends, or -1 if there is none."""
    if not data.startswith(SSH_PRIVATE, at):
        return -1
    at += len(SSH_PRIVATE)
    for _ in range(3):  # cipher, key derivation and its options
        at = _field_end(data, at)
    fields, at = int.from_bytes(data[at:at + 4], "big") + 1, at + 4  # public keys, and the private part
    while fields and at <= len(data):
        fields, at = fields - 1, _field_end(data, at)
    return at if at <= len(data) else -1


def _encoded_keys(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of every base64 key in ``text``."""
    # Written-out line breaks become real ones of the same length, so that places stay as they are.
    text = text.replace("\\r\\n", "\r\r\r\n").replace("\\n", "\r\n")
    for run in ENCODED.finditer(text):
        lines = [m.span() for m in ENCODED_LINE.finditer(text, *run.span())]
        plain = "".join(text[a:b] for a, b in lines)
        starts = [0, *accumulate(b - a for a, b in lines)]
        ends = dict(zip(starts[1:], (b for _, b in lines))) | {len(plain): run.end()}
        if len(plain) % 4 == 1:  # a single last letter holds no whole byte
            ends.setdefault(len(plain) - 1, run.end())
        decoded, done = {}, 0
        for (start, stop), first in zip(lines, starts):
            if first < done or stop - start < ENCODED_LEAST or text[start] not in "Mb":  # how keys begin
                continue
            if first % 4 not in decoded:
                decoded[first % 4] = _decoded(plain[first % 4:])
            data, at = decoded[first % 4], first // 4 * 3
            place = lambda end: first + -(-(end - at) * 4 // 3)
            der, ssh = _der_end(data, at, len(data)), _ssh_end(data, at)
            found, kind = 0, ""
            if der > 0 and place(der) in ends and is_private_der(data[at:der]):
                found, kind = place(der), "der"
            elif ssh > 0 and place(ssh) in ends:
                found, kind = place(ssh), "ssh"
            if found > first:
                yield start, ends[found], kind
                done = found


def is_token_header(text: str) -> bool:
    """Whether base64 ``text`` is a JSON object naming a signature algorithm."""
    try:
        header = json.loads(_decoded(text))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then by the order of KINDS; offsets in characters."""
    if not text:
        return []
    spans = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if max(map(len, text.split()), default=0) >= LONG_RUN:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
        for m in HEX.finditer(text):
            spans.append((*m.span(), "hex"))
        for m in HEX_KEY.finditer(text):
            if len(m[0]) % 2 == 0 and is_private_der(bytes.fromhex(m[0])):
                spans.append((*m.span(), "der"))
        spans += _encoded_keys(text)
        spans += [(*m.span(), "jwt") for m in SIGNED.finditer(text) if is_token_header(m[1])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every row; whole texts are read.

    ``spans`` lists all findings as kind:start:end; base_sha256 is the digest of the same list with
    only the pattern kinds. NULL and empty texts have no findings. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t.as_py()) for t in batch.column(1)]
            base = [[s for s in spans if s[2] in BASE_KINDS] for spans in found]
            counts = [pa.array([sum(s[2] == kind for s in spans) for spans in base], pa.int64()) for kind in BASE_KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array([hashlib.sha256(_listed(s).encode()).hexdigest() for s in base], pa.string()),
                 pa.array([_listed(s) for s in found], pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str | None) -> str | None:
    """``text`` with every secret replaced by REDACTED; overlapping findings become one."""
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], REDACTED]
        elif end > at:
            start = at
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def redacted(text: Column) -> Column:
    """``text`` without its secrets; NULL stays NULL."""
    return F.arrow_udf(lambda texts: pa.array([redact(t.as_py()) for t in texts], pa.string()), "string")(text)
