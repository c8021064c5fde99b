"""Secret scan: credentials by pattern, and unknown ones by their entropy.

Three patterns find assigned passwords and tokens, cloud access keys and long hex
strings. Further candidates are runs of at least ``WINDOW`` key characters. What a pattern
has found and what is on the allow list is cut out of them. A window of that width slides
over each stretch that remains, and its Shannon entropy, kept current from character
counts, is compared with the limit of the stretch's character class. The windows over the
limit form one span per stretch. Stretches without a digit (long words and paths) are
suppressed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 24
#: Least bits per character in a window, by character class.
LIMITS = {"hex": 3.0, "alphanumeric": 3.9, "base64": 4.1}
#: Well-known strings that look random but are no secrets: alphabets (some leave out letters
#: that are easily confused), placeholders, a key from public manuals, and digests.
ALLOWED = re.compile(
    r"(?i)abcdefghi?j" + "".join(f"{c}?" for c in "klmnopqrstuvwxyz") + r"|0123456789"
    r"|wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|example|placeholder|x{8,}|0{8,}"
    r"|sha1-(?:[0-9a-f]{40}|[a-z0-9+/_-]{27}=?)"
    r"|sha256-(?:[0-9a-f]{64}|[a-z0-9+/_-]{43}=?)"
    r"|sha512-(?:[0-9a-f]{128}|[a-z0-9+/_-]{86}={0,2})"
)

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
_DIGIT = re.compile(r"[0-9]")
_HINTS = ("password", "passwd", "secret", "token", "api")
_SPAN = StructType().add("kind", "string").add("start", "integer").add("end", "integer")
_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def character_class(text: str) -> str:
    if re.fullmatch(r"[0-9a-fA-F]+", text):
        return "hex"
    return "alphanumeric" if text.isalnum() else "base64"


def entropy_span(text: str) -> tuple[int, int] | None:
    """From the first to the last window whose entropy reaches the limit, or None."""
    if len(text) < WINDOW or not _DIGIT.search(text):
        return None
    # H = log2(w) - sum(c * log2(c)) / w, so the limit on H is a limit on the sum.
    most = WINDOW * (math.log2(WINDOW) - LIMITS[character_class(text)])
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _TERMS[n + 1] - _TERMS[n]
        if i >= WINDOW - 1:
            if total <= most:
                first = i - WINDOW + 1 if first is None else first
                last = i + 1
            gone = text[i - WINDOW + 1]
            n = counts[gone]
            counts[gone] = n - 1
            total += _TERMS[n - 1] - _TERMS[n]
    return None if first is None else (first, last)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, ordered by start and then by kind."""
    found = []
    folded = text.lower()
    if any(hint in folded for hint in _HINTS):
        found += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    runs = list(_CANDIDATE.finditer(text))
    if runs:
        found += [(2, *m.span()) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in found)
    ends = list(accumulate((end for _, end in known), max))
    for run in runs:
        start, end = run.span()
        cuts = known[bisect_right(ends, start) : bisect_left(known, (end,))]
        cuts += [m.span() for m in ALLOWED.finditer(text, start, end)]
        for first, last in [*sorted(cuts), (end, end)]:
            if span := entropy_span(text[start:first]):
                found.append((3, start + span[0], start + span[1]))
            start = max(start, last)
    found.sort(key=lambda x: (x[1], x[0]))
    return [(KINDS[kind], start, end) for kind, start, end in found]


def scan(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add a column of spans (kind, start, end) to the rows.

    A null text counts as empty and has no spans. All other columns stay; an existing
    column named like the new one is replaced.
    """
    kept = docs.drop(spans)
    schema = StructType([*kept.schema, StructField(spans, ArrayType(_SPAN))])
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py() or "")] for t in texts
            ]
            column = pa.array(found, pa.list_(item))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, spans])

    return kept.mapInArrow(run, schema)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each secret by ``[kind]``, keeping every row and column; a null text stays null.

    Overlapping spans are replaced as one, named by the first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = pa.array([None if (t := x.as_py()) is None else _redacted(t) for x in batch.column(at)], pa.string())
            yield batch.set_column(at, text, texts)

    return docs.mapInArrow(run, docs.schema)


def _redacted(text: str) -> str:
    parts, done = [], 0
    for kind, start, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: counts of the pattern kinds, a digest of their spans, and all spans as text.

    A span reads ``kind:start:end``; spans are joined by commas in their order.
    """
    label = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    found = scan(docs.select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.transform(F.filter("spans", lambda s: s["kind"] != "entropy"), label)
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.concat_ws(",", base).cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("spans", label)).alias("spans"),
    )
