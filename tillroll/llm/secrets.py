"""Secret scans: known credential shapes plus random-looking strings.

Three patterns find assigned values, access-key ids and long hexadecimal
runs. Besides them, every long unbroken string is a candidate: a window slides
over it, and its Shannon entropy per character class (digits, lower case, upper
case) is kept up to date from the counts of the characters entering and
leaving. A candidate is reported where some window is random in at least two
classes, unless an allow-list pattern explains it. Where a pattern has found
part of a long string, the rest of it is a candidate of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import log2

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import documents, in_slices

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_LENGTH = 12

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Strings that look random but are no secrets: plain numbers, UUIDs, one repeated character, letters that split into words.
ALLOWED = re.compile(r"[0-9_-]+|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|(.)\2*|/?(?:(?:[A-Z]?[a-z]{3,}+|[A-Z][a-z]{2}|[A-Z]{2,}+)[/_=-]*+)++")
WINDOW = 20
#: Least entropy in bits of the characters of a class within a window, and how many of them it needs.
CLASS_BITS = {"digit": (1.5, 4), "lower": (2.0, 5), "upper": (2.0, 5)}
KINDS = ("assign", "access", "hex", "random")
REPLACEMENT = "[secret]"

Span = tuple[int, int, int]


def _class_of(char: str) -> str | None:
    return "digit" if char.isdigit() else "lower" if char.islower() else "upper" if char.isupper() else None


def looks_random(text: str) -> bool:
    """Whether some window of ``text`` is random in two character classes.

    For each class the sum of n * log2(n) over its characters is updated as the
    window moves, so each step costs the same whatever the window size.
    """
    counts: dict[str, int] = {}
    sizes = dict.fromkeys(CLASS_BITS, 0)
    sums = dict.fromkeys(CLASS_BITS, 0.0)

    def change(char: str, by: int) -> None:
        kind = _class_of(char)
        if kind:
            before = counts.get(char, 0)
            counts[char] = after = before + by
            sizes[kind] += by
            sums[kind] += (after * log2(after) if after else 0) - (before * log2(before) if before else 0)

    for i, char in enumerate(text):
        change(char, 1)
        if i >= WINDOW:
            change(text[i - WINDOW], -1)
        if i >= WINDOW - 1:
            random = sum(sizes[kind] >= least and log2(sizes[kind]) - sums[kind] / sizes[kind] >= bits
                         for kind, (bits, least) in CLASS_BITS.items())
            if random >= 2:
                return True
    return False


def find_secrets(text: str | None) -> list[Span]:
    """(start, end, kind index) of each finding, in order; positions count code points."""
    text = text or ""
    found = [(m.start(), m.end(), 0) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    known = sorted(found)
    at = upto = 0
    for m in CANDIDATE.finditer(text):
        parts = []
        while at < len(known) and known[at][0] < m.end():
            parts.append((max(m.start(), upto), known[at][0]))
            upto, at = max(upto, known[at][1]), at + 1
        parts.append((max(m.start(), upto), m.end()))
        found += [(start, end, 3) for start, end in parts
                  if end - start >= WINDOW and not ALLOWED.fullmatch(text, start, end) and looks_random(text[start:end])]
    return sorted(found, key=lambda span: (span[0], span[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Counts and spans per document; a null text counts as empty."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_secrets(text)
                known = [span for span in spans if span[2] < 3]
                counts = [sum(span[2] == kind for span in known) for kind in range(3)]
                rows.append((*counts, sha256(written(known).encode()).hexdigest(), written(spans)))
            frame = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            frame.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield frame

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str | None) -> str | None:
    """The text with each run of overlapping findings replaced by a marker; null stays null."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, upto = [], 0
    for start, end, _ in spans:
        if start >= upto:
            parts += [text[upto:start], REPLACEMENT]
        upto = max(upto, end)
    return "".join([*parts, text[upto:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All documents with findings masked and ``n_chars`` brought in line; other columns unchanged."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = batch["text"].to_pylist()
            masked = [redact(text) for text in texts]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(masked, batch.schema.field("text").type)
            if "n_chars" in columns:
                sizes = [size if new == old else len(new) for size, old, new in zip(columns["n_chars"].to_pylist(), texts, masked)]
                columns["n_chars"] = pa.array(sizes, batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(mask, docs.schema)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every stored document."""
    return scan_secrets(documents(spark, root))
