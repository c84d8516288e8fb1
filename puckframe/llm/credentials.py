"""Secrets in texts, with weak candidates confirmed by their complementary parts.

A password or key that stands alone looks like any other random string. A
credential has parts: an access identifier, a secret and often an endpoint. Each
part is located, every text is cut into scopes (blocks without an empty line),
and an interval join pairs a weak secret with the identifiers and endpoints that
lie within reach of it in its scope. Weak secrets without a partner are dropped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.session import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "linked_id", "linked_secret", "linked_endpoint")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A random-looking run of letters and digits: no proof of a secret by itself.
_WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=-])")
_IDENTIFIER = re.compile(r"""(?<![A-Za-z0-9])(?:user(?:name)?|login|account|client_?id|key_?id|access_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.-]{3,})""", re.IGNORECASE | re.ASCII)
_ENDPOINT = re.compile(r"""(?<![A-Za-z0-9])(?:https?|ftp|s3|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+|(?<![A-Za-z0-9])(?:host(?:name)?|endpoint|server)["']?\x20*[:=]\x20*["']?([A-Za-z0-9.-]+\.[A-Za-z]{2,}(?::\d+)?)""", re.IGNORECASE | re.ASCII)
_SCOPE_END = re.compile(r"\n[ \t\r]*\n")

_SPANS = "array<struct<kind: string, start: int, end: int>>"


def _looks_random(value: str, one_case: bool = False) -> bool:
    """Digits and letters of both cases (or of one) mixed, with at least 3.5 bits a character."""
    lower, upper = any(c.islower() for c in value), any(c.isupper() for c in value)
    if not (any(c.isdigit() for c in value) and (lower or upper if one_case else lower and upper)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= 3.5


def _value(run: str) -> str:
    """The value of ``name=value``, else the whole run; padding at the end stays."""
    return run[run.rstrip("=").rfind("=") + 1 :]


def linked_parts(text: str, identifiers: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """Weak secrets with an identifier or endpoint in their scope, however far apart, and those partners."""
    # One case is enough for runs of letters and digits only; slugs and paths have other characters.
    runs = [m for m in _WEAK_SECRET.finditer(text) if _looks_random(m[0]) or _value(m[0]).rstrip("=").isalnum() and _looks_random(_value(m[0]), one_case=True)]
    if not runs:
        return []
    partners = [("linked_id", *span) for span in identifiers] + [("linked_id", *m.span(1)) for m in _IDENTIFIER.finditer(text)]
    partners += [("linked_endpoint", *m.span(m.lastindex or 0)) for m in _ENDPOINT.finditer(text)]
    if not partners:
        return []
    partners.sort(key=lambda x: x[1])
    starts = np.array([x[1] for x in partners])
    scopes = [m.start() for m in _SCOPE_END.finditer(text)]
    scope_of = np.searchsorted(scopes, starts)
    ends = np.maximum.accumulate([x[2] for x in partners])
    # The value of an identifier or endpoint is no secret unless it looks like one by itself.
    values = [m.end() - len(_value(m[0])) for m in runs]
    before = np.searchsorted(starts, values, side="right")
    secrets = [m.span() for m, value, i in zip(runs, values, before, strict=True) if not i or ends[i - 1] <= value or _looks_random(_value(m[0]))]
    found, used = [], np.zeros(len(partners) + 1, int)
    for begin, end in secrets:
        own = np.searchsorted(scopes, begin)
        first, last = np.searchsorted(scope_of, own), np.searchsorted(scope_of, own, side="right")
        inside = np.searchsorted(starts, (begin, end))  # a partner inside the secret itself is no other part
        if last - first > max(0, min(last, inside[1]) - max(first, inside[0])):
            found.append(("linked_secret", begin, end))
            for a, b in ((first, min(last, inside[0])), (max(first, inside[1]), last)):
                if b > a:
                    used[a] += 1
                    used[b] -= 1
    return found + [partner for partner, count in zip(partners, np.cumsum(used), strict=False) if count]


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text, in code points with the end exclusive."""
    access = [m.span() for m in _ACCESS.finditer(text)]
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *span) for span in access] + [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = {span[1:] for span in spans}
    known = sorted((a, b) for _, a, b in spans)
    begins, ends = [a for a, _ in known], np.maximum.accumulate([b for _, b in known]) if known else []
    for kind, start, end in linked_parts(text, access):
        i = np.searchsorted(begins, end) - 1 if known else -1
        if (start, end) not in taken and (i < 0 or ends[i] <= start):  # not already part of a reported span
            spans.append((kind, start, end))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in whole texts: doc_id, spans (array of kind, start, end).

    Only doc_id and text are read; a null or empty text has no spans, and
    repeated rows give repeated rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, spans {_SPANS}")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``[KIND]``; other columns stay, n_chars follows the text."""
    names, schema = docs.columns, docs.schema

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = names.index("text")
        for batch in batches:
            texts = pa.array((None if text.as_py() is None else _masked(text.as_py()) for text in batch.column(place)), batch.schema.field(place).type)
            batch = batch.set_column(place, batch.schema.field(place), texts)
            yield batch

    masked = docs.mapInArrow(mask, schema)
    return masked.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in names else masked


def _masked(text: str) -> str:
    out, done = [], 0
    for kind, start, end in secret_spans(text):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts by strong kind, a digest of those spans, and all spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:3]))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def _count(kind: str) -> F.Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: F.Column | str) -> F.Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
