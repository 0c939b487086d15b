"""Find secrets by fixed forms and by the names that literals are assigned to."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_documents, text_slices

KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind:string,start:long,end:long>>"
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# What a type's brackets hold, brackets in them included
INNER = r"(?:[^\[\]<>(){}=:\"\n]|::)"
for _ in range(4):
    INNER = rf"(?:{INNER}|[\[<(]{INNER}*+[\])>])"
TYPE = (
    r"(?:[&*]|'\w++\x20|(?:mut|dyn|const|readonly)\x20)*+"
    rf"(?:[^\W\d](?:[\w.]|::)*+|[\[(]{INNER}*+[\])])(?:[\[<]{INNER}*+[\]>]|[?!*])*+"
)
# name, perhaps the end of a subscript or a type, assignment sign, then a quoted string or a bare word
PAIR = re.compile(
    r"""(?<![\w.-])([^\W\d][\w.-]*+)["']?\]?[\x20\t]*+"""
    rf"""(?::(?!:)[\x20\t]*+{TYPE}(?:[\x20\t]*+[|&][\x20\t]*+{TYPE})*+"""
    r"""(?:[\x20\t]++=(?![=>])|=(?=[\x20\t]*+["']))|:=|=>|=(?!=)|:(?![:/]))[\x20\t]*+"""
    r"""(?:"([^"\n]*+)"|'([^'\n]*+)'|([^\s"'`,;(){}\[\]]++))"""
)
SENSITIVE = {
    "password": 0.9, "passwd": 0.9, "passphrase": 0.9, "pwd": 0.8, "secret": 0.8, "credential": 0.8,
    "credentials": 0.8, "token": 0.7, "apikey": 0.7, "pin": 0.5, "auth": 0.5, "private": 0.4,
    "access": 0.3, "key": 0.4, "salt": 0.4, "signature": 0.3,
}
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
PLACEHOLDER = re.compile(r"(?i)^(?:\W*|none|null|true|false|x+|\*+|example.*|change.?me.*|your.*|.*\$\{.*|<.*>|%.*%)$")


def name_score(name: str) -> float:
    """How strongly a variable or setting name says that its value is secret: 0 to 1."""
    parts = {part.lower() for part in NAME_PART.findall(name)}
    return min(1.0, sum(SENSITIVE.get(part, 0.0) for part in parts))


def literal_score(value: str) -> float:
    """How much a literal looks like a generated secret: bits per character and mixed characters."""
    if len(value) < 8 or PLACEHOLDER.match(value) or any(c.isspace() for c in value):
        return 0.0
    size = len(value)
    bits = -sum(n / size * math.log2(n / size) for n in Counter(value).values())
    mixed = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9]"))
    return min(1.0, 0.2 * bits + 0.1 * mixed)


def assigned_literals(text: str, least: float) -> Iterator[tuple[int, int]]:
    """Spans of literals whose names, or names they are passed on to, mark them as secret.

    Assignments are read in order.  A bare word on the right that was assigned
    before stands for the literal behind it, so its score counts for that one.
    """
    constants: dict[str, tuple[int, int]] = {}
    for pair in PAIR.finditer(text):
        group = next(k for k in (2, 3, 4) if pair[k] is not None)
        span = pair.span(group)
        if group == 4:
            span = constants.get(pair[4], span)
        constants[pair[1]] = span
        named = name_score(pair[1])
        if named and named * literal_score(text[slice(*span)]) >= least:
            yield span


def find_spans(text: str, least: float) -> list[tuple[str, int, int]]:
    """All spans by start, then by the order of KINDS."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        fixed = sorted((start, end) for _, start, end in found)
        starts = [start for start, _ in fixed]
        reach = [0, *accumulate((end for _, end in fixed), max)]  # how far the first spans go
        literals = set(assigned_literals(text, least))
        found += [("literal", a, b) for a, b in literals if reach[bisect_left(starts, b)] <= a]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def map_texts(
    docs: DataFrame, schema, columns: Callable[[pa.RecordBatch, list[str]], list[pa.Array]]
) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 8 << 20):
            texts = [x or "" for x in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(columns(part, texts), schema.names)

    return docs.mapInArrow(run, schema)


def find_secrets(docs: DataFrame, least_score: float = 0.35) -> DataFrame:
    """Add ``secrets``, the (kind, start, end) spans found in each text of ``docs(text, ...)``.

    ``assign``: a value of 8 or more characters after a password-like name;
    ``access``: an access key id; ``hex``: 32 or more hexadecimal digits;
    ``literal``: any other literal that the names it is assigned to mark as
    secret with at least ``least_score``.  Positions are code points, ends
    exclusive.  A null text has no spans.  An input column ``secrets`` is
    replaced.
    """
    kept = docs.select(*(c for c in docs.columns if c != "secrets"))
    schema = kept.withColumn("secrets", F.array().cast(SPANS)).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def columns(part: pa.RecordBatch, texts: list[str]) -> list[pa.Array]:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(x, least_score)] for x in texts]
        return [*part.columns, pa.array(spans, kind)]

    return map_texts(kept, schema, columns)


def redact_secrets(docs: DataFrame, mark: str = "[secret]", least_score: float = 0.35) -> DataFrame:
    """Replace every secret in ``docs(text, ...)`` by ``mark``; null texts stay null."""

    def redact(text: str | None) -> str | None:
        pieces, last = [], 0
        spans = find_spans(text or "", least_score)
        for _, start, end in spans:
            if start >= last:
                pieces += [text[last:start], mark]
            last = max(last, end)
        return "".join([*pieces, text[last:]]) if spans else text

    def columns(part: pa.RecordBatch, texts: list[str]) -> list[pa.Array]:
        clean = pa.array([redact(x) for x in part["text"].to_pylist()], pa.string())
        return [clean if name == "text" else part[name] for name in part.schema.names]

    return map_texts(docs, docs.schema, columns)


def joined(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document: counts by kind, and all spans."""
    found = find_secrets(read_documents(spark, source_dir).select("doc_id", "text"))
    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id",
        *(count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(fixed), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
