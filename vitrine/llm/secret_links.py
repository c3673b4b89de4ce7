"""Credentials in texts: known patterns, and parts that give each other away.

Three patterns are reported wherever they occur: values assigned to a
secret-like name, cloud access identifiers, and long hexadecimal strings. Weaker
candidates (a user name, an endpoint, a random-looking string) are everywhere
and mean little alone. They are reported only when a complementary part lies
in their scope: a secret beside the name that it belongs to or the place that
it opens. The parts are intervals sorted by position, joined to the scope
around each secret.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import ship_package

SCOPE = 300  # characters on either side of a secret in which its other parts may lie
MIN_ENTROPY = 3.5  # bits a character of a random-looking string
MIN_CHANGES = 0.25  # share of its places where small letters, capitals and digits meet; paths and hyphenated words have few

_ANY_CASE = re.IGNORECASE | re.ASCII
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _ANY_CASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
NAMES = ("passw", "secret", "token", "apikey", "api_key")  # one of them is in every assigned value's text

# Weak parts.
IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""", _ANY_CASE)
# A plain web link opens nothing; one with a password in it does.
ENDPOINT = re.compile(r"""https?://[^\s"'<>/@:]+:[^\s"'<>/@]+@[^\s"'<>]{3,}|(?:postgres(?:ql)?|mysql|mongodb|redis|amqp|s3|ftp|ssh)://[^\s"'<>]{4,}|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?([\w.-]{4,})""", _ANY_CASE)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")

_CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])")

KINDS = ("assign", "access", "hex", "identifier", "endpoint", "candidate")
BASE_KINDS = KINDS[:3]


class Span(NamedTuple):
    """A find: ``text[start:end]``."""

    start: int
    end: int
    kind: str


def base_spans(text: str) -> list[Span]:
    """What the three sure patterns find, by start and then kind."""
    found = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [Span(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [Span(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=_order)


class Intervals:
    """Spans sorted by start, to join other intervals with."""

    def __init__(self, spans: list[Span]):
        spans = sorted(spans)
        self.starts = [s.start for s in spans]
        self.reach = list(accumulate((s.end for s in spans), max))  # the furthest end so far

    def meet(self, start: int, end: int) -> bool:
        """Whether a span overlaps ``[start, end)``."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


def _order(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


def _random_looking(s: str) -> bool:
    if not (re.search(r"\d", s) and re.search(r"[A-Za-z]", s)):
        return False
    if len(_CHANGE.findall(s)) < MIN_CHANGES * len(s):
        return False
    counts = Counter(s).values()
    return -sum(c / len(s) * math.log2(c / len(s)) for c in counts) >= MIN_ENTROPY


def linked_spans(text: str, base: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak parts that complete a credential.

    A random-looking string counts when an access identifier, another
    identifier or an endpoint lies in its scope. An identifier or an endpoint
    counts when a secret lies in its scope: an assigned value, a long
    hexadecimal string or a random-looking string that counts. Parts inside a sure find are not reported again.
    """
    sure = Intervals(base)
    names = [Span(*m.span(), "identifier") for m in IDENTIFIER.finditer(text) if not sure.meet(*m.span())]
    places = [Span(*m.span(), "endpoint") for m in ENDPOINT.finditer(text) if not sure.meet(*m.span())]
    parts = Intervals(names + places + [s for s in base if s.kind == "access"])
    if not parts.starts:
        return []
    taken = Intervals(base + names + places)
    around = lambda start, end: (start - scope, end + scope)
    secrets = [Span(*m.span(), "candidate") for m in RANDOM.finditer(text)
               if parts.meet(*around(*m.span())) and not taken.meet(*m.span()) and _random_looking(m[0])]
    strong = Intervals([s for s in base if s.kind != "access"] + secrets)
    return secrets + [s for s in names + places if strong.meet(*around(s.start, s.end))]


def find_spans(text: str | None, scope: int = SCOPE) -> list[Span]:
    """All credentials in ``text``, by start and then kind; none in a null text."""
    if not text:
        return []
    base = base_spans(text)
    return sorted(base + linked_spans(text, base, scope), key=_order)


def redact(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with each stretch covered by ``spans`` replaced by ``[SECRET]``."""
    if not spans:
        return text
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join(out) + text[at:]


_FOUND = "struct<spans: array<struct<start: int, end: int, kind: string>>, redacted: string>"


def scan_secrets(docs: DataFrame, text: str = "text", out: str = "secrets", scope: int = SCOPE) -> DataFrame:
    """Every row of ``docs`` with a struct column ``out``: the ``spans`` found and the ``redacted`` text.

    ``redacted`` is null where nothing was found. Positions count characters
    and ends are exclusive. Null and empty texts have no spans. Other columns
    pass through; one named ``out`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            value = value.as_py()
            spans = find_spans(value, scope)
            found.append({"spans": [s._asdict() for s in spans], "redacted": redact(value, spans) if spans else None})
        return pa.array(found, pa.struct([
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))),
            ("redacted", pa.string())]))
    return docs.withColumn(out, scan(text))


def document_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: finds of each sure kind, a digest of them, and all spans as text."""
    spans = F.col("secrets.spans")
    listed = lambda xs: F.array_join(F.transform(xs, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return scan_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))
