"""Find and mask credentials, linking the parts that make one usable.

Some parts are secret by their own form: a value assigned to a name such as
``password``, an access key id, a long hexadecimal string. Others are weak: a user
name, an e-mail address, a host or a random-looking word says little alone. The
scan treats every part as an interval of the text and joins the intervals of
complementary parts that lie in one scope, at most ``reach`` code points apart:

* a random-looking word counts as a secret if an access identifier is in its scope;
* an access identifier or an endpoint counts if a secret is in its scope.

Weak parts without such a partner are not reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REACH = 200

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
LINKED_KINDS = ("secret_key", "identity", "endpoint")
SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Weak parts. A key-like word is 32 or more characters that mix letters and digits.
_KEY_WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])")
_IDENTITY = re.compile(
    r"""(?ai:\b(?:user(?:name|_id)?|login|account|client_id))["']?\x20*[:=]\x20*["']?[\w.@+-]{2,}"""
    r"""|[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+""")
_ENDPOINT = re.compile(
    r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?(?![\d.])""")

Span = tuple[int, int]


def base_spans(text: str) -> dict[str, list[Span]]:
    """Parts that are secret by their own form, by kind, in text order."""
    return {
        "assign": [m.span() for m in _ASSIGN.finditer(text) if len(m[2]) >= 6],
        "access": [m.span() for m in _ACCESS.finditer(text)],
        "hex": [m.span() for m in _HEX.finditer(text)],
    }


def _within(part: Span, others: list[Span], reach: int) -> bool:
    """Whether an interval of ``others`` (sorted, disjoint) lies within ``reach`` of ``part``."""
    first = bisect_left(others, part[0] - reach, key=lambda o: o[1])
    return first < len(others) and others[first][0] <= part[1] + reach


def _merged(*lists: list[Span]) -> list[Span]:
    """The union of intervals as sorted, disjoint intervals."""
    out: list[Span] = []
    for start, end in sorted(s for spans in lists for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def linked_spans(text: str, base: dict[str, list[Span]], reach: int) -> dict[str, list[Span]]:
    """Weak parts that have a complementary part in their scope."""
    secrets = _merged(base["assign"], base["hex"])
    taken = _merged(secrets, base["access"])
    identities = [m.span() for m in _IDENTITY.finditer(text)] if "@" in text or "=" in text or ":" in text else []
    identifiers = _merged(base["access"], identities)
    keys = []
    if identifiers:
        keys = [m.span() for m in _KEY_WORD.finditer(text)
                if re.search(r"\d", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
                and not _within(m.span(), taken, -1) and _within(m.span(), identifiers, reach)]
    secrets = _merged(secrets, keys)
    if not secrets:
        return {"secret_key": [], "identity": [], "endpoint": []}
    near = lambda part: not _within(part, taken, -1) and _within(part, secrets, reach)
    return {
        "secret_key": keys,
        "identity": [part for part in identities if near(part)],
        "endpoint": [m.span() for m in _ENDPOINT.finditer(text) if near(m.span())],
    }


def find_spans(text: str | None, reach: int = REACH) -> list[dict]:
    """All reported spans of a text by start, then kind; offsets are code points, end exclusive."""
    if not text:
        return []
    base = base_spans(text)
    found = base | linked_spans(text, base, reach)
    order = {kind: i for i, kind in enumerate(BASE_KINDS + LINKED_KINDS)}
    spans = sorted((s[0], order[kind], s[1], kind) for kind, spans in found.items() for s in spans)
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in spans]


def secret_spans(text: Column, reach: int = REACH) -> Column:
    """Spans of credentials in a text column; an empty array for null, empty and clean texts."""
    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(t.as_py(), reach) for t in texts], _SPANS)

    return scan(text)


def mask_secrets(docs: DataFrame, text: str = "text", reach: int = REACH) -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by ``[SECRET]``.

    Texts without credentials, null included, stay exactly as they are, and so do
    all other columns and the number of rows.
    """
    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            value = value.as_py()
            spans = _merged([(s["start"], s["end"]) for s in find_spans(value, reach)])
            for start, end in reversed(spans):
                value = f"{value[:start]}[SECRET]{value[end:]}"
            out.append(value)
        return pa.array(out, pa.string())

    return docs.withColumn(text, mask(text))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
