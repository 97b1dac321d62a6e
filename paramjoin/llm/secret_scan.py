"""Secret scan with multipart credential linking.

A leaked credential often stands in several parts: an access identifier, a
secret and the endpoint they open. Strong parts (`assign`, `access`, `hex`)
are reported wherever they stand. Weak parts say little alone, so they are
reported only when a complementary part lies near them in the same scope:

* `identifier` (an assigned user, account or client id) needs a secret;
* `loose_secret` (a long bare token mixing cases and digits, outside URLs) needs an identifier;
* `endpoint` (a URL of a service) needs a secret that is strong or was linked;
  hex digits within a URL are often just part of an address and do not count.

A scope is a block of text without a blank line; "near" means at most REACH
code points between the two parts, which don't overlap. The parts of one text are sorted by start,
so the interval join is a binary search per weak part, never a pairing of all
parts. Texts are scanned whole and never leave the row: there is no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.llm.documents import read_documents

#: Kinds of findings, in the order in which findings with one start are listed.
KINDS = ("assign", "access", "hex", "identifier", "loose_secret", "endpoint")
REACH = 300

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""(?<![a-z])(?:user(?:_?name)?|login|account(?:_?id)?|client_?id|access_?key(?:_?id)?)"""
    r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.ASCII | re.IGNORECASE)
_LOOSE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}")
_ENDPOINT = re.compile(r"""(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+""")
_BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def _mixed(token: str) -> bool:
    return (any(c.isdigit() for c in token) and any(c.islower() for c in token)
            and any(c.isupper() for c in token))


class _Parts:
    """Spans of one role that answer whether one lies near a given span, without sharing a character with it."""

    def __init__(self, spans, blanks):
        self.starts, self.ends, self.blanks = sorted(s for s, _ in spans), sorted(e for _, e in spans), blanks

    def near(self, start: int, end: int) -> bool:
        """Whether the next part on either side is within reach, without a blank line between."""
        before, after = bisect_right(self.ends, start) - 1, bisect_left(self.starts, end)
        gaps = [(self.ends[before], start)] if before >= 0 else []
        gaps += [(end, self.starts[after])] if after < len(self.starts) else []
        return any(high - low <= REACH and bisect_left(self.blanks, low) == bisect_right(self.blanks, high) for low, high in gaps)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All findings of one text as (kind, start, end) in code points, end exclusive."""
    assigned = ":" in text or "=" in text
    strong = [("assign", *m.span()) for m in _ASSIGN.finditer(text)
              if len(m[2]) >= 6] if assigned else []
    strong += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    strong += [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = {(s, e) for _, s, e in strong}
    names = [m.span() for m in _IDENTIFIER.finditer(text)] if assigned else []
    urls = [m.span() for m in _ENDPOINT.finditer(text)] if "://" in text else []
    ends = [e for _, e in urls]
    in_url = lambda start: (at := bisect_right(ends, start)) < len(urls) and urls[at][0] <= start
    loose = [m.span() for m in _LOOSE.finditer(text) if m.span() not in taken and _mixed(m[0]) and not in_url(m.start())]
    found = list(strong)
    if names or loose or urls:
        blanks = [m.start() for m in _BLANK_LINE.finditer(text)]
        keys = [(s, e) for k, s, e in strong if k != "access"]
        ids = _Parts(names + [(s, e) for k, s, e in strong if k == "access"], blanks)
        linked = [span for span in loose if ids.near(*span)]
        any_secret, sure = _Parts(keys + loose, blanks), _Parts(
            [(s, e) for k, s, e in strong if k == "assign" or k == "hex" and not in_url(s)] + linked, blanks)
        found += [("identifier", *span) for span in names if any_secret.near(*span)]
        found += [("loose_secret", *span) for span in linked]
        found += [("endpoint", *span) for span in urls if sure.near(*span)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def _findings(texts: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), f, strict=True)) for f in find_secrets(t.as_py() or "")]
                     for t in texts], type=pa.list_(_SPAN))


def secret_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and `findings`, an array of (kind, start, end).

    A missing or empty text has no findings. Repeated rows stay repeated, an
    empty table gives an empty result, and other columns are not read.
    """
    findings = F.arrow_udf(_findings, "array<struct<kind:string,start:int,end:int>>")
    return docs.select(F.col(id_col), findings(F.col(text_col)).alias("findings"))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the strong findings and the list of all findings, per document."""
    strong = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_findings(read_documents(spark, folder)).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed(strong), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"))
