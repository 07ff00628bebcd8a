"""Credentials in texts: keyword prefilter, anchored patterns near hits, checksum validation.

An Aho-Corasick automaton finds all keywords of a text in one pass. A kind's pattern is tried
only where one of its keywords begins, so most texts meet no pattern at all. Tokens that
carry a checksum of themselves are reported only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import table_path


class Kind(NamedTuple):
    """A kind of secret. The pattern is matched where a keyword begins; ``valid`` then decides."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: object


_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _checksum_holds(found: re.Match) -> bool:
    """The last six characters are the CRC-32 of the 30 before them, in base 62."""
    value = 0
    for c in found[1][30:]:
        value = value * 62 + _BASE62.index(c)
    return value == zlib.crc32(found[1][:30].encode())


ASSIGN = Kind(
    "assign",
    ("password", "passwd", "secret", "token", "api_key", "apikey"),
    re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    lambda found: len(found[2]) >= 12,
)
ACCESS = Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda found: len(found[0]) >= 18)
#: Repository and package registry tokens, which end in a checksum.
CHECKED = Kind(
    "checked",
    ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    _checksum_holds,
)
KEYWORD_KINDS = (ASSIGN, ACCESS, CHECKED)
#: Hexadecimal keys have no keyword; a run of them is found by its length alone.
HEX = re.compile(r"[0-9a-f]{16,}")
ORDER = ("assign", "access", "hex", "checked")
BASE = ORDER[:3]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind in KEYWORD_KINDS:
        for word in kind.keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, by start and then kind; end is exclusive.

    Matches of one kind do not overlap: the leftmost one goes first, also where it then
    fails its validation.
    """
    hits: dict[str, list[int]] = {}
    kinds = {}
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only: positions stay
    for last, (kind, length) in _automaton().iter(lowered):
        hits.setdefault(kind.name, []).append(last - length + 1)
        kinds[kind.name] = kind
    spans = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    for name, starts in hits.items():
        free = 0
        for start in sorted(starts):
            if start >= free and (found := kinds[name].pattern.match(text, start)):
                free = found.end()
                if kinds[name].valid(found):
                    spans.append((start, free, name))
    return sorted(spans, key=lambda s: (s[0], ORDER.index(s[2])))


def scan_texts(docs: DataFrame) -> DataFrame:
    """doc_id and its secrets, array<struct<start, end, kind>> in code points, for every row.

    Null and empty texts have none. Rows are independent: repeated rows are scanned each,
    other columns are ignored, and an empty table gives an empty result.
    """
    spans = "array<struct<start: int, end: int, kind: string>>"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.as_py() or "")] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, secrets {spans}")


def masked_text(text: str) -> str:
    """The text with every secret replaced by its kind in square brackets."""
    parts, at = [], 0
    for start, end, kind in find_secrets(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if at else text


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the secrets in their text masked; texts without any stay as they are.

    All rows and columns remain. A column ``n_chars`` follows the new length where it changes.
    """

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t.as_py() for t in batch.column(at)]
            clean = [t and masked_text(t) for t in texts]
            columns = list(batch.columns)
            columns[at] = pa.array(clean, batch.schema.field(at).type)
            if (n := batch.schema.get_field_index("n_chars")) >= 0:
                lengths = [old if new == text else len(new) for old, text, new in zip(columns[n].to_pylist(), texts, clean)]
                columns[n] = pa.array(lengths, columns[n].type)
            yield pa.record_batch(columns, batch.schema.names)

    return docs.mapInArrow(mask, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = scan_texts(spark.read.parquet(table_path(tables_dir, "documents")))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in BASE),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*BASE))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
