"""Secrets in text: fixed patterns, and strings that do not compress where a
secret would stand."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogrid.llm.tables import share_package
from metrogrid.llm.words import pieces

#: Kind, pattern, group whose length counts, and least length.  Matches that
#: are too short are dropped after matching.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
# The same matches as the last pattern, without stopping at every short one.
_LONG_HEX = re.compile(r"[0-9a-f]{16,}")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")

#: Words that a secret is likely to follow, how many characters later it may
#: start, and what could be one.
_SENSITIVE = re.compile("key|auth|bearer|credential|private|signature|passphrase|pwd|"
                        "password|passwd|secret|token", re.I | re.A)
NEAR = 40
LEAST = 16
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST)
#: Words that code and settings are full of; they compress to almost nothing.
IDENTIFIERS = (
    "public private protected static final class function return import export default const "
    "string integer boolean object array value index length number config settings options "
    "request response header content type application json encoding utf-8 username user name "
    "email address host port database connection timeout version description example test "
    "authorization authentication credentials certificate signature public_key private_key "
    "access_key_id client_id client_name session_id key_name key_value keyboard monkey ")


class Novelty:
    """Compressed bytes that a string adds to its surroundings, for each character."""

    def __init__(self, identifiers: str):
        primed = zstandard.ZstdCompressionDict(
            identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=primed)

    def __call__(self, before: str, candidate: str, after: str) -> float:
        around = (before + after).encode()
        added = len(self.compressor.compress(around + candidate.encode())) - len(
            self.compressor.compress(around))
        return added / len(candidate)


def find_secrets(text: str, novelty: Novelty, least: float = 0.65, around: int = 200
                 ) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, in code points."""
    spans, low = [], text.lower()
    for kind, pattern, group, length in PATTERNS:
        if kind == "assign" and not any(h in low for h in _ASSIGN_HINTS):
            continue
        pattern = _LONG_HEX if kind == "hex" else pattern
        spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text)
                  if len(m[group]) >= length]
    return spans + _novel(text, spans, novelty, least, around)


def _novel(text: str, fixed: list[tuple[int, int, str]], novelty: Novelty, least: float, around: int
           ) -> list[tuple[int, int, str]]:
    """Novel strings, or their ends, that start shortly after a sensitive word."""
    runs = [m.span() for m in _CANDIDATE.finditer(text)]
    spans, first, measured = [], 0, {}
    for word in _SENSITIVE.finditer(text) if runs else ():
        while first < len(runs) and runs[first][1] <= word.end():
            first += 1
        for start, end in itertools.takewhile(
                lambda r: r[0] <= word.end() + NEAR, itertools.islice(runs, first, None)):
            start = max(start, word.end())
            while start < end and text[start] == "=":
                start += 1
            # A very long run full of such words is measured again at half its length.
            if end - start < LEAST or end in measured and (
                    start == measured[end] or end - start > max(1000, (end - measured[end]) // 2)):
                continue
            if any(s < end and start < e for s, e, _ in itertools.chain(fixed, spans)):
                continue
            measured[end] = start
            if novelty(text[max(0, start - around):start], text[start:end],
                       text[end:end + around]) >= least:
                spans.append((start, end, "novel"))
    return spans


def secret_spans(docs: DataFrame, least_novelty: float = 0.65, identifiers: str = IDENTIFIERS
                 ) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(start, end, kind)`` for every document.

    Kinds ``assign``, ``access`` and ``hex`` come from fixed patterns; ``novel``
    marks strings shortly after a sensitive word whose marginal zstandard size, against
    the text around them and a dictionary of identifiers, is at least
    ``least_novelty`` bytes a character.  Null and empty texts have no spans,
    repeated rows are scanned alike, and extra columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(identifiers)
        for batch in (p for b in batches for p in pieces(b)):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in
                      find_secrets(t or "", novelty, least_novelty)]
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)],
                                             ["doc_id", "spans"])

    share_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<start:long,end:long,kind:string>>")
