"""Secrets in documents: strings of known forms, and strings that only their context gives away.

A secret is random, so a compressor that knows what surrounds it saves nothing on it.  Each
long string with a telling word shortly before it is a candidate.  Its novelty is the number of
bytes by which it lengthens the compressed text around it, as a share of its own length.  The
compressor is primed with the identifiers that most documents share, so ordinary long names and
words are cheap wherever they stand, and only strings that are new everywhere are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.tables import map_texts

# Known forms: an assignment to a name that tells of a secret, an access key id, a hex digest.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "novel"]

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
TELLING = re.compile(r"passw|passphrase|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer|signature", re.ASCII | re.IGNORECASE)
NEAR = 48  # characters before a candidate in which a telling word counts
AROUND = 256  # characters on either side that the compressor has seen
NOVEL = 0.75  # least share of a candidate that is left after compression

IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{11,}")
IDENTIFIERS = 4000


def shared_identifiers(docs: DataFrame, most: int = IDENTIFIERS, least_documents: int = 3) -> list[str]:
    """The long names and words that the most documents hold, at most ``most``, rarest first."""
    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [name for text in batch["text"] for name in set(IDENTIFIER.findall(text or ""))]
            counts = pd.Series(found, dtype=object).value_counts()
            yield pd.DataFrame({"name": counts.index, "n": counts.to_numpy()})

    counts = map_texts(docs.select("text"), names, "name string, n long").groupBy("name").agg(F.sum("n").alias("n"))
    top = counts.where((F.col("n") >= least_documents) & (F.length("name") < 100)).orderBy(F.desc("n"), "name").limit(most)
    return [r["name"] for r in top.collect()][::-1]


class Scanner:
    """Finds the secrets of one text after another."""

    def __init__(self, identifiers: list[str]):
        words = " ".join(identifiers).encode()
        known = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(words) >= 8 else None
        self.compress = zstandard.ZstdCompressor(level=6, dict_data=known, write_content_size=False).compress

    def novelty(self, text: str, start: int, end: int) -> float:
        """Compressed bytes that the string at ``start`` adds to what is around it, per byte."""
        before, after = text[max(0, start - AROUND):start], text[end:end + AROUND]
        # What follows comes first, so that the string itself is the last thing compressed.
        around = f"{after}\n{before}".encode()
        added = len(self.compress(around + text[start:end].encode())) - len(self.compress(around))
        return added / (end - start)

    def spans(self, text: str) -> list[tuple[int, int, int, float | None]]:
        """(start, kind, end, novelty) in order; kinds are places in ``KINDS``."""
        found = [(m.start(), 0, m.end(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        for kind, form in [(1, ACCESS), (2, HEX)]:
            found += [(m.start(), kind, m.end(), None) for m in form.finditer(text)]
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            if TELLING.search(text, max(0, start - NEAR), start) and not any(a < end and start < b for a, _, b, _ in found):
                novelty = self.novelty(text, start, end)
                if novelty >= NOVEL:
                    found.append((start, 3, end, novelty))
        return sorted(found, key=lambda s: s[:2])


def find_secrets(docs: DataFrame, identifiers: list[str] | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind, start and end (exclusive) of each secret in
    code points, in order, with the novelty of those found by it.  ``identifiers`` are names known
    to be harmless, by default those that the documents share.  A null text counts as empty;
    repeated and missing ids are rows like any other."""
    scanner = docs.sparkSession.sparkContext.broadcast(shared_identifiers(docs) if identifiers is None else identifiers)  # IDENTIFIERS names

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spans = Scanner(scanner.value).spans
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b, "novelty": n} for a, k, b, n in spans(t or "")] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": found})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind string, start long, end long, novelty double>>"
    return map_texts(docs.select("doc_id", "text"), scan, schema)
