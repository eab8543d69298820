"""Byte-level BPE encoding and decoding with a rank queue over a hierarchical bitmap.

Merging always takes the pair with the lowest rank, leftmost first.  The pairs of one
pre-token lie in buckets by rank; a two-level bitmap marks the buckets in use, so the next
rank is two find-first-set steps away however long the pre-token is.  A merge changes the
pairs beside it; their old entries stay in the buckets and are skipped when met.  The work
is near linear in the length, where a scan for the best pair after each merge is quadratic.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retailstar.llm.tables import Remembered, map_texts

# The split pattern that belongs to the rank files: contractions, letters, digits, other
# signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 256


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end = list(range(1, size + 1))  # where the token that begins here ends; 0 once merged away
    before = list(range(-1, size))  # where the token before it begins
    pair = [ranks.get(piece[i:i + 2], -1) for i in range(size)]  # rank of the pair that begins here
    pair[-1] = -1
    buckets: dict[int, list[int]] = {}  # positions by rank
    blocks: dict[int, int] = {}  # a bit for each bucket in use, BLOCK ranks to a block
    top = 0  # a bit for each block in use
    changed = list(range(size))
    while True:
        for i in changed:
            rank = pair[i]
            if rank < 0:
                continue
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                block = rank // BLOCK
                blocks[block] = blocks.get(block, 0) | 1 << rank % BLOCK
                top |= 1 << block
        if not top:
            return [ranks[piece[i:e]] for i, e in enumerate(end) if e]
        block = (top & -top).bit_length() - 1
        bits = blocks[block]
        rank = block * BLOCK + (bits & -bits).bit_length() - 1
        blocks[block] = bits = bits & (bits - 1)
        if not bits:
            top &= top - 1
        positions = buckets.pop(rank)
        if len(positions) > 1:
            positions.sort()
        changed = []
        for i in positions:
            if pair[i] != rank:
                continue
            middle = end[i]
            end[i] = last = end[middle]
            end[middle], pair[middle] = 0, -1
            if last < size:
                before[last] = i
                pair[i] = ranks.get(piece[i:end[last]], -1)
                changed.append(i)
            else:
                pair[i] = -1
            if i:
                left = before[i]
                pair[left] = ranks.get(piece[left:last], -1)
                changed.append(left)


class Codec(Remembered):
    """Encoder and decoder.  As a dict it holds the packed ids of pre-tokens met so far,
    up to a fixed number."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        self.tokens = {i: t for t, i in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        ids = merge(piece.encode(), self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(packed) < 256:
            self.remember(piece, packed)
        return packed

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def codec_of(rank_file: bytes) -> Codec:
    """One codec per Python worker, so that later tasks find the pre-tokens of earlier ones."""
    return Codec(rank_file)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (packed as in ``Codec.encode``) and ``decoded`` (the bytes that the
    ids stand for) of every document.  A null text counts as empty and has no ids.

    ``rank_file`` is read where the job starts and sent to the tasks; it is as large as
    the vocabulary.
    """
    return _map_texts(docs, rank_file, "ids binary, decoded binary", lambda ids, text: (ids, text))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 of the packed ids and of the decoded bytes."""
    return _map_texts(docs, rank_file, "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda ids, text: (
        len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))


def _map_texts(docs: DataFrame, rank_file: str, columns: str, result) -> DataFrame:
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(columns)])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_of(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = codec.encode(text or "")
                rows.append((doc_id, *result(ids, codec.decode(ids))))
            yield pd.DataFrame(rows, columns=schema.names)

    return map_texts(docs.select("doc_id", "text"), encode, schema)
