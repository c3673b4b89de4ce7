"""Byte-level BPE encoding and decoding as recursive DuckDB queries inside Spark tasks.

Texts are split into pieces by the tokenizer's pattern. The distinct pieces of
a batch become token-position rows, one row per byte. A recursive query joins
neighbours with the merge table and contracts each piece's leftmost pair of the
lowest rank, until no pair of any piece is in the table. Decoding joins ids with
the vocabulary and aggregates their bytes in order of position. Each task
works on batches of bounded size, in a database that only its process sees.

Ids are kept as packed little-endian unsigned 32-bit integers, the form in which
training loaders map token files into memory.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_RUN = re.compile(r"\s\s")
BATCH_BYTES = 4 << 20  # text that one query works on
MAX_KNOWN = 600_000  # encoded stretches that a process remembers

# Pieces are numbered from 0; a piece's tokens have positions without gaps.
ENCODE = """
WITH RECURSIVE parts AS (
    SELECT piece, 0 AS step, pos, id FROM seeds
    UNION ALL
    SELECT p.piece, p.step + 1, CASE WHEN p.pos > x.spot THEN p.pos - 1 ELSE p.pos END,
           CASE WHEN p.pos = x.spot THEN x.merged ELSE p.id END
    FROM parts p
    JOIN (SELECT piece, (best & 4294967295)::INT AS spot, (best >> 32)::INT AS merged
          FROM (SELECT a.piece, min((m.merged << 32) | a.pos) AS best
                FROM parts a
                JOIN parts b ON b.piece = a.piece AND b.pos = a.pos + 1
                JOIN merges m ON m.a = a.id AND m.b = b.id
                GROUP BY a.piece)) x ON x.piece = p.piece
    WHERE p.pos <> x.spot + 1
)
SELECT piece, pos, id
FROM parts JOIN (SELECT piece, max(step) AS step FROM parts GROUP BY piece) USING (piece, step)
ORDER BY piece, pos
"""

# Bytes travel as the characters of the same numbers, which string_agg can join.
DECODE = """
SELECT doc, string_agg(bytes, '' ORDER BY pos) AS bytes
FROM tokens JOIN vocabulary USING (id)
GROUP BY doc ORDER BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: token bytes to id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


class Codec:
    """Encodes and decodes batches of texts; belongs to one process."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.first = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB", "temp_directory": ""})
        self._table("merges", dict(zip(("a", "b", "merged"), np.array(merges, dtype=np.int64).reshape(-1, 3).T)))
        self._table("vocabulary", {"id": np.array(list(ranks.values()), dtype=np.int32),
                                   "bytes": [t.decode("latin-1") for t in ranks]})

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _query(self, sql: str, name: str, columns: dict) -> dict[str, np.ndarray]:
        self.db.register(name, pa.table(columns))
        try:
            return self.db.execute(sql).fetchnumpy()
        finally:
            self.db.unregister(name)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their packed ids."""
        contracted = []
        for piece in pieces:
            whole = self.ranks.get(piece.encode())
            if whole is None:
                contracted.append(piece)
            else:
                self.known[piece] = whole.to_bytes(4, "little")
        if not contracted:
            return
        data = [piece.encode() for piece in contracted]
        sizes = np.array([len(d) for d in data])
        starts = np.cumsum(sizes) - sizes
        found = self._query(ENCODE, "seeds", {
            "piece": np.repeat(np.arange(len(data), dtype=np.int32), sizes),
            "pos": (np.arange(sizes.sum()) - np.repeat(starts, sizes)).astype(np.int32),
            "id": self.first[np.frombuffer(b"".join(data), dtype=np.uint8)]})
        ids = np.asarray(found["id"]).astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(np.asarray(found["piece"]), minlength=len(data))) * 4
        for piece, start, end in zip(contracted, [0, *ends[:-1].tolist()], ends.tolist()):
            self.known[piece] = ids[start:end]

    def _stretches(self, text: str) -> list[str]:
        """``text`` cut where pieces surely end, which is faster than matching the pattern all along.

        A space between two other characters that are not white space always begins a piece.
        """
        if "\0" in text or SPACE_RUN.search(text):
            return self.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        stretches = [self._stretches(text) for text in texts]
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        known = self.known
        new = {s: self.split(s) for s in set().union(*stretches).difference(known)}
        self._learn(list(set().union(*new.values()).difference(known)))
        for stretch, pieces in new.items():
            known[stretch] = b"".join([known[piece] for piece in pieces])
        return [b"".join([known[s] for s in line]) for line in stretches]

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each text's packed ids stand for."""
        sizes = np.array([len(p) // 4 for p in packed], dtype=np.int64)
        out = [b""] * len(packed)
        if sizes.sum():
            found = self._query(DECODE, "tokens", {
                "doc": np.repeat(np.arange(len(packed), dtype=np.int32), sizes), "pos": np.arange(sizes.sum(), dtype=np.int32),
                "id": np.frombuffer(b"".join(packed), dtype="<u4").astype(np.int32)})
            for doc, text in zip(found["doc"], found["bytes"]):
                out[doc] = text.encode("latin-1")
        return out


_codecs: dict[tuple[int, str], Codec] = {}  # one per vocabulary, for all tasks that a worker process runs


def _codec(broadcast, pattern: str) -> Codec:
    key = (hash(frozenset(broadcast.value.items())), pattern)
    if key not in _codecs:
        _codecs[key] = Codec(broadcast.value, pattern)
    return _codecs[key]


def _batches(values: pa.Array, size: callable) -> Iterator[list]:
    batch, total = [], 0
    for value in values:
        value = value.as_py()
        if batch and total + size(value) > BATCH_BYTES:
            yield batch
            batch, total = [], 0
        batch.append(value)
        total += size(value)
    if batch:
        yield batch


def codec_columns(spark: SparkSession, ranks: dict[bytes, int], pattern: str = PATTERN) -> tuple[callable, callable]:
    """Two column functions: text to packed ids, and packed ids to bytes. Null counts as empty."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(sent, pattern)
        return pa.array([ids for batch in _batches(texts, lambda t: len(t or ""))
                         for ids in codec.encode([t or "" for t in batch])], pa.binary())

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        codec = _codec(sent, pattern)
        return pa.array([data for batch in _batches(packed, lambda p: len(p or b""))
                         for data in codec.decode([p or b"" for p in batch])], pa.binary())
    return encode, decode


def token_digests(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """One row per document: number of tokens, and SHA-256 of its packed ids and of the bytes they decode to.

    Null and empty texts have no tokens and the digests of nothing. Repeated
    rows give a row each. Whole texts are encoded; an unbroken run of letters takes time with the square of its length.
    """
    encode, decode = codec_columns(docs.sparkSession, ranks, pattern)
    coded = docs.select("doc_id", encode("text").alias("ids")).select("doc_id", "ids", decode("ids").alias("decoded"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
