"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are dealt to shards of bounded size and each shard is packed in one
task, longest piece first. A piece goes into the open bin that it fills best;
where none has room, it opens the bin size with the least expected cost per
token, given how many shorter tokens are still there to fill the rest. A
finished bin shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import ship_package

LENGTHS = (2048, 4096, 8192)  # tokens
SHARD_PIECES = 100_000  # bounds a task's memory; bins left open at a shard's end are a vanishing share
# Attention over a sequence costs as much as the rest of the model at this length.
ATTENTION_LENGTH = 32_768

_PACKED = "sequence_id long, sequence_length int, position int, doc_id {}, start long, n_tokens int"


def byte_tokens(text: Column) -> Column:
    """Tokens of a byte-level model: one per UTF-8 byte and one that ends the document."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sequence_cost(length: float) -> float:
    """Relative cost of training on one sequence, padding included."""
    return length * (1 + length / ATTENTION_LENGTH)


def pack(lengths: np.ndarray, permitted: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """For pieces in descending order of length: each one's bin, and each bin's final length.

    No piece may be longer than the largest permitted length.
    """
    permitted = sorted(permitted)
    top = permitted[-1]
    # Tokens in pieces of up to each length; right for as long as no such piece is packed.
    shorter = np.cumsum(np.bincount(lengths, minlength=top + 1) * np.arange(top + 1)).tolist()
    remaining = shorter[-1]
    costs = [(size, sequence_cost(size)) for size in permitted]
    open_bins: list[list[int]] = [[] for _ in range(top + 1)]  # by free room
    rooms = 0  # bit r is set while a bin with r free tokens is open
    bins, used = np.empty(len(lengths), dtype=np.int64), []
    for i, n in enumerate(lengths.tolist()):
        remaining -= n
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            # Pieces that are left are no longer than this one, so a larger room can take any of them.
            filled = lambda size: n + min(size - n, shorter[size - n] if size - n < n else remaining)
            room = min((c / filled(size), size) for size, c in costs if size >= n)[1]
            chosen = len(used)
            used.append(0)
        bins[i] = chosen
        used[chosen] += n
        room -= n
        if room:
            open_bins[room].append(chosen)
            rooms |= 1 << room
    return bins, np.array([next(size for size in permitted if size >= n) for n in used], dtype=np.int64)


def _pack_shards(permitted: Sequence[int]):
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [b for b in batches if b.num_rows]
        if not pieces:
            return
        # A full order: a repeated task packs the same way.
        shard = pa.Table.from_batches(pieces).sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, sizes = pack(shard["n_tokens"].to_numpy(), permitted)
        order = np.argsort(bins, kind="stable")
        shard, bins = shard.take(order), bins[order]
        position = np.arange(len(bins)) - np.searchsorted(bins, bins)
        # Ids stay Arrow values: they may be null, or larger than a float can tell apart.
        yield from pa.table({
            "sequence_id": shard["shard"].to_numpy().astype(np.int64) * (1 << 32) + bins, "sequence_length": sizes[bins].astype(np.int32),
            "position": position.astype(np.int32), "doc_id": shard["doc_id"], "start": shard["start"], "n_tokens": shard["n_tokens"]}).to_batches()
    return kernel


def pack_documents(docs: DataFrame, n_tokens: Column | None = None, lengths: Sequence[int] = LENGTHS,
                   shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Training sequences as rows ``(sequence_id, sequence_length, position, doc_id, start, n_tokens)``.

    Each row is a piece of a document: ``n_tokens`` of its tokens from
    ``start``, in place ``position`` of its sequence. Every token of every row
    of ``docs`` is in exactly one piece; only documents longer than the largest
    permitted length are cut. ``n_tokens`` is a column expression with the
    length of each document, by default that of ``text`` in byte tokens; rows
    where it is null, zero or negative have nothing to pack and give no piece.
    Repeated rows are packed each for itself, and a null ``doc_id`` stays null.
    """
    ship_package(docs.sparkSession)
    top = max(lengths)
    sized = docs.select("doc_id", (byte_tokens(F.col("text")) if n_tokens is None else n_tokens.cast("long")).alias("total"))
    pieces = (sized.filter("total > 0")
              .select("doc_id", "total", F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(top))).alias("start"))
              .select("doc_id", "start", F.least(F.lit(top), F.col("total") - F.col("start")).cast("int").alias("n_tokens")))
    shards = max(1, math.ceil(pieces.count() / shard_pieces))
    # Dealt in turn, not by a key: no document or length can overload a shard.
    dealt = pieces.repartition(shards).withColumn("shard", F.spark_partition_id())
    return dealt.mapInArrow(_pack_shards(lengths), _PACKED.format(docs.schema["doc_id"].dataType.simpleString()))
