"""Importance resampling: draw the documents that look most like a target text collection.

Each text is a bag of n-grams, hashed into a fixed number of buckets. A
bucket's gain is the log ratio of its share in the target to its share in the
documents; a document's weight is the sum of its n-grams' gains. Adding Gumbel
noise to the weights and keeping the largest draws without replacement in
proportion to the importance weights.

Inside the tasks, the n-grams of a batch are interned in an open-addressed
table made of NumPy arrays: the 64-bit xxhash of an n-gram says where to look,
its bytes decide whether a slot is its own. Bucket and count are then worked out
once for each different n-gram, and each occurrence fetches its gain by slot number.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.operators.ordinals import with_ordinal
from vitrine.session import shared_root, ship_package

BUCKETS = 10_000
MAX_WORDS = 1  # in an n-gram
MIN_WORDS = 20  # in a document that can be drawn
PERCENT = 10
SEED = 2024
BATCH_BYTES = 4 << 20  # text that one table holds

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # after lower-casing; digits, letters and everything beyond ASCII


class Ngrams(NamedTuple):
    """All n-grams of a batch of texts: slices of ``data``, and how many each text has, by length."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray  # number of the text that each one is from
    n_words: np.ndarray  # by text


def ngrams(texts: list[str | None], max_words: int = MAX_WORDS) -> Ngrams:
    """Runs of 1 to ``max_words`` consecutive words of each text, joined by one space."""
    found = [_WORD.findall(text.encode().lower()) if text else [] for text in texts]
    n_words = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    words = [word for line in found for word in line]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    docs = np.repeat(np.arange(len(found)), n_words)
    parts = [(starts[:len(starts) - k], ends[k:], docs[:len(docs) - k], docs[k:]) for k in range(min(max_words, len(words)))]
    inside = [first == last for _, _, first, last in parts]
    joined = lambda i: np.concatenate([p[i][keep] for p, keep in zip(parts, inside)]) if parts else np.empty(0, dtype=np.int64)
    return Ngrams(b" ".join(words), joined(0), joined(1), joined(2), n_words)


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the slices of ``sizes`` bytes from ``a`` and from ``b`` are equal, pair by pair."""
    if not len(sizes):
        return np.empty(0, dtype=bool)
    first = np.cumsum(sizes) - sizes
    step = np.arange(sizes.sum()) - np.repeat(first, sizes)
    return np.logical_and.reduceat(data[np.repeat(a, sizes) + step] == data[np.repeat(b, sizes) + step], first)


class NgramTable:
    """An open-addressed hash table of a batch's n-grams.

    ``slots`` gives the slot of each occurrence. ``bucket`` and ``count`` hold
    a value for each slot; empty slots count zero.
    """

    def __init__(self, grams: Ngrams, buckets: int = BUCKETS):
        data, starts, sizes = np.frombuffer(grams.data, dtype=np.uint8), grams.starts, grams.ends - grams.starts
        cut = lambda which: map(grams.data.__getitem__, map(slice, starts[which].tolist(), grams.ends[which].tolist()))
        keys = np.fromiter(map(xxhash.xxh64_intdigest, cut(slice(None))), dtype=np.uint64, count=len(starts))
        room = 1 << max(4, (2 * len(keys)).bit_length())  # at most half full
        owner = np.full(room, -1)  # the occurrence that a slot was taken for
        self.slots = (keys & np.uint64(room - 1)).astype(np.int64)
        seeking = np.arange(len(keys))
        while len(seeking):
            at = self.slots[seeking]
            free = owner[at] < 0
            owner[at[free]] = seeking[free]  # of several that want a slot, one gets it
            held = owner[at]
            same = (keys[held] == keys[seeking]) & (sizes[held] == sizes[seeking])
            checked = np.flatnonzero(same & (held != seeking))
            same[checked] = _same_bytes(data, starts[held[checked]], starts[seeking[checked]], sizes[seeking[checked]])
            seeking = seeking[~same]
            self.slots[seeking] = (self.slots[seeking] + 1) & (room - 1)
        self.count = np.bincount(self.slots, minlength=room)
        self.bucket = np.zeros(room, dtype=np.int64)
        taken = np.flatnonzero(owner >= 0)
        self.bucket[taken] = np.fromiter(map(crc32, cut(owner[taken])), dtype=np.int64, count=len(taken)) % buckets


def _batches(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """``texts`` in runs of limited size, each with its first position."""
    start, size, run = 0, 0, []
    for text in texts:
        text = text.as_py()
        if run and size + len(text or "") > BATCH_BYTES:
            yield start, run
            start, size, run = start + len(run), 0, []
        run.append(text)
        size += len(text or "")
    if run:
        yield start, run


def _bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """Occurrences of all n-grams of the column ``text``, by bucket."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, run in _batches(batch.column(0)):
                table = NgramTable(ngrams(run, max_words), buckets)
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})
    counts = np.zeros(buckets, dtype=np.int64)
    # One row per bucket reaches the driver.
    for bucket, n in texts.select("text").mapInArrow(kernel, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's smoothed log ratio of the target's share to the source's, in thousandths, rounded down."""
    source, target = source.tolist(), target.tolist()
    below, above = sum(target) + len(target), sum(source) + len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * above / ((s + 1) * below))) for s, t in zip(source, target)], dtype=np.int64)


def _weigh(gains: np.ndarray, max_words: int, id_type: pa.DataType):
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, run in _batches(batch.column(1)):
                grams = ngrams(run, max_words)
                table = NgramTable(grams, len(gains))
                weight = np.zeros(len(run), dtype=np.int64)
                np.add.at(weight, grams.docs, gains[table.bucket][table.slots])
                yield pa.record_batch([
                    batch.column(0).slice(start, len(run)).cast(id_type), pa.array(grams.n_words),
                    pa.array(np.bincount(grams.docs, minlength=len(run))), pa.array(weight)],
                    names=["doc_id", "n_words", "n_features", "weight"])
    return kernel


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, max_words: int = MAX_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: ``(doc_id, n_features, weight, score, rank)``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns
    are not read. Of the documents with at least ``min_words`` words,
    ``percent`` in a hundred are drawn, those with the highest scores, and
    ranked from 1; ``rank`` is null for the others. Ties go to the smaller
    ``doc_id``. Null and empty texts have no features and weigh nothing. Repeated rows count and compete each for itself. A null
    ``doc_id`` draws its noise as an empty one and comes last among ties.
    With an empty target all documents are weighed against even shares.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_root(spark)
    gains = bucket_gains(_bucket_counts(docs, max_words, buckets), _bucket_counts(target, max_words, buckets))
    id_type = docs.schema["doc_id"].dataType
    weighed = docs.select("doc_id", "text").mapInArrow(
        _weigh(gains, max_words, to_arrow_type(id_type)), f"doc_id {id_type.simpleString()}, n_words long, n_features long, weight long")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = (weighed.withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= min_words)
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    drawn_rows = scored.filter("eligible").count() * percent // 100
    ranked = with_ordinal(scored, [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")], "place")
    rank = F.when(F.col("eligible") & (F.col("place") < drawn_rows), F.col("place") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
