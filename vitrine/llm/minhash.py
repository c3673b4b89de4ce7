"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

1. Every document becomes the set of its distinct word shingles (64-bit
   hashes). Documents with equal sets are one node from here on, however many
   copies there are.
2. A sketch of ``COORDINATES`` values is filled in rounds: each round throws
   every shingle into one hashed bin, where the earliest round and smallest
   value stay; after as many rounds as there are bins, round i fills bin i from
   all shingles, so no coordinate can stay empty. Coordinates agree with a
   probability equal to the Jaccard similarity, concentrated like independent
   samples, at a cost of about n + k log k per document instead of n * k.
3. Bands of coordinates are the buckets in which candidates meet. Members are
   first verified against one hub per bucket, the one that meets most others, which joins large groups with as
   many comparisons as members. Then only pairs that lie in different
   components and still share a bucket are compared. Each set has a parity map:
   bit i tells whether an odd number of its hashes fall on i. Two maps differ in
   at most as many bits as their sets differ in shingles, which rules out nearly
   all pairs below the threshold, and none above it, before any set is read.
4. Links are confirmed on the full shingle sets, never on the sketch.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.words import lower_ascii, named, words
from vitrine.session import shared_root, ship_package

SHINGLE_WORDS = 5
MIN_PERCENT = 80  # of the union that two documents share
# 32 bands of 6: documents at a similarity of 0.8 meet in a band with a probability of 0.99994.
BANDS, BAND_WIDTH = 32, 6
COORDINATES = BANDS * BAND_WIDTH
PARITY_BITS = 1024  # tells sets of up to about as many shingles apart; longer ones are compared in full more often

_VALUE_BITS = 44
_VALUE = np.uint64((1 << _VALUE_BITS) - 1)


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The distinct ``size``-word shingles of ``text`` as 64-bit hashes, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    def hashed(w):
        starts = F.sequence(F.lit(0), F.size(w) - size)
        return (F.when(F.size(w) >= size, F.array_distinct(F.transform(
                    starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))))
                .when(F.size(w) > 0, F.array(F.xxhash64(w)))
                .otherwise(F.array().cast("array<bigint>")))
    return named(words(lower_ascii(text)), hashed)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit flips about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _round_hashes(elements: np.ndarray, rounds: np.ndarray) -> np.ndarray:
    return _mixed(elements[None, :] + _mixed(rounds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None])


def sketch(elements: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """``size`` coordinates of a non-empty set of 64-bit hashes; sets agree in a share that estimates their similarity."""
    out = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    step = math.ceil(1.2 * size * math.log(size + 1) / len(elements))
    for start in range(0, size, step):
        rounds = np.arange(start, min(start + step, size))
        hashes = _round_hashes(elements, rounds)
        bins = ((hashes >> np.uint64(_VALUE_BITS)) * np.uint64(size)) >> np.uint64(64 - _VALUE_BITS)
        values = (rounds.astype(np.uint64)[:, None] << np.uint64(_VALUE_BITS)) | (hashes & _VALUE)
        np.minimum.at(out, bins.ravel().astype(np.intp), values.ravel())
        if out.max() != np.iinfo(np.uint64).max:
            return out  # later rounds hold larger values only
    for empty in np.flatnonzero(out == np.iinfo(np.uint64).max):
        low = (_round_hashes(elements, np.array([size + empty])) & _VALUE).min()
        out[empty] = np.uint64((size + int(empty)) << _VALUE_BITS) | low
    return out


def band_keys(coordinates: np.ndarray, width: int = BAND_WIDTH) -> np.ndarray:
    """One 64-bit key per band; the band's number is part of the key."""
    bands = coordinates.reshape(-1, width)
    key = _mixed(np.arange(1, len(bands) + 1, dtype=np.uint64))
    for k in range(width):
        key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return key


def parity_map(elements: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` places whether an odd number of elements fall on it, 64 places to a number."""
    places = np.bincount((elements % np.uint64(PARITY_BITS)).astype(np.intp), minlength=PARITY_BITS)
    return np.packbits((places & 1).astype(np.uint8)).view(np.int64)


def _may_link(x: Column, y: Column, nx: Column, ny: Column, min_percent: int) -> Column:
    """Whether sets of ``nx`` and ``ny`` elements with the parity maps ``x`` and ``y`` can be similar enough."""
    apart = reduce(add, [F.bit_count(F.get(x, i).bitwiseXOR(F.get(y, i))) for i in range(PARITY_BITS // 64)])
    # With d elements in one set only, the union has (nx + ny + d) / 2 elements and the intersection d fewer.
    return (100 + min_percent) * apart <= (100 - min_percent) * (nx + ny)


def _set_keys(bands: int, width: int):
    @F.arrow_udf("struct<id: binary, bands: array<bigint>, parity: array<bigint>>")
    def keys(sets: pa.Array) -> pa.Array:
        flat = np.asarray(sets.values).view(np.uint64)
        offsets = np.asarray(sets.offsets)
        ids, found, parity = [], [], []
        for start, end in zip(offsets[:-1], offsets[1:]):
            if start == end:
                ids.append(None)
                found.append(None)
                parity.append(None)
                continue
            members = np.sort(flat[start:end])
            ids.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
            found.append(band_keys(sketch(members, bands * width), width).view(np.int64))
            parity.append(parity_map(members))
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(found, longs), pa.array(parity, longs)],
                                          ["id", "bands", "parity"])
    return keys


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
            .filter(100 * F.col("shared") >= min_percent * (F.size("sa") + F.size("sb") - F.col("shared")))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                    bands: int = BANDS, band_width: int = BAND_WIDTH) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``, ``kept``, ``group``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included; ``kept`` says whether it is the document itself.
    Texts that are null or without words have no shingles and link with
    nothing. Rows without a ``doc_id`` take part: they belong to their
    component, and are kept only where it has no numbered document. ``group``
    numbers the components, also those without any ``doc_id``, and is null for
    texts without shingles. Repeated rows each give a row. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_root(spark)
    texts = docs.select("doc_id", "text").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    read = texts.select("doc_id", "text_hash", shingles(F.col("text"), shingle_words).alias("s"))
    rows = (read.select("doc_id", "text_hash", F.size("s").cast("long").alias("n_shingles"),
                        _set_keys(bands, band_width)("s").alias("k"))
            .select("doc_id", "text_hash", "n_shingles", F.col("k.id").alias("set_id"), F.col("k.bands").alias("bands"),
                    F.col("k.parity").alias("parity"))
            .checkpoint())
    # One node for each distinct set, with one row that stands for it. The numbers are fixed by the checkpoint.
    nodes = (rows.filter(F.col("set_id").isNotNull()).groupBy("set_id")
             .agg(F.min("doc_id").alias("smallest"), F.max("n_shingles").alias("n"),
                  F.min_by(F.struct("doc_id", "text_hash", "bands", "parity"), "text_hash").alias("one"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    entries = nodes.select("node", "n", F.explode("one.bands").alias("bucket"))
    filled = entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    # The text that others were copied from meets most of them, so it makes the best hub.
    met = (entries.join(filled, "bucket")
           .select("bucket", "node", "n", F.sum("members").over(Window.partitionBy("node")).alias("met")).checkpoint())
    hubs = met.groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    entries = met.drop("met").join(hubs, "bucket").checkpoint()
    wanted = (nodes.join(entries.select("node").distinct(), "node")
              .select("node", F.col("one.doc_id").alias("doc_id"), F.col("one.text_hash").alias("text_hash")))
    sets = (texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_hash"] == wanted["text_hash"]))
            .dropDuplicates(["node"]).select("node", shingles(F.col("text"), shingle_words).alias("shingles")).checkpoint())

    similar_size = lambda x, y: 100 * F.least(x, y) >= min_percent * F.greatest(x, y)
    sizes = nodes.select(F.col("node").alias("hub"), F.col("n").alias("hub_n"))
    to_hub = (entries.filter("node <> hub").select("node", "n", "hub").distinct().join(sizes, "hub")
              .filter(similar_size(F.col("n"), F.col("hub_n"))).select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = _verified(to_hub, sets, min_percent).checkpoint()
    found = components(links)

    # What the hubs left apart: buckets whose members lie in several components.
    members = (entries.join(found, "node", "left")
               .select("bucket", "hub", "node", "n", F.coalesce("component", "node").alias("component")).checkpoint())
    sized = members.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    largest = (sized.groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                                           F.count("*").alias("parts"))
               .filter("parts > 1").select("bucket", "largest").checkpoint())
    parity = nodes.select("node", F.col("one.parity").alias("parity"))
    members = members.join(largest, "bucket").join(parity, "node").checkpoint()
    # Members outside their bucket's largest component meet all others; pairs inside one component are skipped.
    x = members.filter("component <> largest").select("bucket", "hub", F.col("node").alias("a"), F.col("n").alias("na"),
                                                      F.col("component").alias("ca"), F.col("parity").alias("pa"))
    y = members.select("bucket", F.col("node").alias("b"), F.col("n").alias("nb"), F.col("component").alias("cb"), "largest",
                       F.col("parity").alias("pb"))
    apart = (x.join(y, "bucket")
             .filter((F.col("ca") != F.col("cb")) & ((F.col("cb") == F.col("largest")) | (F.col("a") < F.col("b")))
                     & (F.col("a") != F.col("hub")) & (F.col("b") != F.col("hub"))
                     & similar_size(F.col("na"), F.col("nb"))
                     & _may_link(F.col("pa"), F.col("pb"), F.col("na"), F.col("nb"), min_percent))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    more = _verified(apart, sets, min_percent).checkpoint()
    if not more.isEmpty():
        found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more))

    placed = nodes.join(found, "node", "left").select("set_id", "smallest", F.coalesce("component", "node").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("smallest").alias("lowest"))
    component_of = placed.join(lowest, "component").select("set_id", "lowest", F.col("component").alias("group"), F.lit(True).alias("placed")).checkpoint()
    component = F.when(F.col("placed"), F.col("lowest")).otherwise(F.col("doc_id"))
    return (rows.drop("bands", "parity").join(component_of, "set_id", "left")
            .select("doc_id", "text_hash", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"), "group"))
