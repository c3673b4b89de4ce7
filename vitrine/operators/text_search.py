"""Full-text search: the documents whose weighted words are most like a request's.

A word weighs the more the fewer documents have it. Texts become sparse vectors
of weight times occurrences, and similarity is the cosine of two vectors.

Weights reach the texts in two ways. Words that at least one in ``COMMON_SHARE`` documents
has are few, however large the collection is, so their table is broadcast; all others have
few rows each and go through a shuffle. The
documents' vectors are then dealt to blocks by document, not by word: a word
that every document has is spread over all blocks. Each task scores a block against a group of
requests and passes on only the best few for each request.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import default_parallelism, shared_root, ship_package

COMMON_SHARE = 1000
BLOCK_WORDS = 4_000_000  # different words of all documents in a block, or of all requests in a group
DECIMALS = 6


def words(text) -> F.Column:
    """Runs of letters and decimal digits of any script, in lower case, in order."""
    found = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))


def _occurrences(texts: DataFrame) -> DataFrame:
    """``(key, word, n)``: how often each text has each of its words; words by 64-bit hash."""
    return (texts.select("key", F.explode(words(F.col("text"))).alias("word")).groupBy("key", F.xxhash64("word").alias("word"))
            .agg(F.count("*").alias("n")))


def _vectors(occurrences: DataFrame, weights: DataFrame, common: DataFrame) -> DataFrame:
    """``(key, words, values)``: each text's vector, scaled to length 1; texts without a weighted word are absent."""
    rare = occurrences.join(F.broadcast(common.select("word")), "word", "left_anti").join(weights.filter("not common"), "word")
    both = occurrences.join(F.broadcast(common), "word").unionByName(rare.select("key", "word", "n", "weight"), allowMissingColumns=True)
    value = F.col("weight") * F.col("n")
    rows = (both.filter("weight > 0").groupBy("key")
            .agg(F.sort_array(F.collect_list(F.struct("word", value.alias("value")))).alias("v"), F.sqrt(F.sum(value * value)).alias("length")))
    return rows.select("key", F.col("v.word").alias("words"), F.transform("v.value", lambda x: x / F.col("length")).alias("values"))


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row that each is from."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)


def _score(k: int):
    def kernel(docs: pa.Table, requests: pa.Table) -> pa.Table:
        docs = docs.sort_by("key")  # equal similarities are then in the order of the keys
        words, doc = _flat(docs["words"])
        values, _ = _flat(docs["values"])
        order = np.argsort(words, kind="stable")
        words, doc, values = words[order], doc[order], values[order]
        asked, _ = _flat(requests["words"])
        weights, request = _flat(requests["values"])
        starts, ends = np.searchsorted(words, asked, "left"), np.searchsorted(words, asked, "right")
        bounds = np.searchsorted(request, np.arange(len(requests) + 1))
        found = []
        for i, (first, last) in enumerate(zip(bounds, bounds[1:])):
            total = np.zeros(len(docs))
            for start, end, weight in zip(starts[first:last], ends[first:last], weights[first:last]):
                total[doc[start:end]] += weight * values[start:end]  # a document has a word once
            total = np.round(total, DECIMALS)
            hits = np.flatnonzero(total > 0)
            if len(hits) > k:
                hits = hits[total[hits] >= np.partition(total[hits], -k)[-k]]
            hits = hits[np.argsort(-total[hits], kind="stable")[:k]]
            found.append((np.full(len(hits), i), hits, total[hits]))
        i, hits, total = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, dtype=np.int64),) * 3
        return pa.table({"request": requests["key"].take(pa.array(i, pa.int64())), "doc": docs["key"].take(pa.array(hits, pa.int64())),
                         "similarity": pa.array(total, pa.float64())})
    return kernel


def search_texts(docs: DataFrame, requests: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most similar documents of each request: ``(request, rank, doc, similarity)``.

    ``docs`` is ``(key string, text)`` and ``requests`` ``(key long, text)``, each key once. Ties go to the smaller
    document key. Requests without a word that some, but not all, documents have get no rows, nor
    do null and empty texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_root(spark)
    total = docs.count()
    in_docs = _occurrences(docs).checkpoint()
    counts = in_docs.groupBy("word").agg(F.count("*").alias("docs"))
    weights = counts.select("word", F.log((F.lit(total) + 1) / (F.col("docs") + 1)).alias("weight"),
                            (F.col("docs") * COMMON_SHARE >= total).alias("common")).checkpoint()
    common = weights.filter("common").select("word", "weight")
    vectors = _vectors(in_docs, weights, common)
    # Requests with the same words share one vector and are looked up once.
    asked = _vectors(_occurrences(requests), weights, common).checkpoint()
    distinct = asked.groupBy("words", "values").agg(F.min("key").alias("key"))
    size = lambda df: df.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    blocks = max(default_parallelism(spark), math.ceil(in_docs.count() / BLOCK_WORDS))
    groups = max(1, math.ceil(size(asked) / BLOCK_WORDS))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")
    left = vectors.withColumn("block", part(blocks)).withColumn("group", each(groups))
    right = distinct.withColumn("group", part(groups)).withColumn("block", each(blocks))
    best = (left.groupBy("block", "group").cogroup(right.groupBy("block", "group"))
            .applyInArrow(_score(k), "request long, doc string, similarity double"))
    order = Window.partitionBy("request").orderBy(F.desc("similarity"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    same = asked.join(distinct.withColumnRenamed("key", "request"), ["words", "values"]).select("key", "request")
    return same.join(ranked, "request").select(F.col("key").alias("request"), "rank", "doc", "similarity")
