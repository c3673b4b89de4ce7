"""Similar-item search over the stored vectors for incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.knn import exact_knn


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: retried requests are copies and count once."""
    return requests.dropDuplicates(["request_id"])


def _query_vectors(requests: DataFrame, corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests that name a corpus image, and the distinct query vectors they need."""
    reqs = distinct_requests(requests).select("request_id", "query_image_id")
    vectors = corpus.select(F.col("image_id").alias("query_image_id"), "embedding")
    named = reqs.join(vectors.select("query_image_id"), "query_image_id")
    # Search once per distinct image, however many requests name it.
    queries = (named.select("query_image_id").distinct()
               .join(vectors, "query_image_id")
               .withColumnRenamed("query_image_id", "query_id"))
    return named, queries


def similar_images_for_requests(requests: DataFrame, corpus: DataFrame, k: int = 5) -> DataFrame:
    """``(request_id, rank, neighbor_id, distance)`` for requests naming a corpus image."""
    named, queries = _query_vectors(requests, corpus)
    hits = exact_knn(queries, corpus, k, "query_id")
    return (named.join(hits, named["query_image_id"] == hits["query_id"])
            .select("request_id", "rank", F.col("image_id").alias("neighbor_id"), "distance"))


def similar_listings_for_requests(requests: DataFrame, corpus: DataFrame, catalog: DataFrame,
                                  k: int = 5) -> DataFrame:
    """The k nearest listed items per request: ``(request_id, rank, neighbor_id,
    product_id, root_category, price, distance)``; ties by image then listing id."""
    named, queries = _query_vectors(requests, corpus)
    candidates = catalog.select("image_id", "product_id").join(corpus, "image_id")
    hits = exact_knn(queries, candidates, k, "query_id", corpus_keys=["image_id", "product_id"])
    details = catalog.select("image_id", "product_id", "root_category", "price")
    return (named.join(hits, named["query_image_id"] == hits["query_id"])
            .join(details, ["image_id", "product_id"])
            .select("request_id", "rank", F.col("image_id").alias("neighbor_id"), "product_id",
                    "root_category", "price", "distance"))


def unresolved_requests(requests: DataFrame, images: DataFrame, corpus: DataFrame) -> DataFrame:
    """Requests the corpus cannot answer, with a reason.

    'upload' (a photo and no image id), 'empty' (neither), 'unknown_image' (the
    id names no catalogue photo) or 'no_vector' (a known photo without a usable
    stored vector).
    """
    reqs = distinct_requests(requests).select(
        "request_id", "query_image_id", F.col("image").isNotNull().alias("_upload"))
    with_vector = corpus.select(F.col("image_id").alias("query_image_id")).withColumn("_vector", F.lit(True))
    known = (images.select(F.col("id").alias("query_image_id")).distinct()
             .withColumn("_known", F.lit(True)))
    reason = (F.when(F.col("query_image_id").isNull() & F.col("_upload"), "upload")
              .when(F.col("query_image_id").isNull(), "empty")
              .when(F.col("_known").isNull(), "unknown_image")
              .otherwise("no_vector"))
    return (reqs.join(with_vector, "query_image_id", "left")
            .filter(F.col("_vector").isNull())
            .join(known, "query_image_id", "left")
            .select("request_id", reason.alias("reason")))
