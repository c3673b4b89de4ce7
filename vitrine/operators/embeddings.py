"""The embedding store: reading shard entries, keeping each image's latest
vector, validating a searchable corpus and attaching listing details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.text import root_category
from vitrine.operators.listings import latest_listings

CORPUS_WIDTH = 1000

# A key written as str() of a one-item tuple: ('<id>',)
_WRAPPED_KEY = r"(?s)\A\('(.*)',\)\z"


def unwrap_key(c) -> F.Column:
    """The bare image id of a store key, unwrapping the legacy ``('<id>',)`` form."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_WRAPPED_KEY), F.regexp_extract(c, _WRAPPED_KEY, 1)).otherwise(c)


def read_store(entries: DataFrame) -> DataFrame:
    """Store entries as ``(shard, pos, image_id, embedding)``; nothing else changes."""
    return entries.select("shard", "pos", unwrap_key("image_key").alias("image_id"), "embedding")


def latest_embeddings(store: DataFrame) -> DataFrame:
    """One row per image_id: its last entry in (shard, pos) order, whatever the vector.

    An aggregation keyed by image id, combined on the map side, so the result is
    the same however the entries were batched or ordered on arrival.
    """
    last = F.max_by(F.struct("shard", "pos", "embedding"), F.struct("shard", "pos"))
    return (
        store.groupBy("image_id").agg(last.alias("_e"))
        .select("image_id", F.col("_e.shard").alias("shard"), F.col("_e.pos").alias("pos"),
                F.col("_e.embedding").alias("embedding"))
    )


def upsert_embeddings(table: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Merge new store entries into an embedding table keyed by image_id.

    The later (shard, pos) wins, so batches may arrive in any order or twice.
    """
    merged = entries if table is None else table.select(entries.columns).unionByName(entries)
    return latest_embeddings(merged)


def vector_status(embedding, width: int = CORPUS_WIDTH) -> F.Column:
    """'null', 'width', 'nan' (NaN or infinite element) or 'ok'."""
    e = F.col(embedding) if isinstance(embedding, str) else embedding
    bad_value = F.exists(e, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (F.when(e.isNull(), "null")
            .when(F.size(e) != width, "width")
            .when(bad_value, "nan")
            .otherwise("ok"))


def corpus_report(latest: DataFrame, width: int = CORPUS_WIDTH) -> DataFrame:
    """Per image_id: the vector's width (NULL for a null vector) and its status."""
    e = F.col("embedding")
    return latest.select(
        "image_id",
        F.when(e.isNull(), F.lit(None)).otherwise(F.size(e)).cast("int").alias("width"),
        vector_status(e, width).alias("status"),
    )


def vector_shape(vectors: DataFrame, key: str = "image_id", vec: str = "embedding", first: int = 5) -> DataFrame:
    """``(key, length, first_values)``: how long each model output is and how it begins, for a quick look.

    Outputs that come as arrays of arrays, such as batches of one, are flattened first. A null vector has a null length.
    """
    flat = F.col(vec)
    while isinstance(vectors.select(flat.alias("v")).schema["v"].dataType.elementType, T.ArrayType):
        flat = F.flatten(flat)
    length = F.when(flat.isNotNull(), F.size(flat))
    return vectors.select(key, length.alias("length"), F.slice(flat, 1, first).alias("first_values"))


def vector_corpus(latest: DataFrame, width: int = CORPUS_WIDTH) -> DataFrame:
    """The searchable corpus: ``(image_id, embedding)`` for the 'ok' rows."""
    return latest.filter(vector_status("embedding", width) == "ok").select("image_id", "embedding")


def labelled_catalog(corpus: DataFrame, images: DataFrame, merged_listings: DataFrame) -> DataFrame:
    """Distinct (image_id, product_id) of corpus images with their merged listing.

    Returns ``(image_id, product_id, product_name, root_category, price)``;
    corpus images without a merged listing are absent.
    """
    pairs = (
        corpus.select("image_id")
        .join(images.select(F.col("id").alias("image_id"), "product_id"), "image_id")
        .distinct()
    )
    listing = merged_listings.select(
        F.col("id").alias("product_id"), "product_name",
        root_category("category").alias("root_category"), "price",
    )
    return pairs.join(listing, "product_id").select(
        "image_id", "product_id", "product_name", "root_category", "price")


def catalog_corpus(corpus: DataFrame, images: DataFrame, clean: DataFrame) -> DataFrame:
    """Corpus images with the details of their listing, latest export row per listing."""
    return labelled_catalog(corpus, images, latest_listings(clean))


def single_root_images(catalog: DataFrame) -> DataFrame:
    """Catalog images with exactly one distinct root category: ``(image_id, root_category)``."""
    return (
        catalog.groupBy("image_id")
        .agg(F.count_distinct("root_category").alias("_roots"), F.min("root_category").alias("root_category"))
        .filter(F.col("_roots") == 1)
        .select("image_id", "root_category")
    )


def first_entry_order(store: DataFrame) -> DataFrame:
    """Per image_id, its earliest entry ``(first_shard, first_pos)`` in store order."""
    return store.groupBy("image_id").agg(F.min(F.struct("shard", "pos")).alias("_first")).select(
        "image_id", F.col("_first.shard").alias("first_shard"), F.col("_first.pos").alias("first_pos"))
