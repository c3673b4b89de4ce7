"""Category labels and the listing/photo training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import root_category
from vitrine.operators.ordinals import with_ordinal


def category_dictionary(clean: DataFrame, category: str = "category",
                        order: str = "row_idx") -> DataFrame:
    """Number the root categories 0, 1, 2, ... by the first row each occurs on.

    Returns ``(root_category string, labels int)``, one row per distinct root.
    Roots compare exactly: case and inner spaces are kept, '' is a root.
    """
    firsts = (
        clean.select(root_category(category).alias("root_category"), F.col(order).alias("_first"))
        .groupBy("root_category")
        .agg(F.min("_first").alias("_first"))
    )
    return (
        with_ordinal(firsts, ["_first"], "_label")
        .select("root_category", F.col("_label").cast("int").alias("labels"))
    )


def assign_labels(df: DataFrame, dictionary: DataFrame, root_col: str = "root_category") -> DataFrame:
    """Attach ``labels`` by root category; an unknown root gets NULL."""
    return df.join(dictionary.withColumnRenamed("root_category", root_col), root_col, "left")


def decode_labels(df: DataFrame, dictionary: DataFrame, label_col: str = "labels") -> DataFrame:
    """Attach ``root_category`` for a numeric label column."""
    return df.join(dictionary.withColumnRenamed("labels", label_col), label_col, "left")


def labelled_listings(clean: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Clean rows with their root category and label: (listing_row_idx, id, root_category, labels)."""
    listings = clean.select(
        F.col("row_idx").alias("listing_row_idx"), "id",
        root_category("category").alias("root_category"),
    )
    return listings.join(dictionary, "root_category")


def training_rows(clean: DataFrame, dictionary: DataFrame, images: DataFrame) -> DataFrame:
    """Each photo of a clean listing with the listing's label.

    Returns ``(listing_row_idx, image_row_idx, Image, labels)``: the two row
    indexes record where a training row came from, so later steps can order or
    shuffle rows reproducibly. Multiplicity follows the inputs; photos with a
    null or unknown listing id give nothing.
    """
    labelled = labelled_listings(clean, dictionary)
    photos = images.select(
        F.col("row_idx").alias("image_row_idx"), F.col("id").alias("Image"), "product_id",
    )
    return (
        labelled.join(photos, labelled["id"] == photos["product_id"])
        .select("listing_row_idx", "image_row_idx", "Image", "labels")
    )


def label_listings(clean: DataFrame, dictionary: DataFrame, images: DataFrame) -> DataFrame:
    """The training table ``(Image, labels)``."""
    return training_rows(clean, dictionary, images).select("Image", "labels")


def label_listings_positional(clean: DataFrame, dictionary: DataFrame, images: DataFrame) -> DataFrame:
    """Pair the i-th clean listing with the i-th image row, both in row order.

    This is the row-by-row pairing of two exports that are assumed to line
    up: listing and image are otherwise unrelated. Extra listings get a NULL
    image and extra image rows are lost. Returns ``(row_idx, Image, labels)``.
    """
    listings = with_ordinal(
        labelled_listings(clean, dictionary).select(F.col("listing_row_idx").alias("row_idx"), "labels"),
        ["row_idx"], "_pos",
    )
    # A photo row delivered twice takes two consecutive positions; the scan
    # position only separates such copies so a hot group still splits evenly.
    photos = with_ordinal(
        images.select("row_idx", F.col("id").alias("Image"))
        .withColumn("_tie", F.monotonically_increasing_id()),
        ["row_idx", "_tie"], "_pos",
    ).select("_pos", "Image")
    return listings.join(photos, "_pos", "left").select("row_idx", "Image", "labels")


def merge_images(products: DataFrame, images: DataFrame, product_key: str = "id",
                 image_key: str = "product_id", image_id: str = "id",
                 suffix: str = "_img") -> DataFrame:
    """Left-join products to their image rows.

    The image id column becomes ``Image``; other image columns whose names clash
    with product columns get ``suffix``. A product without images appears once
    with NULL image columns; NULL keys never match.
    """
    plain = [c for c in images.columns if c != image_id and c not in products.columns]
    clashing = [c for c in images.columns if c != image_id and c in products.columns]
    renamed = images.select(
        F.col(image_id).alias("Image"), *plain, *[F.col(c).alias(c + suffix) for c in clashing])
    key = image_key + suffix if image_key in clashing else image_key
    joined = products.join(renamed, products[product_key] == renamed[key], "left")
    return joined.select(*[products[c] for c in products.columns], *[renamed[c] for c in renamed.columns])


def listings_without_images(clean: DataFrame, images: DataFrame) -> DataFrame:
    """Distinct clean listing ids that no image row names."""
    named = images.select(F.col("product_id").alias("id"))
    return clean.select("id").distinct().join(named, "id", "left_anti")


def orphan_images(images: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct (image id, product_id) pairs whose listing is not in the raw export.

    reason is 'no_product' for a NULL product_id and 'unknown_product' for an id
    that no listing row has, dropped rows included.
    """
    pairs = images.select("id", "product_id").distinct()
    known = listings.select(F.col("id").alias("product_id")).distinct().withColumn("_known", F.lit(True))
    return (
        pairs.join(known, "product_id", "left")
        .filter(F.col("_known").isNull())
        .select("id", "product_id",
                F.when(F.col("product_id").isNull(), "no_product").otherwise("unknown_product").alias("reason"))
    )


def class_balance(training: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Training rows per dictionary label; 0 for a root without labelled photos."""
    counts = training.groupBy("labels").agg(F.count(F.lit(1)).alias("rows"))
    return (
        dictionary.join(counts, "labels", "left")
        .select("labels", "root_category", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )


def dataset_summary(training: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row: samples, classes (dictionary size) and labelled_classes.

    Both inputs are stacked and aggregated once, so no join of single-row
    frames is needed.
    """
    stacked = (
        training.select("labels", F.lit(1).alias("_train"), F.lit(0).alias("_dict"))
        .unionByName(dictionary.select("labels", F.lit(0).alias("_train"), F.lit(1).alias("_dict")))
    )
    return stacked.agg(
        F.coalesce(F.sum("_train"), F.lit(0)).cast("long").alias("samples"),
        F.coalesce(F.sum("_dict"), F.lit(0)).cast("int").alias("classes"),
        F.count_distinct(F.when(F.col("_train") == 1, F.col("labels"))).cast("int").alias("labelled_classes"),
    )


def approx_listings_per_category(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct listing ids per root category (HyperLogLog++ sketch)."""
    return (
        clean.groupBy(root_category("category").alias("root_category"))
        .agg(F.approx_count_distinct("id", rsd=relative_error).cast("double").alias("approx_listings"))
    )
