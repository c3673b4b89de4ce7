"""Schemas of the catalogue tables and a reader that applies them.

Every table is read with an explicit schema, so a drifted export fails loudly
instead of being silently re-typed, and only the columns a job selects are
read from Parquet (column pruning reaches the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("location", T.StringType()),
])

PRODUCT_IMAGES = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

EMBEDDING_STORE = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("image_key", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

TRAIN_EVENTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("batch_idx", T.IntegerType()),
    T.StructField("batch_rows", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("correct", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("query_image_id", T.StringType()),
    T.StructField("image", T.BinaryType()),
    T.StructField("text", T.StringType()),
])

HEAD_CHECKPOINTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("root_category", T.StringType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.FloatType()),
])

LISTING_EXPORTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

INTERACTIONS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("happened_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("listing_id", T.StringType()),
    T.StructField("action", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "product_images": PRODUCT_IMAGES,
    "image_files": IMAGE_FILES,
    "embedding_store": EMBEDDING_STORE,
    "train_events": TRAIN_EVENTS,
    "search_requests": SEARCH_REQUESTS,
    "head_checkpoints": HEAD_CHECKPOINTS,
    "listing_exports": LISTING_EXPORTS,
    "camera_photos": IMAGE_FILES,
    "interactions": INTERACTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Where catalogue table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read catalogue table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
