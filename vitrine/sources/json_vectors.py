"""JSON vector files: each file holds one object mapping image ids to vectors.

Writing groups the rows into shards of bounded size (one JSON object per
shard, one shard per folder) so no single object grows with the table; reading
parses each file whole, one task per file.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.embeddings import unwrap_key

VECTOR_MAP = "map<string,array<float>>"


def write_vector_json(df: DataFrame, path: str, key: str = "image_id", vec: str = "embedding",
                      rows_per_file: int = 5000, mode: str = "overwrite") -> int:
    """Write ``(key, vec)`` rows as JSON object files under ``path``; returns the file count."""
    n = df.count()
    files = max(1, math.ceil(n / rows_per_file))
    objects = (
        df.select(F.col(key).alias("k"), F.col(vec).alias("v"))
        .withColumn("shard", F.pmod(F.xxhash64("k"), F.lit(files)))
        .groupBy("shard")
        .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("k", "v")))).alias("value"))
    )
    objects.write.mode(mode).partitionBy("shard").text(path)
    return files


def read_vector_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON object files as ``(image_id, embedding)``; legacy ``('id',)`` keys are unwrapped."""
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.explode(F.from_json("value", VECTOR_MAP)).alias("key", "embedding"))
    return entries.select(unwrap_key("key").alias("image_id"), "embedding")
