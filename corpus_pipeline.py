"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet below the shared checkpoint folder and read again, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_cnn, minhash, packing, quality_rules, secret_links
from vitrine.session import scratch_path
from vitrine.sources.tables import table_path


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of characters that belongs to a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _prefix(docs: DataFrame) -> str:
    """A beginning that no column of ``docs`` has, for columns of a stage's own."""
    prefix = "_"
    while any(column.startswith(prefix) for column in docs.columns):
        prefix += "_"
    return prefix


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    score = f"{_prefix(docs)}score"
    return byte_cnn.classify_documents(docs, labels, out=score).filter(f"{score}_good").select(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line rules accept, without the lines that fail."""
    return _counted(quality_rules.clean_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    doc_id, text_hash, group, alone = (_prefix(docs) + name for name in ("id", "hash", "group", "alone"))
    kept = minhash.near_duplicates(docs).filter("kept").select(
        F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash), F.col("group").alias(group)).distinct()
    same = docs["doc_id"].eqNullSafe(F.col(doc_id)) & F.xxhash64(docs["text"]).eqNullSafe(F.col(text_hash))
    # Rows that are there twice or share an id, or lack one, can be copies of each other; texts outside all groups only of themselves.
    single = F.when(F.col(group).isNull(), F.struct(doc_id, text_hash))
    return docs.join(kept, same).withColumn(alone, single).dropDuplicates([group, alone]).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    found = f"{_prefix(docs)}secrets"
    scanned = secret_links.scan_secrets(docs, out=found)
    return _counted(scanned.withColumn("text", F.coalesce(f"{found}.redacted", "text")).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: one row per piece of a document, with its bytes in ``content``.

    A sequence is its pieces' bytes in order of ``position``; the token that
    ends a document counts in ``n_tokens`` of its last piece and has no byte.
    """
    path = scratch_path(spark, "numbered")
    # Ids can be missing or repeated. The numbers are written down, so that both reads below agree on them.
    docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    packed = packing.pack_documents(numbered.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    content = F.substring(F.coalesce("text", F.lit("")).cast("binary"), F.col("start").cast("int") + 1, F.col("n_tokens"))
    return packed.join(numbered, "row").select(
        "sequence_id", "sequence_length", "position", "doc_id", "start", "n_tokens", content.alias("content"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``.

    Each stage's result is a Parquet table in a folder of its number, from 0,
    below ``out_dir`` (default: a fresh folder under the shared one).
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = out_dir or scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
