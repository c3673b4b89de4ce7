"""The training-data operators applied to whole tables with their production settings.

Each function reads ``<data_dir>/<table>.parquet`` and returns one row per row
of its table, unless it says otherwise.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import (backoff_lm, byte_bpe, byte_cnn, minhash, packing, pseudonyms, quality_rules, resampling, secret_links,
                         token_alignment, url_templates, vector_dedup)
from vitrine.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
PSEUDONYM_KEY = "spark.vitrine.pseudonymKey"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_rules_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text figures of every document and whether line-first cleaning keeps it."""
    return quality_rules.document_quality(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_templates.judge_urls(_table(spark, data_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.98 or more within its label."""
    return vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece of a document."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms.

    The key comes from the session's ``spark.vitrine.pseudonymKey``. Without
    one, each run draws its own, and pseudonyms link within the run only.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(16)
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``tokenizer_dir`` holds the rank file; the default is the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return byte_bpe.token_digests(_table(spark, data_dir, "documents"), ranks)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the byte-level network, trained on the labelled ones."""
    return byte_cnn.document_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document when those that share 80 % of their word pairs are linked."""
    found = minhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under unigrams and under the backoff model."""
    return backoff_lm.score_documents(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_links.document_secrets(_table(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of all documents that is most like the benchmark's texts, drawn by importance; the others have no rank."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary line up in every document.

    ``tokenizer_dir`` holds both files; the default is the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as byte_level, \
            open(os.path.join(folder, PIECE_MODEL_FILE), "rb") as piece_model:
        return token_alignment.align_documents(_table(spark, data_dir, "documents"), byte_level.read(), piece_model.read())
