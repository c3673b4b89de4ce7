"""Listing jobs: cleaning, quarantine, merging re-exports, labels and the
training table, with the reference SQL that states what each returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import history as HI
from vitrine.operators import labels as L
from vitrine.operators import listings as C
from vitrine.operators import sampling as S
from vitrine.operators.standards import standardise
from vitrine.plans import _sql
from vitrine.session import scratch_path
from vitrine.sources import sinks
from vitrine.sources.csv import HEADER, POSITION, read_csv, read_csv_files, write_csv
from vitrine.sources.tables import LISTINGS, read_table

SEED = 42

# ---------------------------------------------------------------- building blocks


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listing export."""
    return read_table(spark, data_dir, "listings")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listing rows, computed from the raw export."""
    return C.clean_listings(raw_listings(spark, data_dir))


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category dictionary of the clean listings."""
    return L.category_dictionary(cleaned(spark, data_dir))


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their provenance: (listing_row_idx, image_row_idx, Image, labels)."""
    clean = cleaned(spark, data_dir)
    return L.training_rows(clean, L.category_dictionary(clean), read_table(spark, data_dir, "product_images"))


TRAINING_ORDER = ["listing_row_idx", "image_row_idx"]

# ---------------------------------------------------------------- jobs

CLEAN_LISTINGS_SQL = _sql.CLEAN_LISTINGS


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{(out_dir or scratch_path(spark, name)).rstrip('/')}/{name}"


def clean_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop incomplete rows and rows whose price is not a number; price becomes a double.

    Writes the clean listings table under ``out_dir``, replacing the previous one.
    """
    return sinks.replace_table(cleaned(spark, data_dir), _out(spark, out_dir, "clean_listings"))


def exported_listings(exports: DataFrame) -> DataFrame:
    """Clean rows of raw CSV exports ``(file_name, content)``, each with the name of its file."""
    return C.clean_exports(read_csv_files(exports), HEADER, ("file_name",))


def ingest_listing_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All raw CSV exports of the site as one clean listing table, whatever columns each file has and in what order.

    Writes the table under ``out_dir``, replacing the previous one.
    """
    rows = exported_listings(read_table(spark, data_dir, "listing_exports")).select(
        "file_name", "id", "product_name", "category", "product_description", "price", "location")
    return sinks.replace_table(rows, _out(spark, out_dir, "exported_listings"))


def standardise_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean listings with categories and locations in their standard form, written as a table that replaces the previous one."""
    return sinks.replace_table(standardise(cleaned(spark, data_dir)), _out(spark, out_dir, "standard_listings"))


def update_listing_history(exports: DataFrame, table: str) -> DataFrame:
    """Add raw exports ``(file_name, exported_at, content)`` to the listing history at ``table`` and return it.

    ``table`` keeps what each export said about each listing (``observations``)
    and the versions that follow from it (``versions``); both gain a snapshot. Exports may arrive in any order, late or twice: the versions of
    all listings that they name are worked out anew.
    """
    spark = exports.sparkSession
    records = C.clean_exports(read_csv_files(exports), HEADER, ("file_name", HEADER, POSITION)).withColumnRenamed(POSITION, "position")
    times = exports.select("file_name", "exported_at").distinct()
    arrived = HI.observed(records.join(times, "file_name"), HEADER).checkpoint()
    before = sinks.read_current(spark, f"{table}/observations")
    merged = arrived if before is None else HI.latest(before.unionByName(arrived))
    observations = sinks.write_snapshot(merged, f"{table}/observations")
    history = HI.update_history(sinks.read_current(spark, f"{table}/versions"), observations, arrived)
    return sinks.write_snapshot(history, f"{table}/versions")


REJECTED_LISTINGS_SQL = f"""
SELECT row_idx, reason FROM (
  SELECT row_idx, CASE
    {' '.join(f"WHEN {_sql.missing(c)} THEN 'missing_{c}'" for c in _sql.REQUIRED)}
    WHEN price_value IS NULL THEN 'bad_price' END AS reason
  FROM ({_sql.CLASSIFIED_LISTINGS}))
WHERE reason IS NOT NULL
"""


def rejected_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows cleaning drops, with the first reason each fails, written to a quarantine table."""
    return sinks.replace_table(C.rejected_listings(raw_listings(spark, data_dir)),
                               _out(spark, out_dir, "rejected_listings"))


UPSERT_CLEAN_LISTINGS_SQL = f"""
SELECT row_idx, id, product_name, category, product_description, price, location
FROM ({_sql.CLEAN_LISTINGS})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_idx DESC) = 1
"""


def upsert_clean_listings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the clean rows into the listing table keyed by id; the latest export row wins.

    The table at ``table`` (default: a fresh one) gains a new snapshot; applying
    the same rows again leaves its content unchanged.
    """
    root = table or _out(spark, None, "listing_table")
    merged = C.upsert_listings(sinks.read_current(spark, root), cleaned(spark, data_dir))
    return sinks.write_snapshot(merged, root).select(*C.CLEAN_COLUMNS)


CATEGORY_DICTIONARY_SQL = _sql.DICTIONARY


def category_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Root categories numbered from 0 in order of first appearance, stored for decoding at inference."""
    return sinks.replace_table(dictionary(spark, data_dir), _out(spark, out_dir, "category_dictionary"))


LABEL_LISTINGS_SQL = f'SELECT "Image", labels FROM ({_sql.TRAINING_ROWS})'


TRAINING_SCHEMA = "Image string, labels int"


def label_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each photo of a clean listing with the listing's root-category label.

    Writes the training table as headed CSV, replacing the old one, with the
    label dictionary beside it, and returns the table as written.
    """
    clean = cleaned(spark, data_dir)
    dic = L.category_dictionary(clean)
    rows = L.label_listings(clean, dic, read_table(spark, data_dir, "product_images"))
    path = _out(spark, out_dir, "training_table")
    sinks.write_training_csv(rows, dic, path)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("Image", T.StringType()), T.StructField("labels", T.IntegerType())])
    return read_csv(spark, f"{path}/training", schema)


LABEL_LISTINGS_POSITIONAL_SQL = f"""
WITH c AS (
  SELECT c.row_idx, d.labels, row_number() OVER (ORDER BY c.row_idx) AS pos
  FROM ({_sql.CLEAN_LISTINGS}) c JOIN ({_sql.DICTIONARY}) d ON d.root_category = {_sql.root('c.category')}),
i AS (SELECT id, row_number() OVER (ORDER BY row_idx) AS pos FROM product_images)
SELECT c.row_idx, i.id AS "Image", c.labels FROM c LEFT JOIN i ON c.pos = i.pos
"""


def label_listings_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal positional pairing: clean listing i gets image row i's id."""
    clean = cleaned(spark, data_dir)
    return L.label_listings_positional(clean, L.category_dictionary(clean),
                                       read_table(spark, data_dir, "product_images"))


CLASS_BALANCE_SQL = f"""
SELECT d.labels, d.root_category, CAST(count(t.labels) AS BIGINT) AS rows
FROM ({_sql.DICTIONARY}) d LEFT JOIN ({_sql.TRAINING_ROWS}) t ON t.labels = d.labels
GROUP BY d.labels, d.root_category
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per label, zero for roots without labelled photos."""
    clean = cleaned(spark, data_dir)
    dic = L.category_dictionary(clean)
    rows = L.label_listings(clean, dic, read_table(spark, data_dir, "product_images"))
    return L.class_balance(rows, dic)


DATASET_SUMMARY_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({_sql.TRAINING_ROWS})) AS samples,
       (SELECT CAST(count(*) AS INTEGER) FROM ({_sql.DICTIONARY})) AS classes,
       (SELECT CAST(count(DISTINCT labels) AS INTEGER) FROM ({_sql.TRAINING_ROWS})) AS labelled_classes
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples, classes and labelled classes of the training set."""
    clean = cleaned(spark, data_dir)
    dic = L.category_dictionary(clean)
    rows = L.label_listings(clean, dic, read_table(spark, data_dir, "product_images"))
    return L.dataset_summary(rows, dic)


MERGE_LISTING_IMAGES_SQL = f"""
SELECT c.row_idx, c.id, c.product_name, c.category, c.product_description, c.price, c.location,
       i.id AS "Image", i.product_id, i.created_at, i.row_idx AS row_idx_img
FROM ({_sql.CLEAN_LISTINGS}) c LEFT JOIN product_images i ON i.product_id = c.id
"""


def merge_listing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings left-joined to their photo rows."""
    return L.merge_images(cleaned(spark, data_dir), read_table(spark, data_dir, "product_images"))


LISTINGS_WITHOUT_IMAGES_SQL = f"""
SELECT DISTINCT id FROM ({_sql.CLEAN_LISTINGS}) c
WHERE NOT EXISTS (SELECT 1 FROM product_images i WHERE i.product_id = c.id)
"""


def listings_without_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listing ids no photo row names; they cannot enter training."""
    return L.listings_without_images(cleaned(spark, data_dir), read_table(spark, data_dir, "product_images"))


ORPHAN_IMAGES_SQL = """
SELECT DISTINCT id, product_id,
       CASE WHEN product_id IS NULL THEN 'no_product' ELSE 'unknown_product' END AS reason
FROM product_images i
WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = i.product_id)
"""


def orphan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo rows whose listing is missing from the raw export."""
    return L.orphan_images(read_table(spark, data_dir, "product_images"), raw_listings(spark, data_dir))


def approx_listings_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings per root category, estimated with a HyperLogLog++ sketch."""
    return L.approx_listings_per_category(cleaned(spark, data_dir))


FIRST_TRAINING_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY listing_row_idx, image_row_idx) - 1 AS INTEGER) AS pos, "Image", labels
FROM ({_sql.TRAINING_ROWS}) ORDER BY listing_row_idx, image_row_idx LIMIT 5
"""


def first_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five training rows in build order, for inspection."""
    return S.first_rows(training(spark, data_dir), TRAINING_ORDER, 5).select("pos", "Image", "labels")


ROW_AT_SQL = f"""
SELECT pos, "Image", labels FROM (
  SELECT CAST(row_number() OVER (ORDER BY listing_row_idx, image_row_idx) - 1 AS INTEGER) AS pos, "Image", labels
  FROM ({_sql.TRAINING_ROWS}))
WHERE pos = 111
"""


def row_at(spark: SparkSession, data_dir: str, index: int = 111) -> DataFrame:
    """The training row at ``index`` in build order; no row when out of range."""
    return S.row_at(training(spark, data_dir), TRAINING_ORDER, index).select(
        F.col("pos").cast("int"), "Image", "labels")


def sample_batch(spark: SparkSession, data_dir: str, size: int = 32, seed: int = SEED) -> DataFrame:
    """One seeded random batch of training rows, drawn without replacement."""
    return S.sample_rows(training(spark, data_dir), size, seed).select("Image", "labels")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Training rows split 60/20/20 within each label, written as one partition per split."""
    split = S.stratified_split(training(spark, data_dir), "labels", seed).select("Image", "labels", "split")
    return sinks.replace_table(split, _out(spark, out_dir, "splits"), ["split"]).select("Image", "labels", "split")


def random_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Training rows split 70/15/15 by exact counts, ignoring labels."""
    return S.random_split(training(spark, data_dir), seed).select("Image", "labels", "split")


def assign_batches(spark: SparkSession, data_dir: str, epochs: int = 10, batch_size: int = 32,
                   seed: int = SEED) -> DataFrame:
    """Training rows reshuffled into batches of 32 for each of ten epochs."""
    return S.assign_batches(training(spark, data_dir), epochs, batch_size, seed).select(
        "epoch", "batch_idx", "Image", "labels")


LISTINGS_CSV_ROUND_TRIP_SQL = "SELECT * FROM listings"


def listings_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the raw listings as headed CSV and read them back unchanged.

    ``out_dir`` defaults to a fresh folder under the session's shared root.
    """
    path = out_dir or scratch_path(spark, "listings-csv")
    write_csv(raw_listings(spark, data_dir), path)
    return read_csv(spark, path, LISTINGS)
