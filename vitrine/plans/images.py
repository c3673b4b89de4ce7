"""Photo-folder jobs over the ``image_files`` table, with reference SQL where
the result does not depend on decoding pixels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import images as I
from vitrine.operators.camera import letterbox_photos
from vitrine.plans import _sql
from vitrine.plans.listings import training
from vitrine.session import scratch_path
from vitrine.sources import sinks
from vitrine.sources.tables import read_table

SEED = 42


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The photo folder table."""
    return read_table(spark, data_dir, "image_files")


_EXTENSIONS = ", ".join(f"'{e}'" for e in I.IMAGE_EXTENSIONS)
QUALIFYING_SQL = f"""
SELECT path, file_name, regexp_extract(file_name, '(?s)^(.*)\\.[^.]*$', 1) AS image_id, length FROM (
  SELECT path, length, regexp_extract(path, '[^/]*$') AS file_name FROM image_files)
WHERE NOT starts_with(file_name, '.') AND contains(file_name, '.')
  AND lower(regexp_extract(file_name, '[^.]*$')) IN ({_EXTENSIONS})
"""

SCAN_IMAGE_FOLDER_SQL = QUALIFYING_SQL


def scan_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo files with an allowed extension, hidden files skipped."""
    return I.scan_image_files(files(spark, data_dir)).select("path", "file_name", "image_id", "length")


FIRST_IMAGE_FILE_SQL = f"SELECT path, file_name FROM ({QUALIFYING_SQL}) ORDER BY file_name, path LIMIT 1"


def first_image_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first photo file by name, as a single-image preview picks it."""
    return I.first_image_file(files(spark, data_dir))


ATTACH_IMAGE_FILES_SQL = f"""
SELECT t."Image", t.labels, f.path, f.length
FROM ({_sql.TRAINING_ROWS}) t JOIN ({QUALIFYING_SQL}) f ON f.image_id = t."Image"
"""


def attach_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row with its photo file, as the training loader fetches it."""
    return I.attach_image_files(training(spark, data_dir).select("Image", "labels"), files(spark, data_dir))


TRAINING_IMAGES_MISSING_SQL = f"""
SELECT "Image", CAST(count(*) AS BIGINT) AS rows FROM ({_sql.TRAINING_ROWS}) t
WHERE NOT EXISTS (SELECT 1 FROM ({QUALIFYING_SQL}) f WHERE f.image_id = t."Image")
GROUP BY "Image"
"""


def training_images_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training images with no file, which would stop the training loader."""
    return I.training_images_missing(training(spark, data_dir).select("Image", "labels"), files(spark, data_dir))


def decode_images_rgb(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every decodable photo as an 8-bit RGB raster, written to the decoded image table."""
    path = f"{(out_dir or scratch_path(spark, 'decoded_images')).rstrip('/')}/decoded_images"
    return sinks.replace_table(I.decode_images(files(spark, data_dir)), path)


def unreadable_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo files that cannot be cleaned, with the reason."""
    return I.unreadable_images(files(spark, data_dir))


def letterbox_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and position of each photo letterboxed onto a 256-pixel square."""
    return I.letterbox_geometry(files(spark, data_dir))


def clean_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every photo as a 256-pixel RGB square letterboxed on black, under its file name.

    Written to the cleaned-image table ``(path, image_id, file_name, height,
    width, data)`` under ``out_dir``, replacing the previous one.
    """
    path = f"{(out_dir or scratch_path(spark, 'cleaned_images')).rstrip('/')}/cleaned_images"
    return sinks.replace_table(I.clean_images(files(spark, data_dir)), path)


def resize_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every photo resized to 256 x 256, aspect ratio ignored."""
    return I.resize_exact(files(spark, data_dir))


def resize_center_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every photo scaled to a 256 short side and centre-cropped to 224 x 224."""
    return I.resize_center_crop(files(spark, data_dir))


def random_flip(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every photo mirrored at random with probability one half."""
    return I.random_flip(files(spark, data_dir), seed)


def random_rotation(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every photo rotated by a seeded angle within ten degrees either way."""
    return I.random_rotation(files(spark, data_dir), seed)


def normalize_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every photo as a normalised float tensor in channel, row, column order."""
    return I.normalize_tensors(files(spark, data_dir))


def preprocess_images(spark: SparkSession, data_dir: str, preset: str = "inference") -> DataFrame:
    """Every photo as a model-ready tensor by a named preset (train, inference, query)."""
    return I.preprocess_images(files(spark, data_dir), preset, SEED)


def preprocess_images_all_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three presets side by side, one row per photo and preset."""
    frames = [I.preprocess_images(files(spark, data_dir), p, SEED) for p in I.PRESETS]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    values = F.aggregate("shape", F.lit(1), lambda total, side: total * side)
    return out.select("path", "image_id", "preset", "shape", values.alias("values"))


DUPLICATE_PHOTO_FILES_SQL = f"""
WITH h AS (SELECT sha256(f.content) AS content_sha256, q.path, q.file_name
           FROM ({QUALIFYING_SQL}) q JOIN image_files f USING (path))
SELECT content_sha256, path, file_name, count(*) OVER (PARTITION BY content_sha256) AS copies
FROM h QUALIFY copies > 1
"""


def duplicate_photo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo files that are byte-for-byte copies of another file, which cleaning would repeat."""
    return I.duplicate_photo_files(files(spark, data_dir))


def cleaned_photo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned 256-pixel square as PNG file bytes under its original file name."""
    return I.cleaned_photo_files(files(spark, data_dir))


def clean_camera_photos(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every photo that phones uploaded as a 256-pixel RGB square letterboxed on black.

    The table ``camera_photos`` under ``out_dir`` keeps the squares under their
    original file names, and in its partition ``outcome=failed`` the files that failed with their reason.
    """
    path = f"{(out_dir or scratch_path(spark, 'camera-photos')).rstrip('/')}/camera_photos"
    squares = letterbox_photos(read_table(spark, data_dir, "camera_photos"))
    table = sinks.replace_table(squares.withColumn("outcome", F.when(F.col("reason").isNull(), "cleaned").otherwise("failed")), path, ["outcome"])
    return table.filter("outcome = 'cleaned'").select("path", "image_id", "width", "height", "data")
