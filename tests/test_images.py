"""Photo decoding, geometry, resizing and augmentation."""

from __future__ import annotations

import glob
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import data_dir, assert_matches_sql
from vitrine.operators import images as I
from vitrine.plans import images as P
from vitrine.sources import sinks

SQL_JOBS = [
    (P.scan_image_folder, P.SCAN_IMAGE_FOLDER_SQL),
    (P.first_image_file, P.FIRST_IMAGE_FILE_SQL),
    (P.attach_image_files, P.ATTACH_IMAGE_FILES_SQL),
    (P.training_images_missing, P.TRAINING_IMAGES_MISSING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_matches_sql(spark, job, sql, scale)


# ---------------------------------------------------------------- a small PNG writer for the tests


def _filter_rows(raw: np.ndarray, bpp: int, kind: int) -> bytes:
    out = bytearray()
    prev = np.zeros(raw.shape[1], dtype=np.int64)
    for row in raw.astype(np.int64):
        left = np.concatenate([np.zeros(bpp, dtype=np.int64), row[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, dtype=np.int64), prev[:-bpp]])
        if kind == 0:
            f = row
        elif kind == 1:
            f = row - left
        elif kind == 2:
            f = row - prev
        elif kind == 3:
            f = row - (left + prev) // 2
        else:
            p = left + prev - upleft
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            f = row - pred
        out += bytes([kind]) + bytes((f % 256).astype(np.uint8))
        prev = row
    return bytes(out)


def _bmp(rgb: np.ndarray, top_down: bool = False) -> bytes:
    h, w, _ = rgb.shape
    stride = (w * 3 + 3) // 4 * 4
    rows = rgb[:, :, ::-1] if top_down else rgb[::-1, :, ::-1]
    pixels = b"".join(r.tobytes() + b"\0" * (stride - w * 3) for r in rows)
    header = struct.pack("<2sIHHI", b"BM", 54 + len(pixels), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, -h if top_down else h, 1, 24, 0, len(pixels), 0, 0, 0, 0)
    return header + info + pixels


def test_scan_rules(spark):
    paths = ["/d/A.PNG", "/d/.hidden.png", "/d/notes.txt", "/d/b.JPeG", "/d/noext", "/d/x.tiff", "/d/c.d.gif"]
    df = spark.createDataFrame([(p, None, 0, b"") for p in paths], "path string, modification_time timestamp, "
                                                                       "length long, content binary")
    got = sorted((r.file_name, r.image_id) for r in I.scan_image_files(df).collect())
    assert got == [("A.PNG", "A"), ("b.JPeG", "b"), ("c.d.gif", "c.d")]


def test_decoded_rows_and_rejects_partition_the_qualifying_files(spark):
    d = data_dir("sf0.01")
    qualifying = {r.path for r in P.scan_image_folder(spark, d).collect()}
    geometry = {r.path for r in P.letterbox_geometry(spark, d).collect()}
    rejects = {r.path: r.reason for r in P.unreadable_images(spark, d).collect()}
    assert geometry | set(rejects) == qualifying and not geometry & set(rejects)
    decoded = P.decode_images_rgb(spark, d).collect()
    assert all(len(r.data) == r.height * r.width * 3 for r in decoded)
    assert {r.path for r in decoded} == geometry | {p for p, why in rejects.items() if why == "zero_side"}


def test_random_flip(spark):
    d = data_dir("sf0.01")
    plain = {r.path: r for r in P.decode_images_rgb(spark, d).collect()}
    flips = P.random_flip(spark, d).collect()
    n = len(flips)
    flipped = sum(r.flipped for r in flips)
    assert abs(flipped - n / 2) <= 1.5 * n ** 0.5
    for r in flips[:50]:
        src = I.raster_of(plain[r.path].asDict())
        out = np.frombuffer(r.data, dtype=np.uint8).reshape(r.height, r.width, 3)
        assert np.array_equal(out, src[:, ::-1] if r.flipped else src)
    again = {r.path: r.flipped for r in P.random_flip(spark, d).collect()}
    assert again == {r.path: r.flipped for r in flips}


def _bmp_indexed(idx: np.ndarray, palette: np.ndarray) -> bytes:
    h, w = idx.shape
    stride = (w + 3) // 4 * 4
    pixels = b"".join(r.tobytes() + b"\0" * (stride - w) for r in idx[::-1])
    table = np.concatenate([palette[:, ::-1], np.zeros((len(palette), 1), dtype=np.uint8)], axis=1).tobytes()
    offset = 54 + len(table)
    header = struct.pack("<2sIHHI", b"BM", offset + len(pixels), 0, 0, offset)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 8, 0, len(pixels), 0, 0, len(palette), 0)
    return header + info + table + pixels


def test_large_photo_tables_are_cut_into_more_tasks(spark):
    files = spark.range(0, 5 * I.PHOTOS_PER_TASK * 4, 1, 4).select(F.col("id").cast("string").alias("path"))
    spread = I.spread_photos(files)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20 * I.PHOTOS_PER_TASK and max(sizes) < 1.2 * I.PHOTOS_PER_TASK


def test_photo_tables_have_small_row_groups(spark, workdir):
    photos = spark.range(0, 1000, 1, 1).select("id", F.lit(b"pixels").alias("data"))
    assert sinks.replace_table(photos, f"{workdir}/photos").count() == 1000
    [file] = glob.glob(f"{workdir}/photos/*.parquet")
    groups = pq.ParquetFile(file).metadata
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= sinks.PHOTO_ROWS


def test_rows_already_grouped_by_their_key_are_spread_too(spark):
    rows = spark.createDataFrame([(i, b"made-up bytes") for i in range(400)], "request_id long, image binary")
    uploads = rows.dropDuplicates(["request_id"])
    spread = I.spread_photos(uploads, "request_id").mapInArrow(lambda batches: batches, "request_id long, image binary")
    tasks = spread.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 400 and len(tasks) >= 4
