"""Photos as phones upload them: JPEG, PNG and GIF bytes in a table, made into letterboxed squares.

Spark's ``image`` source decodes all three formats in the JVM, but reads files
only. The bytes are therefore written out as files first, in folders named like
the photos, which the source hands back as columns. Decoded pixels go to the
task's Python worker and leave it as small squares; they are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import kernels as K
from vitrine.operators.images import CLEAN_SIZE, scan_image_files, spread_photos
from vitrine.session import scratch_path, ship_package

_SQUARES = "path string, width int, height int, data binary, reason string"


WHOLE = "whole"


def damage(content: bytes | None) -> str | None:
    """Why a file cannot be a whole photo, judging by how it starts and ends; None if it can.

    Decoders fill up a JPEG that breaks off with grey, so its end mark is looked for here.
    """
    if not content:
        return "empty"
    if content.startswith(b"\xff\xd8\xff"):
        # An embedded preview has an end mark too, but before the photo's own scan.
        whole = content.rfind(b"\xff\xd9") > content.rfind(b"\xff\xda") > 0
    elif content.startswith(b"\x89PNG\r\n\x1a\n"):
        whole = b"IEND" in content[-64:]
    elif content.startswith((b"GIF87a", b"GIF89a")):
        whole = content.rstrip(b"\0").endswith(b";")
    else:
        return "unknown_format"
    return None if whole else "truncated"


def _letterbox(size: int):
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, reason, height, width, channels, data in zip(*batch.columns):
                path, reason, h, w, c = path.as_py(), reason.as_py(), height.as_py(), width.as_py(), channels.as_py()
                if reason != WHOLE:
                    rows.append((path, None, None, None, reason))
                elif h is None or h < 1 or w < 1 or c not in (1, 3, 4):
                    rows.append((path, None, None, None, "undecodable"))
                elif min(K.letterbox_size(w, h, size)[:2]) < 1:
                    rows.append((path, w, h, None, "zero_side"))
                else:
                    pixels = np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(h, w, c)
                    rgb = np.repeat(pixels, 3, axis=2) if c == 1 else pixels[..., 2::-1]  # colours come as B, G, R and alpha
                    rows.append((path, w, h, K.letterbox(rgb, size).tobytes(), None))
            types = (pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.string())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                                  names=["path", "width", "height", "data", "reason"])
    return kernel


def letterbox_photos(files: DataFrame, size: int = CLEAN_SIZE) -> DataFrame:
    """Each qualifying file as ``(path, image_id, file_name, width, height, data, reason)``.

    ``files`` has ``path`` and ``content``. ``data`` is a ``size`` x ``size``
    square of R, G, B bytes, row by row from the top, with the photo
    letterboxed on black; ``width`` and ``height`` are the original's. The format is
    read from the bytes; grey is copied to all channels, alpha is dropped and orientation tags are ignored.
    Files that fail have no ``data`` but a ``reason``: 'empty',
    'unknown_format', 'truncated', 'undecodable' or 'zero_side'. Repeated rows give a result each.
    """
    spark = files.sparkSession
    ship_package(spark)

    @F.arrow_udf("string")
    def judge(contents: pa.Array) -> pa.Array:
        return pa.array([damage(c.as_py()) or WHOLE for c in contents], pa.string())
    if scan_image_files(files).select("path").isEmpty():
        return spark.createDataFrame([], "path string, image_id string, file_name string, width int, height int, data binary, reason string")
    staged = scratch_path(spark, "photo-files")
    # Of a file that cannot be decoded, only the name and the reason are kept.
    (spread_photos(scan_image_files(files).select("path", "file_name", "content")).withColumn("reason", judge("content"))
     .select("reason", F.regexp_extract("path", "(?s)^.*/", 0).alias("folder"), "file_name",
             F.when(F.col("reason") == WHOLE, F.col("content").cast("string")).otherwise("-").alias("value"))
     .write.option("maxRecordsPerFile", 1).partitionBy("reason", "folder", "file_name").text(staged))  # repeated rows share a folder
    schema = "image struct<origin: string, height: int, width: int, nChannels: int, mode: int, data: binary>, reason string, folder string, file_name string"
    decoded = spark.read.format("image").schema(schema).option("dropInvalid", False).load(staged)
    squares = decoded.select(F.concat(F.coalesce("folder", F.lit("")), "file_name").alias("path"), "reason", "image.height", "image.width",
                             "image.nChannels", "image.data").mapInArrow(_letterbox(size), _SQUARES)
    return scan_image_files(squares).select("path", "image_id", "file_name", "width", "height", "data", "reason")
