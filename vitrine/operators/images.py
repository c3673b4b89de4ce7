"""Photo jobs: scanning the photo folder, decoding, letterboxing, resizing,
augmenting and normalising.

Each job is one ``mapInPandas`` pass that decodes a file's bytes and applies
its whole chain of NumPy kernels, so decoded pixels never cross the JVM/Python
boundary twice and are never shuffled. File selection and every random choice
(flip, rotation angle) are plain Spark expressions evaluated before the pass:
the random draws are seeded hashes of the file path, independent of
partitioning. Keep ``spark.sql.execution.arrow.maxRecordsPerBatch`` small for
these jobs; one decoded photo can be hundreds of kilobytes.
"""

from __future__ import annotations

import math
from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.functions.random import seeded_uniform
from vitrine.operators import kernels as K
from vitrine.operators.codecs import ImageDecodeError, decode_image, encode_png
from vitrine.session import default_parallelism, ship_package, shuffle_partitions

# File extensions the photo cleaner accepts (lower-cased).
IMAGE_EXTENSIONS = ("png", "jpg", "jpeg", "bmp", "gif")
CLEAN_SIZE = 256
CROP_SIZE = 224
MAX_ROTATION = 10.0
OUTPUT_BYTES = 16 << 20  # of pixels or tensors in one Arrow batch that leaves a photo pass
PHOTOS_PER_TASK = 2000

RASTER_FIELDS = [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
                 T.StructField("data", T.BinaryType())]
TENSOR_FIELDS = [T.StructField("shape", T.ArrayType(T.IntegerType())),
                 T.StructField("tensor", T.ArrayType(T.FloatType()))]


# ---------------------------------------------------------------- selection


def file_name(path: str = "path") -> F.Column:
    """The part of a path after its last '/'."""
    return F.substring_index(F.col(path), "/", -1)


def scan_image_files(files: DataFrame, extensions=IMAGE_EXTENSIONS) -> DataFrame:
    """Qualifying photo files with ``file_name`` and ``image_id`` (the name without its extension).

    A file qualifies when its name does not start with '.' and its extension,
    lower-cased, is allowed. Content is not inspected here. Other columns are
    kept, so the bytes can flow on to decoding.
    """
    name = file_name()
    ext = F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))
    qualifies = ~name.startswith(".") & ext.isin(*extensions)
    return (files.filter(qualifies)
            .withColumn("file_name", name)
            .withColumn("image_id", F.regexp_extract(name, r"(?s)^(.*)\.[^.]*$", 1)))


def image_path(folder: str, image_id: Column | str, extension: str = "jpg") -> F.Column:
    """The photo file path for an image id: ``<folder>/<id>.<extension>``."""
    ident = F.col(image_id) if isinstance(image_id, str) else image_id
    return F.concat(F.lit(folder.rstrip("/") + "/"), ident, F.lit("." + extension))


def read_photo_folder(spark, folder: str) -> DataFrame:
    """Read a folder of photo files with Spark's ``binaryFile`` source.

    Returns the photo-folder schema ``(path, modification_time, length,
    content)``. Spark skips names starting with '_' or '.'.
    """
    return (spark.read.format("binaryFile").load(folder)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


# ---------------------------------------------------------------- the per-file pass


def map_photos(files: DataFrame, out_fields: list[T.StructField], transform: Callable,
               keep: list[str]) -> DataFrame:
    """Decode ``content`` of each row and emit ``transform(raster, row, error)``.

    ``transform`` returns a dict of ``out_fields`` values, or None to emit no
    row; ``keep`` columns are copied through. ``raster`` is None and ``error``
    the decoding failure for files that do not decode. Runs as ``mapInArrow``:
    float tensors leave the worker as one flat buffer per batch, not as Python
    lists.
    """
    ship_package(files.sparkSession)
    schema = T.StructType([files.schema[c] for c in keep] + out_fields)
    names = [f.name for f in schema.fields]
    inputs = list(dict.fromkeys(keep + ["content"] + _extra_inputs(transform)))
    files = spread_photos(files)
    arrow_types = {f.name: to_arrow_type(f.dataType) for f in schema.fields}

    def emit(cols):
        return pa.RecordBatch.from_arrays([arrow_column(cols[n], arrow_types[n]) for n in names], names=names)

    def run(batches):
        for batch in batches:
            cols: dict[str, list] = {n: [] for n in names}
            held = 0
            for rec in batch.to_pylist():
                try:
                    raster, error = decode_image(rec["content"]), None
                except ImageDecodeError as exc:
                    raster, error = None, exc
                result = transform(raster, rec, error)
                if result is None:
                    continue
                for c in keep:
                    cols[c].append(rec[c])
                for f in out_fields:
                    cols[f.name].append(result[f.name])
                held += sum(map(_size, result.values()))
                if held >= OUTPUT_BYTES:
                    yield emit(cols)
                    cols, held = {n: [] for n in names}, 0
            if cols[names[0]]:
                yield emit(cols)

    return files.select(*inputs).mapInArrow(run, schema)


def _size(value) -> int:
    """Bytes that a result takes; small values count as one."""
    return value.nbytes if isinstance(value, np.ndarray) else len(value) if isinstance(value, (bytes, list)) else 1


def arrow_column(values: list, arrow_type: pa.DataType) -> pa.Array:
    """An Arrow column from Python values; lists of NumPy arrays become one flat buffer."""
    if pa.types.is_list(arrow_type) and values and all(isinstance(v, np.ndarray) for v in values):
        item = arrow_type.value_type.to_pandas_dtype()
        lengths = np.fromiter((v.size for v in values), dtype=np.int64, count=len(values))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        flat = np.concatenate([v.reshape(-1).astype(item, copy=False) for v in values])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=arrow_type.value_type))
    return pa.array(values, type=arrow_type)


def spread_photos(files: DataFrame, key: str = "path") -> DataFrame:
    """Spread photo rows over tasks of about ``PHOTOS_PER_TASK`` photos, and over all task slots.

    Decoding is CPU-bound, and a table of photo bytes can arrive as a handful
    of large row groups, which Spark never cuts, however many partitions it
    plans. A hash of the path keeps the spread deterministic. Partitioned by
    the key itself, rows that are already grouped by it would stay in as few
    tasks as their bytes call for.
    """
    spark = files.sparkSession
    tasks = math.ceil(files.count() / PHOTOS_PER_TASK)
    return files.repartition(max(tasks, default_parallelism(spark), shuffle_partitions(spark)), F.xxhash64(key))


def _extra_inputs(transform: Callable) -> list[str]:
    return list(getattr(transform, "inputs", []))


def _needs(*cols: str):
    def mark(fn):
        fn.inputs = cols
        return fn
    return mark


def _raster(img: np.ndarray) -> dict:
    return {"height": int(img.shape[0]), "width": int(img.shape[1]), "data": img.tobytes()}


def raster_of(rec: dict) -> np.ndarray:
    """The ``(height, width, 3)`` array of a decoded-image row."""
    return np.frombuffer(rec["data"], dtype=np.uint8).reshape(rec["height"], rec["width"], 3)


# ---------------------------------------------------------------- decoding and geometry


def _decoded(img, rec, error):
    return None if img is None else _raster(img)


def decode_images(files: DataFrame) -> DataFrame:
    """Decodable qualifying files as ``(path, image_id, height, width, data)``, RGB row-major."""
    return map_photos(scan_image_files(files), RASTER_FIELDS, _decoded, ["path", "image_id"])


PROBE_FIELDS = [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
                T.StructField("error", T.StringType())]


def _probe(img, rec, error):
    if img is None:
        return {"height": None, "width": None, "error": str(error)}
    return {"height": int(img.shape[0]), "width": int(img.shape[1]), "error": None}


def probe_images(files: DataFrame) -> DataFrame:
    """Every qualifying file with its decoded size, or the decoding error."""
    return map_photos(scan_image_files(files), PROBE_FIELDS, _probe, ["path", "image_id"])


def with_letterbox_geometry(sized: DataFrame, size: int = CLEAN_SIZE) -> DataFrame:
    """Add new_width, new_height, x_offset, y_offset of letterboxing onto a ``size`` square.

    r = size / max(width, height) and new sides floor(side * r), in double
    precision and in that order.
    """
    r = F.lit(float(size)) / F.greatest("width", "height")
    new_w = F.floor(F.col("width") * r).cast("int")
    new_h = F.floor(F.col("height") * r).cast("int")
    return (sized.withColumn("new_width", new_w).withColumn("new_height", new_h)
            .withColumn("x_offset", F.floor((F.lit(size) - F.col("new_width")) / 2).cast("int"))
            .withColumn("y_offset", F.floor((F.lit(size) - F.col("new_height")) / 2).cast("int")))


def letterbox_geometry(files: DataFrame, size: int = CLEAN_SIZE) -> DataFrame:
    """Size and position of each decodable photo letterboxed onto a ``size`` square."""
    geo = with_letterbox_geometry(probe_images(files).filter(F.col("error").isNull()), size)
    return geo.filter((F.col("new_width") >= 1) & (F.col("new_height") >= 1)).select(
        "path", "width", "height", "new_width", "new_height", "x_offset", "y_offset")


def unreadable_images(files: DataFrame, size: int = CLEAN_SIZE) -> DataFrame:
    """Qualifying files that cannot be cleaned: 'undecodable' or 'zero_side'."""
    geo = with_letterbox_geometry(probe_images(files), size)
    reason = (F.when(F.col("error").isNotNull(), "undecodable")
              .when((F.col("new_width") < 1) | (F.col("new_height") < 1), "zero_side"))
    return geo.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- cleaning and resizing


def _clean(size):
    def run(img, rec, error):
        if img is None:
            return None
        w, h = img.shape[1], img.shape[0]
        new_w, new_h, _, _ = K.letterbox_size(w, h, size)
        if new_w < 1 or new_h < 1:
            return None
        return _raster(K.letterbox(img, size))
    return run


def clean_images(files: DataFrame, size: int = CLEAN_SIZE) -> DataFrame:
    """Every qualifying photo as a ``size`` square RGB raster, letterboxed on black.

    Returns ``(path, image_id, file_name, height, width, data)``; files that
    fail to decode or would shrink to a zero side are skipped (see
    ``unreadable_images``).
    """
    return map_photos(scan_image_files(files), RASTER_FIELDS, _clean(size), ["path", "image_id", "file_name"])


def _clean_png(size):
    clean = _clean(size)

    def run(img, rec, error):
        raster = clean(img, rec, error)
        if raster is None:
            return None
        pixels = np.frombuffer(raster["data"], dtype=np.uint8).reshape(size, size, 3)
        return {"png": encode_png(pixels)}
    return run


def cleaned_photo_files(files: DataFrame, size: int = CLEAN_SIZE) -> DataFrame:
    """The cleaned squares as PNG file bytes under their original names: ``(path, file_name, png)``.

    The bytes are PNG whatever the name's extension, ready to be written out as
    image files; decoding reads the format from the bytes.
    """
    return map_photos(scan_image_files(files), [T.StructField("png", T.BinaryType())], _clean_png(size),
                      ["path", "file_name"])


def _resize_exact(size):
    def run(img, rec, error):
        return None if img is None else _raster(K.resize(img, size, size, "bilinear"))
    return run


def resize_exact(files: DataFrame, size: int = CLEAN_SIZE) -> DataFrame:
    """Decoded photos resized to ``size`` x ``size`` (bilinear, antialiased), aspect ignored."""
    return map_photos(scan_image_files(files), RASTER_FIELDS, _resize_exact(size), ["path", "image_id"])


def _resize_crop(short, crop):
    def run(img, rec, error):
        return None if img is None else _raster(K.resize_center_crop(img, short, crop))
    return run


def resize_center_crop(files: DataFrame, short: int = CLEAN_SIZE, crop: int = CROP_SIZE) -> DataFrame:
    """Short side scaled to ``short``, then the central ``crop`` square."""
    return map_photos(scan_image_files(files), RASTER_FIELDS, _resize_crop(short, crop), ["path", "image_id"])


# ---------------------------------------------------------------- augmentation


def flip_flag(seed: int, key: str = "path") -> F.Column:
    """True with probability one half, fixed by the seed and the key."""
    return seeded_uniform(seed, F.lit("flip"), F.col(key)) < F.lit(0.5)


def rotation_angle(seed: int, key: str = "path", max_degrees: float = MAX_ROTATION) -> F.Column:
    """A uniform angle in [-max_degrees, max_degrees), fixed by the seed and the key."""
    return (seeded_uniform(seed, F.lit("rotate"), F.col(key)) * 2.0 - 1.0) * F.lit(float(max_degrees))


@_needs("flipped")
def _flip(img, rec, error):
    if img is None:
        return None
    return {"flipped": bool(rec["flipped"]), **_raster(K.flip_horizontal(img) if rec["flipped"] else img)}


def random_flip(files: DataFrame, seed: int = 42) -> DataFrame:
    """Decoded photos mirrored left to right with probability 1/2: ``(path, flipped, height, width, data)``."""
    chosen = scan_image_files(files).withColumn("flipped", flip_flag(seed))
    fields = [T.StructField("flipped", T.BooleanType())] + RASTER_FIELDS
    return map_photos(chosen, fields, _flip, ["path"])


@_needs("angle")
def _rotate(img, rec, error):
    return None if img is None else {"angle": float(rec["angle"]), **_raster(K.rotate(img, rec["angle"]))}


def random_rotation(files: DataFrame, seed: int = 42, max_degrees: float = MAX_ROTATION) -> DataFrame:
    """Decoded photos rotated by a seeded angle within ``max_degrees``; same size, black fill."""
    chosen = scan_image_files(files).withColumn("angle", rotation_angle(seed, max_degrees=max_degrees))
    fields = [T.StructField("angle", T.DoubleType())] + RASTER_FIELDS
    return map_photos(chosen, fields, _rotate, ["path"])


# ---------------------------------------------------------------- tensors


def _tensor(arr: np.ndarray) -> dict:
    return {"shape": [int(s) for s in arr.shape], "tensor": arr.reshape(-1)}


def _normalise(img, rec, error):
    return None if img is None else _tensor(K.to_tensor(img))


def normalize_tensors(files: DataFrame) -> DataFrame:
    """Decoded photos as normalised float tensors ``(path, shape, tensor)`` in CHW order."""
    return map_photos(scan_image_files(files), TENSOR_FIELDS, _normalise, ["path"])


def preset_raster(img: np.ndarray, preset: str, rec: dict) -> np.ndarray:
    """Apply a named preparation preset to a decoded raster (before tensor conversion).

    - ``train``: letterbox to 256, then the row's random flip and rotation
    - ``inference``: resize to 256 x 256
    - ``query``: short side to 256, central 224 crop
    """
    if preset == "train":
        out = K.letterbox(img, CLEAN_SIZE)
        if rec.get("flipped"):
            out = K.flip_horizontal(out)
        return K.rotate(out, float(rec.get("angle") or 0.0))
    if preset == "inference":
        return K.resize(img, CLEAN_SIZE, CLEAN_SIZE, "bilinear")
    if preset == "query":
        return K.resize_center_crop(img, CLEAN_SIZE, CROP_SIZE)
    raise ValueError(f"unknown preset {preset!r}")


PRESETS = ("train", "inference", "query")


TENSOR_CODEC = "zstd"  # lossless
TENSOR_BYTES_FIELDS = [T.StructField("shape", T.ArrayType(T.IntegerType())),
                       T.StructField("tensor", T.BinaryType())]


def _preset(preset, as_bytes):
    @_needs("flipped", "angle")
    def run(img, rec, error):
        if img is None:
            return None
        if preset == "train" and min(K.letterbox_size(img.shape[1], img.shape[0], CLEAN_SIZE)[:2]) < 1:
            return None
        tensor = K.to_tensor(preset_raster(img, preset, rec))
        if as_bytes:
            return {"preset": preset, "shape": [int(s) for s in tensor.shape],
                    "tensor": pa.compress(tensor.astype("<f4").tobytes(), TENSOR_CODEC, asbytes=True)}
        return {"preset": preset, **_tensor(tensor)}
    return run


def tensor_of(rec: dict) -> np.ndarray:
    """The float32 array of a ``preprocess_images`` row (packed tensor bytes and shape)."""
    values = pa.decompress(rec["tensor"], 4 * math.prod(rec["shape"]), TENSOR_CODEC)
    return np.frombuffer(values, dtype="<f4").reshape(rec["shape"])


def preprocess_images(files: DataFrame, preset: str = "inference", seed: int = 42,
                      as_bytes: bool = True) -> DataFrame:
    """Qualifying photos as model-ready tensors ``(path, image_id, preset, shape, tensor)``.

    By default ``tensor`` holds the float32 values as little-endian bytes in
    channel, row, column order, packed as one Zstandard frame; ``tensor_of``
    unpacks exactly the same values. Unpacked, a tensor takes four times the
    bytes of its pixels, which Parquet's default compression hardly lessens.
    ``as_bytes=False`` returns ``array<float>``.
    """
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; choose one of {PRESETS}")
    chosen = (scan_image_files(files)
              .withColumn("flipped", flip_flag(seed))
              .withColumn("angle", rotation_angle(seed)))
    fields = [T.StructField("preset", T.StringType())] + (TENSOR_BYTES_FIELDS if as_bytes else TENSOR_FIELDS)
    return map_photos(chosen, fields, _preset(preset, as_bytes), ["path", "image_id"])


# ---------------------------------------------------------------- training-loader checks


def attach_image_files(training: DataFrame, files: DataFrame) -> DataFrame:
    """Training rows paired with their photo file: ``(Image, labels, path, length)``."""
    photos = scan_image_files(files).select(F.col("image_id").alias("Image"), "path", "length")
    return training.join(photos, "Image").select("Image", "labels", "path", "length")


def training_images_missing(training: DataFrame, files: DataFrame) -> DataFrame:
    """Training images without a qualifying file, with how many training rows use each."""
    photos = scan_image_files(files).select(F.col("image_id").alias("Image")).distinct()
    return (training.groupBy("Image").agg(F.count(F.lit(1)).alias("rows"))
            .join(photos, "Image", "left_anti"))


def first_image_file(files: DataFrame) -> DataFrame:
    """The qualifying file whose name is smallest in UTF-8 byte order, ties by path."""
    return (scan_image_files(files).select("path", "file_name")
            .orderBy(F.col("file_name").cast("binary"), "path").limit(1))


def duplicate_photo_files(files: DataFrame) -> DataFrame:
    """Qualifying files whose bytes also occur in another qualifying file.

    Returns ``(content_sha256, path, file_name, copies)``: one row per file
    in a group of identical files, never a pair list. Group sizes are
    counted with a map-side-combined aggregation, so one very common file
    (a placeholder photo, say) does not gather its copies in one task.
    """
    hashed = scan_image_files(files).select(
        F.sha2(F.col("content"), 256).alias("content_sha256"), "path", "file_name")
    sizes = hashed.groupBy("content_sha256").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return hashed.join(sizes, "content_sha256").select("content_sha256", "path", "file_name", "copies")


def _jvm_raster_to_rgb(batches):
    for batch in batches:
        cols = {"path": [], "image_id": [], "height": [], "width": [], "data": [], "error": []}
        for rec in batch.to_pylist():
            h, w, c = rec["height"], rec["width"], rec["nChannels"]
            cols["path"].append(rec["path"])
            cols["image_id"].append(rec["image_id"])
            if h is None or h < 1 or w < 1 or c not in (1, 3, 4):
                cols["height"].append(None)
                cols["width"].append(None)
                cols["data"].append(None)
                cols["error"].append("undecodable")
                continue
            px = np.frombuffer(rec["data"], dtype=np.uint8).reshape(h, w, c)
            rgb = np.repeat(px, 3, axis=2) if c == 1 else px[..., 2::-1]
            cols["height"].append(h)
            cols["width"].append(w)
            cols["data"].append(np.ascontiguousarray(rgb).tobytes())
            cols["error"].append(None)
        yield pa.RecordBatch.from_pydict(cols, schema=_FOLDER_ARROW)


_FOLDER_ARROW = pa.schema([("path", pa.string()), ("image_id", pa.string()), ("height", pa.int32()),
                           ("width", pa.int32()), ("data", pa.binary()), ("error", pa.string())])
FOLDER_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("image_id", T.StringType()),
                              *RASTER_FIELDS, T.StructField("error", T.StringType())])


def decode_photo_folder(spark, folder: str, extensions=IMAGE_EXTENSIONS) -> DataFrame:
    """Decode a folder of photo files with Spark's ``image`` source.

    The JVM decoder reads JPEG, PNG, BMP and GIF. Files qualify by name as in
    ``scan_image_files``; the result is ``(path, image_id, height, width,
    data, error)`` with RGB rasters, and ``error`` 'undecodable' (no raster)
    for files the decoder rejects.
    """
    ship_package(spark)
    images = (spark.read.format("image").option("dropInvalid", False).load(folder)
              .select(F.col("image.origin").alias("path"), "image.height", "image.width",
                      "image.nChannels", "image.data"))
    named = scan_image_files(images).select("path", "image_id", "height", "width", "nChannels", "data")
    return named.mapInArrow(_jvm_raster_to_rgb, FOLDER_SCHEMA)
