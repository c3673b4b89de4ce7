"""Photos from phones: JPEG, PNG and GIF bytes, damaged files, odd names."""

import glob

import numpy as np
import pytest

from tests.helpers import data_dir
from vitrine.operators.camera import damage, letterbox_photos
from vitrine.session import local_path, shared_root
from vitrine.sources.tables import read_table


def _square(row):
    return np.frombuffer(row.data, dtype=np.uint8).reshape(256, 256, 3)


# A made-up GIF of 2 x 1 pixels, red and blue.
GIF = (b"GIF89a\x02\x00\x01\x00\x80\x00\x00\xff\x00\x00\x00\x00\xff,\x00\x00\x00\x00\x02\x00\x01\x00\x00\x02\x02D\n\x00;")


def test_end_marks():
    preview = b"\xff\xd8\xff\xe1\xff\xd8\xff\xda12\xff\xd9"  # made-up: an embedded preview ends before the photo's own scan
    assert damage(preview + b"\xff\xda345\xff\xd9") is None
    assert damage(preview + b"\xff\xda345") == "truncated"
    assert damage(preview + b"\xff\xda345\xff\xd9\0\0trailer") is None


def test_no_photos(spark):
    assert letterbox_photos(read_table(spark, data_dir("sf0.01"), "camera_photos").limit(0)).count() == 0


def test_nothing_is_staged_without_photo_files(spark):
    staged = lambda: glob.glob(f"{local_path(shared_root(spark))}/vitrine-photo-files-*")
    before = staged()
    files = spark.createDataFrame([("/a/notes.txt", b"text")], "path string, content binary")
    assert letterbox_photos(files).count() == 0 and staged() == before
