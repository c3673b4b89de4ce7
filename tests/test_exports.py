"""Raw CSV exports: any column order, index columns, missing columns, line breaks inside values."""

import csv
import datetime as dt
import io

import pytest

from tests.helpers import data_dir
from vitrine.functions.text import MISSING_TOKENS
from vitrine.operators.listings import REQUIRED_COLUMNS
from vitrine.plans import listings as P
from vitrine.sources.tables import read_table


def _price(text):
    try:
        value = float(text.replace("£", "").replace(",", "").strip())
    except ValueError:
        return None
    return value if abs(value) != float("inf") and value == value else None


def _expected(files):
    """Plain re-statement with Python's CSV reader."""
    rows = []
    for name, content in files:
        records = list(csv.reader(io.StringIO(bytes(content).decode(), newline=""), strict=True))
        header = records[0] if records else []
        if not set(header) & set(REQUIRED_COLUMNS):
            continue
        for record in records[1:]:
            if not record:
                continue
            row = dict(zip(header, record))
            if any(c in header and row.get(c, "") in MISSING_TOKENS for c in REQUIRED_COLUMNS):
                continue
            price = _price(row["price"]) if "price" in row else None
            if "price" in header and price is None:
                continue
            rows.append((name, row.get("id"), row.get("product_name"), row.get("category"), row.get("product_description"),
                         price, row.get("location")))
    return sorted(map(repr, rows))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exports_match_plain_reading(spark, scale):
    files = [(r.file_name, r.content) for r in read_table(spark, data_dir(scale), "listing_exports").collect()]
    got = P.ingest_listing_exports(spark, data_dir(scale)).collect()
    assert got and sorted(repr(tuple(r)) for r in got) == _expected(files)


def test_odd_files(spark):
    # Made-up exports.
    files = [
        ("a.csv", 'price,id,"product_name",category,product_description,location\n"£1,200",1,"a ""b""",C / D,"x\r\ny\n\nz",L\n5,,n,c,d,l\nFree,3,n,c,d,l\n'),
        ("b.csv", "Unnamed: 0,location,id,note\n,L,4,\n7,N/A,5,x\n"),
        ("c.csv", "x,y\n1,2\n"), ("d.csv", ""), ("e.csv", "id,price\n"), ("f g=%.csv", "﻿id\n 6 \n7"), ("h.csv", ",id\n,8\n"),
    ]
    frame = spark.createDataFrame([(n, bytearray(c.encode())) for n, c in files], "file_name string, content binary")
    got = P.exported_listings(frame).select("file_name", *[c for c in REQUIRED_COLUMNS]).collect()
    assert sorted(map(tuple, got)) == [
        ("a.csv", "1", 'a "b"', "C / D", "x\r\ny\n\nz", 1200.0, "L"),
        ("b.csv", "4", None, None, None, None, "L"),
        ("f g=%.csv", " 6 ", None, None, None, None, None), ("f g=%.csv", "7", None, None, None, None, None),
        ("h.csv", "8", None, None, None, None, None)]


def test_no_exports(spark):
    assert P.exported_listings(read_table(spark, data_dir("sf0.01"), "listing_exports").limit(0)).count() == 0


def _file(name, day, text):
    return name, dt.datetime(2026, 9, day), bytearray(text.encode())


# Made-up exports: a price change, a file without prices, a listing that is missing once, one that appears twice.
HISTORY = [
    _file("a.csv", 1, "id,product_name,category,product_description,price,location\n1,lamp,c,d,5,L\n2,desk,c,d,9,L\n1,lamp,c,d,6,L\n"),
    _file("b.csv", 2, "id,product_name,category,product_description,location\n1,lamp,c,d,L\n"),
    _file("c.csv", 3, "price,id,product_name,category,product_description,location\n7,1,lamp,c,d,L\nFree,2,desk,c,d,L\n"),
    _file("d.csv", 3, "price,id,product_name,category,product_description,location\n8,1,lamp,c,d,L\n"),
    _file("e.csv", 4, "price,id,product_name,category,product_description,location\n8,1,lamp,c,d,L\n3,3,cup,c,d,L\n"),
]


@pytest.mark.parametrize("deliveries", [[[0, 1, 2, 3, 4]], [[4, 2], [3, 4, 0], [1, 1]]])
def test_history_is_the_same_in_any_order_of_arrival(spark, workdir, deliveries):
    for numbers in deliveries:
        frame = spark.createDataFrame([HISTORY[i] for i in numbers], "file_name string, exported_at timestamp, content binary")
        history = P.update_listing_history(frame, workdir)
    rows = sorted((r.id, r.price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect())
    assert rows == [("1", 6.0, 1, 3), ("1", 8.0, 3, None), ("2", 9.0, 1, None), ("3", 3.0, 4, None)]
