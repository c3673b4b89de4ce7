"""Listing cleaning, labels and the training table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir, assert_matches_sql
from vitrine.functions.text import parse_price, root_category
from vitrine.operators import labels as L
from vitrine.operators import listings as C
from vitrine.plans import listings as P
from vitrine.sources.tables import LISTINGS

SQL_JOBS = [
    (P.clean_listings, P.CLEAN_LISTINGS_SQL),
    (P.rejected_listings, P.REJECTED_LISTINGS_SQL),
    (P.upsert_clean_listings, P.UPSERT_CLEAN_LISTINGS_SQL),
    (P.category_dictionary, P.CATEGORY_DICTIONARY_SQL),
    (P.label_listings, P.LABEL_LISTINGS_SQL),
    (P.label_listings_positional, P.LABEL_LISTINGS_POSITIONAL_SQL),
    (P.class_balance, P.CLASS_BALANCE_SQL),
    (P.dataset_summary, P.DATASET_SUMMARY_SQL),
    (P.merge_listing_images, P.MERGE_LISTING_IMAGES_SQL),
    (P.listings_without_images, P.LISTINGS_WITHOUT_IMAGES_SQL),
    (P.orphan_images, P.ORPHAN_IMAGES_SQL),
    (P.first_training_rows, P.FIRST_TRAINING_ROWS_SQL),
    (P.row_at, P.ROW_AT_SQL),
    (P.listings_csv_round_trip, P.LISTINGS_CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_matches_sql(spark, job, sql, scale)


def test_price_parsing(spark):
    cases = [("£1,234.50", 1234.5), ("£0.00", 0.0), ("-3", -3.0), ("1e3", 1000.0), (".5", 0.5),
             ("5.", 5.0), ("£ 12", 12.0), ("\t7 ", 7.0), ("Free", None), ("$5", None), ("5d", None),
             ("NaN", None), ("inf", None), ("", None), ("1,2,3", 123.0), ("+4E-1", 0.4), ("0x1p3", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "price string")
    got = [r[0] for r in df.select(parse_price("price")).collect()]
    assert got == [v for _, v in cases]


def test_root_category(spark):
    cases = [("A, B / C", "A, B"), ("A", "A"), ("/x", ""), ("\tA", "A"), (None, None),
             ("Computing/Laptops", "Computing"), (" computing 　/ x", "computing"), ("A  B / C", "A  B")]
    df = spark.createDataFrame([(t,) for t, _ in cases], "category string")
    assert [r[0] for r in df.select(root_category("category")).collect()] == [v for _, v in cases]


def _raw(spark, rows):
    return spark.createDataFrame(rows, LISTINGS)


def test_rejection_reasons_follow_column_order(spark):
    # Made-up export rows for the test.
    rows = [
        (1, "a", "n", "c", "d", "£1", "loc"),
        (2, None, "N/A", "c", "d", "£1", "loc"),       # two missing values: the first one wins
        (3, "b", "n", "", "d", "£1", "loc"),
        (4, "c", "n", "c", "d", "Swap", "loc"),
        (5, "d", "n", "c", "d", "NaN", None),           # 'NaN' is a missing token before it is a bad price
        (6, "e", "n", "c", " N/A", "£1", "loc"),        # padded token is text, not missing
    ]
    raw = _raw(spark, rows)
    reasons = {r.row_idx: r.reason for r in C.rejected_listings(raw).collect()}
    assert reasons == {2: "missing_id", 3: "missing_category", 4: "bad_price", 5: "missing_price"}
    assert sorted(r.row_idx for r in C.clean_listings(raw).collect()) == [1, 6]


def test_upsert_keeps_latest_row_in_any_batch_order(spark):
    # Made-up export rows for the test: listing "a" is exported three times.
    rows = [(1, "a", "n", "c", "d", "£1", "x"), (5, "a", "n", "c", "d", "£2", "x"),
            (3, "b", "n", "c", "d", "£3", "x"), (9, "a", "n", "c", "d", "free", "x")]
    clean = C.clean_listings(_raw(spark, rows))
    first, second = clean.filter("row_idx >= 5"), clean.filter("row_idx < 5")
    merged = C.upsert_listings(C.upsert_listings(None, first), second)
    again = C.upsert_listings(merged, second)
    want = {("a", 5, 2.0), ("b", 3, 3.0)}
    assert {(r.id, r.row_idx, r.price) for r in merged.collect()} == want
    assert {(r.id, r.row_idx, r.price) for r in again.collect()} == want


def test_dictionary_first_appearance(spark):
    rows = [(i, f"id{i}", "n", cat, "d", "1", "x") for i, cat in enumerate(["b / x", "a", "b", "c / y / z", "a"])]
    dic = L.category_dictionary(C.clean_listings(_raw(spark, rows)))
    assert sorted((r.labels, r.root_category) for r in dic.collect()) == [(0, "b"), (1, "a"), (2, "c")]


def test_merge_images_renames_clashing_columns(spark):
    products = spark.createDataFrame([(1, "p1"), (2, "p2")], "row_idx long, id string")
    images = spark.createDataFrame([(10, "i1", "p1"), (11, "i2", None)], "row_idx long, id string, product_id string")
    merged = L.merge_images(products, images)
    assert merged.columns == ["row_idx", "id", "Image", "product_id", "row_idx_img"]
    assert sorted(merged.collect(), key=lambda r: r.row_idx) == [
        (1, "p1", "i1", "p1", 10), (2, "p2", None, None, None)]


def test_positional_pairing_lengths(spark):
    dic = spark.createDataFrame([("c", 0)], "root_category string, labels int")
    three = _raw(spark, [(i, f"p{i}", "n", "c", "d", "1", "x") for i in range(3)])
    two_images = spark.createDataFrame([(0, "i0", "x"), (1, "i1", "x")], "row_idx long, id string, product_id string")
    got = sorted((r.row_idx, r.Image) for r in L.label_listings_positional(three, dic, two_images).collect())
    assert got == [(0, "i0"), (1, "i1"), (2, None)]
    three_images = spark.createDataFrame([(0, "i0", "x"), (1, "i1", "x"), (2, "i2", "x")],
                                         "row_idx long, id string, product_id string")
    two = three.filter("row_idx < 2")
    assert sorted((r.row_idx, r.Image) for r in L.label_listings_positional(two, dic, three_images).collect()) == [
        (0, "i0"), (1, "i1")]


def test_approx_listings_within_bounds(spark):
    got = {r.root_category: r.approx_listings for r in P.approx_listings_per_category(spark, data_dir("sf0.1")).collect()}
    exact = {r.root_category: r.n for r in P.cleaned(spark, data_dir("sf0.1"))
             .groupBy(root_category("category").alias("root_category"))
             .agg(F.count_distinct("id").alias("n")).collect()}
    assert set(got) == set(exact)
    for root, n in exact.items():
        assert abs(got[root] - n) <= (1 if n < 20 else 0.05 * n)
