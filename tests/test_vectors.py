"""Embedding store, corpus validation, JSON files and nearest-neighbour search."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import data_dir, assert_matches_sql
from vitrine.operators import embeddings as E
from vitrine.plans import vectors as V
from vitrine.sources.json_vectors import read_vector_json, write_vector_json

SQL_JOBS = [
    (V.read_embedding_store, V.READ_EMBEDDING_STORE_SQL),
    (V.latest_embeddings, V.LATEST_EMBEDDINGS_SQL),
    (V.vector_corpus, V.VECTOR_CORPUS_SQL),
    (V.catalog_corpus, V.CATALOG_CORPUS_SQL),
    (V.export_embeddings_json, V.EXPORT_EMBEDDINGS_JSON_SQL),
    (V.similar_to_stored, V.SIMILAR_TO_STORED_SQL),
    (V.similar_images_all, V.SIMILAR_IMAGES_ALL_SQL),
    (V.similar_images_for_requests, V.SIMILAR_IMAGES_FOR_REQUESTS_SQL),
    (V.similar_listings_for_requests, V.SIMILAR_LISTINGS_FOR_REQUESTS_SQL),
    (V.unresolved_search_requests, V.UNRESOLVED_SEARCH_REQUESTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_matches_sql(spark, job, sql, scale)


def _brute_force(q, c, ids, k):
    out = {}
    for qi, qv in enumerate(q):
        d = ((c.astype(np.float64) - qv.astype(np.float64)) ** 2).sum(axis=1)
        order = sorted(range(len(c)), key=lambda j: (d[j], ids[j]))[:k]
        out[qi] = [(ids[j], d[j]) for j in order]
    return out


def test_approx_recall(spark):
    exact = V.similar_images_all(spark, data_dir("sf0.1")).collect()
    approx = V.approx_similar_images(spark, data_dir("sf0.1")).collect()
    fifth = {}
    for r in exact:
        fifth[r.query_id] = max(fifth.get(r.query_id, 0.0), r.distance)
    found = {}
    for r in approx:
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == set(fifth)
    hits = sum(1 for r in exact if any(a.neighbor_id == r.neighbor_id or a.distance <= fifth[r.query_id] + 1e-9
                                       for a in found[r.query_id]))
    assert hits / len(exact) >= 0.9
    for rows in found.values():
        assert 1 <= len(rows) <= 5 and len({r.neighbor_id for r in rows}) == len(rows)


def test_unwrap_legacy_keys(spark):
    keys = ["abc", "('abc',)", "('a'b',)", "('',)", "(abc,)", "('abc', )", "('x',)y"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(E.unwrap_key("k")).collect()]
    assert got == ["abc", "abc", "a'b", "", "(abc,)", "('abc', )", "('x',)y"]


def test_latest_entry_wins_in_any_order(spark):
    entries = [("s1", 0, "('a',)", [1.0]), ("s1", 3, "a", [2.0]), ("s0", 9, "a", [0.0]), ("s1", 1, "b", None)]
    df = spark.createDataFrame(entries, "shard string, pos long, image_key string, embedding array<float>")
    store = E.read_store(df)
    one = E.latest_embeddings(store)
    two = E.upsert_embeddings(E.latest_embeddings(store.filter("pos = 3")), store)
    for table in (one, two):
        got = {r.image_id: (r.shard, r.pos, r.embedding) for r in table.collect()}
        assert got == {"a": ("s1", 3, [2.0]), "b": ("s1", 1, None)}


def test_corpus_status(spark):
    rows = [("ok", [1.0] * 1000), ("short", [1.0] * 999), ("nan", [float("nan")] + [1.0] * 999),
            ("inf", [float("inf")] + [0.0] * 999), ("none", None)]
    df = spark.createDataFrame(rows, "image_id string, embedding array<float>")
    got = {r.image_id: (r.width, r.status) for r in E.corpus_report(df).collect()}
    assert got == {"ok": (1000, "ok"), "short": (999, "width"), "nan": (1000, "nan"),
                   "inf": (1000, "nan"), "none": (None, "null")}


def test_json_round_trip_odd_ids(spark, workdir):
    # Made-up ids that stress JSON escaping.
    ids = ['plain', 'quo"te', 'back\\slash', 'ünï😀', "('wrapped',)-not-legacy", 'new\nline']
    rng = np.random.default_rng(1)
    vecs = [rng.normal(size=7).astype(np.float32).tolist() for _ in ids]
    vecs[0] = [1e-45, 3.4028235e38, -0.0, 1.1754944e-38, 0.1, 1 / 3, 123456.789]
    df = spark.createDataFrame(list(zip(ids, vecs)), "image_id string, embedding array<float>")
    write_vector_json(df, workdir + "/json", rows_per_file=2)
    back = {r.image_id: r.embedding for r in read_vector_json(spark, workdir + "/json").collect()}
    original = {r.image_id: r.embedding for r in df.collect()}
    assert back == original
    assert len([p for p in __import__("os").listdir(workdir + "/json") if p.startswith("shard=")]) == 3


def test_vector_shape_flattens_model_outputs(spark):
    nested = spark.createDataFrame([("a", [[[1.0, 2.0], [3.0, 4.0]], [[5.0, 6.0]]]), ("b", None), ("c", [])], "image_id string, embedding array<array<array<float>>>")
    assert sorted(map(tuple, E.vector_shape(nested).collect())) == [("a", 6, [1.0, 2.0, 3.0, 4.0, 5.0]), ("b", None, None), ("c", 0, [])]
    plain = nested.limit(0).selectExpr("image_id", "array(1.5) as embedding")
    assert E.vector_shape(plain).columns == ["image_id", "length", "first_values"]
