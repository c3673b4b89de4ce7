"""Embedding store and similarity-search jobs, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import embeddings as E
from vitrine.operators import knn
from vitrine.operators import saved_index, search
from vitrine.plans import _sql
from vitrine.plans.listings import cleaned
from vitrine.session import scratch_path
from vitrine.sources import sinks
from vitrine.sources.json_vectors import read_vector_json, write_vector_json
from vitrine.sources.tables import read_table

NEIGHBOURS = 5

# ---------------------------------------------------------------- building blocks


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding-store entries with bare image ids."""
    return E.read_store(read_table(spark, data_dir, "embedding_store"))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image id's latest store entry."""
    return E.latest_embeddings(store(spark, data_dir))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The searchable corpus ``(image_id, embedding)``."""
    return E.vector_corpus(latest(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus images with their listing details."""
    return E.catalog_corpus(corpus(spark, data_dir), read_table(spark, data_dir, "product_images"),
                            cleaned(spark, data_dir))


# ---------------------------------------------------------------- reference SQL fragments

_WRAPPED = r"(?s)^\(''(.*)'',\)$"
STORE_SQL = f"""
SELECT shard, pos,
  CASE WHEN regexp_full_match(image_key, '{_WRAPPED}') THEN regexp_extract(image_key, '{_WRAPPED}', 1)
       ELSE image_key END AS image_id, embedding
FROM embedding_store
"""
LATEST_SQL = f"""
SELECT image_id, shard, pos, embedding FROM ({STORE_SQL})
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY shard DESC, pos DESC) = 1
"""
STATUS_SQL = f"""
SELECT image_id, CAST(len(embedding) AS INTEGER) AS width,
  CASE WHEN embedding IS NULL THEN 'null'
       WHEN len(embedding) <> {E.CORPUS_WIDTH} THEN 'width'
       WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'nan'
       ELSE 'ok' END AS status,
  embedding
FROM ({LATEST_SQL})
"""
CORPUS_SQL = f"SELECT image_id, embedding FROM ({STATUS_SQL}) WHERE status = 'ok'"


def _sq_distance(a: str, b: str) -> str:
    return (f"list_sum(list_transform(range(1, len({a}) + 1), "
            f"lambda i: ({a}[i]::DOUBLE - {b}[i]::DOUBLE) ^ 2))")


ALL_PAIRS_SQL = f"""
SELECT a.image_id AS query_id, b.image_id AS neighbor_id, {_sq_distance('a.embedding', 'b.embedding')} AS distance
FROM ({CORPUS_SQL}) a, ({CORPUS_SQL}) b
"""
TOP5_ALL_SQL = f"""
SELECT query_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank
  FROM ({ALL_PAIRS_SQL}))
WHERE rank <= {NEIGHBOURS}
"""
UPSERTED_SQL = f"""
SELECT * FROM ({_sql.CLEAN_LISTINGS})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_idx DESC) = 1
"""
CATALOG_SQL = f"""
SELECT DISTINCT c.image_id, i.product_id, l.product_name, {_sql.root('l.category')} AS root_category, l.price
FROM ({CORPUS_SQL}) c JOIN product_images i ON i.id = c.image_id JOIN ({UPSERTED_SQL}) l ON l.id = i.product_id
"""
REQUESTS_SQL = "SELECT DISTINCT request_id, query_image_id, image IS NOT NULL AS has_upload FROM search_requests"

# ---------------------------------------------------------------- jobs

READ_EMBEDDING_STORE_SQL = STORE_SQL


def read_embedding_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store entries with bare image ids; vectors unchanged."""
    return store(spark, data_dir)


LATEST_EMBEDDINGS_SQL = LATEST_SQL


def latest_embeddings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Each image id's last entry in (shard, pos) order, upserted into the embedding table.

    The table at ``table`` (default: a fresh one) gains a new snapshot; entries
    may be applied in any order or twice.
    """
    root = table or f"{scratch_path(spark, 'embedding_table')}/embedding_table"
    merged = E.upsert_embeddings(sinks.read_current(spark, root), store(spark, data_dir))
    return sinks.write_snapshot(merged, root).select("image_id", "shard", "pos", "embedding")


VECTOR_CORPUS_SQL = f"SELECT image_id, width, status FROM ({STATUS_SQL})"


def vector_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Width and status of each image's latest vector; the 'ok' rows are saved as the search corpus."""
    newest = latest(spark, data_dir)
    path = f"{(out_dir or scratch_path(spark, 'search_corpus')).rstrip('/')}/search_corpus"
    sinks.replace_table(E.vector_corpus(newest), path)
    return E.corpus_report(newest)


EXPORT_EMBEDDINGS_JSON_SQL = CORPUS_SQL


def export_embeddings_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the corpus as JSON object files and read it back.

    ``out_dir`` defaults to a fresh folder under the session's shared root.
    """
    path = out_dir or scratch_path(spark, "vectors-json")
    write_vector_json(corpus(spark, data_dir), path)
    return read_vector_json(spark, path)


CATALOG_CORPUS_SQL = CATALOG_SQL


def catalog_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus images with their listing's name, root category and price."""
    return catalog(spark, data_dir)


SIMILAR_TO_STORED_SQL = f"""
WITH firsts AS (SELECT image_id, min((shard, pos)) AS first_entry FROM ({STORE_SQL}) GROUP BY image_id),
q AS (SELECT c.image_id, c.embedding FROM ({CORPUS_SQL}) c JOIN firsts f USING (image_id)
      ORDER BY f.first_entry LIMIT 1)
SELECT CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
  SELECT b.image_id AS neighbor_id, {_sq_distance('q.embedding', 'b.embedding')} AS distance,
         row_number() OVER (ORDER BY {_sq_distance('q.embedding', 'b.embedding')}, b.image_id) AS rank
  FROM q, ({CORPUS_SQL}) b)
WHERE rank <= {NEIGHBOURS}
"""


def similar_to_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five corpus vectors nearest the first stored image, itself included."""
    entries = store(spark, data_dir)
    vectors = E.vector_corpus(E.latest_embeddings(entries))
    query = (vectors.join(E.first_entry_order(entries), "image_id")
             .orderBy("first_shard", "first_pos").limit(1)
             .select(F.col("image_id").alias("query_id"), "embedding"))
    return knn.exact_knn(query, vectors, NEIGHBOURS, "query_id").select(
        "rank", F.col("image_id").alias("neighbor_id"), "distance")


SIMILAR_IMAGES_ALL_SQL = TOP5_ALL_SQL


def similar_images_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every corpus vector, its five nearest corpus vectors."""
    vectors = corpus(spark, data_dir)
    queries = vectors.select(F.col("image_id").alias("query_id"), "embedding")
    return knn.exact_knn(queries, vectors, NEIGHBOURS, "query_id").select(
        "query_id", "rank", F.col("image_id").alias("neighbor_id"), "distance")


def approx_similar_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five nearest corpus vectors for every corpus vector (inverted file)."""
    vectors = corpus(spark, data_dir)
    queries = vectors.select(F.col("image_id").alias("query_id"), "embedding")
    return knn.approx_knn(queries, vectors, NEIGHBOURS, "query_id").select(
        "query_id", "rank", F.col("image_id").alias("neighbor_id"), "distance")


SIMILAR_IMAGES_FOR_REQUESTS_SQL = f"""
SELECT r.request_id, t.rank, t.neighbor_id, t.distance
FROM (SELECT DISTINCT request_id, query_image_id FROM search_requests) r
JOIN ({TOP5_ALL_SQL}) t ON t.query_id = r.query_image_id
"""


def similar_images_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest stored images for each request naming a catalogue image."""
    return search.similar_images_for_requests(
        read_table(spark, data_dir, "search_requests"), corpus(spark, data_dir), NEIGHBOURS)


SIMILAR_LISTINGS_FOR_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, query_image_id FROM search_requests),
q AS (SELECT r.request_id, c.embedding FROM r JOIN ({CORPUS_SQL}) c ON c.image_id = r.query_image_id),
cand AS (SELECT k.image_id, k.product_id, k.root_category, k.price, c.embedding
         FROM ({CATALOG_SQL}) k JOIN ({CORPUS_SQL}) c USING (image_id)),
d AS (SELECT q.request_id, cand.image_id AS neighbor_id, cand.product_id, cand.root_category, cand.price,
             {_sq_distance('q.embedding', 'cand.embedding')} AS distance FROM q, cand)
SELECT request_id, CAST(rank AS INTEGER) AS rank, neighbor_id, product_id, root_category, price, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, neighbor_id, product_id) AS rank FROM d)
WHERE rank <= {NEIGHBOURS}
"""


def similar_listings_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most similar listed items per request, with category and price."""
    vectors = corpus(spark, data_dir)
    items = E.catalog_corpus(vectors, read_table(spark, data_dir, "product_images"), cleaned(spark, data_dir))
    return search.similar_listings_for_requests(
        read_table(spark, data_dir, "search_requests"), vectors, items, NEIGHBOURS)


UNRESOLVED_SEARCH_REQUESTS_SQL = f"""
SELECT request_id, CASE
    WHEN query_image_id IS NULL AND has_upload THEN 'upload'
    WHEN query_image_id IS NULL THEN 'empty'
    WHEN query_image_id NOT IN (SELECT id FROM product_images) THEN 'unknown_image'
    ELSE 'no_vector' END AS reason
FROM ({REQUESTS_SQL})
WHERE query_image_id IS NULL OR query_image_id NOT IN (SELECT image_id FROM ({CORPUS_SQL}))
"""


def unresolved_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the stored vectors cannot answer, with the reason."""
    return search.unresolved_requests(
        read_table(spark, data_dir, "search_requests"), read_table(spark, data_dir, "product_images"),
        corpus(spark, data_dir))


def index_embeddings(entries: DataFrame, index: str) -> None:
    """Add a delivery of embedding-store entries to the saved similarity index at ``index``."""
    saved_index.add_to_index(E.read_store(entries), index)


def search_saved_index(requests: DataFrame, index: str) -> DataFrame:
    """Five similar images for each request naming an indexed image, from the saved index at ``index``."""
    named = search.distinct_requests(requests).select("request_id", F.col("query_image_id").alias("query_id"))
    hits = saved_index.search_index(named, index, NEIGHBOURS)
    return named.join(hits, "query_id").select("request_id", "rank", "neighbor_id", "distance")
