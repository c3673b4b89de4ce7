"""End-to-end runs that chain the jobs and keep their tables under one folder.

Each run reads the catalogue tables in ``data_dir`` and writes under
``out_dir``; the returned dict maps each output name to its folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vitrine.operators import embeddings as E
from vitrine.operators import heads as H
from vitrine.operators import images as I
from vitrine.operators import labels as L
from vitrine.operators import listings as C
from vitrine.operators import metrics as M
from vitrine.operators import search as S
from vitrine.operators import training as TR
from vitrine.sources import sinks
from vitrine.sources.json_vectors import write_vector_json
from vitrine.sources.tables import read_table


def prepare_listings(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Clean the export, quarantine rejects, merge the listing table, number the
    categories and write the training table with its dictionary."""
    out = out_dir.rstrip("/")
    classified = C.classify_listings(read_table(spark, data_dir, "listings"))
    sinks.replace_table(classified.select("row_idx", "id", "product_name", "category", "product_description",
                                          "price", "price_value", "location", "reason"),
                        f"{out}/classified_listings")
    classified = spark.read.parquet(f"{out}/classified_listings")
    clean = (classified.filter(F.col("reason").isNull())
             .select("row_idx", "id", "product_name", "category", "product_description",
                     F.col("price_value").alias("price"), "location"))
    sinks.replace_table(clean, f"{out}/clean_listings")
    sinks.replace_table(classified.filter(F.col("reason").isNotNull()).select("row_idx", "reason"),
                        f"{out}/rejected_listings")
    clean = spark.read.parquet(f"{out}/clean_listings")
    merged = C.upsert_listings(sinks.read_current(spark, f"{out}/listing_table"), clean)
    sinks.write_snapshot(merged, f"{out}/listing_table")
    dictionary = sinks.replace_table(L.category_dictionary(clean), f"{out}/category_dictionary")
    training = L.label_listings(clean, dictionary, read_table(spark, data_dir, "product_images"))
    sinks.write_training_csv(training, dictionary, f"{out}/training_table")
    return {name: f"{out}/{name}" for name in
            ("clean_listings", "rejected_listings", "listing_table", "category_dictionary", "training_table")}


def prepare_photos(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Letterbox every photo to a 256-pixel square and record the files that fail."""
    out = out_dir.rstrip("/")
    files = read_table(spark, data_dir, "image_files")
    sinks.replace_table(I.clean_images(files), f"{out}/cleaned_images")
    sinks.replace_table(I.unreadable_images(files), f"{out}/unreadable_images")
    return {"cleaned_images": f"{out}/cleaned_images", "unreadable_images": f"{out}/unreadable_images"}


def build_search_corpus(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Merge the embedding store, validate the corpus, save it as Parquet and JSON."""
    out = out_dir.rstrip("/")
    store = E.read_store(read_table(spark, data_dir, "embedding_store"))
    table = sinks.write_snapshot(E.upsert_embeddings(sinks.read_current(spark, f"{out}/embedding_table"), store),
                                 f"{out}/embedding_table")
    sinks.replace_table(E.corpus_report(table), f"{out}/corpus_report")
    corpus = sinks.replace_table(E.vector_corpus(table), f"{out}/search_corpus")
    write_vector_json(corpus, f"{out}/search_corpus_json")
    return {name: f"{out}/{name}" for name in
            ("embedding_table", "corpus_report", "search_corpus", "search_corpus_json")}


def answer_requests(spark: SparkSession, data_dir: str, corpus_dir: str, out_dir: str,
                    clean_listings_dir: str, k: int = 5) -> dict[str, str]:
    """Answer the search requests against a saved corpus and record the unanswerable ones."""
    out = out_dir.rstrip("/")
    corpus = spark.read.parquet(corpus_dir)
    requests = read_table(spark, data_dir, "search_requests")
    images = read_table(spark, data_dir, "product_images")
    catalog = E.catalog_corpus(corpus, images, spark.read.parquet(clean_listings_dir))
    sinks.replace_table(S.similar_listings_for_requests(requests, corpus, catalog, k), f"{out}/similar_listings")
    sinks.replace_table(S.unresolved_requests(requests, images, corpus), f"{out}/unresolved_requests")
    return {"similar_listings": f"{out}/similar_listings", "unresolved_requests": f"{out}/unresolved_requests"}


def train_and_evaluate(spark: SparkSession, data_dir: str, corpus_dir: str, clean_listings_dir: str,
                       dictionary_dir: str, out_dir: str, config: TR.HeadConfig | None = None) -> dict[str, str]:
    """Split the labelled stored vectors, train the category head, and evaluate every epoch's head."""
    out = out_dir.rstrip("/")
    corpus = spark.read.parquet(corpus_dir)
    catalog = E.catalog_corpus(corpus, read_table(spark, data_dir, "product_images"),
                               spark.read.parquet(clean_listings_dir))
    labelled = E.single_root_images(catalog)
    dictionary = spark.read.parquet(dictionary_dir)
    names = {int(r["labels"]): r["root_category"] for r in dictionary.collect()}
    examples = TR.labelled_examples(labelled, corpus, dictionary)
    sinks.replace_table(examples.select("image_id", "label", "split"), f"{out}/splits", ["split"])
    TR.train_head(examples, len(names), names, f"{out}/runs", config)
    heads = spark.read.parquet(f"{out}/runs/*/checkpoints")
    heads = heads.select("run_id", "epoch", "label", "root_category", "weights", "bias")
    sinks.replace_table(H.evaluate(H.labelled_scores(corpus, heads, labelled), heads), f"{out}/evaluation")
    return {"splits": f"{out}/splits", "runs": f"{out}/runs", "evaluation": f"{out}/evaluation"}


def summarise_training_log(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Epoch metrics, running loss, scalar series and text summaries of every run."""
    out = out_dir.rstrip("/")
    log = read_table(spark, data_dir, "train_events")
    metrics = sinks.replace_table(M.epoch_metrics(log), f"{out}/epoch_metrics", ["run_id"])
    running = sinks.replace_table(M.running_loss(log), f"{out}/running_loss", ["run_id"])
    sinks.replace_table(M.scalar_log(running, metrics), f"{out}/scalar_log", ["run_id"])
    sinks.replace_table(M.best_epoch_per_run(metrics), f"{out}/best_epoch")
    sinks.append_text_per_run(M.metrics_text_lines(metrics), f"{out}/metrics_text")
    return {name: f"{out}/{name}" for name in
            ("epoch_metrics", "running_loss", "scalar_log", "best_epoch", "metrics_text")}
