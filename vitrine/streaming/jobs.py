"""Incremental jobs on Structured Streaming.

Each job reads new Parquet files from a landing folder and keeps its outputs
in folders it owns, with a checkpoint folder that lets it stop and resume
without loss or duplicates:

- stateless jobs (cleaning listings, labelling new photos) use the file sink,
  which commits each micro-batch exactly once;
- jobs with several outputs or a search per micro-batch use ``foreachBatch``
  and write each micro-batch to its own ``batch=<id>`` folder with overwrite,
  so a micro-batch replayed after a failure replaces its own earlier output;
- retried search requests are dropped with streaming ``dropDuplicates`` on
  request_id (its state holds the ids seen; no watermark, because late
  requests must still be answered);
- epoch metrics are a streaming aggregation in update mode;
- embedding upserts are merge-on-read: each micro-batch's latest entries are
  appended, and the table is the order-independent latest-entry merge of
  everything appended, which ``compact_embeddings`` can rewrite at any time.

``trigger`` defaults to ``availableNow`` (process what has landed, then stop);
pass ``{"processingTime": "1 minute"}`` to keep a job running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators import embeddings as E
from vitrine.operators import images as I
from vitrine.operators import metrics as M
from vitrine.operators import search as S
from vitrine.operators.listings import clean_listings
from vitrine.operators.visits import visits
from vitrine.sources.tables import SCHEMAS

AVAILABLE_NOW = {"availableNow": True}


def read_landing(spark: SparkSession, landing: str, table: str, files_per_trigger: int | None = 1) -> DataFrame:
    """New Parquet files of catalogue table ``table`` landing in ``landing``, oldest first.

    With ``files_per_trigger`` None a micro-batch takes all that have landed. Jobs whose
    micro-batches each pass over a whole table do so, or they would pass over it once per file.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _start(writer, checkpoint: str, trigger: dict | None):
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Everything a ``foreachBatch`` job wrote under ``root``, without the batch column."""
    return spark.read.parquet(root).drop("batch")


# ---------------------------------------------------------------- listings


def clean_listings_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          trigger: dict | None = None, files_per_trigger: int = 1) -> StreamingQuery:
    """Clean listing export rows as they land and append them to the clean table at ``out``."""
    cleaned = clean_listings(read_landing(spark, landing, "listings", files_per_trigger))
    return _start(cleaned.writeStream.format("parquet").outputMode("append"), checkpoint, trigger).start(out)


def label_new_images_stream(spark: SparkSession, landing: str, labelled_listings: DataFrame, out: str,
                            checkpoint: str, trigger: dict | None = None,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """Label photo rows as they land by joining them to clean, labelled listings.

    ``labelled_listings`` is a fixed table ``(id, labels)``, one row per clean
    listing row (repeated listings repeat, as in the batch training table).
    Late photos are labelled like any other; nothing is dropped for lateness.
    """
    photos = read_landing(spark, landing, "product_images", files_per_trigger)
    labelled = photos.join(labelled_listings, photos["product_id"] == labelled_listings["id"]).select(
        photos["id"].alias("Image"), "labels")
    return _start(labelled.writeStream.format("parquet").outputMode("append"), checkpoint, trigger).start(out)


# ---------------------------------------------------------------- photos


def decode_images_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         trigger: dict | None = None, files_per_trigger: int = 1) -> StreamingQuery:
    """Decode photo files as they land.

    Decoded rasters go to ``<out>/images`` and files that cannot be cleaned,
    with their reason, to ``<out>/rejects``.
    """
    files = read_landing(spark, landing, "image_files", files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = I.map_photos(I.scan_image_files(batch), I.RASTER_FIELDS + [I.PROBE_FIELDS[2]],
                               _decode_or_reason, ["path", "image_id"]).persist()
        try:
            (decoded.filter(F.col("error").isNull()).select("path", "image_id", "height", "width", "data")
             .write.mode("overwrite").parquet(_batch_path(f"{out}/images", batch_id)))
            rejects = (I.with_letterbox_geometry(decoded.select("path", "height", "width", "error"))
                       .select("path", F.when(F.col("error").isNotNull(), "undecodable")
                               .when((F.col("new_width") < 1) | (F.col("new_height") < 1), "zero_side")
                               .alias("reason"))
                       .filter(F.col("reason").isNotNull()))
            rejects.write.mode("overwrite").parquet(_batch_path(f"{out}/rejects", batch_id))
        finally:
            decoded.unpersist()

    return _start(files.writeStream.foreachBatch(write), checkpoint, trigger).start()


def _decode_or_reason(img, rec, error):
    if img is None:
        return {"height": None, "width": None, "data": None, "error": str(error)}
    return {"height": int(img.shape[0]), "width": int(img.shape[1]), "data": img.tobytes(), "error": None}


# ---------------------------------------------------------------- search


def search_requests_stream(spark: SparkSession, landing: str, corpus: DataFrame, out: str, checkpoint: str,
                           k: int = 5, trigger: dict | None = None,
                           files_per_trigger: int | None = None) -> StreamingQuery:
    """Answer search requests as they land, each request_id once.

    A retry that arrives in a later micro-batch is dropped by the streaming
    de-duplication state; answers are appended under ``out``.
    """
    requests = read_landing(spark, landing, "search_requests", files_per_trigger).dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Keep the micro-batch's requests as a table of their own first: the
        # search then runs on a plain table and a replay rewrites both folders.
        received = _batch_path(f"{out}-requests", batch_id)
        batch.write.mode("overwrite").parquet(received)
        answers = S.similar_images_for_requests(batch.sparkSession.read.parquet(received), corpus, k)
        answers.write.mode("overwrite").parquet(_batch_path(out, batch_id))

    return _start(requests.writeStream.foreachBatch(write), checkpoint, trigger).start()


# ---------------------------------------------------------------- training log


def epoch_metrics_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         trigger: dict | None = None, files_per_trigger: int = 1) -> StreamingQuery:
    """Keep per-attempt epoch metrics current as training-log rows land.

    Repeated batches are dropped by streaming de-duplication; each micro-batch
    writes the metric rows it changed. ``current_epoch_metrics`` reads the
    latest value of every row and keeps each epoch's highest attempt.
    """
    events = read_landing(spark, landing, "train_events", files_per_trigger).dropDuplicates(M.BATCH_KEY)
    per_attempt = events.groupBy("run_id", "epoch", "split", "attempt").agg(*M.metric_aggregates())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("version", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_path(out, batch_id))

    return _start(per_attempt.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger).start()


def current_epoch_metrics(spark: SparkSession, out: str) -> DataFrame:
    """The epoch-metrics table kept by ``epoch_metrics_stream``."""
    updates = read_batches(spark, out)
    latest = updates.withColumn("_r", F.row_number().over(
        Window.partitionBy("run_id", "epoch", "split", "attempt").orderBy(F.col("version").desc())))
    current = latest.filter(F.col("_r") == 1)
    top = F.max("attempt").over(Window.partitionBy("run_id", "epoch"))
    return (current.withColumn("_top", top).filter(F.col("attempt") == F.col("_top"))
            .select("run_id", "epoch", "split", "batches", "samples", "loss_batch_weighted",
                    "loss_row_weighted", "accuracy"))


# ---------------------------------------------------------------- embedding store


def upsert_embeddings_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                             trigger: dict | None = None, files_per_trigger: int = 1) -> StreamingQuery:
    """Merge embedding-store entries into the embedding table at ``table`` as they land."""
    entries = read_landing(spark, landing, "embedding_store", files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = E.latest_embeddings(E.read_store(batch))
        latest.write.mode("overwrite").parquet(_batch_path(table, batch_id))

    return _start(entries.writeStream.foreachBatch(write), checkpoint, trigger).start()


def current_embeddings(spark: SparkSession, table: str) -> DataFrame:
    """The embedding table kept by ``upsert_embeddings_stream``: each image id's latest entry."""
    return E.latest_embeddings(read_batches(spark, table).select("shard", "pos", "image_id", "embedding"))


def compact_embeddings(spark: SparkSession, table: str, out: str) -> None:
    """Rewrite the merged embedding table at ``table`` as one snapshot under ``out``."""
    current_embeddings(spark, table).write.mode("overwrite").parquet(_batch_path(out, 0))


# ---------------------------------------------------------------- shoppers' visits


def shopper_visits_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          trigger: dict | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Store interactions as they land, each event once, and keep the visits of their users current.

    ``<table>/events`` is the history. Each micro-batch works out the visits of
    the users that it names from their whole history, so a late event may extend a visit or join two. ``current_visits`` reads the result.
    """
    events = read_landing(spark, landing, "interactions", files_per_trigger).dropDuplicates(["event_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(_batch_path(f"{table}/events", batch_id))
        history = session.read.parquet(f"{table}/events").filter(F.col("batch") <= batch_id)
        users = history.filter(F.col("batch") == batch_id).select("user_id").distinct()
        changed = visits(history.join(users, "user_id", "left_semi"))
        changed.write.mode("overwrite").parquet(_batch_path(f"{table}/visits", batch_id))

    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger).start()


def current_visits(spark: SparkSession, table: str) -> DataFrame:
    """The visits kept by ``shopper_visits_stream``: each user's from the last micro-batch that named the user."""
    written = spark.read.parquet(f"{table}/visits")
    newest = written.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return written.join(newest, ["user_id", "batch"]).select("user_id", "started_at", "ended_at", "interactions", "listings")
