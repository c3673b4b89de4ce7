"""Streaming jobs: incremental results equal the batch jobs, across restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.helpers import data_dir, normalise
from vitrine.operators import embeddings as E
from vitrine.operators import listings as C
from vitrine.operators import metrics as M
from vitrine.operators import search as S
from vitrine.plans import vectors as V
from vitrine.sources.tables import read_table
from vitrine.streaming import jobs as J


def _deliver_and_run(frame, order, landing, start, parts=3):
    cuts = frame.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col(order) > lo
        if hi is not None:
            cond &= F.col(order) <= hi
        frame.filter(cond).coalesce(1).write.mode("append").parquet(landing)
        start().awaitTermination()


def _same(a, b):
    assert normalise(a.toPandas()).equals(normalise(b.toPandas()))


def _replay_last_batch(checkpoint):
    """Forget the last commit, as if the job had stopped after writing but before committing."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def test_clean_listings_stream(spark, workdir):
    raw = read_table(spark, data_dir("sf0.01"), "listings")
    landing, out, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"

    def start():
        return J.clean_listings_stream(spark, landing, out, ckpt)

    _deliver_and_run(raw, "row_idx", landing, start)
    _replay_last_batch(ckpt)
    start().awaitTermination()
    _same(spark.read.parquet(out), C.clean_listings(raw))


def test_search_stream_answers_each_request_once(spark, workdir):
    d = data_dir("sf0.01")
    corpus_path = f"{workdir}/corpus"
    V.corpus(spark, d).write.parquet(corpus_path)
    corpus = spark.read.parquet(corpus_path)
    requests = read_table(spark, d, "search_requests").withColumn("_arrival", F.monotonically_increasing_id())
    # A made-up retry of the first request that names a corpus image, arriving after everything else.
    first = requests.join(corpus.select(F.col("image_id").alias("query_image_id")), "query_image_id") \
        .orderBy("_arrival").limit(1).select(*requests.columns)
    retried = requests.unionByName(first.withColumn("_arrival", F.lit(1 << 62)))
    landing, out, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"

    def start():
        return J.search_requests_stream(spark, landing, corpus, out, ckpt)

    _deliver_and_run(retried, "_arrival", landing, start)
    _replay_last_batch(ckpt)
    start().awaitTermination()
    got = J.read_batches(spark, out)
    want = S.similar_images_for_requests(read_table(spark, d, "search_requests"), corpus)
    _same(got, want)


def test_waiting_requests_are_answered_by_one_search(spark, workdir):
    corpus_path, landing, out = f"{workdir}/corpus", f"{workdir}/in", f"{workdir}/out"
    spark.createDataFrame([(f"i{i}", [float(i), 0.0]) for i in range(8)], "image_id string, embedding array<float>").write.parquet(corpus_path)
    corpus = spark.read.parquet(corpus_path)
    requests = read_table(spark, data_dir("sf0.001"), "search_requests").limit(0)
    for i in range(4):  # the last file repeats the first request
        row = spark.range(1).select(F.lit(i % 3).cast("long").alias("request_id"), F.lit(f"i{i % 3}").alias("query_image_id"))
        requests.unionByName(row, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(landing)
    J.search_requests_stream(spark, landing, corpus, out, f"{workdir}/ckpt").awaitTermination()
    assert [name for name in os.listdir(out) if name.startswith("batch=")] == ["batch=0"]
    _same(J.read_batches(spark, out), S.similar_images_for_requests(spark.read.parquet(landing), corpus))


def test_epoch_metrics_stream(spark, workdir):
    events = read_table(spark, data_dir("sf0.01"), "train_events").withColumn("_arrival", F.monotonically_increasing_id())
    landing, out, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    _deliver_and_run(events, "_arrival", landing, lambda: J.epoch_metrics_stream(spark, landing, out, ckpt))
    _same(J.current_epoch_metrics(spark, out), M.epoch_metrics(read_table(spark, data_dir("sf0.01"), "train_events")))


def test_embedding_upserts_in_reverse_arrival(spark, workdir):
    store = read_table(spark, data_dir("sf0.01"), "embedding_store")
    reverse = store.withColumn("_arrival", -F.monotonically_increasing_id())
    landing, table, ckpt = f"{workdir}/in", f"{workdir}/table", f"{workdir}/ckpt"

    def start():
        return J.upsert_embeddings_stream(spark, landing, table, ckpt)

    _deliver_and_run(reverse.drop("_arrival").withColumn("_arrival", -F.col("pos")), "_arrival", landing, start)
    _replay_last_batch(ckpt)
    start().awaitTermination()
    _same(J.current_embeddings(spark, table), E.latest_embeddings(E.read_store(store)))
