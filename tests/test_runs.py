"""End-to-end runs write their tables and agree with the single jobs."""

from __future__ import annotations

import os

from tests.helpers import data_dir, normalise
from vitrine.plans import listings as PL
from vitrine.plans import runs
from vitrine.plans import training_log as PT
from vitrine.plans import vectors as PV


def test_runs_chain(spark, workdir):
    d = data_dir("sf0.01")
    listing_out = runs.prepare_listings(spark, d, f"{workdir}/listings")
    assert normalise(spark.read.parquet(listing_out["clean_listings"]).toPandas()).equals(
        normalise(PL.cleaned(spark, d).toPandas()))
    assert os.path.isdir(f"{listing_out['training_table']}/training")
    corpus_out = runs.build_search_corpus(spark, d, f"{workdir}/corpus")
    assert normalise(spark.read.parquet(corpus_out["search_corpus"]).toPandas()).equals(
        normalise(PV.corpus(spark, d).toPandas()))
    answers = runs.answer_requests(spark, d, corpus_out["search_corpus"], f"{workdir}/answers",
                                   listing_out["clean_listings"])
    assert normalise(spark.read.parquet(answers["similar_listings"]).toPandas()).equals(
        normalise(PV.similar_listings_for_requests(spark, d).toPandas()))
    photos = runs.prepare_photos(spark, data_dir("sf0.001"), f"{workdir}/photos")
    assert spark.read.parquet(photos["cleaned_images"]).count() > 0
    logs = runs.summarise_training_log(spark, d, f"{workdir}/logs")
    got = spark.read.parquet(logs["epoch_metrics"]).select(*PT.METRIC_COLUMNS)
    assert normalise(got.toPandas()).equals(normalise(PT.epoch_metrics(spark, d).toPandas()))
    assert any(name.startswith("run_id=") for name in os.listdir(logs["metrics_text"]))


def test_train_and_evaluate_run(spark, workdir):
    from vitrine.operators.training import HeadConfig

    d = data_dir("sf0.01")
    listing_out = runs.prepare_listings(spark, d, f"{workdir}/listings")
    corpus_out = runs.build_search_corpus(spark, d, f"{workdir}/corpus")
    out = runs.train_and_evaluate(spark, d, corpus_out["search_corpus"], listing_out["clean_listings"],
                                  listing_out["category_dictionary"], f"{workdir}/train",
                                  HeadConfig(epochs=2, iterations_per_epoch=3))
    evaluation = spark.read.parquet(out["evaluation"]).collect()
    assert sorted(r.epoch for r in evaluation) == [1, 2]
    assert all(r.samples > 0 and 0 <= r.accuracy <= 1 for r in evaluation)


def test_command_line_run(spark, workdir):
    from vitrine.__main__ import main

    written = main(["prepare-photos", "--data", data_dir("sf0.001"), "--out", f"{workdir}/cli"])
    assert set(written) == {"cleaned_images", "unreadable_images"}
    assert spark.read.parquet(written["cleaned_images"]).count() > 0
