"""Physical-plan checks: tabular jobs stay in the JVM, photo chains make one
Python pass, scans read only the columns they need, and searches do not
cross-join."""

from __future__ import annotations

import re

import pytest

from tests.helpers import data_dir
from vitrine.operators import images as I
from vitrine.operators import labels as L
from vitrine.operators import listings as C
from vitrine.operators import metrics as M
from vitrine.plans import images as PI
from vitrine.plans import listings as PL
from vitrine.plans import training_log as PT
from vitrine.plans import vectors as PV
from vitrine.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tabular_jobs(spark):
    d = data_dir("sf0.01")
    raw = read_table(spark, d, "listings")
    clean = C.clean_listings(raw)
    images = read_table(spark, d, "product_images")
    dictionary = spark.createDataFrame([("a", 0)], "root_category string, labels int")
    log = read_table(spark, d, "train_events")
    return {
        "clean": clean,
        "rejected": C.rejected_listings(raw),
        "latest": C.latest_listings(clean),
        "training": L.label_listings(clean, dictionary, images),
        "orphans": L.orphan_images(images, raw),
        "epoch_metrics": M.epoch_metrics(log),
        "running_loss": M.running_loss(log),
        "unresolved": PV.unresolved_search_requests(spark, d),
        "scan": PI.scan_image_folder(spark, d),
    }


def test_tabular_jobs_have_no_python_stage(spark):
    for name, df in _tabular_jobs(spark).items():
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), name


def test_photo_chain_is_one_arrow_pass(spark):
    files = read_table(spark, data_dir("sf0.001"), "image_files")
    for df in (I.preprocess_images(files, "train"), I.clean_images(files), I.random_flip(files)):
        assert len(re.findall(r"MapInArrow", _plan(df))) == 1


def test_scans_are_pruned_and_filtered(spark):
    plan = _plan(PI.scan_image_folder(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "content" not in schema
    pushed = _plan(PT.running_loss(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<run_id:string,attempt:int,epoch:int,split:string,batch_idx:int,loss:double>" in pushed


@pytest.mark.parametrize("job", [PV.similar_images_for_requests, PV.similar_listings_for_requests,
                                 PV.similar_images_all])
def test_search_has_no_cross_join(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
