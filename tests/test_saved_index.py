"""The saved similarity index: additions in parts, replaced vectors, splits, and searches of few cells."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import saved_index as S
from vitrine.sources.sinks import read_current

ENTRIES = "image_id string, shard string, pos long, embedding array<float>"


def _entries():
    """Made-up vectors in 12 groups; some are replaced by one of another group, or by an unusable one."""
    rng = np.random.default_rng(3)
    groups = rng.normal(size=(12, 1000)) * 3
    vector = lambda group: (groups[group] + rng.normal(size=1000) * 0.5).astype(np.float32).tolist()
    rows = [(f"i{n:03d}", "s0", n, vector(n % 12)) for n in range(240)]
    rows += [(f"i{n:03d}", "s1", n, vector((n + 5) % 12)) for n in range(0, 240, 10)]
    rows += [("i001", "s1", 900, None), ("i002", "s1", 901, [1.0]), ("i003", "s1", 902, [float("nan")] * 1000)]
    rows += [(f"copy{n}", "s2", n, [1.0] * 1000) for n in range(40)]
    return rows


def _current(rows):
    newest = {}
    for image, shard, pos, vector in sorted(rows, key=lambda r: r[1:3]):
        newest[image] = vector
    return {i: np.asarray(v, dtype=float) for i, v in newest.items() if v is not None and len(v) == 1000 and not np.isnan(v[0])}


@pytest.mark.parametrize("backwards", [False, True])
def test_additions_in_any_order(spark, workdir, backwards):
    rows = _entries()
    parts = [rows[:100], rows[100:250], rows[250:], rows[90:120]]  # the last part has arrived before
    for part in reversed(parts) if backwards else parts:
        S.add_to_index(spark.createDataFrame(part, ENTRIES), workdir)
    want = _current(rows)
    centres = read_current(spark, f"{workdir}/centres")
    held = S._live(S._in_cells(spark, workdir, centres)).collect()
    assert len(held) == len(want) and all(np.array_equal(want[r.image_id], r.embedding) for r in held)
    assert centres.count() > 5

    asked = sorted(want)[::7] + ["i001", "unknown", None]
    got = {}
    for r in S.search_index(spark.createDataFrame([(a,) for a in asked], "query_id string"), workdir, visits=4).collect():
        got.setdefault(r.query_id, []).append(r)
    assert sorted(got) == sorted(want)[::7]
    names, found = sorted(want), 0
    matrix = np.stack([want[n] for n in names])
    for query, hits in got.items():
        exact = ((matrix - want[query]) ** 2).sum(axis=1)
        by_name = dict(zip(names, exact))
        hits.sort(key=lambda r: r["rank"])
        assert len({h.neighbor_id for h in hits}) == len(hits) <= 5
        assert np.allclose([h.distance for h in hits], [by_name[h.neighbor_id] for h in hits], rtol=1e-9)
        found += sum(h.distance <= np.sort(exact)[4] * (1 + 1e-9) for h in hits)
    assert found >= 0.9 * 5 * len(got)


def test_a_search_reads_only_its_cells(spark, workdir):
    S.add_to_index(spark.createDataFrame(_entries(), ENTRIES), workdir)
    one = read_current(spark, f"{workdir}/centres").limit(1)
    plan = S._in_cells(spark, workdir, one)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(cell" in plan and f"= {one.first().cell})" in plan


def test_nothing_to_add(spark, workdir):
    S.add_to_index(spark.createDataFrame([], ENTRIES), workdir)
    assert S.search_index(spark.createDataFrame([("a",)], "query_id string"), workdir).count() == 0


def test_one_addition_that_makes_very_many_cells(spark, workdir):
    # 1,100 made-up vectors fill the first cell so far that it is split into more than 32.
    values = F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: F.sin(F.col("id") * i).cast("float"))
    entries = spark.range(1100).select(F.concat(F.lit("i"), "id").alias("image_id"), F.lit("s").alias("shard"), F.col("id").alias("pos"), values.alias("embedding"))
    S.add_to_index(entries, workdir)
    assert read_current(spark, f"{workdir}/centres").count() > 1
    [hit] = S.search_index(spark.createDataFrame([("i7",)], "query_id string"), workdir, 1).collect()
    assert (hit.neighbor_id, hit.distance) == ("i7", 0.0)
