"""A similarity index kept on disk, which takes new vectors without a rebuild.

Vectors lie in one folder per cell, the cell of the nearest centre. A search
visits the few cells nearest its query and reads no other folder. The index
starts as a single cell; a cell that outgrows the others is split, and only its
own vectors are written anew.

Three tables make up the index:

- ``centres``: the cells in use, as numbered snapshots;
- ``places``: which cell each image's entry went to, without the vectors;
- ``vectors``: the vectors by cell. A row without a vector says that the image
  has left the cell.

Both other tables only gain files. Each addition has a step number, and an image's highest
step in a cell counts. Places are written first and centres last, so an addition
that was cut short is completed by repeating it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.embeddings import CORPUS_WIDTH, latest_embeddings, vector_status
from vitrine.operators.knn import exact_knn, knn_in_clusters
from vitrine.session import shared_root, ship_package
from vitrine.sources.sinks import read_current, read_saved, write_snapshot

VISITS = 10  # cells that a query visits
SMALLEST = 16  # vectors that a cell may always hold
SAMPLE = 64  # vectors for each new centre that a split is fitted to
MOST_PARTS = 64  # of one cell in one split; larger ones are split again
_ROUNDS = 8
_PLACES = "step long, image_id string, shard string, pos long, cell long"
_VECTORS = "step long, image_id string, shard string, pos long, embedding array<float>, cell long"


def _places(spark: SparkSession, root: str) -> DataFrame:
    return read_saved(spark, f"{root}/places", _PLACES)


def _in_cells(spark: SparkSession, root: str, cells: DataFrame) -> DataFrame:
    """Rows of the named cells; other folders are not read. Only cell numbers pass through here."""
    return read_saved(spark, f"{root}/vectors", _VECTORS).filter(F.col("cell").isin([r[0] for r in cells.select("cell").distinct().collect()]))


def _live(rows: DataFrame) -> DataFrame:
    """Each image's vector in force among ``rows``: ``(image_id, cell, shard, pos, embedding)``."""
    last = F.max_by(F.struct("cell", "shard", "pos", "embedding"), F.struct("step", F.col("embedding").isNotNull()))
    return rows.groupBy("image_id").agg(last.alias("last")).select("image_id", "last.*").filter("embedding is not null")


def _store(entries: DataFrame, centres: DataFrame, root: str) -> None:
    """Write ``entries``, one per image, to the cells of ``centres``; unusable vectors only leave their old cells."""
    spark = entries.sparkSession
    places = _places(spark, root)
    step = (places.agg(F.max("step")).first()[0] or 0) + 1
    usable = entries.filter(vector_status("embedding") == "ok").select("image_id", "embedding")
    home = exact_knn(usable, centres, 1, "image_id", ["cell"]).select("image_id", "cell")
    placed = entries.drop("cell").join(home, "image_id", "left").withColumn("step", F.lit(step).cast("long")).checkpoint()
    left = (places.select("image_id", F.col("cell").alias("old")).dropna().distinct().join(placed, "image_id")
            .filter(~F.col("old").eqNullSafe(F.col("cell"))).withColumn("cell", F.col("old"))
            .withColumn("embedding", F.lit(None).cast("array<float>")))
    columns = ["step", "image_id", "shard", "pos", "embedding", "cell"]
    rows = placed.filter("cell is not null").select(columns).unionByName(left.select(columns)).checkpoint()
    placed.select("step", "image_id", "shard", "pos", "cell").write.mode("append").parquet(f"{root}/places")
    # A cell with very many new vectors is written by several tasks.
    rows.hint("rebalance", "cell").write.mode("append").partitionBy("cell").parquet(f"{root}/vectors")


def _fit_parts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Up to ``parts`` centres of one cell's sampled vectors by k-means; none where the vectors can't be told apart."""
    points = np.unique(np.stack(pdf["embedding"].to_numpy()).astype(np.float64), axis=0)
    parts = int(pdf["parts"].iloc[0])
    if parts > 1 and len(points) == 1:
        return pd.DataFrame({"parent": [], "part": [], "centre": []}, dtype=object)
    centres = points[np.random.default_rng(0).permutation(len(points))[:parts]]
    for _ in range(8):
        nearest = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        centres = np.stack([points[nearest == i].mean(axis=0) for i in np.unique(nearest)])
    return pd.DataFrame({"parent": pdf["cell"].iloc[0], "part": range(len(centres)), "centre": list(centres)})


def _split_large_cells(spark: SparkSession, root: str) -> None:
    """Split cells with over twice the square root of all vectors, and rewrite those that mostly hold replaced ones."""
    for _ in range(_ROUNDS):
        centres, places = read_current(spark, f"{root}/centres"), _places(spark, root)
        now = places.groupBy("image_id").agg(F.max_by("cell", "step").alias("cell")).groupBy("cell").agg(F.count("*").alias("live"))
        sizes = (places.groupBy("cell").agg(F.count("*").alias("written")).join(now, "cell", "left").fillna(0, ["live"])
                 .join(centres.select("cell"), "cell").checkpoint())
        most = max(SMALLEST, 2 * math.isqrt(sizes.agg(F.sum("live")).first()[0] or 0))
        large = (sizes.filter((F.col("live") > most) | ((F.col("written") > most) & (F.col("written") > 2 * F.col("live"))))
                 .withColumn("parts", F.least(F.lit(MOST_PARTS), F.greatest(F.lit(1), F.ceil(2 * F.col("live") / most))).cast("int")))
        if large.isEmpty():
            return
        members = _live(_in_cells(spark, root, large)).checkpoint()
        share = F.pmod(F.xxhash64("image_id"), F.lit(1 << 20)) * F.col("live") < F.col("parts").cast("long") * (SAMPLE << 20)
        parts = (members.join(large, "cell").filter(share).select("cell", "parts", "embedding")
                 .groupBy("cell").applyInPandas(_fit_parts, "parent long, part int, centre array<double>").checkpoint())
        if parts.isEmpty():
            return
        parents = parts.select(F.col("parent").alias("cell")).distinct()
        stamp = places.agg(F.max("step")).first()[0]
        renewed = (centres.join(parents, "cell", "left_anti")
                   .unionByName(parts.select(F.xxhash64(F.lit(stamp), "parent", "part").alias("cell"), F.col("centre").alias("embedding"))).checkpoint())
        _store(members.join(parents, "cell", "left_semi"), renewed, root)
        write_snapshot(renewed, f"{root}/centres")


def add_to_index(entries: DataFrame, root: str) -> None:
    """Bring the index at ``root`` up to date with store ``entries`` ``(image_id, shard, pos, embedding)``.

    An image's last entry in (shard, pos) order counts, in whatever order and
    parts entries arrive; where its vector is unusable, the image leaves the index.
    One addition at a time.
    """
    spark = entries.sparkSession
    shared_root(spark)
    ship_package(spark)
    centres = read_current(spark, f"{root}/centres")
    if centres is None:
        centres = write_snapshot(spark.createDataFrame([(0, [0.0] * CORPUS_WIDTH)], "cell long, embedding array<double>"), f"{root}/centres")
    place = F.struct("shard", "pos")
    known = _places(spark, root).groupBy("image_id").agg(F.max(place).alias("known"))
    fresh = (latest_embeddings(entries).join(known, "image_id", "left")
             .filter(F.col("known").isNull() | (place >= F.col("known"))).drop("known").checkpoint())
    if not fresh.isEmpty():
        _store(fresh, centres, root)
        _split_large_cells(spark, root)


def search_index(images: DataFrame, root: str, k: int = 5, visits: int = VISITS) -> DataFrame:
    """``(query_id, rank, neighbor_id, distance)``: up to ``k`` indexed images near each image that ``images`` names in ``query_id``.

    Images without a vector in the index have no rows. Distances are exact; a near
    image is missed where its cell is not among the ``visits`` nearest ones.
    """
    spark = images.sparkSession
    centres = read_current(spark, f"{root}/centres")
    wanted = images.select(F.col("query_id").alias("image_id")).dropna().distinct()
    own = _places(spark, root).join(wanted, "image_id", "left_semi").join(centres.select("cell"), "cell", "left_semi")
    queries = (_live(_in_cells(spark, root, own).join(wanted, "image_id", "left_semi"))
               .select(F.col("image_id").alias("query_id"), "embedding").checkpoint())
    near = exact_knn(queries, centres, visits, "query_id", ["cell"]).select("query_id", "cell").checkpoint()
    home = _live(_in_cells(spark, root, near)).select("image_id", "embedding", F.col("cell").alias("_cluster")).checkpoint()
    hits = knn_in_clusters(near.join(queries, "query_id").withColumnRenamed("cell", "_cluster"), home, k)
    return hits.withColumnRenamed("image_id", "neighbor_id")
