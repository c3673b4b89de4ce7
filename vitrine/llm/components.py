"""Connected components of a graph given as a table of links, as Spark jobs.

Every node repeatedly takes the smallest label among its neighbours, then jumps
to its label's own label, so labels cross long chains in few steps. Nothing is
gathered: links and labels stay in tables, each step is written to the shared
checkpoint folder, and a node with very many links is reduced by partial
minimums before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import shared_root


def _digest(labels: DataFrame) -> int:
    return labels.select(F.bit_xor(F.xxhash64("node", "label"))).first()[0] or 0


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that ``links`` names; the component is its smallest node.

    ``a`` and ``b`` are longs. Repeated links, reversed links and links of a
    node to itself change nothing; links with a null end are left out.
    """
    shared_root(links.sparkSession)
    one = links.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    both = one.unionAll(one.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    labels = (both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low"))
              .select("node", F.least("node", "low").alias("label")).checkpoint())
    before, now = None, _digest(labels)
    while before != now:
        # Both inputs of each join are plain tables: adaptive execution can split a hot node.
        heard = both.join(labels, both["v"] == labels["node"]).select(F.col("u").alias("node"), "label")
        lower = heard.unionAll(labels).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        target = lower.select(F.col("node").alias("label"), F.col("label").alias("root"))
        labels = lower.join(target, "label").select("node", F.col("root").alias("label")).checkpoint()
        before, now = now, _digest(labels)
    return labels.withColumnRenamed("label", "component")
