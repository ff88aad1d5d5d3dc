"""Connected components by alternating large-star and small-star.

Each step replaces links by links to the smallest neighbour until every
component is one star around its smallest node. A node's neighbours are never
gathered: a grouped minimum finds the centre and a join hands it out, so a node
with very many links is dealt over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.storage import WorkFolder


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its smallest neighbour (or itself) to its larger neighbours."""
    arcs = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    centre = arcs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (arcs.filter("v > u").join(centre, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .filter("u > v").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them. Rows have u > v."""
    centre = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(centre, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(centre.withColumnRenamed("m", "v")).distinct()


def connected_components(links: DataFrame, work: WorkFolder) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)``; a component is named by its smallest node.

    Loops, nulls and repeated links are ignored; a node without links to others
    has no row.
    """
    now = work.keep(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                    .distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = seen
        now = work.keep(_small_star(_large_star(now)), "links")
