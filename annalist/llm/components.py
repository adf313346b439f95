"""Connected components of a link table, by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node it knows. All of it is grouping and joining, so links of any number
stay distributed, and the number of rounds grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalist.llm.common import materialised


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """For each node: its larger neighbours linked to the smallest of its neighbourhood."""
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return near.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """For each node: itself and its smaller neighbours linked to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """node and root (the component's smallest node) for every linked node except the roots.

    ``links`` has two columns of one orderable type, in any direction, repeats and
    self-links allowed. No links give no rows.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialised(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = materialised(_smaller_to_smallest(_larger_to_smallest(links).distinct()).distinct())
