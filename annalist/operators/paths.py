"""Which sequences of labels many keys pass through over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalist.session import cut_lineage
from annalist.spec import CUSTOMERS, EntitySpec


def paths(states: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Every distinct path with its number of keys: a key's labels in order, NULLs skipped, repeats in a row merged.

    ``states`` has one row per key and period, so a key's labels fit in one array.
    """
    seen = states.where(F.col(spec.band).isNotNull()).groupBy(spec.key)
    labels = seen.agg(F.array_sort(F.collect_list(F.struct(spec.snapshot_period, spec.band)))[spec.band].alias("labels"))
    moved = F.filter("labels", lambda label, i: (i == 0) | (label != F.try_element_at("labels", F.greatest(i, F.lit(1)))))
    return labels.groupBy(moved.alias("path")).agg(F.count(F.lit(1)).alias("customers"))


def frequent_paths(paths: DataFrame, percent: int) -> DataFrame:
    """Patterns that at least ``percent`` of 100 keys follow: their labels in order, not necessarily side by side.

    Patterns grow by one label per round. Each path keeps where its earliest match of
    a pattern ends, so a round looks only at what lies behind, and only patterns that are
    still frequent go on. Keys with equal paths are one row throughout.
    """
    paths = cut_lineage(paths)
    total = paths.agg(F.coalesce(F.sum("customers"), F.lit(0))).first()[0]
    grown = paths.select("path", "customers", F.array().cast("array<string>").alias("pattern"), F.lit(0).alias("at"))
    rounds = []
    while not rounds or not rounds[-1].isEmpty():
        rest = F.slice("path", F.col("at") + 1, F.size("path"))
        following = F.transform(
            F.array_distinct(rest), lambda label: F.struct(label.alias("label"), F.array_position(rest, label).cast("int").alias("step"))
        )
        grown = grown.select("path", "customers", "pattern", "at", F.inline(following)).select(
            "path", "customers", F.array_append("pattern", F.col("label")).alias("pattern"), (F.col("at") + F.col("step")).alias("at")
        )
        grown = cut_lineage(grown)
        counts = grown.groupBy("pattern").agg(F.sum("customers").alias("customers"))
        rounds.append(cut_lineage(counts.where(F.col("customers") * 100 >= total * percent)))
        grown = grown.join(rounds[-1].select("pattern"), "pattern", "left_semi")
    found = rounds[0]
    for later in rounds[1:]:
        found = found.unionByName(later)
    return found.select(
        F.array_join("pattern", ">").alias("pattern"), F.size("pattern").alias("steps"), "customers", (F.col("customers") / total).alias("share")
    )
