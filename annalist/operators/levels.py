"""Lasting changes of level in a key's measure, by optimal segmentation of its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalist.spec import CUSTOMERS, EntitySpec

#: A level lasts for at least so many values.
SHORTEST = 2
#: A further level must lower the squared error by this many times the noise and the logarithm of the number of values.
PENALTY = 3.0
#: Least variance that counts as noise, so that an almost constant history isn't cut up.
LEAST_NOISE = 0.25


def noise(values: Column) -> Column:
    """Variance around the level, from the median squared step: a few jumps don't raise it, as they would a mean."""
    steps = F.zip_with(F.slice(values, 2, F.size(values)), F.slice(values, 1, F.greatest(F.size(values) - 1, F.lit(0))), lambda b, a: (b - a) * (b - a))
    middle = F.try_element_at(F.array_sort(steps), (F.size(steps) / 2).cast("int") + 1)
    # The median of a squared difference of two normal values is 0.91 times the variance of one.
    return F.greatest(F.coalesce(middle, F.lit(0.0)) / 0.91, F.lit(LEAST_NOISE))


def without_odd_ones(values: Column) -> Column:
    """Each value replaced by the median of it and its neighbours: single odd values go, lasting steps stay where they are."""

    def median(_: Column, i: Column) -> Column:
        first = F.greatest(F.least(i - 1, F.size(values) - 3), F.lit(0))  # the ends look inwards
        return F.element_at(F.array_sort(F.slice(values, first + 1, 3)), 2)

    return F.transform(values, median)


def segment_ends(values: Column, penalty: Column) -> Column:
    """Where the levels end (as counts of values, ascending) that give the least squared error plus ``penalty`` for each level.

    The best segmentation of the first j values is a best one of the first i and one
    more level, for some i. Among equally good ones the longer last level wins. Histories
    of under two levels' length have one level.
    """
    sums = F.array(F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("q")))

    def added(total: Column, value: Column) -> Column:
        last = F.element_at(total, -1)
        return F.array_append(total, F.struct((last["s"] + value).alias("s"), (last["q"] + value * value).alias("q")))

    def ends(found: Column) -> Column:
        def back(way: Column, _: Column) -> Column:
            return F.when(way[0] > 0, F.concat(F.array(F.element_at(found, way[0] + 1)["start"]), way)).otherwise(way)

        return F.filter(F.aggregate(found, F.array(F.size(values)), back), lambda end: end > 0)

    def best(sums: Column) -> Column:
        def error(i: Column, j: Column) -> Column:
            low, high = F.element_at(sums, i + 1), F.element_at(sums, j + 1)
            return high["q"] - low["q"] - (high["s"] - low["s"]) * (high["s"] - low["s"]) / (j - i)

        def extended(found: Column, j: Column) -> Column:
            # From 0 always, else only where both this level and those before are long enough.
            starts = F.filter(F.sequence(F.lit(0), j - 1), lambda i: (i == 0) | ((i >= SHORTEST) & (j - i >= SHORTEST)))
            options = F.transform(
                starts, lambda i: F.struct((F.element_at(found, i + 1)["cost"] + error(i, j) + penalty).alias("cost"), i.alias("start"))
            )
            return F.array_append(found, F.array_min(options))

        empty = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("start")))
        return F.aggregate(F.sequence(F.lit(1), F.size(values)), empty, extended, ends)

    return F.aggregate(values, sums, added, best)


def level_changes(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """One row per lasting change of the band measure: its first period, and the mean and length of both levels.

    ``clean`` has one fact per key and period, so a key's history fits in one array.
    Periods without a fact or measure are passed over, and a single odd value is no level.
    """
    entry = F.struct(F.col(spec.period).alias("year"), F.col(spec.band_measure).cast("double").alias("value"))
    history = clean.where(F.col(spec.band_measure).isNotNull()).groupBy(spec.key).agg(F.array_sort(F.collect_list(entry)).alias("_h"))
    history = history.where(F.size("_h") >= 2 * SHORTEST)
    values = F.col("_h")["value"]
    penalty = F.lit(PENALTY) * noise(values) * F.log(F.size("_h"))
    ready = history.select(spec.key, "_h", without_odd_ones(values).alias("_v"), penalty.alias("_p"))
    cut = ready.select(spec.key, "_h", segment_ends(F.col("_v"), F.col("_p")).alias("_ends"))

    def level(end: Column, start: Column) -> Column:
        part = F.slice(values, start + 1, end - start)
        mean = F.aggregate(part, F.lit(0.0), lambda a, b: a + b) / (end - start)
        return F.struct(F.element_at("_h", start + 1)["year"].alias("year"), F.round(mean, 4).alias("mean"), (end - start).alias("n"))

    starts = F.concat(F.array(F.lit(0)), F.slice("_ends", 1, F.size("_ends") - 1))
    levels = cut.select(spec.key, F.zip_with("_ends", starts, level).alias("_l"))
    pairs = levels.select(spec.key, F.posexplode(F.slice("_l", 2, F.size("_l"))).alias("_i", "_new"), "_l")
    old = F.element_at("_l", F.col("_i") + 1)
    return pairs.select(
        spec.key,
        F.col("_new.year").alias("change_year"),
        old["mean"].alias("level_before"),
        F.col("_new.mean").alias("level_after"),
        old["n"].alias("years_before"),
        F.col("_new.n").alias("years_after"),
    )
