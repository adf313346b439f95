"""Joins and totals over ranges of whole numbers (years, days), without expanding the ranges.

Any range can be cut into a few blocks whose lengths are powers of two and that start
at a multiple of their length, at most two of each length. A point lies in exactly
one such block of each length. So "point in range" becomes equality on (length,
block): a range of two billion periods costs about 60 rows, one of a few years two or
three, and a key with very many points is spread over its blocks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Block lengths are 2^0 to 2^32, enough for every range of 32-bit integers.
LEVELS = range(33)


def _shifted(value: Column, level: Column) -> Column:
    return F.call_function("shiftright", value, level)


def range_blocks(start: Column, end: Column) -> Column:
    """The blocks (structs of level and block) that together hold start to end, both included, once each."""
    first, stop = start.cast("long"), end.cast("long") + 1

    def at(level: Column) -> Column:
        # What is left of the range once shorter blocks have taken its uneven ends.
        low = -_shifted(-first, level)
        high = _shifted(stop, level)
        odd = [F.when((low < high) & (x % 2 != 0), block) for x, block in ((low, low), (high, high - 1))]
        return F.transform(F.array_compact(F.array(*odd)), lambda b: F.struct(level.alias("level"), b.alias("block")))

    # No block is longer than the range; one more level allows for the rounding of the logarithm.
    longest = F.log2(F.greatest(stop - first, F.lit(1))).cast("int") + 1
    return F.flatten(F.transform(F.sequence(F.lit(0), longest), at))


def point_blocks(point: Column, levels: Iterable[int] = LEVELS) -> Column:
    """The block of each of the given levels that holds the point."""
    value = point.cast("long")
    return F.array(*[F.struct(F.lit(n).alias("level"), _shifted(value, F.lit(n)).alias("block")) for n in levels])


def interval_join(points: DataFrame, ranges: DataFrame, on: list[str], point: str, start: str, end: str) -> DataFrame:
    """Every point beside every range that holds it and equals it in the ``on`` columns (NULL equals nothing).

    Ranges include both ends; those that end before they start hold nothing. Except for
    ``on``, the two sides' column names must differ. The points are repeated once per
    block length that occurs among the ranges, which one scan of the ranges finds.
    """
    cut = ranges.where(F.col(start) <= F.col(end)).select("*", F.inline(range_blocks(F.col(start), F.col(end))))
    used = cut.agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("level")))).first()[0] or 0
    levels = [n for n in LEVELS if used >> n & 1] or [0]
    spread = points.select("*", F.inline(point_blocks(F.col(point), levels)))
    return spread.join(cut, [*on, "level", "block"]).drop("level", "block")


def totals_at(points: DataFrame, ranges: DataFrame, point: str, start: str, end: str, totals: dict[str, Column]) -> DataFrame:
    """Every point with sums over the ranges that hold it; ``totals`` names the summed expressions.

    The ranges are summed per block before they meet the points, so only block totals are
    shuffled, however many ranges there are. A sum is NULL where no range holds the point.
    """
    cut = ranges.where(F.col(start) <= F.col(end)).select(
        *[value.alias(name) for name, value in totals.items()], F.inline(range_blocks(F.col(start), F.col(end)))
    )
    per_block = cut.groupBy("level", "block").agg(*[F.sum(name).alias(name) for name in totals])
    spread = points.select(point, F.inline(point_blocks(F.col(point))))
    found = spread.join(per_block, ["level", "block"], "left")
    return found.groupBy(point).agg(*[F.sum(name).alias(name) for name in totals])
