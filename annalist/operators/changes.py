"""Change detection over stored snapshots: previous values, flags and streaks.

Stored snapshots cross the network once, grouped by (key, period) after a
map-side partial aggregation, so copies of a row (however many) collapse
before the shuffle. What leaves that aggregation is one narrow row per key
and period (tracked values and a conflict flag), shuffled by key; every
later step (the per-key quarantine, the lag and running sum, the grouping
into streaks) is clustered by key, so Spark plans them on that one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annalist.functions.bands import invalid_label
from annalist.functions.columns import differs, plain_differs
from annalist.spec import CUSTOMERS, EntitySpec


def snapshot_flags(
    snapshots: DataFrame,
    spec: EntitySpec = CUSTOMERS,
    upto: int | None = None,
    since: int | None = None,
    tracked: tuple[str, ...] | None = None,
) -> DataFrame:
    """One narrow row per (key, period): tracked values and the key's quarantine flags.

    Rows with period in ``[since, upto]`` are read; identical rows count once.
    ``_q_label`` marks a key with a band label outside the spec's labels
    (NULL allowed) in one of its rows; ``_q_conflict`` a key with two
    differing rows for one period. Differing rows are found exactly: the
    least and the greatest whole row of a (key, period) are equal exactly
    when all its rows are identical. The result is small (no histories), so
    a job that needs both the states and the quarantine can checkpoint it
    and read the snapshots once.
    """
    tracked = tuple(tracked or spec.tracked_columns())
    period = spec.snapshot_period
    rows = snapshots
    if upto is not None:
        rows = rows.where(F.col(period) <= upto)
    if since is not None:
        rows = rows.where(F.col(period) >= since)
    whole = F.struct(*[F.col(c) for c in snapshots.columns])
    per_year = rows.groupBy(spec.key, period).agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    narrow = per_year.select(
        spec.key,
        period,
        *[F.col("_lo")[c].alias(c) for c in tracked],
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"),
        (
            invalid_label(F.col("_lo")[spec.band], spec.bands) | invalid_label(F.col("_hi")[spec.band], spec.bands)
        ).alias("_bad_label"),
    )
    per_key = Window.partitionBy(spec.key)
    return narrow.select(
        spec.key,
        period,
        *tracked,
        F.max("_conflict").over(per_key).alias("_q_conflict"),
        F.max("_bad_label").over(per_key).alias("_q_label"),
    )


def states_of(flags: DataFrame, spec: EntitySpec = CUSTOMERS, tracked: tuple[str, ...] | None = None) -> DataFrame:
    """The clean (key, period, tracked...) rows of a :func:`snapshot_flags` frame."""
    tracked = tuple(tracked or spec.tracked_columns())
    return flags.where(~F.col("_q_conflict") & ~F.col("_q_label")).select(spec.key, spec.snapshot_period, *tracked)


def quarantine_of(flags: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """One row per quarantined key and reason of a :func:`snapshot_flags` frame."""
    return (
        flags.where(F.col("_q_conflict") | F.col("_q_label"))
        .select(
            spec.key,
            F.explode(
                F.array_compact(
                    F.array(
                        F.when(F.col("_q_label"), F.lit("invalid_label")),
                        F.when(F.col("_q_conflict"), F.lit("conflicting_rows")),
                    )
                )
            ).alias("reason"),
        )
        .distinct()
    )


def snapshot_states(
    snapshots: DataFrame,
    spec: EntitySpec = CUSTOMERS,
    upto: int | None = None,
    since: int | None = None,
    tracked: tuple[str, ...] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Clean (key, period, tracked...) rows of the snapshots, and the quarantined keys.

    A key is quarantined (no state rows) when one of its rows carries a band
    label outside the spec's labels (NULL allowed) or when two differing rows
    share its (key, period). Returns ``(states, quarantine)`` where
    ``quarantine`` has one row per key and reason. See :func:`snapshot_flags`.
    """
    flags = snapshot_flags(snapshots, spec, upto, since, tracked)
    return states_of(flags, spec, tracked), quarantine_of(flags, spec)


def built_states(
    snapshots: DataFrame,
    spec: EntitySpec = CUSTOMERS,
    upto: int | None = None,
    tracked: tuple[str, ...] | None = None,
) -> DataFrame:
    """(key, period, tracked...) rows of snapshots this library built and checked.

    A built snapshot table has one row per key and period and only valid
    labels (its load checks both), so nothing needs quarantining and the
    whole-row comparison of :func:`snapshot_states` can be skipped.
    """
    tracked = tuple(tracked or spec.tracked_columns())
    rows = snapshots if upto is None else snapshots.where(F.col(spec.snapshot_period) <= upto)
    return rows.select(spec.key, spec.snapshot_period, *tracked)


def _ordered(spec: EntitySpec) -> Window:
    return Window.partitionBy(spec.key).orderBy(spec.snapshot_period)


def previous_values(states: DataFrame, spec: EntitySpec = CUSTOMERS, tracked: tuple[str, ...] | None = None) -> DataFrame:
    """Adds ``previous_<col>`` per tracked column from the key's previous row (NULL on the first)."""
    tracked = tuple(tracked or spec.tracked_columns())
    w = _ordered(spec)
    return states.select(
        spec.key,
        spec.snapshot_period,
        *tracked,
        *[F.lag(c, 1).over(w).alias(f"previous_{c}") for c in tracked],
    )


def _differs_from_previous(c: str, null_safe: bool) -> Column:
    pair = [(F.col(c), F.col(f"previous_{c}"))]
    return differs(pair) if null_safe else plain_differs(pair)


def change_flags(
    states: DataFrame,
    spec: EntitySpec = CUSTOMERS,
    tracked: tuple[str, ...] | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Previous values plus a 0/1 ``<col>_change_indicator`` per tracked column; 0 on a key's first row."""
    tracked = tuple(tracked or spec.tracked_columns())
    w = _ordered(spec)
    prev = previous_values(states, spec, tracked).withColumn("_first", F.row_number().over(w) == 1)
    return prev.select(
        "*",
        *[
            F.when(~F.col("_first") & _differs_from_previous(c, null_safe), F.lit(1))
            .otherwise(F.lit(0))
            .alias(f"{c}_change_indicator")
            for c in tracked
        ],
    ).drop("_first")


def change_indicator(
    states: DataFrame,
    spec: EntitySpec = CUSTOMERS,
    tracked: tuple[str, ...] | None = None,
    null_safe: bool = True,
    split_on_gap: bool = False,
) -> DataFrame:
    """One 0/1 ``change_indicator``: any tracked column changed since the key's previous row.

    With ``split_on_gap`` a period that does not directly follow the
    previous row's period also counts as a change.
    """
    tracked = tuple(tracked or spec.tracked_columns())
    w = _ordered(spec)
    period = F.col(spec.snapshot_period)
    first = F.row_number().over(w) == 1
    prev_period = F.lag(spec.snapshot_period, 1).over(w)
    changed = F.lit(False)
    for c in tracked:
        pair = [(F.col(c), F.lag(c, 1).over(w))]
        changed = changed | (differs(pair) if null_safe else plain_differs(pair))
    if split_on_gap:
        changed = changed | (period != prev_period + 1)
    return states.select(
        spec.key,
        spec.snapshot_period,
        *tracked,
        F.when(~first & changed, F.lit(1)).otherwise(F.lit(0)).alias("change_indicator"),
    )


def streak_ids(
    states: DataFrame,
    spec: EntitySpec = CUSTOMERS,
    tracked: tuple[str, ...] | None = None,
    null_safe: bool = True,
    split_on_gap: bool = False,
) -> DataFrame:
    """Change indicator plus ``streak_identifier``, the running count of changes from 0."""
    flagged = change_indicator(states, spec, tracked, null_safe, split_on_gap)
    running = _ordered(spec).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("streak_identifier", F.sum("change_indicator").over(running).cast("bigint"))


def streak_summary(
    states: DataFrame,
    spec: EntitySpec = CUSTOMERS,
    tracked: tuple[str, ...] | None = None,
    null_safe: bool = True,
    split_on_gap: bool = False,
) -> DataFrame:
    """One row per key and streak: its tracked values and first and last period.

    With ``null_safe=False`` a streak is further split by its tracked values,
    so a NULL inside a streak becomes its own row that overlaps the others.
    """
    tracked = tuple(tracked or spec.tracked_columns())
    streaks = streak_ids(states, spec, tracked, null_safe, split_on_gap)
    period = spec.snapshot_period
    bounds = [F.min(period).alias("start_fiscal_year"), F.max(period).alias("end_fiscal_year")]
    if null_safe:
        grouped = streaks.groupBy(spec.key, "streak_identifier").agg(
            *[F.first(c).alias(c) for c in tracked], *bounds
        )
    else:
        grouped = streaks.groupBy(spec.key, "streak_identifier", *tracked).agg(*bounds)
    return grouped.select(spec.key, "streak_identifier", *tracked, "start_fiscal_year", "end_fiscal_year")
