"""Reports over snapshots, dimensions and feeds: counts, transitions, streaks, drift."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalist.functions.bands import band_of
from annalist.operators.changes import streak_summary
from annalist.operators.cumulative import period_series
from annalist.spec import CUSTOMERS, MEASURE, EntitySpec


def band_year_summary(snapshots: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Distinct keys, and distinct active keys, per period and band label as stored."""
    rows = snapshots.select(spec.snapshot_period, spec.band, spec.key, F.coalesce(F.col(spec.active), F.lit(False)).alias("_a"))
    # Distinct (period, band, key, active) first: repeated rows collapse
    # map-side and the counts need no distinct aggregate.
    per_key = rows.distinct().groupBy(spec.snapshot_period, spec.band, spec.key).agg(F.max("_a").alias("_a"))
    return per_key.groupBy(spec.snapshot_period, spec.band).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count(F.when(F.col("_a"), F.lit(1))).cast("bigint").alias("active_customers"),
    )


def approx_customers_by_band_year(snapshots: DataFrame, spec: EntitySpec = CUSTOMERS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per period and band label."""
    return snapshots.groupBy(spec.snapshot_period, spec.band).agg(
        F.approx_count_distinct(spec.key, rsd).cast("bigint").alias("customers_estimate")
    )


def approx_measure_quantiles(facts: DataFrame, measure: str = "measure_1", period: str = "fiscal_period", accuracy: int = 10000) -> DataFrame:
    """Per period: row count and approximate median and 90th percentile of the non-NULL measure."""
    rows = facts.where(F.col(measure).isNotNull())
    q = F.percentile_approx(F.col(measure), [0.5, 0.9], accuracy)
    return (
        rows.groupBy(period)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q"))
        .select(
            period,
            "rows",
            F.col("_q")[0].cast(MEASURE).alias(f"median_{measure}"),
            F.col("_q")[1].cast(MEASURE).alias(f"p90_{measure}"),
        )
    )


def history_elements(snapshots: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """One row per snapshot row and history element, with its 1-based position."""
    return snapshots.select(
        spec.key,
        spec.snapshot_period,
        F.posexplode(spec.history).alias("_pos", "_e"),
    ).select(
        spec.key,
        spec.snapshot_period,
        (F.col("_pos") + 1).cast("int").alias("position"),
        "_e.*",
    )


def attribute_drift(facts: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Keys whose descriptive columns take more than one distinct non-NULL value across their facts."""
    pairs = ", ".join(f"'{a}', {a}" for a in spec.attributes)
    long = facts.where(F.col(spec.key).isNotNull()).select(
        spec.key, F.expr(f"stack({len(spec.attributes)}, {pairs}) as (attribute, value)")
    )
    return (
        long.where(F.col("value").isNotNull())
        .distinct()
        .groupBy(spec.key, "attribute")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"), F.max("value").alias("greatest_value"))
        .where(F.col("distinct_values") > 1)
    )


def band_transitions(states: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Keys moving from each band to each band between directly consecutive periods."""
    w = Window.partitionBy(spec.key).orderBy(spec.snapshot_period)
    moves = states.select(
        spec.snapshot_period,
        F.lag(spec.snapshot_period, 1).over(w).alias("_pp"),
        F.lag(spec.band, 1).over(w).alias("from_band"),
        F.col(spec.band).alias("to_band"),
    )
    return (
        moves.where(F.col("_pp") == F.col(spec.snapshot_period) - 1)
        .groupBy(spec.snapshot_period, "from_band", "to_band")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def longest_band_streak(states: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Per key, its longest run of consecutive periods in one band; the earliest wins a tie."""
    runs = streak_summary(states, spec, (spec.band,), null_safe=True, split_on_gap=True)
    length = (F.col("end_fiscal_year") - F.col("start_fiscal_year") + 1).cast("int")
    best = runs.groupBy(spec.key).agg(
        F.max(F.struct(length.alias("n"), (-F.col("start_fiscal_year")).alias("_neg"), F.col(spec.band).alias("b"), "start_fiscal_year", "end_fiscal_year")).alias("_m")
    )
    return best.select(
        spec.key,
        F.col("_m.n").alias("longest_years"),
        F.col("_m.b").alias(spec.band),
        F.col("_m.start_fiscal_year").alias("start_fiscal_year"),
        F.col("_m.end_fiscal_year").alias("end_fiscal_year"),
    )


def reactivations(spark: SparkSession, states: DataFrame, first: int, last: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Per period in ``[first, last]``: keys active again after an inactive previous row, and active keys."""
    w = Window.partitionBy(spec.key).orderBy(spec.snapshot_period)
    active = F.col(spec.active)
    flagged = states.select(
        spec.snapshot_period,
        (active & (F.lag(spec.active, 1).over(w) == F.lit(False))).alias("_re"),
        active.alias("_a"),
    )
    counts = flagged.groupBy(spec.snapshot_period).agg(
        F.count(F.when(F.col("_re"), F.lit(1))).cast("bigint").alias("reactivated"),
        F.count(F.when(F.col("_a"), F.lit(1))).cast("bigint").alias("active"),
    )
    periods = spark.range(first, last + 1).select(F.col("id").cast("int").alias(spec.snapshot_period))
    return periods.join(counts, spec.snapshot_period, "left").select(
        spec.snapshot_period,
        F.coalesce("reactivated", F.lit(0)).cast("bigint").alias("reactivated"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
    )


def cohort_retention(snapshots: DataFrame, last: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Per cohort of keys with the same first active year, how many are active each year after, up to ``last``.

    Active years are those found in the keys' histories. Every cohort gets a
    row for each year up to ``last``, also where none of its keys is active.
    """
    year = F.col("_year")
    active = (
        snapshots.select(spec.key, F.explode(F.array_distinct(F.col(spec.history)[spec.history_period])).alias("_year"))
        .where(year <= last)
        .distinct()
    )
    cohort = F.min(year).over(Window.partitionBy(spec.key)).alias("cohort_year")
    counts = active.select(cohort, "_year").groupBy("cohort_year", "_year").agg(F.count(F.lit(1)).alias("_n"))
    # One entry per year and cohort, so a cohort's counts fit in a small map.
    per_cohort = counts.groupBy("cohort_year").agg(F.map_from_entries(F.collect_list(F.struct("_year", "_n"))).alias("_by_year"))
    rows = per_cohort.select("*", F.explode(F.sequence(F.col("cohort_year"), F.lit(last))).alias("_year")).select(
        "cohort_year",
        (year - F.col("cohort_year")).cast("int").alias("years_since_first"),
        F.col("_by_year")[F.col("cohort_year")].alias("cohort_customers"),
        F.coalesce(F.try_element_at("_by_year", year), F.lit(0)).cast("bigint").alias("active_customers"),
    )
    return rows.withColumn("retention_rate", F.col("active_customers") / F.col("cohort_customers"))


def keys_per_period(facts: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Every period of the spec's range once, with its number of distinct keys in the facts (0 if it has none)."""
    counts = facts.where(F.col(spec.key).isNotNull()).select(spec.period, spec.key).distinct().groupBy(spec.period).count()
    periods = period_series(facts.sparkSession, spec.first_period, spec.last_period, spec.period)
    return periods.join(counts, spec.period, "left").select(spec.period, F.coalesce("count", F.lit(0)).alias("customers"))


def activity_survival(snapshots: DataFrame, last: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Per starting band, the share of keys still active without a break after each number of periods (Kaplan-Meier).

    A key's stay starts with its first active period. Stays that reach ``last`` are
    censored: how long they will go on isn't known. Active periods and the starting band
    come from the histories.
    """
    entries = snapshots.select(spec.key, F.explode(spec.history).alias("_e")).select(
        spec.key, F.col("_e")[spec.history_period].alias("_year"), F.col("_e")[spec.band_measure].alias("_m")
    )
    active = entries.where(F.col("_year") <= last).groupBy(spec.key, "_year").agg(F.max("_m").alias("_m"))
    by_year = Window.partitionBy(spec.key).orderBy("_year")
    first = active.withColumn("_since", F.col("_year") - F.row_number().over(by_year) + 1).withColumn("_first", F.min("_year").over(by_year))
    stays = (
        first.where(F.col("_since") == F.col("_first"))
        .groupBy(spec.key)
        .agg(F.count(F.lit(1)).alias("n"), F.max("_year").alias("_end"), F.min_by("_m", "_year").alias("_m"))
        .groupBy(band_of(F.col("_m"), spec.bands).alias("start_band"), "n")
        .agg(F.count_if(F.col("_end") < last).alias("ended"), F.count_if(F.col("_end") == last).alias("censored"))
    )
    # One entry per length of stay, so a band's fit in one row.
    bands = stays.groupBy("start_band").agg(F.collect_list(F.struct("n", "ended", "censored")).alias("stays"))
    rows = bands.select("*", F.explode(F.sequence(F.lit(1), F.array_max("stays.n").cast("int"))).alias("years"))

    def customers(*fields: str, longer: bool = False):
        chosen = F.filter("stays", lambda s: s["n"] >= F.col("years") if longer else s["n"] == F.col("years"))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda total, s: total + sum(s[f] for f in fields))

    table = rows.select(
        "start_band",
        "years",
        customers("ended", "censored", longer=True).alias("at_risk"),
        customers("ended").alias("ended"),
        customers("censored").alias("censored"),
    )
    so_far = F.collect_list(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("start_band").orderBy("years"))
    return table.withColumn("survival", F.aggregate(so_far, F.lit(1.0), lambda product, share: product * share))


def snapshot_diff(before: DataFrame, after: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Snapshot rows new, gone or changed between two builds, with key values on both sides."""
    keys = [spec.key, spec.snapshot_period]
    cols = [c for c in before.columns if c not in keys]
    b = before.select(*keys, F.struct(*cols).alias("_b"))
    a = after.select(*keys, F.struct(*cols).alias("_a"))
    j = b.join(a, keys, "full_outer")
    change = (
        F.when(F.col("_b").isNull(), F.lit("new"))
        .when(F.col("_a").isNull(), F.lit("gone"))
        .when(~F.col("_b").eqNullSafe(F.col("_a")), F.lit("changed"))
    )
    out = j.withColumn("change", change).where(F.col("change").isNotNull())
    fields = [(spec.band, spec.band), (spec.active, spec.active), (spec.recency, spec.recency)]
    return out.select(
        *keys,
        "change",
        *[
            col
            for name, f in fields
            for col in (F.col("_b")[f].alias(f"{name}_before"), F.col("_a")[f].alias(f"{name}_after"))
        ],
        F.when(F.col("_b").isNotNull(), F.size(F.col("_b")[spec.history])).cast("int").alias("history_entries_before"),
        F.when(F.col("_a").isNotNull(), F.size(F.col("_a")[spec.history])).cast("int").alias("history_entries_after"),
    )


def band_threshold_sensitivity(
    snapshots: DataFrame, shifts: tuple[Decimal, ...], spec: EntitySpec = CUSTOMERS
) -> DataFrame:
    """Snapshot rows whose band would change if one band's threshold moved by each shift.

    The latest measure of each row comes from its own history. All
    (band, shift) variants are counted in one pass as conditional counts,
    then unpivoted to one row per band and shift.
    """
    measure = F.try_element_at(F.col(spec.history), F.lit(-1))[spec.band_measure]
    current = band_of(measure, spec.bands)
    counts = []
    names = []
    for i, b in enumerate(spec.bands):
        if b.above is None:
            continue
        for j, shift in enumerate(shifts):
            moved = tuple(replace(x, above=x.above + shift) if k == i else x for k, x in enumerate(spec.bands))
            name = f"_c{i}_{j}"
            counts.append(F.count(F.when(band_of(measure, moved) != current, F.lit(1))).alias(name))
            names.append((b.label, shift, name))
    wide = snapshots.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    pairs = ", ".join(f"'{label}', CAST({shift} AS DECIMAL(20,7)), {name}" for label, shift, name in names)
    return wide.select(
        F.expr(f"stack({len(names)}, {pairs}) as (band, shift, changed_rows)"), F.col("_rows").alias("rows")
    ).select("band", "shift", F.col("changed_rows").cast("bigint"), F.col("rows").cast("bigint"))
