"""The cumulative snapshot table: one row per key per period with its history.

Everything is derived from one aggregation per key over the cleaned facts:
the first period, the descriptive maxima and the key's facts in range as a
sorted array. That array is bounded by the number of periods in the range
(one cleaned fact per key and period), so the aggregation never gathers an
unbounded group. Each snapshot row is then a pure projection of that row and
one period of ``sequence(first, last)``: no join and no window, one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annalist.functions.bands import band_of
from annalist.functions.columns import differs
from annalist.spec import CUSTOMERS, FISCAL_METRICS, EntitySpec

_FACTS = "_facts"
_FIRST = "first_fiscal_period"


def empty_history() -> Column:
    """An empty history array of the declared element type."""
    return F.array().cast(T.ArrayType(FISCAL_METRICS))


def _entry(spec: EntitySpec, period: Column | None = None) -> Column:
    period = F.col(spec.period) if period is None else period
    return F.struct(
        period.cast("int").alias(spec.history_period),
        *[F.col(m).cast(FISCAL_METRICS[m].dataType).alias(m) for m in spec.metrics],
    )


def period_series(spark: SparkSession, first: int, last: int, name: str = "fiscal_period") -> DataFrame:
    """One row per period from ``first`` to ``last``, both included."""
    if first > last:
        raise ValueError(f"empty period range {first}..{last}")
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias(name))


def snapshot_at(snapshots: DataFrame, value: int, columns: list[str] | None = None, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """The snapshot rows of one period, projected to ``columns`` (key, band and flag by default)."""
    columns = columns or [spec.key, spec.band, spec.active]
    return snapshots.where(F.col(spec.snapshot_period) == value).select(*columns)


def key_summary(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Per key: first period (any year), descriptive maxima (any year) and facts in range.

    ``_facts`` holds the key's facts with period inside the spec's range,
    ascending by period. String maxima use code-point order ('9' > '10').
    """
    in_range = F.col(spec.period).between(spec.first_period, spec.last_period)
    return clean.groupBy(spec.key).agg(
        F.min(spec.period).cast("int").alias(_FIRST),
        F.array_sort(F.collect_list(F.when(in_range, _entry(spec)))).alias(_FACTS),
        *[F.max(a).alias(a) for a in spec.attributes],
    )


def first_seen(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Each key's earliest period over all its cleaned facts, in range or not."""
    return clean.groupBy(spec.key).agg(F.min(spec.period).cast("int").alias(_FIRST))


def _spine_years(spec: EntitySpec) -> Column:
    first = F.col(_FIRST)
    return F.explode(F.sequence(F.greatest(first, F.lit(spec.first_period)).cast("int"), F.lit(spec.last_period)))


def period_spine(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """One row per key and period from max(first, range start) to range end.

    Keys first seen after the range end get no rows. ``sequence`` is only
    reached with ``first <= end``, so it always counts upwards.
    """
    return (
        first_seen(clean, spec)
        .where(F.col(_FIRST) <= spec.last_period)
        .select(spec.key, _FIRST, _spine_years(spec).alias(spec.period))
    )


def _summary_spine(summary: DataFrame, spec: EntitySpec) -> DataFrame:
    return summary.where(F.col(_FIRST) <= spec.last_period).select(
        "*", _spine_years(spec).alias(spec.period)
    )


def _history_upto(period: Column, spec: EntitySpec) -> Column:
    return F.filter(F.col(_FACTS), lambda e: e[spec.history_period] <= period)


def densify(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """The spine with each period's fact attached; periods without a fact are empty.

    ``is_present`` marks a cleaned fact for the key and period; a present fact
    can still carry NULL measures.
    """
    spine = _summary_spine(key_summary(clean, spec), spec)
    fact = F.try_element_at(F.filter(F.col(_FACTS), lambda e: e[spec.history_period] == F.col(spec.period)), F.lit(1))
    return spine.select(
        spec.key,
        spec.period,
        fact.isNotNull().alias("is_present"),
        *[fact[m].alias(m) for m in spec.metrics],
    )


def cumulative_history(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Per key and spine period, the array of its facts so far, oldest first.

    Facts before the range start never enter the array; it is empty when the
    key has no fact in range yet.
    """
    spine = _summary_spine(key_summary(clean, spec), spec)
    return spine.select(spec.key, spec.period, _history_upto(F.col(spec.period), spec).alias(spec.history))


def static_attributes(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Per key, the greatest non-NULL value of each descriptive column, each on its own."""
    return clean.groupBy(spec.key).agg(*[F.max(a).alias(a) for a in spec.attributes])


def _last(history: Column) -> Column:
    # try_element_at(-1) is NULL on an empty array, where element_at raises.
    return F.try_element_at(history, F.lit(-1))


def latest_entry(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """The last history entry as of each spine period, carried whole over periods without a fact."""
    hist = cumulative_history(clean, spec)
    last = _last(F.col(spec.history))
    return hist.select(
        spec.key,
        spec.period,
        last[spec.history_period].alias(f"last_{spec.history_period}"),
        *[last[m].alias(f"last_{m}") for m in spec.metrics],
    )


def classify_band(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Band of each key and period from its latest measure; NULL or no history is the catch-all band."""
    latest = latest_entry(clean, spec)
    measure = F.col(f"last_{spec.band_measure}")
    return latest.select(spec.key, spec.period, measure, band_of(measure, spec.bands).alias(spec.band))


def activity_recency(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Periods since the latest fact, and whether the key had a fact in the period."""
    latest = latest_entry(clean, spec)
    last = F.col(f"last_{spec.history_period}")
    return latest.select(
        spec.key,
        spec.period,
        (F.col(spec.period) - last).cast("int").alias(spec.recency),
        (last == F.col(spec.period)).alias(spec.active),
    )


def _derived(history: Column, period: Column, spec: EntitySpec) -> list[Column]:
    last = _last(history)
    return [
        band_of(last[spec.band_measure], spec.bands).alias(spec.band),
        (period - last[spec.history_period]).cast("int").alias(spec.recency),
        (last[spec.history_period] == period).alias(spec.active),
    ]


def build_snapshots(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """The cumulative snapshot table for the spec's range, in the declared column order.

    ``clean`` must hold one row per (key, period), as :func:`latest_facts`
    gives; NULL keys are dropped.
    """
    summary = key_summary(clean.where(F.col(spec.key).isNotNull()), spec)
    rows = _summary_spine(summary, spec).select(
        spec.key,
        *spec.attributes,
        _history_upto(F.col(spec.period), spec).alias(spec.history),
        F.col(spec.period).alias("_y"),
    )
    return rows.select(
        spec.key,
        *spec.attributes,
        spec.history,
        *_derived(F.col(spec.history), F.col("_y"), spec),
        F.col("_y").alias(spec.snapshot_period),
    ).select(*snapshot_columns(spec))


def snapshot_columns(spec: EntitySpec = CUSTOMERS) -> list[str]:
    """Declared column order of the snapshot table."""
    return [
        spec.key,
        *spec.attributes,
        spec.history,
        spec.band,
        spec.recency,
        spec.snapshot_period,
        spec.active,
    ]


def snapshot_from_state(rows: DataFrame, period_value: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Band, recency and flag recomputed from each row's own history as of ``period_value``."""
    period = F.lit(period_value)
    return rows.select(
        spec.key,
        *spec.attributes,
        spec.history,
        *_derived(F.col(spec.history), period, spec),
        period.cast("int").alias(spec.snapshot_period),
    ).select(*snapshot_columns(spec))


def rebuilt_from_history(snapshots: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Every snapshot row with band, recency and flag rebuilt from its own history.

    The values as stored stay beside them in ``stored_`` columns. A row whose
    stored values agree with its history comes out as it was.
    """
    derived = [spec.band, spec.recency, spec.active]
    # Renamed first: the rebuilt columns take the stored ones' names.
    stored = snapshots.withColumnsRenamed({c: f"stored_{c}" for c in derived})
    return stored.select("*", *_derived(F.col(spec.history), F.col(spec.snapshot_period), spec)).select(
        *snapshot_columns(spec), *[f"stored_{c}" for c in derived]
    )


def history_repairs(rebuilt: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """The rows of :func:`rebuilt_from_history` that the rebuild changed, NULL equal only to NULL."""
    return rebuilt.where(differs([(F.col(c), F.col(f"stored_{c}")) for c in (spec.band, spec.recency, spec.active)]))


def next_snapshot_year(
    previous: DataFrame,
    facts_of_year: DataFrame,
    year: int,
    spec: EntitySpec = CUSTOMERS,
) -> DataFrame:
    """Rows of ``year`` from the previous period's rows and that period's facts.

    ``previous`` has one row per key (history and descriptive columns);
    ``facts_of_year`` one cleaned fact per key for ``year``. One output row
    per key with either: the previous history, then the new fact if any;
    each descriptive column the greater of the two, NULLs ignored. Band,
    recency and flag are recomputed from the history, never carried over.
    """
    prev = previous.select(
        F.col(spec.key).alias("_k"),
        F.col(spec.history).alias("_hist"),
        *[F.col(a).alias(f"_p_{a}") for a in spec.attributes],
    )
    new = facts_of_year.select(
        F.col(spec.key).alias("_k"),
        _entry(spec).alias("_new"),
        *[F.col(a).alias(f"_n_{a}") for a in spec.attributes],
    )
    joined = prev.join(new, "_k", "full_outer")
    base = F.coalesce(F.col("_hist"), empty_history())
    history = F.when(F.col("_new").isNull(), base).otherwise(F.concat(base, F.array(F.col("_new"))))
    rows = joined.select(
        F.col("_k").alias(spec.key),
        *[F.greatest(F.col(f"_p_{a}"), F.col(f"_n_{a}")).alias(a) for a in spec.attributes],
        history.alias(spec.history),
    )
    return snapshot_from_state(rows, year, spec)


def seed_state(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Keys with facts before the range start: empty history and descriptive maxima so far.

    This is the state the period before the range starts from when a
    snapshot table is rolled forward one period at a time.
    """
    before = clean.where(F.col(spec.period) < spec.first_period)
    return before.groupBy(spec.key).agg(
        *[F.max(a).alias(a) for a in spec.attributes],
    ).select(
        spec.key,
        *spec.attributes,
        empty_history().alias(spec.history),
    )
