"""Type 2 slowly changing dimension: backfill, one-period increment and lookups.

A dimension row is a run of periods with constant tracked values, stored
with both ends inclusive and stamped with its vintage (``current_fiscal_year``).
A row is open when its end equals its vintage.

The increment brings the prior vintage's distinct rows and one aggregated
row per key of the next period's snapshots into one frame, shuffles it once
by key, and decides every branch (closed, extended, changed, new, orphaned)
per row with window aggregates over the key. No join is needed, so the
prior vintage is shuffled by key once however many branches read it, and
copies on either side collapse map-side before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annalist.functions.bands import invalid_label
from annalist.functions.columns import differs, plain_differs, plain_same, same
from annalist.operators.changes import streak_summary
from annalist.spec import CUSTOMERS, SCD_COLUMNS, EntitySpec

START = "start_fiscal_year"
END = "end_fiscal_year"
VINTAGE = "current_fiscal_year"


def backfill(
    states: DataFrame,
    as_of: int,
    spec: EntitySpec = CUSTOMERS,
    null_safe: bool = True,
    split_on_gap: bool = False,
) -> DataFrame:
    """Dimension vintage ``as_of`` from clean snapshot states up to ``as_of``.

    One row per run of equal tracked values (NULL equal to NULL by default;
    ``null_safe=False`` compares plainly), missing periods not breaking a run
    unless ``split_on_gap``.
    """
    tracked = spec.tracked_columns()
    runs = streak_summary(
        states.where(F.col(spec.snapshot_period) <= as_of), spec, tracked, null_safe, split_on_gap
    )
    return runs.select(spec.key, *tracked, START, END, F.lit(as_of).cast("int").alias(VINTAGE))


def open_rows(scd: DataFrame, vintage: int) -> DataFrame:
    """Rows of ``vintage`` whose run reaches the vintage period, as stored."""
    return scd.where((F.col(VINTAGE) == vintage) & (F.col(END) == vintage))


def closed_rows(scd: DataFrame, vintage: int) -> DataFrame:
    """Rows of ``vintage`` whose run ended before it; they pass into the next vintage untouched."""
    return scd.where((F.col(VINTAGE) == vintage) & (F.col(END) < vintage))


def compare_snapshot(snapshots: DataFrame, scd: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Each snapshot row of ``vintage + 1`` beside its key's open row values, as stored.

    Repeats on either side are kept (one output row per pair); snapshot rows
    without an open row get NULL previous values.
    """
    tracked = spec.tracked_columns()
    snap = snapshots.where(F.col(spec.snapshot_period) == vintage + 1).select(spec.key, *tracked)
    opened = open_rows(scd, vintage).select(
        F.col(spec.key).alias("_k"), *[F.col(c).alias(f"previous_{c}") for c in tracked]
    )
    return snap.join(opened, snap[spec.key] == opened["_k"], "left").select(
        spec.key, *tracked, *[f"previous_{c}" for c in tracked]
    )


def increment_frame(
    prior: DataFrame,
    snapshots: DataFrame,
    vintage: int,
    spec: EntitySpec = CUSTOMERS,
) -> DataFrame:
    """Prior vintage rows and next-period snapshot rows of each key, side by side.

    Returns one row per distinct prior row (``_kind`` 'p') and one per key
    with snapshot rows (``_kind`` 's') with, per key: ``_q_reason`` (NULL unless
    quarantined), the open row as ``_open`` and the snapshot values as
    ``_snap`` (NULL when absent). A key is quarantined when a prior row has
    an invalid label, a range ending before it starts or after the vintage,
    two prior rows overlap (which includes two differing rows on one start),
    or its snapshot rows carry an invalid label or differ from each other.
    """
    tracked = spec.tracked_columns()
    # Copies collapse map-side before anything is shuffled by key: prior rows
    # through a distinct, snapshot rows through one aggregate per key whose
    # least and greatest whole rows agree exactly when its rows are identical.
    p = (
        prior.where(F.col(VINTAGE) == vintage)
        .select(spec.key, *tracked, F.col(START).cast("int").alias(START), F.col(END).cast("int").alias(END))
        .dropDuplicates()
        .select(
            spec.key,
            F.lit("p").alias("_kind"),
            *tracked,
            START,
            END,
            F.lit(False).alias("_snap_conflict"),
            F.lit(False).alias("_snap_bad"),
        )
    )
    whole = F.struct(*[F.col(c) for c in snapshots.columns])
    s = (
        snapshots.where(F.col(spec.snapshot_period) == vintage + 1)
        .groupBy(spec.key)
        .agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
        .select(
            spec.key,
            F.lit("s").alias("_kind"),
            *[F.col("_lo")[c].alias(c) for c in tracked],
            F.lit(None).cast("int").alias(START),
            F.lit(None).cast("int").alias(END),
            (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_snap_conflict"),
            (
                invalid_label(F.col("_lo")[spec.band], spec.bands) | invalid_label(F.col("_hi")[spec.band], spec.bands)
            ).alias("_snap_bad"),
        )
    )
    u = p.unionByName(s).repartition(spec.key)
    per_key = Window.partitionBy(spec.key)
    by_range = Window.partitionBy(spec.key, "_kind").orderBy(START, END).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_p = F.col("_kind") == "p"
    is_s = F.col("_kind") == "s"
    bad_label = invalid_label(F.col(spec.band), spec.bands)
    bad_range = is_p & ((F.col(END) < F.col(START)) | (F.col(END) > vintage))
    overlap = is_p & F.coalesce(F.col(START) <= F.max(END).over(by_range), F.lit(False))
    is_open = is_p & (F.col(END) == vintage)
    flagged = u.select(
        "*",
        F.max(is_p & bad_label).over(per_key).alias("_q_prior_label"),
        F.max(bad_range).over(per_key).alias("_q_range"),
        F.max(overlap).over(per_key).alias("_q_overlap"),
        F.max("_snap_bad").over(per_key).alias("_q_snap_label"),
        F.max("_snap_conflict").over(per_key).alias("_q_snap_conflict"),
        F.max(F.when(is_open, F.struct(*tracked, START, END))).over(per_key).alias("_open"),
        F.max(F.when(is_s, F.struct(*tracked))).over(per_key).alias("_snap"),
    )
    reason = (
        F.when(F.col("_q_prior_label"), F.lit("invalid_label"))
        .when(F.col("_q_range"), F.lit("bad_range"))
        .when(F.col("_q_overlap"), F.lit("overlapping_rows"))
        .when(F.col("_q_snap_label"), F.lit("invalid_snapshot_label"))
        .when(F.col("_q_snap_conflict"), F.lit("conflicting_snapshot_rows"))
    )
    return flagged.select(
        spec.key, "_kind", *tracked, START, END, "_open", "_snap", reason.alias("_q_reason")
    )


def _pairs(frame: DataFrame, spec: EntitySpec, null_safe: bool) -> tuple[Column, Column]:
    tracked = spec.tracked_columns()
    pairs = [(F.col("_snap")[c], F.col("_open")[c]) for c in tracked]
    if null_safe:
        return same(pairs), differs(pairs)
    return plain_same(pairs), plain_differs(pairs)


def increment_quarantine(frame: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Keys left out of the increment, one row per key with its first failing reason."""
    return frame.where(F.col("_q_reason").isNotNull()).select(spec.key, F.col("_q_reason").alias("reason")).distinct()


def increment_from_frame(frame: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS, null_safe: bool = True) -> DataFrame:
    """Dimension vintage ``vintage + 1`` from an :func:`increment_frame`.

    Closed prior rows pass unchanged; an open row with equal snapshot values
    is extended to the new period; one with different values is kept as it
    was and followed by a one-period row of the new values; a snapshot row
    without open row starts a one-period run; an open row without snapshot
    row is kept with its old end. With ``null_safe=False`` values compare
    plainly, and an open row whose comparison is undecided by NULLs is lost.
    """
    tracked = spec.tracked_columns()
    nxt = vintage + 1
    equal, different = _pairs(frame, spec, null_safe)
    is_p = F.col("_kind") == "p"
    is_open = is_p & (F.col(END) == vintage)
    has_snap = F.col("_snap").isNotNull()
    as_stored = F.struct(*[F.col(c) for c in tracked], F.col(START), F.col(END))
    keep_stored = (is_p & ~is_open) | (is_open & (~has_snap | different))
    extended = F.struct(*[F.col(c) for c in tracked], F.col(START), F.lit(nxt).alias(END))
    fresh = F.struct(
        *[F.col("_snap")[c].alias(c) for c in tracked], F.lit(nxt).alias(START), F.lit(nxt).alias(END)
    )
    fresh_row = F.struct(*[F.col(c) for c in tracked], F.lit(nxt).alias(START), F.lit(nxt).alias(END))
    versions = F.array(
        F.when(keep_stored, as_stored),
        F.when(is_open & has_snap & equal, extended),
        F.when(is_open & has_snap & different, fresh),
        F.when((F.col("_kind") == "s") & F.col("_open").isNull(), fresh_row),
    )
    return (
        frame.where(F.col("_q_reason").isNull())
        .select(spec.key, F.inline(F.filter(versions, lambda v: v.isNotNull())))
        .select(spec.key, *tracked, F.col(START).cast("int"), F.col(END).cast("int"), F.lit(nxt).cast("int").alias(VINTAGE))
    )


def increment(
    prior: DataFrame,
    snapshots: DataFrame,
    vintage: int,
    spec: EntitySpec = CUSTOMERS,
    null_safe: bool = True,
) -> DataFrame:
    """Dimension vintage ``vintage + 1`` from vintage ``vintage`` and the next period's snapshots."""
    return increment_from_frame(increment_frame(prior, snapshots, vintage, spec), vintage, spec, null_safe)


def _snapshot_side(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("_q_reason").isNull() & (F.col("_kind") == "s"))


def unchanged(frame: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Keys whose snapshot values equal their open row, with the run extended to the new period."""
    tracked = spec.tracked_columns()
    equal, _ = _pairs(frame, spec, True)
    return _snapshot_side(frame).where(F.col("_open").isNotNull() & equal).select(
        spec.key,
        *tracked,
        *[F.col("_open")[c].alias(f"previous_{c}") for c in tracked],
        F.col("_open")[START].alias(START),
        F.lit(vintage + 1).cast("int").alias(END),
    )


def new_or_changed(frame: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Report of snapshot keys that changed since their open row or have none.

    The start is the open row's start (NULL for a new key) and the end is the
    new period. It is a report only; the increment never takes rows from it.
    """
    tracked = spec.tracked_columns()
    _, different = _pairs(frame, spec, True)
    return _snapshot_side(frame).where(F.col("_open").isNull() | different).select(
        spec.key, *tracked, F.col("_open")[START].alias(START), F.lit(vintage + 1).cast("int").alias(END)
    )


def changed_pairs(frame: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Two ``(key, records)`` rows per changed key: the open row as stored and the new one-period version."""
    tracked = spec.tracked_columns()
    _, different = _pairs(frame, spec, True)
    nxt = vintage + 1
    old = F.struct(*[F.col("_open")[c].alias(c) for c in tracked], F.col("_open")[START].alias(START), F.col("_open")[END].alias(END))
    new = F.struct(*[F.col(c) for c in tracked], F.lit(nxt).alias(START), F.lit(nxt).alias(END))
    return _snapshot_side(frame).where(F.col("_open").isNotNull() & different).select(
        spec.key, F.explode(F.array(old, new)).alias("records")
    )


def changed_rows(frame: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """:func:`changed_pairs` with the record flattened to dimension columns."""
    return changed_pairs(frame, vintage, spec).select(spec.key, "records.*")


def new_rows(frame: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """One-period first versions for snapshot keys without an open row."""
    tracked = spec.tracked_columns()
    nxt = vintage + 1
    return _snapshot_side(frame).where(F.col("_open").isNull()).select(
        spec.key, *tracked, F.lit(nxt).cast("int").alias(START), F.lit(nxt).cast("int").alias(END)
    )


def expand_years(scd: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """One row per distinct dimension row of ``vintage`` and each period it covers."""
    tracked = spec.tracked_columns()
    rows = scd.where(F.col(VINTAGE) == vintage).select(*SCD_COLUMNS).dropDuplicates()
    return rows.where(F.col(START) <= F.col(END)).select(
        spec.key,
        F.explode(F.sequence(F.col(START), F.col(END))).alias("fiscal_year"),
        *tracked,
    )


def _years_within(years: tuple[int, int]) -> Column:
    """One row per period of a dimension row inside ``years``; none where it has no such period.

    Cut this way, a row whose end is absurdly late costs no more than others.
    """
    first, last = F.greatest(F.col(START), F.lit(years[0])), F.least(F.col(END), F.lit(years[1]))
    return F.explode(F.when((F.col(START) <= F.col(END)) & (first <= last), F.sequence(first, last)))


def point_in_time(
    events: DataFrame,
    scd: DataFrame,
    vintage: int,
    years: tuple[int, int],
    spec: EntitySpec = CUSTOMERS,
    year: str = "fiscal_year",
    values: list[str] | None = None,
) -> DataFrame:
    """Each event beside the dimension rows of ``vintage`` in force for its key in ``year``.

    ``years`` are the first and last period in which an event can lie. With ``values``
    an event gets only these dimension columns, and each combination of them once.

    The dimension is expanded to (key, period) rows, so the range condition
    becomes an equi-join on (key, period): a key holding a large share of the
    events is spread over its periods, and adaptive execution can split what
    is still skewed, or broadcast the dimension side when its measured size
    is small. Events without a match keep one row with NULL dimension columns.
    """
    kept = values or [*spec.tracked_columns(), START]
    # Expanding before the distinct means the shuffle that removes copies
    # carries the expanded rows, so the join strategy adaptive execution picks
    # after it rests on their measured size, not on an estimate that cannot
    # see the expansion.
    dim = (
        scd.where(F.col(VINTAGE) == vintage)
        .select(F.col(spec.key).alias("_dk"), _years_within(years).alias("_dy"), *kept, *([] if values else [END]))
        .dropDuplicates()
    )
    joined = events.join(dim, (F.col(spec.key) == F.col("_dk")) & (F.col(year) == F.col("_dy")), "left")
    return joined.select(*events.columns, *kept)


def newest_point_in_time(
    events: DataFrame, scd: DataFrame, years: tuple[int, int], spec: EntitySpec = CUSTOMERS, year: str = "fiscal_year"
) -> DataFrame:
    """Each event beside the dimension rows in force for its key in ``year``, from the newest vintage covering it.

    Which vintage is newest depends only on key and period, so it is chosen on
    the expanded dimension, whose partitioning the join then reuses. Several
    rows of that vintage covering the period all count. Events that no row
    covers keep one row with NULL dimension columns. ``years`` as in :func:`point_in_time`.
    """
    values = [*spec.tracked_columns(), START]
    covered = (
        scd.select(*SCD_COLUMNS)
        .dropDuplicates()
        .select(F.col(spec.key).alias("_dk"), _years_within(years).alias("_dy"), F.col(VINTAGE).alias("vintage"), *values)
    )
    newest = F.max("vintage").over(Window.partitionBy("_dk", "_dy"))
    dim = covered.withColumn("_newest", newest).where(F.col("vintage") == F.col("_newest"))
    joined = events.join(dim, (F.col(spec.key) == F.col("_dk")) & (F.col(year) == F.col("_dy")), "left")
    return joined.select(*events.columns, "vintage", *values)


def attribute_history(clean: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Type 2 history of the descriptive columns, from cleaned facts, over the spec's range.

    In each period a column has its latest non-NULL value so far, facts before
    the range included. Values change only where there is a fact, so runs are
    formed over the facts themselves and no period is filled in.
    """
    so_far = Window.partitionBy(spec.key).orderBy(spec.period)
    carried = clean.where(F.col(spec.key).isNotNull() & (F.col(spec.period) <= spec.last_period)).select(
        spec.key,
        F.greatest(F.col(spec.period), F.lit(spec.first_period)).alias(spec.snapshot_period),
        F.lead(spec.period).over(so_far).alias("_next"),
        *[F.last(a, ignorenulls=True).over(so_far).alias(a) for a in spec.attributes],
    )
    # Of the facts up to the range start, only the last one's values are in force in the range.
    in_force = carried.where(F.col("_next").isNull() | (F.col("_next") > spec.first_period))
    runs = streak_summary(in_force, spec, spec.attributes)
    next_start = F.lead(START).over(Window.partitionBy(spec.key).orderBy(START))
    return runs.select(
        spec.key,
        *spec.attributes,
        START,
        F.coalesce(next_start - 1, F.lit(spec.last_period)).cast("int").alias(END),
        F.lit(spec.last_period).cast("int").alias(VINTAGE),
    )


def version_changes(before: DataFrame, after: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Dimension rows on one side only, as ``removed`` or ``added``; each side's rows must be distinct."""
    cols = [spec.key, *spec.tracked_columns(), START, END]
    sides = before.select(*cols, F.lit("removed").alias("change")).unionByName(after.select(*cols, F.lit("added").alias("change")))
    found = sides.groupBy(*cols).agg(F.min("change").alias("change"), F.count(F.lit(1)).alias("_n"))
    return found.where(F.col("_n") == 1).drop("_n")


def with_faults(scd: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Distinct rows of ``vintage`` with ``faulty``: whether any row of the key breaks a rule.

    The rules: a known label or NULL, a range that neither ends before it
    starts nor after the vintage, and no two rows sharing a period.
    """
    rows = scd.where(F.col(VINTAGE) == vintage).select(*SCD_COLUMNS).dropDuplicates()
    earlier = Window.partitionBy(spec.key).orderBy(START, END).rowsBetween(Window.unboundedPreceding, -1)
    fault = (
        invalid_label(F.col(spec.band), spec.bands)
        | (F.col(END) < F.col(START))
        | (F.col(END) > vintage)
        | F.coalesce(F.col(START) <= F.max(END).over(earlier), F.lit(False))
    )
    return rows.withColumn("_fault", fault).select(*SCD_COLUMNS, F.max("_fault").over(Window.partitionBy(spec.key)).alias("faulty"))


def rebuilt_runs(rebuilt: DataFrame, keys: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Runs up to ``vintage`` of the given keys, from snapshot rows rebuilt from their histories.

    Rows equal in period and tracked values count once. A key with differing
    values for one period gets no runs.
    """
    values = F.struct(*spec.tracked_columns())
    per_year = (
        rebuilt.where(F.col(spec.snapshot_period) <= vintage)
        .join(keys, spec.key, "left_semi")
        .groupBy(spec.key, spec.snapshot_period)
        .agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    )
    conflict = F.max(~F.col("_lo").eqNullSafe(F.col("_hi"))).over(Window.partitionBy(spec.key))
    states = per_year.withColumn("_conflict", conflict).where(~F.col("_conflict")).select(spec.key, spec.snapshot_period, "_lo.*")
    return backfill(states, vintage, spec)


def reconcile(stored: DataFrame, rebuilt: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Distinct dimension rows present on one side only, NULL matching NULL."""
    cols = [spec.key, *spec.tracked_columns(), START, END]
    a = stored.select(*cols).distinct()
    b = rebuilt.select(*cols).distinct()
    return a.exceptAll(b).withColumn("side", F.lit("stored_only")).unionByName(
        b.exceptAll(a).withColumn("side", F.lit("rebuilt_only"))
    )


def snapshot_agreement(scd: DataFrame, snapshots: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Per year, how far dimension vintage ``vintage`` agrees with the snapshots it summarises.

    The distinct dimension rows are expanded to (key, year) and full-outer
    joined with the distinct snapshot (key, year, tracked values) up to the
    vintage, on equality, so a key is spread over its years. Counts per year:
    pairs whose tracked values agree (NULL equal to NULL), pairs that
    disagree, snapshot rows no dimension row covers, and dimension years
    without a snapshot row. Several rows on one side of a key-year count once
    per pair.
    """
    tracked = spec.tracked_columns()
    dim = (
        scd.where((F.col(VINTAGE) == vintage) & (F.col(START) <= F.col(END)))
        .select(
            F.col(spec.key).alias("_k"),
            F.explode(F.sequence(F.col(START), F.col(END))).alias("_y"),
            F.struct(*tracked).alias("_d"),
        )
        .dropDuplicates()
    )
    snap = (
        snapshots.where(F.col(spec.snapshot_period) <= vintage)
        .select(F.col(spec.key).alias("_k"), F.col(spec.snapshot_period).alias("_y"), F.struct(*tracked).alias("_s"))
        .dropDuplicates()
    )
    joined = dim.join(snap, ["_k", "_y"], "full_outer")
    both = F.col("_d").isNotNull() & F.col("_s").isNotNull()
    return joined.groupBy(F.col("_y").cast("int").alias("fiscal_year")).agg(
        F.count(F.when(both & F.col("_d").eqNullSafe(F.col("_s")), F.lit(1))).cast("bigint").alias("agree"),
        F.count(F.when(both & ~F.col("_d").eqNullSafe(F.col("_s")), F.lit(1))).cast("bigint").alias("disagree"),
        F.count(F.when(F.col("_d").isNull(), F.lit(1))).cast("bigint").alias("snapshot_only"),
        F.count(F.when(F.col("_s").isNull(), F.lit(1))).cast("bigint").alias("dimension_only"),
    )
