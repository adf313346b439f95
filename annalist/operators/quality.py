"""Constraint checks the stored tables are held to: keys, label domains, ranges, histories.

A database would enforce the primary keys and the band enum on insert; here
they are aggregations over the tables, run before a load writes anything and
as standalone audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalist.functions.bands import band_of, invalid_label
from annalist.functions.columns import valid_customer_id
from annalist.operators.ranges import interval_join
from annalist.spec import CUSTOMERS, SCD_COLUMNS, Band, EntitySpec

START = "start_fiscal_year"
END = "end_fiscal_year"
VINTAGE = "current_fiscal_year"


def key_violations(
    df: DataFrame,
    key_columns: list[str],
    distinct_rows: bool = False,
    null_key_column: str | None = None,
) -> DataFrame:
    """Key values held by more than one row, with ``rows`` (and ``distinct_rows``).

    NULL forms a key value of its own. With ``null_key_column`` a key whose
    column is NULL is reported even when it occurs once. Identical rows are
    first counted together, so a row repeated very often collapses map-side
    before the key is grouped.
    """
    if distinct_rows:
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        grouped = per_row.groupBy(*key_columns).agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
        )
    else:
        grouped = df.groupBy(*key_columns).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    cond = F.col("rows") > 1
    if null_key_column is not None:
        cond = cond | F.col(null_key_column).isNull()
    return grouped.where(cond)


def domain_violations(df: DataFrame, column: str, bands: tuple[Band, ...], keep: list[str] | None = None) -> DataFrame:
    """Rows whose label is non-NULL and not exactly one of the allowed labels."""
    out = df.where(invalid_label(F.col(column), bands))
    return out.select(*(keep or df.columns))


def range_violations(scd: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Impossible ranges, and unordered pairs of rows of one key and vintage sharing a period.

    Rows are made distinct first. Pairs are found by an interval join of each
    row's range with the other rows' starts: rows that share no period are
    never compared, a key with many rows is spread over blocks of periods, and
    a range of any width costs a few rows.
    """
    tracked = spec.tracked_columns()
    rows = scd.select(*SCD_COLUMNS).dropDuplicates()
    bad = rows.where((F.col(END) < F.col(START)) | (F.col(END) > F.col(VINTAGE))).select(
        spec.key,
        VINTAGE,
        F.lit("bad_range").alias("issue"),
        F.lit(None).cast("int").alias(START),
        F.lit(None).cast("int").alias(END),
        F.lit(None).cast("int").alias(f"other_{START}"),
        F.lit(None).cast("int").alias(f"other_{END}"),
    )
    ident = F.struct(F.col(START), F.col(END), *[F.col(c) for c in tracked])
    valid = rows.where(F.col(START) <= F.col(END))
    # Two ranges overlap exactly when one starts inside the other, so a pair is
    # found once or twice, never once per shared period.
    ranges = valid.select(spec.key, VINTAGE, ident.alias("_r"), START, END)
    starts = valid.select(spec.key, VINTAGE, ident.alias("_other"), F.col(START).alias("_from"))
    pairs = (
        interval_join(starts, ranges, [spec.key, VINTAGE], "_from", START, END)
        .where(F.col("_r") != F.col("_other"))
        .select(spec.key, VINTAGE, F.least("_r", "_other").alias("_lo"), F.greatest("_r", "_other").alias("_hi"))
        .dropDuplicates()
    )
    overlap = pairs.select(
        spec.key,
        VINTAGE,
        F.lit("overlap").alias("issue"),
        F.col("_lo")[START].alias(START),
        F.col("_lo")[END].alias(END),
        F.col("_hi")[START].alias(f"other_{START}"),
        F.col("_hi")[END].alias(f"other_{END}"),
    )
    return bad.unionByName(overlap)


def history_check(snapshots: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Snapshot rows whose band, recency or flag disagree with their own history array."""
    last = F.try_element_at(F.col(spec.history), F.lit(-1))
    period = F.col(spec.snapshot_period)
    expected = snapshots.select(
        spec.key,
        spec.snapshot_period,
        F.col(spec.band).alias("stored_band"),
        band_of(last[spec.band_measure], spec.bands).alias("expected_band"),
        F.col(spec.recency).alias("stored_years_since"),
        (period - last[spec.history_period]).cast("int").alias("expected_years_since"),
        F.col(spec.active).alias("stored_active"),
        (last[spec.history_period] == period).alias("expected_active"),
    )
    bad = (
        ~F.col("stored_band").eqNullSafe(F.col("expected_band"))
        | ~F.col("stored_years_since").eqNullSafe(F.col("expected_years_since"))
        | ~F.col("stored_active").eqNullSafe(F.col("expected_active"))
    )
    return expected.where(bad)


def gap_report(snapshots: DataFrame, last_period: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Periods after a key's first snapshot row, up to ``last_period``, for which it has no row.

    The per-key set of periods is bounded by the period range, so one
    aggregation per key is enough and no spine join is needed.
    """
    period = spec.snapshot_period
    per_key = snapshots.groupBy(spec.key).agg(
        F.min(period).alias("_first"), F.collect_set(period).alias("_have")
    )
    return (
        per_key.where(F.col("_first") < last_period)
        .select(spec.key, "_have", F.explode(F.sequence(F.col("_first") + 1, F.lit(last_period))).alias("missing_fiscal_year"))
        .where(~F.array_contains(F.col("_have"), F.col("missing_fiscal_year")))
        .select(spec.key, F.col("missing_fiscal_year").cast("int"))
    )


def id_and_replay_issues(
    events: DataFrame,
    key: str = "customer_id",
    event_id: str = "activity_id",
    columns: list[str] | None = None,
) -> DataFrame:
    """Events with the first reason they fail: NULL key, malformed key, or replay of an earlier copy.

    Of k rows sharing an event id, k-1 are replays. The first copy is found
    per event id with an aggregation over a row id, never by gathering a
    group's rows.
    """
    columns = columns or events.columns
    rows = events.withColumn("_rid", F.monotonically_increasing_id())
    firsts = rows.groupBy(event_id).agg(F.min("_rid").alias("_rid")).select("_rid", F.lit(True).alias("_first"))
    joined = rows.join(firsts, "_rid", "left")
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_customer"))
        .when(~valid_customer_id(F.col(key)), F.lit("bad_customer_id"))
        .when(F.col("_first").isNull(), F.lit("replay"))
    )
    return joined.select(*columns, reason.alias("reason"))
