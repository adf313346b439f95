"""Cleaning of the raw yearly fact feed.

The feed carries replayed copies, restatements (a second row for the same
customer and year with a later ``received_at``) and NULL ids. Cleaning keeps,
per (customer, period), the row with the latest receipt; when differing rows
tie for the latest receipt the customer-year has no fact at all.

The cleaning and validation operators are aggregations with a map-side
partial phase, so a customer-year repeated many times collapses before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalist.functions.columns import valid_customer_id
from annalist.spec import CUSTOMERS, EntitySpec


def ordered_facts(facts: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """All facts ascending by key (NULL last, code-point order) and then period.

    A global sort: Spark range-partitions on the sort keys, so no task holds
    more than its range.
    """
    return facts.orderBy(F.col(spec.key).asc_nulls_last(), F.col(spec.period).asc())


def _value_columns(facts: DataFrame, spec: EntitySpec) -> list[str]:
    return [c for c in facts.columns if c not in (spec.key, spec.period, spec.received)]


def receipt_summary(facts: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Per (key, period): the latest receipt, the row holding it, and whether differing rows tie for it.

    The tie test is exact and needs one aggregation: the greatest row ordered
    by (received, values) and the least row ordered by (-received, values)
    agree on the values exactly when one distinct row holds the latest
    receipt. NULL keys form a group of their own here.
    """
    values = _value_columns(facts, spec)
    received = F.col(spec.received)
    agg = facts.groupBy(spec.key, spec.period).agg(
        F.max(F.struct(received.alias("r"), *[F.col(c) for c in values])).alias("_hi"),
        F.min(F.struct((-F.unix_micros(received)).alias("r"), *[F.col(c) for c in values])).alias("_lo"),
    )
    tie = ~F.struct(*[F.col("_hi")[c] for c in values]).eqNullSafe(F.struct(*[F.col("_lo")[c] for c in values]))
    return agg.select(spec.key, spec.period, "_hi", tie.alias("_tie"))


def latest_from_summary(summary: DataFrame, columns: list[str], spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """The cleaned facts (``columns`` in order) from a :func:`receipt_summary`."""
    values = [c for c in columns if c not in (spec.key, spec.period, spec.received)]
    return (
        summary.where(F.col(spec.key).isNotNull() & ~F.col("_tie"))
        .select(
            spec.key,
            spec.period,
            *[F.col("_hi")[c].alias(c) for c in values],
            F.col("_hi")["r"].alias(spec.received),
        )
        .select(*columns)
    )


def latest_facts(facts: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """One row per (key, period): the latest receipt wins; a tie for latest drops the pair.

    Rows with a NULL key are dropped; keys compare exactly. Identical copies
    count once. See :func:`receipt_summary` for the exact tie test.
    """
    return latest_from_summary(
        receipt_summary(facts.where(F.col(spec.key).isNotNull()), spec), facts.columns, spec
    )


def fact_issues(
    facts: DataFrame,
    spec: EntitySpec = CUSTOMERS,
    check_id_format: bool = True,
    check_range: bool = True,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Every row of the feed with the first reason it fails, or NULL when it passes.

    Reasons, in order: ``null_customer``, ``bad_customer_id`` (optional),
    ``repeated_row`` (k-1 of k identical copies), ``superseded`` (a later
    receipt exists for the key), ``tied`` (differing rows share the latest
    receipt), ``out_of_range`` (optional; period outside the spec's range).

    Copies are told apart by a row id; the first copy of each distinct row is
    found with an aggregation, so a row repeated a million times is still
    spread over many tasks before it is counted. The ids come from
    ``monotonically_increasing_id`` over the scan, which assigns the same ids
    whenever a task is recomputed from the same files. ``summary`` is the
    feed's :func:`receipt_summary` when the caller has already computed it.
    """
    cols = facts.columns
    rows = facts.withColumn("_rid", F.monotonically_increasing_id())
    firsts = rows.groupBy(*cols).agg(F.min("_rid").alias("_rid")).select("_rid", F.lit(True).alias("_first"))
    received = F.col(spec.received)
    summary = receipt_summary(facts, spec) if summary is None else summary
    per_key = summary.select(
        F.col(spec.key).alias("_k"),
        F.col(spec.period).alias("_p"),
        F.col("_hi")["r"].alias("_latest"),
        F.col("_tie"),
    )
    joined = rows.join(firsts, "_rid", "left").join(
        per_key,
        (F.col(spec.key) == F.col("_k")) & (F.col(spec.period) == F.col("_p")),
        "left",
    )
    reason: Column = F.when(F.col(spec.key).isNull(), F.lit("null_customer"))
    if check_id_format:
        reason = reason.when(~valid_customer_id(F.col(spec.key)), F.lit("bad_customer_id"))
    reason = (
        reason.when(F.col("_first").isNull(), F.lit("repeated_row"))
        .when(received < F.col("_latest"), F.lit("superseded"))
        .when(F.col("_tie"), F.lit("tied"))
    )
    if check_range:
        reason = reason.when(
            (F.col(spec.period) < spec.first_period) | (F.col(spec.period) > spec.last_period),
            F.lit("out_of_range"),
        )
    return joined.select(*cols, reason.alias("reason"))
