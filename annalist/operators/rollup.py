"""Yearly facts rolled up from event-level feeds: the activity feed and the order tables.

Both roll-ups are two-level aggregations. Replayed events are removed by a
shuffle on the event id, which spreads a key holding a large share of the
events over every task; the (key, year) aggregation then combines map-side,
so the hot key reaches the reducer as one partial row per task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annalist.functions.columns import utc_year
from annalist.spec import FACT_COLUMNS, MEASURE

# measure_1 is the year's summed amount scaled by this exact decimal factor.
AMOUNT_SCALE = Decimal("0.00003")


def _registration_year(facts: DataFrame, key: str, period: str) -> DataFrame:
    # The key's earliest period over all its rows; the aggregated rows are
    # few per key (one per period), so a window over the key is cheap.
    w = Window.partitionBy(key)
    return facts.withColumn("registration_year", F.min(period).over(w).cast("string"))


def facts_from_activity(activity: DataFrame) -> DataFrame:
    """Yearly facts per (customer, UTC calendar year) in the fact-feed schema.

    Rows sharing an activity id are one activity; NULL customers are dropped.
    """
    events = activity.where(F.col("customer_id").isNotNull()).dropDuplicates(["activity_id"])
    amount = F.col("amount")
    yearly = events.groupBy("customer_id", utc_year(F.col("activity_ts")).alias("fiscal_period")).agg(
        F.count(F.lit(1)).cast("int").alias("total_count"),
        (F.sum(amount) * F.lit(AMOUNT_SCALE)).cast(MEASURE).alias("measure_1"),
        F.max(amount).cast(MEASURE).alias("measure_2"),
        F.min(amount).cast(MEASURE).alias("measure_3"),
        F.max("segment").alias("dimension_1"),
        F.max("channel").alias("source_system"),
        F.max("country").alias("country_of_origin"),
        F.max("status").alias("registration_round"),
        F.min("activity_id").cast("string").alias("registration_number"),
    )
    return _registration_year(yearly, "customer_id", "fiscal_period").select(*FACT_COLUMNS[:-1])


def facts_from_orders(orders: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Stand-in yearly customer facts from order tables, in the fact-feed schema.

    ``nation`` is a fixed-size lookup table; the joins are left to the
    optimizer, which broadcasts by measured size.
    """
    price = F.col("o_totalprice").cast("decimal(18,2)")
    joined = (
        orders.join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
        .select(
            F.col("c_name").alias("customer_id"),
            F.year("o_orderdate").cast("int").alias("fiscal_period"),
            price.alias("price"),
            "c_mktsegment",
            "o_orderpriority",
            "n_name",
            "o_orderstatus",
            "o_orderkey",
        )
    )
    yearly = joined.groupBy("customer_id", "fiscal_period").agg(
        F.count(F.lit(1)).cast("int").alias("total_count"),
        (F.sum("price") * F.lit(AMOUNT_SCALE)).cast(MEASURE).alias("measure_1"),
        F.max("price").cast(MEASURE).alias("measure_2"),
        F.min("price").cast(MEASURE).alias("measure_3"),
        F.max("c_mktsegment").alias("dimension_1"),
        F.max("o_orderpriority").alias("source_system"),
        F.max("n_name").alias("country_of_origin"),
        F.max("o_orderstatus").alias("registration_round"),
        F.min("o_orderkey").cast("string").alias("registration_number"),
    )
    return _registration_year(yearly, "customer_id", "fiscal_period").select(*FACT_COLUMNS[:-1])
