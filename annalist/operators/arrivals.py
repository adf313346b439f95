"""How the activity feed arrives: what is still on its way, and how complete each year is."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annalist.functions.columns import utc_day, utc_year
from annalist.operators.ranges import totals_at


def in_transit(activities: DataFrame, first: date, last: date) -> DataFrame:
    """Per day, the activities of that day or before that arrived on a later day, and the sum of their amounts.

    Rows that share an activity_id count once. Most activities arrive on their own day
    and drop out before anything is shuffled. The others are never expanded to days.
    """
    day = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    days = activities.sparkSession.range(1).select(day).select("day", F.unix_date("day").alias("_day"))
    waits = activities.select(
        "activity_id", utc_day(F.col("activity_ts")).alias("_from"), (utc_day(F.col("received_at")) - 1).alias("_to"), "amount"
    )
    waits = waits.where(F.col("_from") <= F.col("_to")).dropDuplicates(["activity_id"])
    totals = {"activities": F.lit(1).cast("long"), "amount": F.col("amount").cast("decimal(28,2)")}
    found = totals_at(days, waits, "_day", "_from", "_to", totals)
    return found.select(
        F.date_from_unix_date("_day").alias("day"),
        F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities"),
        F.col("amount").cast("decimal(28,2)").alias("amount"),
    )


def arrival_triangle(activities: DataFrame) -> DataFrame:
    """Per year and number of years after it, how much of the year's activity had arrived by then.

    Rows that share an activity_id count once. What is added up are the totals per year
    and year of arrival, of which there are few.
    """
    per_id = activities.select(
        "activity_id", utc_year(F.col("activity_ts")).alias("fiscal_year"), utc_year(F.col("received_at")).alias("_arrived"), "amount"
    ).dropDuplicates(["activity_id"])
    cells = per_id.groupBy("fiscal_year", "_arrived").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(28,2)").alias("total")
    )
    # One entry per year of arrival, so a fiscal year's cells fit in one row.
    years = cells.groupBy("fiscal_year").agg(F.collect_list(F.struct("_arrived", "n", "total")).alias("cells"), F.sum("n").alias("all"))
    last = F.max(F.array_max("cells._arrived")).over(Window.partitionBy(F.lit(0)))
    after = F.explode(F.sequence(F.lit(0), F.greatest(F.col("_last") - F.col("fiscal_year"), F.lit(0))))
    rows = years.withColumn("_last", last).select("*", after.alias("years_after"))
    by_then = F.filter("cells", lambda cell: cell["_arrived"] <= F.col("fiscal_year") + F.col("years_after"))
    amounts = F.filter(F.transform(by_then, lambda cell: cell["total"]), lambda total: total.isNotNull())
    zero = F.lit(0).cast("decimal(28,2)")
    return rows.select(
        "fiscal_year",
        "years_after",
        F.aggregate(by_then, F.lit(0).cast("long"), lambda total, cell: total + cell["n"]).alias("activities"),
        F.when(F.size(amounts) > 0, F.aggregate(amounts, zero, lambda a, b: (a + b).cast("decimal(28,2)"))).alias("amount"),
        "all",
    ).select("fiscal_year", "years_after", "activities", "amount", (F.col("activities") / F.col("all")).alias("arrived_share"))


def active_base(activities: DataFrame, first: date, last: date, months: int = 12) -> DataFrame:
    """Per month, the customers with an activity in it or the ``months`` - 1 before, and how many joined and left since.

    A customer is in the base from the month of an activity until ``months`` later. Months
    whose spans touch form one stay, so each stay adds one gain and one loss, and the
    base is their running difference. Rows without a customer are left out.
    """
    month = F.col("_month")
    day = F.date_from_unix_date(utc_day(F.col("activity_ts")))
    active = activities.where(F.col("customer_id").isNotNull()).select(
        "customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("_month")
    )
    ordered = Window.partitionBy("customer_id").orderBy("_month")
    gaps = active.distinct().select(
        month, F.lag("_month").over(ordered).alias("_before"), F.lead("_month").over(ordered).alias("_after")
    )

    def change(at, gain: int, loss: int):
        return F.struct(at.alias("m"), F.lit(gain).alias("gain"), F.lit(loss).alias("loss"))

    joined = F.when(F.col("_before").isNull() | (F.col("_before") + months < month), change(month, 1, 0))
    left = F.when(F.col("_after").isNull() | (month + months < F.col("_after")), change(month + months, 0, 1))
    changes = gaps.select(F.inline(F.array_compact(F.array(joined, left)))).groupBy("m").agg(
        F.sum("gain").alias("gained"), F.sum("loss").alias("lost")
    )
    start, stop = (day.year * 12 + day.month - 1 for day in (first, last))
    # A few hundred months, so one task adds them up.
    calendar = activities.sparkSession.range(start, stop + 1).select(F.col("id").cast("int").alias("m"))
    rows = changes.join(calendar, "m", "full_outer").fillna(0, ["gained", "lost"])
    running = Window.orderBy("m")
    base = rows.select("m", "gained", "lost", F.sum(F.col("gained") - F.col("lost")).over(running).alias("active_customers"))
    return base.where(F.col("m").between(start, stop)).select(
        F.make_date((F.floor(F.col("m") / 12)).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "active_customers",
        "gained",
        "lost",
    )
