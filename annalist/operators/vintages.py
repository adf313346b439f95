"""All stored vintages of the dimension together: kept once, and searched for history that newer ones lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annalist.functions.columns import differs
from annalist.operators.ranges import interval_join
from annalist.spec import CUSTOMERS, SCD_COLUMNS, EntitySpec

START, END, VINTAGE = "start_fiscal_year", "end_fiscal_year", "current_fiscal_year"


def compacted(scd: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Each version once per run of vintages that hold it, from ``first_vintage`` to ``last_vintage``.

    A run that reaches its vintage is open, and its end becomes NULL, so it stays one
    version while it grows from year to year.
    """
    version = [spec.key, *spec.tracked_columns(), START, END]
    rows = scd.select(*SCD_COLUMNS).distinct().withColumn(END, F.when(F.col(END) != F.col(VINTAGE), F.col(END)))
    run = F.col(VINTAGE) - F.row_number().over(Window.partitionBy(*version).orderBy(VINTAGE))
    runs = rows.withColumn("_run", run).groupBy(*version, "_run")
    return runs.agg(F.min(VINTAGE).alias("first_vintage"), F.max(VINTAGE).alias("last_vintage")).drop("_run")


def restored(versions: DataFrame) -> DataFrame:
    """The distinct rows of all vintages from a :func:`compacted` table."""
    rows = versions.withColumn(VINTAGE, F.explode(F.sequence("first_vintage", "last_vintage")))
    return rows.withColumn(END, F.coalesce(END, VINTAGE)).select(*SCD_COLUMNS)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, NULL equal to NULL."""
    sides = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*a.columns).agg(F.sum("_side").alias("_side")).where("_side <> 0").isEmpty()


def recovered_history(scd: DataFrame, vintage: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Vintage ``vintage`` completed with years that it lacks, each from the newest older vintage covering it.

    A row covers no year after its own vintage. If rows of one vintage overlap, the one
    that starts last counts. Values can change only where some row starts or ends, so
    they are looked up once between each two such years, whatever the ranges' width.
    """
    tracked = spec.tracked_columns()
    best = F.struct(F.col(VINTAGE), F.col(START), *[F.col(c) for c in tracked])
    rows = scd.where(F.col(VINTAGE) <= vintage).select(
        spec.key, best.alias("_row"), F.col(START).alias("_from"), F.least(END, VINTAGE).alias("_to")
    )
    rows = rows.where("_from <= _to").distinct()
    edges = rows.select(spec.key, F.explode(F.array(F.col("_from"), F.col("_to") + 1)).alias("_year")).distinct()
    by_year = Window.partitionBy(spec.key).orderBy("_year")
    spans = edges.withColumn("_last", F.lead("_year").over(by_year) - 1)
    newest = interval_join(spans, rows, [spec.key], "_year", "_from", "_to").groupBy(spec.key, "_year", "_last")
    found = newest.agg(F.max("_row").alias("_row")).select(
        spec.key, "_year", "_last", *[F.col("_row")[c].alias(c) for c in tracked], F.col("_row")[VINTAGE].alias("source_vintage")
    )
    values = [*tracked, "source_vintage"]
    changed = differs([(F.col(c), F.lag(c).over(by_year)) for c in values]) | (F.lag("_last").over(by_year) + 1 != F.col("_year"))
    runs = found.withColumn("_new", F.coalesce(changed, F.lit(True)).cast("int")).withColumn("_run", F.sum("_new").over(by_year))
    return (
        runs.groupBy(spec.key, "_run", *values)
        .agg(F.min("_year").cast("int").alias(START), F.max("_last").cast("int").alias(END))
        .select(spec.key, *tracked, START, END, F.lit(vintage).cast("int").alias(VINTAGE), "source_vintage")
    )
