"""Small hand-made inputs for the operator tests.

All customers, ids, measures and dates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from annalist.spec import FACT_SCHEMA, SCD_SCHEMA

RECEIVED = dt.datetime(2023, 3, 1, 12, 0, 0)


def fact(customer, year, m1, received=RECEIVED, **attrs):
    """One fact row; unspecified descriptive columns are constants."""
    m = None if m1 is None else Decimal(str(m1))
    row = {
        "customer_id": customer,
        "fiscal_period": year,
        "total_count": 1,
        "measure_1": m,
        "measure_2": m,
        "measure_3": m,
        "dimension_1": "seg",
        "source_system": "ERP-A",
        "country_of_origin": "Norway",
        "registration_year": "2000",
        "registration_round": "1",
        "registration_number": "7",
        "received_at": received,
    }
    row.update(attrs)
    return tuple(row[f.name] for f in FACT_SCHEMA.fields)


def facts_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


# Measure_1 per customer and year: a customer that never changes, exact
# thresholds, one going inactive, one reactivating, one new in the last year,
# one active with a NULL measure and one first seen after the range.
GOLDEN = {
    "A": {2019: 25, 2020: 22, 2021: 21, 2022: 20.01},
    "B": {2019: 20, 2020: 15, 2021: 16, 2022: 10},
    "C": {2019: 12},
    "D": {2019: 18, 2022: 18},
    "E": {2022: 30},
    "F": {2021: None},
    "G": {2023: 30},
}


def golden_facts(spark: SparkSession):
    return facts_df(spark, [fact(c, y, m) for c, years in GOLDEN.items() for y, m in years.items()])


# (customer, year) -> (band, active, years since last activity)
GOLDEN_SNAPSHOTS = {
    **{("A", y): ("star", True, 0) for y in (2019, 2020, 2021, 2022)},
    ("B", 2019): ("good", True, 0),
    ("B", 2020): ("average", True, 0),
    ("B", 2021): ("good", True, 0),
    ("B", 2022): ("bad", True, 0),
    ("C", 2019): ("average", True, 0),
    ("C", 2020): ("average", False, 1),
    ("C", 2021): ("average", False, 2),
    ("C", 2022): ("average", False, 3),
    ("D", 2019): ("good", True, 0),
    ("D", 2020): ("good", False, 1),
    ("D", 2021): ("good", False, 2),
    ("D", 2022): ("good", True, 0),
    ("E", 2022): ("star", True, 0),
    ("F", 2021): ("bad", True, 0),
    ("F", 2022): ("bad", False, 1),
}

# (customer, band, active, start, end)
GOLDEN_VINTAGE_2021 = {
    ("A", "star", True, 2019, 2021),
    ("B", "good", True, 2019, 2019),
    ("B", "average", True, 2020, 2020),
    ("B", "good", True, 2021, 2021),
    ("C", "average", True, 2019, 2019),
    ("C", "average", False, 2020, 2021),
    ("D", "good", True, 2019, 2019),
    ("D", "good", False, 2020, 2021),
    ("F", "bad", True, 2021, 2021),
}

GOLDEN_VINTAGE_2022 = {
    ("A", "star", True, 2019, 2022),
    ("B", "good", True, 2019, 2019),
    ("B", "average", True, 2020, 2020),
    ("B", "good", True, 2021, 2021),
    ("B", "bad", True, 2022, 2022),
    ("C", "average", True, 2019, 2019),
    ("C", "average", False, 2020, 2022),
    ("D", "good", True, 2019, 2019),
    ("D", "good", False, 2020, 2021),
    ("D", "good", True, 2022, 2022),
    ("E", "star", True, 2022, 2022),
    ("F", "bad", True, 2021, 2021),
    ("F", "bad", False, 2022, 2022),
}

STATE_COLUMNS = "customer_id string, current_fiscal_year int, performance_category string, is_currently_active boolean"


def states_df(spark: SparkSession, rows):
    """Snapshot rows reduced to key, year, band and flag."""
    return spark.createDataFrame(rows, STATE_COLUMNS)


def scd_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, SCD_SCHEMA)
