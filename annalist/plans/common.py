"""Shared pieces of the jobs: the customer spec with stored bands, and table locations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from annalist.functions.bands import bands_from_table
from annalist.session import store_root
from annalist.sources import read_bands
from annalist.spec import CUSTOMERS, EntitySpec


def customer_spec(spark: SparkSession, source_dir: str, first: int = 1996, last: int = 2022) -> EntitySpec:
    """The customer model with band labels and thresholds as the stored bands table has them now."""
    return replace(CUSTOMERS, bands=bands_from_table(read_bands(spark, source_dir))).with_range(first, last)


def table_location(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where a job stores table ``name`` for the given source folder."""
    return f"{store_root(spark, source_dir)}/{name}"
