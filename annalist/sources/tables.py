"""Parquet readers that bind the declared schemas by column name.

Reading with an explicit schema skips inference and footer merging, and makes
a drifted file fail loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annalist.spec import ACTIVITY_SCHEMA, BANDS_SCHEMA, FACT_SCHEMA, SCD_SCHEMA, SNAPSHOT_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, base_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_facts(spark: SparkSession, base_dir: str, name: str = "period_facts") -> DataFrame:
    """The raw yearly fact feed."""
    return _read(spark, base_dir, name, FACT_SCHEMA)


def read_snapshots(spark: SparkSession, base_dir: str, name: str = "customer_snapshots") -> DataFrame:
    """The stored cumulative snapshot table."""
    return _read(spark, base_dir, name, SNAPSHOT_SCHEMA)


def read_scd(spark: SparkSession, base_dir: str, name: str = "scd_vintages") -> DataFrame:
    """The stored Type 2 dimension, all vintages."""
    return _read(spark, base_dir, name, SCD_SCHEMA)


def read_activity(spark: SparkSession, base_dir: str, name: str = "activity_records") -> DataFrame:
    """The raw activity feed."""
    return _read(spark, base_dir, name, ACTIVITY_SCHEMA)


def read_bands(spark: SparkSession, base_dir: str, name: str = "performance_bands") -> DataFrame:
    """The band labels and thresholds."""
    return _read(spark, base_dir, name, BANDS_SCHEMA)
