"""Declared schemas and the entity model the operators are generic over.

An :class:`EntitySpec` names the key, period, metric, descriptive and tracked
columns of a yearly fact model, plus the band thresholds and the period range.
The customer model used throughout the repository is :data:`CUSTOMERS`.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import types as T

MEASURE = T.DecimalType(20, 7)

# Yearly fact feed: one intended row per customer per fiscal year with activity.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("fiscal_period", T.IntegerType()),
        T.StructField("total_count", T.IntegerType()),
        T.StructField("measure_1", MEASURE),
        T.StructField("measure_2", MEASURE),
        T.StructField("measure_3", MEASURE),
        T.StructField("dimension_1", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("country_of_origin", T.StringType()),
        T.StructField("registration_year", T.StringType()),
        T.StructField("registration_round", T.StringType()),
        T.StructField("registration_number", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# One element of a snapshot's history array.
FISCAL_METRICS = T.StructType(
    [
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("total_count", T.IntegerType()),
        T.StructField("measure_1", MEASURE),
        T.StructField("measure_2", MEASURE),
        T.StructField("measure_3", MEASURE),
    ]
)

# Cumulative snapshot table, key (customer_id, current_fiscal_year).
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("dimension_1", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("country_of_origin", T.StringType()),
        T.StructField("registration_year", T.StringType()),
        T.StructField("registration_round", T.StringType()),
        T.StructField("registration_number", T.StringType()),
        T.StructField("fiscal_data", T.ArrayType(FISCAL_METRICS)),
        T.StructField("performance_category", T.StringType()),
        T.StructField("years_since_last_activity", T.IntegerType()),
        T.StructField("current_fiscal_year", T.IntegerType()),
        T.StructField("is_currently_active", T.BooleanType()),
    ]
)

# Type 2 dimension, key (customer_id, start_fiscal_year) within a vintage.
SCD_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("performance_category", T.StringType()),
        T.StructField("is_currently_active", T.BooleanType()),
        T.StructField("start_fiscal_year", T.IntegerType()),
        T.StructField("end_fiscal_year", T.IntegerType()),
        T.StructField("current_fiscal_year", T.IntegerType()),
    ]
)

# Type 2 history of the descriptive columns, same key.
ATTRIBUTE_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("dimension_1", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("country_of_origin", T.StringType()),
        T.StructField("registration_year", T.StringType()),
        T.StructField("registration_round", T.StringType()),
        T.StructField("registration_number", T.StringType()),
        T.StructField("start_fiscal_year", T.IntegerType()),
        T.StructField("end_fiscal_year", T.IntegerType()),
        T.StructField("current_fiscal_year", T.IntegerType()),
    ]
)

# Dimension versions with the period in which each was known.
BITEMPORAL_SCHEMA = T.StructType(
    [
        *SCD_SCHEMA.fields[:5],
        T.StructField("known_from", T.TimestampType()),
        T.StructField("known_to", T.TimestampType()),
    ]
)

# Dimension versions with the run of vintages that hold each; an open run has no end.
COMPACTED_SCHEMA = T.StructType(
    [
        *SCD_SCHEMA.fields[:5],
        T.StructField("first_vintage", T.IntegerType()),
        T.StructField("last_vintage", T.IntegerType()),
    ]
)

# A vintage completed from older ones.
RECOVERED_SCHEMA = T.StructType([*SCD_SCHEMA.fields, T.StructField("source_vintage", T.IntegerType())])

# Raw activity events from which yearly facts are rolled up.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("activity_ts", T.TimestampType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("memo", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Band labels with the exclusive lower bound on the latest measure.
BANDS_SCHEMA = T.StructType(
    [
        T.StructField("band", T.StringType()),
        T.StructField("band_rank", T.IntegerType()),
        T.StructField("min_measure_exclusive", MEASURE),
        T.StructField("description", T.StringType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]
SCD_COLUMNS = [f.name for f in SCD_SCHEMA.fields]


@dataclass(frozen=True)
class Band:
    """A band label and the exclusive lower bound its measure must exceed.

    ``above`` is None for the catch-all band, which takes everything else,
    NULL measures and empty histories included.
    """

    label: str
    above: Decimal | None


# The four performance bands, best first: latest measure_1 above 20 is star,
# above 15 good, above 10 average, anything else (NULL too) bad.
DEFAULT_BANDS = (
    Band("star", Decimal("20")),
    Band("good", Decimal("15")),
    Band("average", Decimal("10")),
    Band("bad", None),
)


@dataclass(frozen=True)
class EntitySpec:
    """Column roles of a yearly fact model and the period range it spans."""

    key: str = "customer_id"
    period: str = "fiscal_period"
    snapshot_period: str = "current_fiscal_year"
    metrics: tuple[str, ...] = ("total_count", "measure_1", "measure_2", "measure_3")
    history_period: str = "fiscal_year"
    attributes: tuple[str, ...] = (
        "dimension_1",
        "source_system",
        "country_of_origin",
        "registration_year",
        "registration_round",
        "registration_number",
    )
    history: str = "fiscal_data"
    band_measure: str = "measure_1"
    band: str = "performance_category"
    active: str = "is_currently_active"
    recency: str = "years_since_last_activity"
    received: str = "received_at"
    bands: tuple[Band, ...] = DEFAULT_BANDS
    first_period: int = 1996
    last_period: int = 2022
    tracked: tuple[str, ...] = field(default=())

    def tracked_columns(self) -> tuple[str, ...]:
        """Columns whose change opens a new dimension version."""
        return self.tracked or (self.band, self.active)

    def band_labels(self) -> list[str]:
        return [b.label for b in self.bands]

    def with_range(self, first_period: int, last_period: int) -> "EntitySpec":
        if first_period > last_period:
            raise ValueError(f"empty period range {first_period}..{last_period}")
        return replace(self, first_period=first_period, last_period=last_period)


CUSTOMERS = EntitySpec()
