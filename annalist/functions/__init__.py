"""Column expressions shared by the operators; all built-in Spark functions."""

from annalist.functions.bands import band_of, bands_from_table, invalid_label
from annalist.functions.columns import (
    differs,
    plain_differs,
    plain_same,
    same,
    utc_year,
    valid_customer_id,
)

__all__ = [
    "band_of",
    "bands_from_table",
    "invalid_label",
    "differs",
    "plain_differs",
    "plain_same",
    "same",
    "utc_year",
    "valid_customer_id",
]
