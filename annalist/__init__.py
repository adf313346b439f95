"""Track how entities change over time, on Spark.

From a table of periodic facts the library builds cumulative snapshots (one
row per entity per period, with the history so far, a performance band and
activity recency), detects changes and streaks, and maintains Type 2 slowly
changing dimensions by full backfill or one period at a time, checking keys
and allowed values before each load.
"""

from annalist.spec import CUSTOMERS, EntitySpec

__version__ = "0.2.0"

__all__ = ["CUSTOMERS", "EntitySpec", "__version__"]
