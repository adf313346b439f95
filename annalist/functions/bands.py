"""Band classification as a single CASE expression.

Bands are configuration: a handful of labels with thresholds. They are read
once from the bands table (whose size is checked) and turned into a
``CASE WHEN`` chain, so classification stays a codegen'd projection instead of
a join against the bands table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalist.spec import DEFAULT_BANDS, MEASURE, Band

# A bands table is a short list of labels; anything longer is not a band
# definition and is refused rather than pulled to the driver.
MAX_BANDS = 64


def bands_from_table(bands: DataFrame) -> tuple[Band, ...]:
    """Read band labels and thresholds from a table shaped like performance_bands.

    Rows are ordered by ``band_rank`` (best first). The table must be small;
    its size is checked before anything is brought to the driver.
    """
    rows = (
        bands.select("band", "band_rank", "min_measure_exclusive")
        .orderBy(F.col("band_rank").asc_nulls_last())
        .limit(MAX_BANDS + 1)
        .collect()
    )
    if len(rows) > MAX_BANDS:
        raise ValueError(f"bands table has more than {MAX_BANDS} rows")
    if not rows:
        return DEFAULT_BANDS
    result = tuple(
        Band(r["band"], None if r["min_measure_exclusive"] is None else Decimal(r["min_measure_exclusive"]))
        for r in rows
    )
    if sum(1 for b in result if b.above is None) > 1:
        raise ValueError("bands table has more than one catch-all band")
    return result


def band_of(measure: Column, bands: tuple[Band, ...] = DEFAULT_BANDS) -> Column:
    """Label of the first band whose exclusive bound the measure exceeds.

    Comparisons are exact on decimals; a NULL measure falls through to the
    catch-all band (the one without a bound).
    """
    catch_all = next((b.label for b in bands if b.above is None), None)
    expr = None
    for b in bands:
        if b.above is None:
            continue
        cond = measure > F.lit(b.above).cast(MEASURE)
        expr = F.when(cond, F.lit(b.label)) if expr is None else expr.when(cond, F.lit(b.label))
    if expr is None:
        return F.lit(catch_all)
    return expr.otherwise(F.lit(catch_all))


def invalid_label(label: Column, bands: tuple[Band, ...] = DEFAULT_BANDS) -> Column:
    """True when a non-NULL label is not exactly one of the band labels."""
    return label.isNotNull() & ~label.isin([b.label for b in bands])
