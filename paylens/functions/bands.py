"""Bucket service, tenure and pay into labelled bands. A null input always returns a null band.

The legacy tenure and pay bands have gaps, and values in those gaps fall through to the top band. They are kept so
that figures stay comparable with earlier reports; new code should use the gap-free bands.
"""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, floor, lit, when

# Edges of the monthly pay bands in pounds, and the band missing from the legacy set.
MONTHLY_PAY_EDGES = (1500, 2000, 3000, 4000, 5000, 6000, 7000, 8000, 9000, 10000, 15000)
LEGACY_PAY_GAP = (9000, 10000)

# Broad salary ranges in thousands of pounds, with inclusive bounds.
BROAD_RANGES = (
    (10, 39),
    (40, 69),
    (70, 99),
    (100, 129),
    (130, 159),
    (160, 189),
    (190, 219),
    (220, 9999),
)


def _first_match(bands: Iterable[tuple[Column, str]]) -> Column:
    return coalesce(*[when(condition, label) for condition, label in bands])


def _five_year_band(years: Column, max_years: int) -> Column:
    inner_bands = [
        (years.between(start, start + 4), f"{start}-{start + 4}")
        for start in range(1, max_years, 5)
    ]
    return _first_match(
        [(years == 0, "<1"), *inner_bands, (years.isNotNull(), f"{max_years}<")]
    )


def service_band(whole_years: Column) -> Column:
    """Bucket years of service into '<1', '1-5', ..., '26-30' or '30<'."""
    return _five_year_band(whole_years, 30)


def legacy_tenure_band(years: Column) -> Column:
    """Bucket tenure into '<1', '1-5', ..., '21-25' or '25<'. Values between bands, such as 5.5, map to '25<'."""
    return _five_year_band(years, 25)


def tenure_band(years: Column) -> Column:
    """Bucket tenure by the number of completed years."""
    return _five_year_band(when(years < 1, 0).otherwise(floor(years)), 25)


def _pay_band(monthly: Column, intervals: Iterable[tuple[int, int]]) -> Column:
    min_edge = MONTHLY_PAY_EDGES[0]
    max_edge = MONTHLY_PAY_EDGES[-1]
    inner_bands = [
        ((monthly >= low) & (monthly < high), f"{low}-{high}")
        for low, high in intervals
    ]
    return _first_match(
        [
            (monthly < min_edge, f"<{min_edge}"),
            *inner_bands,
            (monthly.isNotNull(), f"{max_edge}<"),
        ]
    )


def pay_band(monthly: Column) -> Column:
    """Bucket monthly pay into bands with inclusive lower bounds and exclusive upper bounds."""
    return _pay_band(monthly, pairwise(MONTHLY_PAY_EDGES))


def legacy_pay_band(monthly: Column) -> Column:
    """Bucket pay like ``pay_band``, except that values in [9000, 10000) map to the top band."""
    return _pay_band(
        monthly,
        (
            interval
            for interval in pairwise(MONTHLY_PAY_EDGES)
            if interval != LEGACY_PAY_GAP
        ),
    )


def _range_start(annual: Column) -> Column:
    return (annual / 10000).try_cast("long") * 10


def narrow_range(annual: Column) -> Column:
    """Return the 10,000-wide salary range, labelled in thousands, such as '30 - 40'."""
    start = _range_start(annual)
    return concat(start.cast("string"), lit(" - "), (start + 10).cast("string"))


def broad_range(annual: Column) -> Column:
    """Return the broad salary range, labelled in thousands, such as '40 - 69', or null below 10,000."""
    start = _range_start(annual)
    return _first_match(
        (start.between(low, high), f"{low} - {high}") for low, high in BROAD_RANGES
    )
