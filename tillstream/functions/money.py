"""Money arithmetic.  Amounts are summed as exact decimals and rounded once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest value a NUMERIC(15,2) column holds.
SUMMARY_REVENUE_LIMIT = Decimal("9999999999999.99")
# Longest label a VARCHAR(100) column holds, in characters.
LABEL_LIMIT = 100


def revenue(raw_sum: Column, precision: int = 24) -> Column:
    """An exact sum of 6-decimal amounts, rounded half up to cents; null if it doesn't fit the type."""
    return F.round(raw_sum, 2).try_cast(f"decimal({precision},2)")


def exact_sum(amount: Column) -> Column:
    """The sum of exact amounts, or null if it or any of them is too large for the decimal type."""
    return F.when(~F.bool_or(amount.isNull()), F.try_sum(amount))


def fits_summary_revenue(raw_sum: Column) -> Column:
    """Whether a sum fits a summary table; a sum that was too large to work out doesn't."""
    return F.coalesce(F.abs(F.round(raw_sum, 2)) <= F.lit(SUMMARY_REVENUE_LIMIT), F.lit(False))


def summary_revenue(raw_sum: Column) -> Column:
    """Revenue as the summary tables store it: NUMERIC(15,2)."""
    return F.when(fits_summary_revenue(raw_sum), F.round(raw_sum, 2)).cast("decimal(15,2)")


def fits_label(label: Column) -> Column:
    return F.length(label) <= LABEL_LIMIT

