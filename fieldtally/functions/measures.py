"""Dashboard measure definitions shared across reports.

Time-based measures are window functions over rows pre-aggregated by period, so a window partition
holds one row per year or month regardless of the number of underlying payments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)

from fieldtally.functions.logic import ColumnOrName, as_column, first_matching_label
from fieldtally.functions.money import sum_amount_or_zero
from fieldtally.rules import QuotaPlan
from fieldtally.tables import QUOTA, TOTAL


def sum_counts(counts: ColumnOrName, where: Column | None = None) -> Column:
    """Sum counts from a finer grain, optionally filtered by ``where``; 0 if there are none."""
    counts = as_column(counts)
    return coalesce(F.sum(counts if where is None else when(where, counts)), lit(0))


def totals_by_month(amount: ColumnOrName) -> Column:
    """Return an array of twelve monthly totals, starting with January, with 0 for months without data."""
    return array(
        *(
            sum_amount_or_zero(amount, where=col("payment_month") == month)
            for month in range(1, 13)
        )
    )


def count_active_months(where: Column | None = None) -> Column:
    """Count the months with payments in a single-year group, using a bitmask to avoid a distinct count."""
    month_bit = call_function("shiftleft", lit(1), col("payment_month"))
    return bit_count(bit_or(month_bit if where is None else when(where, month_bit)))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is null or 0."""
    return try_divide(
        (as_column(part) * 100).cast("double"), as_column(total).cast("double")
    )


def percent_to_tenth(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the percentage to one decimal place, rounding half away from zero; null unless ``total`` is positive.

    Decimal division with a remainder resolves ties exactly, whereas floating-point error could round them either way.
    """
    part = as_column(part).cast(TOTAL)
    total = as_column(total).cast(TOTAL)
    dividend = F.abs(part) * 2000 + total
    divisor = total * 2
    tenths = (dividend - dividend % divisor) / divisor
    return when(
        total > 0, when(part < 0, -tenths).otherwise(tenths).cast("double") / 10
    )


def growth_pct(current: ColumnOrName, prior: ColumnOrName) -> Column:
    return percent(as_column(current) - as_column(prior), prior)


def growth_pct_to_tenth(current: ColumnOrName, prior: ColumnOrName) -> Column:
    return percent_to_tenth(as_column(current) - as_column(prior), prior)


def prior_year_value(
    value: ColumnOrName, partition_cols: Sequence[str], year_col: str = "payment_year"
) -> Column:
    """Return the previous calendar year's value. Unlike ``lag``, this returns null if that year has no row."""
    return F.max(value).over(
        Window.partitionBy(*partition_cols).orderBy(year_col).rangeBetween(-1, -1)
    )


def year_to_date(
    amount: ColumnOrName,
    partition_cols: Sequence[str],
    period_col: str = "payment_month",
) -> Column:
    """Return the running total ordered by ``period_col``, resetting each year."""
    window = (
        Window.partitionBy(*partition_cols, "payment_year")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(window).cast(TOTAL)


def trailing_window(
    partition_cols: Sequence[str], period_index: ColumnOrName, periods: int = 12
) -> WindowSpec:
    """Build a rolling window ending at the current calendar period. Missing periods do not extend the range."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(period_index)
        .rangeBetween(1 - periods, 0)
    )


def window_mean(amount: ColumnOrName, window: WindowSpec) -> Column:
    """Return the mean over a window, computed as a double because decimal ``avg`` is limited to six decimal places."""
    return F.sum(amount).over(window).cast("double") / count(amount).over(window)


def compute_quota(prior_total: ColumnOrName, plan: QuotaPlan) -> Column:
    """Apply the plan's growth rate to the prior year's total; null unless that total is positive."""
    prior_total = as_column(prior_total)
    return when(prior_total > 0, prior_total * lit(1 + plan.growth)).cast(QUOTA)


def gap_to_quota(actual: ColumnOrName, quota: ColumnOrName) -> Column:
    """Return actual minus quota in dollars; negative for a shortfall."""
    return (as_column(actual) - as_column(quota)).cast(QUOTA)


def quota_tier(actual: ColumnOrName, quota: ColumnOrName, plan: QuotaPlan) -> Column:
    """Return the performance tier. Decimal comparison ensures a value exactly at a threshold gets the higher tier."""
    actual, quota = as_column(actual), as_column(quota)
    tier_cases = (
        (actual * 100 >= quota * min_pct, name)
        for min_pct, name in sorted(plan.tiers, reverse=True)
    )
    return when(quota.isNotNull(), first_matching_label(tier_cases, plan.lowest_tier))
