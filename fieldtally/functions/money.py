"""Parse, sum and format dollar amounts. Amounts use decimal types, so sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_number, lit, replace, when

from fieldtally.functions.logic import ColumnOrName, as_column
from fieldtally.functions.text import strip
from fieldtally.tables import AMOUNT, TOTAL

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)"


def clean_amount_text(raw_amount: ColumnOrName) -> Column:
    """Remove dollar signs, commas and surrounding whitespace from an amount string."""
    return strip(replace(replace(raw_amount, lit(",")), lit("$")))


def parse_amount(amount_text: ColumnOrName) -> Column:
    """Parse :func:`clean_amount_text` output, rounding half away from zero to the cent; null if invalid or too large."""
    amount_text = as_column(amount_text)
    decimal_amount = amount_text.try_cast(AMOUNT)
    # Check the magnitude first: the decimal cast would expand an extreme exponent into that many digits.
    magnitude = F.abs(amount_text.try_cast("double"))
    scientific_amount = when(magnitude < 0.001, lit(0).cast(AMOUNT)).when(
        magnitude < 1e13, decimal_amount
    )
    return when(amount_text.rlike(rf"\A{_NUMBER_PATTERN}\z"), decimal_amount).when(
        amount_text.rlike(rf"\A{_NUMBER_PATTERN}[eE][+-]?[0-9]+\z"), scientific_amount
    )


def null_to_zero(amount: ColumnOrName) -> Column:
    return coalesce(amount, lit(0)).cast(TOTAL)


def sum_amount(
    amount: ColumnOrName = "payment_usd", where: Column | None = None
) -> Column:
    """Sum the amounts, optionally filtered by ``where``; null if there are none."""
    amount = as_column(amount)
    return F.sum(amount if where is None else when(where, amount)).cast(TOTAL)


def sum_amount_or_zero(
    amount: ColumnOrName = "payment_usd", where: Column | None = None
) -> Column:
    return null_to_zero(sum_amount(amount, where))


def format_whole_dollars(amount: ColumnOrName) -> Column:
    """Format an amount like ``$1,501``, rounding half up, which ``format_number`` alone would not do."""
    return concat(lit("$"), format_number(F.round(amount, 0), 0))
