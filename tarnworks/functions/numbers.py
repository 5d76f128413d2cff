"""Number parsing, totals and exactly rounded ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.functions.columns import ColumnOrName, as_column

# Maximum number of digits guaranteed not to overflow each type.
MAX_SAFE_DIGITS = {"int": 9, "bigint": 18}


def parse_digits(text: ColumnOrName, number_type: str) -> Column:
    """Parse digit-only text within MAX_SAFE_DIGITS as 'int' or 'bigint'. Otherwise return null."""
    text = as_column(text)
    is_number = text.rlike(rf"\A[0-9]{{1,{MAX_SAFE_DIGITS[number_type]}}}\z")
    return F.when(is_number, text.try_cast(number_type))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two counts, rounded half up to one decimal place.

    The result is null if the denominator is 0 or null. Rounding uses integer arithmetic because a
    double cannot represent a midpoint such as 1.15 exactly.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    tenths = F.call_function(
        "div", numerator * 20 + denominator, F.nullifzero(denominator) * 2
    )
    return tenths / 10


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return one count as a percentage of another, rounded like `rounded_ratio`."""
    return rounded_ratio(as_column(numerator) * 100, denominator)
