"""Strict date parsing and calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.functions.columns import ColumnOrName, as_column

DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

GRAINS = ("day", "week", "month", "year")


def strict_date(text: ColumnOrName) -> Column:
    """Parse a valid YYYY-M-D date (zero padding optional). Return null for anything else.

    A plain cast is too lenient: it would parse '2014' as 2014-01-01.
    """
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def strict_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid YYYY-MM-DD HH:MM:SS string as timestamp_ntz. Return null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def decade_of(date: ColumnOrName) -> Column:
    """Return the first year of the date's decade, e.g. 1990 for a date in 1999."""
    return (F.year(date) / 10).cast("int") * 10


def format_decade(decade: ColumnOrName) -> Column:
    """Format a decade as a label, e.g. '1990s'."""
    return F.concat(as_column(decade).cast("string"), F.lit("s"))


def month_name(month: ColumnOrName, short: bool = False) -> Column:
    """Return the English name for a month number, e.g. 'January', or 'Jan' if `short` is set."""
    return F.date_format(
        F.make_date(F.lit(2000), month, F.lit(15)), "MMM" if short else "MMMM"
    )


def period_start(timestamp: ColumnOrName, grain: str) -> Column:
    """Return the start date of the timestamp's day, week, month or year. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}"
        )
    day = as_column(timestamp).cast("date")
    return day if grain == "day" else F.trunc(day, grain)


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp_ntz to whole hours since 1970-01-01 00:00."""
    return F.unix_date(as_column(timestamp).cast("date")).cast("long") * 24 + F.hour(
        timestamp
    )


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert an hour from `to_epoch_hour` to the timestamp_ntz at the start of that hour."""
    return F.timestamp_add(
        "HOUR", epoch_hour, F.lit("1970-01-01").cast("timestamp_ntz")
    )
