"""Date arithmetic on epoch seconds. Uses UTC regardless of the session time zone; no positive timestamp overflows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, format_string

from doublebill.functions.numbers import integer_divide

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
MAX_TIMESTAMP = 2**63 - 1

# The Gregorian calendar repeats every 400 years, or 146,097 days.
_CYCLE_YEARS = 400
_CYCLE_DAYS = 146_097


def month_index(epoch_seconds: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    days = integer_divide(epoch_seconds, SECONDS_PER_DAY)
    date = date_from_unix_date((days % _CYCLE_DAYS).cast("int"))
    year = integer_divide(days, _CYCLE_DAYS) * _CYCLE_YEARS + F.year(date)
    return year * 12 + F.month(date) - 1


def utc_year(epoch_seconds: Column) -> Column:
    """Return the calendar year in UTC."""
    return integer_divide(month_index(epoch_seconds), 12)


def format_month(month: Column) -> Column:
    """Format a :func:`month_index` value as ``YYYY-MM``."""
    return format_string("%04d-%02d", integer_divide(month, 12), month % 12 + 1)
