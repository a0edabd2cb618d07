"""Date and ``timestamp_ntz`` expressions. All results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    month,
    nullif,
    regexp_replace,
    to_timestamp_ntz,
    translate,
    trim,
    when,
    year,
)

_DAY_FIRST_TIME_PATTERN = r"^(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d:\d\d)\z"
_ISO_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``lit`` would interpret the value in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_day(text: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` string as a date. Null or empty input returns null."""
    return to_timestamp_ntz(nullif(text, lit("")), lit("yyyyMMdd")).cast("date")


def format_day(date_col: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return translate(date_col.cast("string"), "-", "")


def parse_quote_time(text: Column | str) -> Column:
    """Parse a ``dd/MM/yyyy HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` timestamp. Anything else returns null."""
    trimmed = trim(text)
    reordered = regexp_replace(trimmed, _DAY_FIRST_TIME_PATTERN, "$3-$2-$1T$4")
    iso_text = when(trimmed.rlike(_ISO_TIME_PATTERN), trimmed).when(
        trimmed.rlike(_DAY_FIRST_TIME_PATTERN), reordered
    )
    return iso_text.try_cast("timestamp_ntz")


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Return the time dimension columns for midnight on the given date."""
    return {
        "date_time": date_col.cast("date").cast("timestamp_ntz"),
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
        "hour": lit(0),
    }
