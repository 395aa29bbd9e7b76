"""Strict field parsers for text inputs.  Invalid input gives null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Leading and trailing white space as Java's \s sees it: space, \t, \n, \x0B, \f, \r.
EDGE_SPACE = r"^\s+|\s+$"


def trim_space(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_SPACE, "")


def strict_long(c: Column) -> Column:
    """A base-10, optionally signed integer that fits 64 bits, else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def strict_decimal(c: Column) -> Column:
    """A plain decimal number (sign, digits, optional fraction) as a double, else null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def epoch_seconds_ts(c: Column) -> Column:
    """Epoch seconds (a long column) as a timestamp."""
    return F.timestamp_seconds(c)


# dd/MM/yyyy:HH:mm:ss or dd/MM/yy:HH:mm:ss (year 2000 + yy), read as UTC.
LOG_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}|[0-9]{2}):([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def log_time(c: Column) -> Column:
    """Parse a web-server log time; null when the text is not a valid time."""
    def part(i: int) -> Column:
        return F.regexp_extract(c, LOG_TIME_PATTERN, i).cast("int")
    year_text = F.regexp_extract(c, LOG_TIME_PATTERN, 3)
    year = F.when(F.length(year_text) == 2, year_text.cast("int") + 2000) \
        .otherwise(year_text.cast("int"))
    return F.when(c.rlike(LOG_TIME_PATTERN) & (part(6) <= 59),
                  F.try_make_timestamp(year, part(2), part(1), part(4), part(5), part(6)))
