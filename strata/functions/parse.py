"""Strict, null-on-failure parsing of raw text fields.

Each parser first checks the text against the one accepted shape and only then asks
Spark to convert it with a ``try_`` function, so malformed values become NULL under
either ANSI setting instead of failing the job.
"""
from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of raw text values.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
PLAIN_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def parse_iso_date(c: Column) -> Column:
    """DATE for text that is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_iso_timestamp(c: Column) -> Column:
    """TIMESTAMP (an instant) for ISO-8601 ``yyyy-MM-ddTHH:mm:ss[.f]`` with ``Z`` or a
    ``+hh:mm`` offset, converted to UTC; anything else is NULL."""
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(c))


def parse_plain_number(c: Column) -> Column:
    """DOUBLE for trimmed text that is a plain number (sign, digits, optional fraction or
    exponent); thousands separators, words and ``NaN`` give NULL."""
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))
