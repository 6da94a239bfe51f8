"""Text normalisation used when cleaning raw feeds."""
from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove outer U+0020 spaces only; tabs and other whitespace stay."""
    return F.trim(c)


def upper_trim(c: Column) -> Column:
    """Trim outer spaces, then upper-case (used for order status)."""
    return F.upper(F.trim(c))


def lower_trim(c: Column) -> Column:
    """Trim outer spaces, then lower-case (used for event type; a leading tab stays)."""
    return F.lower(F.trim(c))


def strip_spaces(c: Column) -> Column:
    """Remove every U+0020 space, inner ones included (used for page URLs)."""
    return F.replace(c, F.lit(" "), F.lit(""))
