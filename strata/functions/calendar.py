"""UTC calendar arithmetic that does not depend on the session time zone.

Timestamps are instants; these helpers derive UTC dates and hours from the epoch
microsecond count, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""
from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0-23) of an instant."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def month_start(d: Column) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(d, "month")


def date_start_micros(d: Column) -> Column:
    """Epoch microseconds of 00:00 UTC of a DATE."""
    return F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)


def hours_between(later: Column, earlier_micros: Column) -> Column:
    """Whole hours (rounded down) from ``earlier_micros`` to the instant ``later``."""
    return F.floor((F.unix_micros(later) - earlier_micros) / F.lit(MICROS_PER_HOUR)).cast("long")
