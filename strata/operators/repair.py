"""Repairing raw rows whose dates, times or amounts are right but written in another form.

A repair rewrites the text to the form that cleaning accepts. Whether the row is good then is
decided by the same rules as for any other row.
"""
from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import parse_iso_date, parse_iso_timestamp, parse_plain_number, trim_spaces
from strata.functions.calendar import date_start_micros
from strata.operators.cleanse import event_fault, order_fault

# The other forms that are understood: 3/31/2025 and 2025-3-31, 3/31/2025 08:15 and 1,299.00.
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}\z"
SHORT_DATE = r"^\d{4}-\d{1,2}-\d{1,2}\z"
US_MINUTE = r"^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}\z"
GROUPED_NUMBER = r"^[+-]?\d{1,3}(,\d{3})+(\.\d*)?\z"


def iso_date_text(c: Column) -> Column:
    """A date written month first with slashes, or without leading zeros, as ``yyyy-MM-dd``."""
    day = F.when(c.rlike(US_DATE), F.try_to_date(c, "M/d/yyyy")).when(c.rlike(SHORT_DATE), F.try_to_date(c, "yyyy-M-d"))
    return F.coalesce(day.cast("string"), c)


def iso_minute_text(c: Column) -> Column:
    """A time written like ``3/31/2025 08:15``, taken as UTC, as ISO-8601 text."""
    day, minute = F.substring_index(c, " ", 1), F.substring_index(c, " ", -1)
    iso = F.concat(F.try_to_date(F.when(c.rlike(US_MINUTE), day), "M/d/yyyy").cast("string"), F.lit("T"), minute, F.lit(":00Z"))
    return F.coalesce(iso, c)


def plain_number_text(c: Column) -> Column:
    """A number without the commas between its groups of three digits."""
    return F.when(trim_spaces(c).rlike(GROUPED_NUMBER), F.replace(c, F.lit(","), F.lit(""))).otherwise(c)


@dataclass(frozen=True)
class Repair:
    """How the rows of a feed are repaired, judged and told apart."""
    key: str
    fixes: dict[str, Callable[[Column], Column]]
    fault: Callable[[], Column]
    business_time: Callable[[], Column]
    amount: Callable[[], Column]

    def apply(self, raw: DataFrame) -> DataFrame:
        return raw.withColumns({name: fix(F.col(name)) for name, fix in self.fixes.items()})

    def mark(self, raw: DataFrame, name: str) -> DataFrame:
        """``raw`` unchanged, with a column ``name`` that tells which rows are good once repaired."""
        return self.apply(raw.withColumn("__raw", F.struct("*"))).select("__raw.*", self.fault().isNull().alias(name))


REPAIRS = {
    "orders": Repair("order_id", {"order_date": iso_date_text, "amount": plain_number_text}, order_fault,
                     lambda: F.timestamp_micros(date_start_micros(parse_iso_date(F.col("order_date")))),
                     lambda: parse_plain_number(F.col("amount"))),
    "events": Repair("event_id", {"event_timestamp": iso_minute_text}, event_fault,
                     lambda: parse_iso_timestamp(F.col("event_timestamp")), lambda: F.lit(None).cast("double")),
}


def judge_repairs(quarantined: DataFrame, landed: DataFrame, repair: Repair, ingested_at: str) -> DataFrame:
    """The ``quarantined`` rows, repaired where that is possible, with ``record_id`` and ``outcome``.

    * ``held``: the row stays bad and is unchanged;
    * ``superseded``: it is good now, but ``landed``, the whole history, has a newer good row of the
      record, or one as new that was never bad;
    * ``applied``: it belongs into silver.

    The newest good rows of each record are found by an aggregate, so a record that landed very often
    is no burden.
    """
    record, at = trim_spaces(F.col(repair.key)), F.col(ingested_at)
    rivals = repair.apply(landed.withColumn("__bad", repair.fault().isNotNull())).where(repair.fault().isNull())
    newest = rivals.groupBy(record.alias("__record")).agg(F.max(F.when(F.col("__bad"), at)).alias("__repaired"),
                                                         F.max(F.when(~F.col("__bad"), at)).alias("__good"))
    wanted = quarantined.select(record.alias("__record")).distinct()
    fixed = repair.apply(quarantined).withColumns({"record_id": record, "__held": repair.fault().isNotNull()})
    judged = fixed.join(newest.join(wanted, "__record", "left_semi"), F.col("record_id") == F.col("__record"), "left")
    late = F.coalesce(F.col("__repaired") > at, F.lit(False)) | F.coalesce(F.col("__good") >= at, F.lit(False))
    return judged.withColumn("outcome", F.when(F.col("__held"), "held").when(late, "superseded").otherwise("applied")).drop(
        "__record", "__repaired", "__good", "__held")
