"""Accounting for landed rows: where each one went, and what withdrawing files changes."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import utc_date


def landing_balance(landed: DataFrame, checked: DataFrame, silver: DataFrame, key: str, feed: str) -> DataFrame:
    """Per UTC landing date of one feed, what became of its rows.

    ``landed`` has the landing time of every delivered row (``landed_at``). ``checked`` has
    that of every bronze row, with its cleaned ``key`` and whether silver accepts it
    (``valid``). ``silver`` is the stored silver table. An accepted row is replaced if its key
    has a later one; the day of the latest one gets the key's silver record as current. A day
    is balanced if bronze holds all its landed rows and each is rejected, replaced or current.
    """
    day = utc_date(F.col("landed_at")).alias("landing_date")
    delivered = landed.groupBy(day).agg(F.count(F.lit(1)).alias("landed_rows"))
    bronze = checked.groupBy(day).agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_if(~F.col("valid")).alias("rejected_rows"),
                                      F.count_if("valid").alias("accepted"))
    latest = checked.where("valid").groupBy(key).agg(F.max("landed_at").alias("landed_at"))
    stored = silver.groupBy(key).agg(F.count(F.lit(1)).alias("records"))
    current = latest.join(stored, key, "left").groupBy(day).agg(
        F.count(F.lit(1)).alias("latest"), F.coalesce(F.sum("records"), F.lit(0)).alias("current_rows"))
    rows = delivered.join(bronze, "landing_date", "full").join(current, "landing_date", "left").na.fill(0)
    told = F.col("rejected_rows") + F.col("replaced_rows") + F.col("current_rows")
    return rows.withColumn("replaced_rows", F.col("accepted") - F.col("latest")).select(
        F.lit(feed).alias("feed"), "landing_date", "landed_rows", "bronze_rows", "rejected_rows", "replaced_rows", "current_rows",
        ((F.col("landed_rows") == F.col("bronze_rows")) & (F.col("landed_rows") == told)).alias("balanced"))


def balance_gate(balance: DataFrame) -> None:
    """Raise if a day of :func:`landing_balance` isn't balanced."""
    days, first = balance.where("not balanced").agg(F.count(F.lit(1)), F.min("landing_date")).first()
    if days:
        raise ValueError(f"Balance check FAILED: {days} days, the first is {first}")


def withdrawn_records(versions: DataFrame, key: str, landed_at: str, withdrawn: Column, feed: str) -> DataFrame:
    """The silver records that change when the rows for which ``withdrawn`` holds go.

    ``versions`` are the cleaned rows that silver accepts. A record changes if its latest row
    goes; it is reverted to the latest row that stays, or removed if there is none.
    """
    at = F.col(landed_at)
    ends = versions.groupBy(F.col(key).alias("record_id")).agg(
        F.max(at).alias("latest"), F.max(F.when(withdrawn, at)).alias("withdrawn_at"), F.max(F.when(~withdrawn, at)).alias("restored_at"))
    return ends.where("withdrawn_at = latest").select(
        F.lit(feed).alias("feed"), "record_id", F.when(F.col("restored_at").isNull(), "removed").otherwise("reverted").alias("outcome"),
        "withdrawn_at", "restored_at")
