"""Cleaning of raw order and event rows into silver shape.

The raw feeds carry text exactly as delivered. Cleaning normalises keys and labels,
parses typed columns strictly (malformed values become NULL), filters rows that cannot
be keyed or priced, and only then deduplicates, so that padded copies of a key collapse
into one and an invalid copy can never displace a valid one.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    lower_trim, parse_iso_date, parse_iso_timestamp, parse_plain_number,
    strip_spaces, trim_spaces, upper_trim,
)
from strata.operators.dedup import latest_per_key

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "product_name", "amount", "status"]
EVENT_COLUMNS = ["event_id", "user_id", "event_type", "page_url", "event_timestamp", "session_id"]
# Columns of event files that appeared later in the feed's life; carried through when present.
EVENT_OPTIONAL_COLUMNS = ["app_version", "context"]


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def normalise_orders(raw: DataFrame) -> DataFrame:
    """Trim keys and product names, upper-case status, parse date and amount.

    ``order_date`` becomes a DATE only when it is exactly ``yyyy-MM-dd`` and a real day;
    ``amount`` becomes a DOUBLE only for a plain number. Other columns pass through.
    """
    return raw.withColumns({
        "order_id": trim_spaces(F.col("order_id")),
        "customer_id": trim_spaces(F.col("customer_id")),
        "order_date": parse_iso_date(F.col("order_date")),
        "product_name": trim_spaces(F.col("product_name")),
        "amount": parse_plain_number(F.col("amount")),
        "status": upper_trim(F.col("status")),
    })


def valid_order(order_id: Column, customer_id: Column, amount: Column) -> Column:
    """Row filter of silver orders on normalised columns: keyed, with a finite positive
    amount. NaN sorts above infinity in Spark, so the upper bound also rejects it."""
    return (_present(order_id) & _present(customer_id)
            & F.coalesce((amount > F.lit(0.0)) & (amount < F.lit(float("inf"))), F.lit(False)))


def keep_valid_orders(orders: DataFrame) -> DataFrame:
    """Drop normalised orders without an order or customer id (NULL or blank) or without
    a finite amount above zero."""
    return orders.filter(valid_order(F.col("order_id"), F.col("customer_id"), F.col("amount")))


def clean_orders(raw: DataFrame) -> DataFrame:
    """Normalise and filter raw orders; every surviving version of each order is kept.

    The row filter is computed once as a column next to the parsed values, so each
    pattern match runs once per row even after the filter is pushed below the
    projection.
    """
    norm = normalise_orders(raw)
    flagged = norm.withColumn("__ok", valid_order(F.col("order_id"), F.col("customer_id"), F.col("amount")))
    return flagged.filter(F.col("__ok")).drop("__ok")


def normalise_events(raw: DataFrame) -> DataFrame:
    """Trim ids, lower-case event type, strip every space from URLs and parse the
    ISO-8601 event time to a UTC instant."""
    return raw.withColumns({
        "event_id": trim_spaces(F.col("event_id")),
        "user_id": trim_spaces(F.col("user_id")),
        "event_type": lower_trim(F.col("event_type")),
        "page_url": strip_spaces(F.col("page_url")),
        "event_timestamp": parse_iso_timestamp(F.col("event_timestamp")),
    })


def valid_event(event_id: Column, user_id: Column) -> Column:
    """Row filter of silver events on normalised columns: event and user id present."""
    return _present(event_id) & _present(user_id)


def keep_valid_events(events: DataFrame) -> DataFrame:
    """Drop normalised events without an event id or user id (NULL or blank)."""
    return events.filter(valid_event(F.col("event_id"), F.col("user_id")))


def clean_events(raw: DataFrame) -> DataFrame:
    """Normalise and filter raw events; every surviving version of each event is kept."""
    return keep_valid_events(normalise_events(raw))


def with_optional_event_columns(df: DataFrame) -> DataFrame:
    """Add ``app_version`` and ``context`` as typed NULLs when a batch predates them."""
    missing = {}
    if "app_version" not in df.columns:
        missing["app_version"] = F.lit(None).cast("string")
    if "context" not in df.columns:
        missing["context"] = F.lit(None).cast("struct<locale:string,referrer:string>")
    return df.withColumns(missing) if missing else df


def silver_orders_rows(raw: DataFrame, ingested_at: str, run_ts: Column | None = None) -> DataFrame:
    """The silver orders a run produces from a raw history: clean, filter, keep the
    latest version of each ``order_id`` by ``ingested_at``, and stamp the layer.

    ``raw`` holds the six text columns and the ingestion-time column ``ingested_at``.
    The null gate is not applied here (see :func:`strata.operators.quality.null_gate`).
    """
    cleaned = clean_orders(raw.select(*ORDER_COLUMNS, ingested_at))
    latest = latest_per_key(cleaned, ["order_id"], ingested_at)
    return latest.select(*ORDER_COLUMNS).withColumns({
        "_layer": F.lit("silver"),
        "_silver_timestamp": run_ts if run_ts is not None else F.current_timestamp(),
    })


def silver_events_rows(raw: DataFrame, ingested_at: str, run_ts: Column | None = None) -> DataFrame:
    """The silver events a run produces from a raw history: clean, filter, keep the
    latest version of each ``event_id`` by ``ingested_at``, and stamp the layer."""
    raw = with_optional_event_columns(raw)
    cols = EVENT_COLUMNS + EVENT_OPTIONAL_COLUMNS
    cleaned = clean_events(raw.select(*cols, ingested_at))
    latest = latest_per_key(cleaned, ["event_id"], ingested_at)
    return latest.select(*cols).withColumns({
        "_layer": F.lit("silver"),
        "_silver_timestamp": run_ts if run_ts is not None else F.current_timestamp(),
    })


def _blank(c: Column) -> Column:
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def order_fault() -> Column:
    """Why silver drops a raw order row or its gate would fail on it, the first reason only:
    missing_order_id, missing_customer_id, bad_amount, bad_order_date. NULL for a good row."""
    amount = parse_plain_number(F.col("amount"))
    bad_amount = ~F.coalesce((amount > F.lit(0.0)) & (amount < F.lit(float("inf"))), F.lit(False))
    return (F.when(_blank(F.col("order_id")), "missing_order_id")
            .when(_blank(F.col("customer_id")), "missing_customer_id")
            .when(bad_amount, "bad_amount")
            .when(parse_iso_date(F.col("order_date")).isNull(), "bad_order_date"))


def event_fault() -> Column:
    """As :func:`order_fault` for a raw event row: missing_event_id, missing_user_id, bad_timestamp."""
    return (F.when(_blank(F.col("event_id")), "missing_event_id")
            .when(_blank(F.col("user_id")), "missing_user_id")
            .when(parse_iso_timestamp(F.col("event_timestamp")).isNull(), "bad_timestamp"))


def quarantine_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows with a fault, unchanged, with its ``reason``."""
    return raw.withColumn("reason", order_fault()).filter(F.col("reason").isNotNull())


def quarantine_events(raw: DataFrame) -> DataFrame:
    """Raw event rows with a fault, unchanged, with its ``reason``."""
    return raw.withColumn("reason", event_fault()).filter(F.col("reason").isNotNull())
