"""Session analytics over cleaned events: lengths, cart abandonment, ordered funnels,
page transitions, gap-based sessionisation and PageRank over the transition graph.

Per-session measures are aggregates keyed by ``session_id`` (partial aggregation, so a
crawler's very long session costs one row per map task). Ordered logic (funnel steps,
next page, gaps) is expressed as aggregates, joins and windows over the session key.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import strip_spaces, utc_date

FUNNEL_STEPS = ["page_view", "product_view", "add_to_cart", "checkout", "purchase"]


def _timed(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_timestamp").isNotNull())


def session_facts(silver_events: DataFrame) -> DataFrame:
    """One row per session: first and last event time, event count, whether it added to
    cart and whether it purchased, and its date (UTC date of the first event)."""
    s = _timed(silver_events).groupBy("session_id").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.col("event_type") == F.lit("add_to_cart")).alias("has_cart"),
        F.max(F.col("event_type") == F.lit("purchase")).alias("has_purchase"),
    )
    return s.withColumn("session_date", utc_date(F.col("first_ts")))


def session_length_stats(silver_events: DataFrame) -> DataFrame:
    """Per session date: sessions, one-event sessions, mean events, mean and longest
    duration in seconds (last minus first event)."""
    s = session_facts(silver_events).withColumn(
        "seconds", (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0))
    return s.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("events") == 1).alias("single_event"),
        F.avg("events").alias("avg_events"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"))


def cart_abandonment(silver_events: DataFrame) -> DataFrame:
    """Per session date with a cart session: cart sessions, those without any purchase,
    and their share."""
    s = session_facts(silver_events).filter(F.coalesce(F.col("has_cart"), F.lit(False)))
    agg = s.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(~F.coalesce(F.col("has_purchase"), F.lit(False))).alias("abandoned_sessions"))
    return agg.withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("cart_sessions"))


def session_funnel(silver_events: DataFrame, steps: list[str] | None = None) -> DataFrame:
    """Ordered funnel per session date: sessions reaching each step in order.

    A session reaches step n when it has events of steps 1..n at non-decreasing times.
    The earliest qualifying time of each step is found greedily, one step at a time: the
    earliest step-n event no earlier than the session's step-(n-1) time. Each step is one
    aggregate over that step's events joined to the session-level result of the previous
    step, so no session's events are ever collected together.
    """
    steps = steps or FUNNEL_STEPS
    ev = _timed(silver_events).select("session_id", "event_type", "event_timestamp")
    first = _timed(silver_events).groupBy("session_id").agg(F.min("event_timestamp").alias("first_ts"))
    reached = (ev.filter(F.col("event_type") == F.lit(steps[0]))
               .groupBy("session_id").agg(F.min("event_timestamp").alias("t")))
    per_step = [reached.select("session_id", F.lit(1).alias("step_no"))]
    for i, step in enumerate(steps[1:], start=2):
        cand = ev.filter(F.col("event_type") == F.lit(step)).join(reached, "session_id")
        reached = (cand.filter(F.col("event_timestamp") >= F.col("t"))
                   .groupBy("session_id").agg(F.min("event_timestamp").alias("t")))
        per_step.append(reached.select("session_id", F.lit(i).alias("step_no")))
    all_steps = per_step[0]
    for p in per_step[1:]:
        all_steps = all_steps.unionByName(p)
    dated = all_steps.join(first.select("session_id", utc_date(F.col("first_ts")).alias("session_date")),
                           "session_id")
    counts = dated.groupBy("session_date", "step_no").agg(F.count(F.lit(1)).alias("sessions"))
    # Every session date with a timed event gets all steps, zero where nobody reached it.
    dates = first.select(utc_date(F.col("first_ts")).alias("session_date")).distinct()
    names = F.array(*[F.struct(F.lit(i + 1).alias("step_no"), F.lit(s).alias("event_type"))
                      for i, s in enumerate(steps)])
    grid = dates.select("session_date", F.explode(names).alias("s")).select("session_date", "s.*")
    full = (grid.join(counts, ["session_date", "step_no"], "left")
            .withColumn("sessions", F.coalesce(F.col("sessions"), F.lit(0)).cast("long")))
    w = Window.partitionBy("session_date")
    step1 = F.max(F.when(F.col("step_no") == 1, F.col("sessions"))).over(w)
    return full.select("session_date", F.col("step_no").cast("int").alias("step_no"), "event_type", "sessions",
                       F.when(step1 > 0, F.col("sessions") / step1).alias("conversion"))


def _bucket(ts, bucket_seconds: int):
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def page_transitions(silver_events: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """How often visitors move from one page to the next within a session.

    Events of a session are ordered by time then event id; each is paired with the next.
    One row per (from_page, to_page): transitions and distinct sessions having the pair.

    Skew-safe: the ordering window runs per (session, time bucket), so even one session
    holding a large share of all events is split over many tasks. The pair that crosses
    from one bucket to the next is found on a per-bucket table (first and last event of
    each bucket, one row per session and bucket) and added to the in-bucket pairs.
    """
    ev = (silver_events.filter(F.col("event_timestamp").isNotNull() & F.col("page_url").isNotNull())
          .select("session_id", "event_id", "page_url", "event_timestamp",
                  _bucket(F.col("event_timestamp"), bucket_seconds).alias("__b")))
    w = Window.partitionBy("session_id", "__b").orderBy("event_timestamp", "event_id")
    inner = (ev.select("session_id", F.col("page_url").alias("from_page"), F.lead("page_url").over(w).alias("to_page"))
             .filter(F.col("to_page").isNotNull()))
    ends = ev.groupBy("session_id", "__b").agg(
        F.min(F.struct("event_timestamp", "event_id", "page_url")).alias("__first"),
        F.max(F.struct("event_timestamp", "event_id", "page_url")).alias("__last"))
    bw = Window.partitionBy("session_id").orderBy("__b")
    across = (ends.select("session_id", F.col("__last.page_url").alias("from_page"),
                          F.lead(F.col("__first.page_url")).over(bw).alias("to_page"))
              .filter(F.col("to_page").isNotNull()))
    pairs = inner.unionByName(across)
    return pairs.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"),
                                                     F.count_distinct("session_id").alias("sessions"))


def sessionize_by_gap(silver_events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions rebuilt from event time alone: per user, a new session starts at the
    first event and after every silence longer than ``gap_seconds`` (exactly the gap
    continues; equal times stay together). One row per derived session with its bounds,
    events, and the number of distinct given session ids inside.

    Skew-safe: gaps and session numbers are computed per (user, time bucket) and then
    stitched across buckets on a per-bucket table (a segmented prefix sum), so a user
    with a large share of all events, such as a crawler, is spread over many tasks.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    ev = (_timed(silver_events).select("user_id", "session_id", "event_timestamp",
                                       _bucket(F.col("event_timestamp"), bucket_seconds).alias("__b")))
    w = Window.partitionBy("user_id", "__b").orderBy("event_timestamp")
    prev = F.lag("event_timestamp").over(w)
    flagged = ev.withColumn("__prev", prev)
    # Per bucket: first and last event time (to find gaps across buckets).
    per_bucket = flagged.groupBy("user_id", "__b").agg(F.min("event_timestamp").alias("__min"),
                                                       F.max("event_timestamp").alias("__max"),
                                                       F.count_if(F.col("__prev").isNotNull() & (
                                                           F.unix_micros("event_timestamp") - F.unix_micros("__prev")
                                                           > gap)).alias("__inner_new"))
    bw = Window.partitionBy("user_id").orderBy("__b")
    prev_max = F.lag("__max").over(bw)
    starts_new = prev_max.isNull() | (F.unix_micros("__min") - F.unix_micros(prev_max) > gap)
    buckets = (per_bucket.withColumn("__first_new", F.when(starts_new, 1).otherwise(0))
               .withColumn("__count", F.col("__first_new") + F.col("__inner_new")))
    buckets = buckets.withColumn(
        "__offset", F.coalesce(F.sum("__count").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = flagged.join(buckets.select("user_id", "__b", "__first_new", "__offset"), ["user_id", "__b"])
    is_new = F.when(F.col("__prev").isNull(), F.col("__first_new")).when(
        F.unix_micros("event_timestamp") - F.unix_micros("__prev") > gap, 1).otherwise(0)
    # A range frame counts every event tied with the current one, so the numbering does
    # not depend on how ties are ordered between the two window evaluations.
    numbered = joined.withColumn("__new", is_new).withColumn(
        "__sid", F.col("__offset") + F.sum("__new").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("user_id", "__sid")
            .agg(F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("source_sessions"))
            .drop("__sid"))


def product_page_conversion(silver_events: DataFrame) -> DataFrame:
    """Per viewed product page: sessions that viewed it, and those of them that filled a cart
    or purchased at or after their first view of the page.

    A session did so after a view if its last such event isn't before the view. One row per
    session and one per session and page are thus enough, however long a session is.
    """
    e = silver_events.where("event_timestamp is not null")
    at = F.col("event_timestamp")
    views = (e.where("event_type = 'product_view' and page_url is not null")
             .groupBy("session_id", "page_url").agg(F.min(at).alias("viewed")))
    last = (e.where("event_type in ('add_to_cart', 'purchase')").groupBy("session_id")
            .agg(F.max(F.when(F.col("event_type") == "add_to_cart", at)).alias("cart"),
                 F.max(F.when(F.col("event_type") == "purchase", at)).alias("purchase")))
    pages = views.join(last, "session_id", "left").groupBy("page_url").agg(
        F.count(F.lit(1)).alias("view_sessions"), F.count_if(F.col("cart") >= F.col("viewed")).alias("cart_sessions"),
        F.count_if(F.col("purchase") >= F.col("viewed")).alias("purchase_sessions"))
    return pages.withColumn("conversion", F.col("purchase_sessions") / F.col("view_sessions"))


def search_term(page_url: Column) -> Column:
    """What a visitor searched the shop for: the first ``q`` of a ``/search?`` page, decoded, in lower
    case and without spaces. NULL for other pages and empty searches. A value with malformed escapes
    is taken as it is written.
    """
    query = F.when(page_url.startswith("/search?"), F.concat(F.lit("&"), F.substring_index(F.substr(page_url, F.lit(9)), "#", 1)))
    written = F.regexp_extract(query, "&q=([^&]*)", 1)
    read = F.coalesce(F.try_url_decode(written), F.replace(written, F.lit("+"), F.lit(" ")))
    term = F.lower(strip_spaces(read))
    return F.when(term != "", term)


def unanswered_searches(silver_events: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Per search term: searches, sessions with one, and searches after which the visitor opened no
    product before searching again or leaving.

    Among a session's searches and product views alone, a search is answered if a view comes next.
    As in :func:`page_transitions`, the order is found per session and time bucket, and the edges of
    buckets are matched on a table with one row per bucket, so a crawler's session is split too.
    """
    term = search_term(F.col("page_url"))
    steps = (_timed(silver_events).select("session_id", "event_timestamp", "event_id", term.alias("term"), "event_type",
                                          _bucket(F.col("event_timestamp"), bucket_seconds).alias("__b"))
             .where("term is not null or event_type = 'product_view'").withColumn("view", F.col("term").isNull()))
    inside = steps.select("session_id", "term", F.lead("view").over(
        Window.partitionBy("session_id", "__b").orderBy("event_timestamp", "event_id")).alias("answered")).where("answered is not null")
    step = F.struct("event_timestamp", "event_id", "term", "view")
    edges = steps.groupBy("session_id", "__b").agg(F.min(step).alias("first"), F.max(step).alias("last"))
    across = edges.select("session_id", "last.term", F.coalesce(
        F.lead("first.view").over(Window.partitionBy("session_id").orderBy("__b")), F.lit(False)).alias("answered"))
    found = inside.unionByName(across).where("term is not null").groupBy(F.col("term").alias("search_term")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("session_id").alias("sessions"),
        F.count_if(~F.col("answered")).alias("unanswered"))
    return found.withColumn("unanswered_share", F.col("unanswered") / F.col("searches"))
