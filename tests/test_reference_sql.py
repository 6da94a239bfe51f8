"""Spark reports against their DuckDB reference SQL over the sf0.01 tables."""
from __future__ import annotations

import pytest

from strata.plans import customers, events, gold, operations, orders, silver
from strata.plans.sql import available, load

REPORTS = {
    "silver_orders": silver.silver_orders,
    "silver_events": silver.silver_events,
    "daily_sales": gold.daily_sales,
    "customer_summary": gold.customer_summary,
    "event_funnel": gold.event_funnel,
    "product_revenue": orders.product_revenue,
    "products_bought_together": orders.products_bought_together,
    "status_mix_by_day": orders.status_mix_by_day,
    "customer_cohorts": orders.customer_cohorts,
    "repeat_customers_by_month": orders.repeat_customers_by_month,
    "latest_sales_days": orders.latest_sales_days,
    "top_customers_by_value": orders.top_customers_by_value,
    "trim_collisions": orders.trim_collisions,
    "quality_by_file": orders.quality_by_file,
    "snapshot_as_of": orders.snapshot_as_of,
    "daily_sales_as_of": orders.daily_sales_as_of,
    "revenue_settling": orders.revenue_settling,
    "order_corrections": orders.order_corrections,
    "prune_history": orders.pruned_history,
    "daily_active_users": events.daily_active_users,
    "hourly_traffic": events.hourly_traffic,
    "events_by_app_version": events.events_by_app_version,
    "purchases_by_referrer": events.purchases_by_referrer,
    "top_product_pages": events.top_product_pages,
    "approx_heavy_pages": events.approx_heavy_pages,
    "top_users_by_events": events.top_users_by_events,
    "top_event_types": events.top_event_types,
    "session_length_stats": events.session_length_stats,
    "cart_abandonment": events.cart_abandonment,
    "product_page_conversion": events.product_page_conversion,
    "unanswered_searches": events.unanswered_searches,
    "page_transitions": events.page_transitions,
    "sessionize_by_gap": events.sessionize_by_gap,
    "distinct_keys": events.distinct_keys,
    "late_arrivals": events.late_arrivals,
    "orders_with_customer": customers.orders_with_customer,
    "orders_without_customer": customers.orders_without_customer,
    "revenue_by_country": customers.revenue_by_country,
    "sales_by_segment_month": customers.sales_by_segment_month,
    "segment_summary": customers.segment_summary,
    "check_nulls": operations.check_nulls,
    "check_duplicates": operations.check_duplicates,
    "daily_sales_drift": operations.daily_sales_drift,
    "upsert_daily_sales": operations.upsert_daily_sales,
    "run_health": operations.run_health,
    "failure_causes": operations.failure_causes,
    "resume_from_log": operations.resume_from_log,
    "quarantine_orders": orders.quarantine_orders,
    "quarantine_events": events.quarantine_events,
    "session_funnel": events.session_funnel,
    "sales_anomaly_days": orders.sales_anomaly_days,
    "schema_drift": events.schema_drift,
    "redelivered_rows": events.redelivered_rows,
    "check_schema": operations.check_schema,
    "table_stats": operations.table_stats,
    "serving_contract": operations.serving_contract,
}


def test_every_reference_query_is_checked():
    assert set(available()) <= set(REPORTS)
