"""Reports joining orders to the customer lookup."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import joins, marts
from strata.plans.silver import silver_orders
from strata.sources.catalog import Catalog


def orders_with_customer(spark: SparkSession, root: str) -> DataFrame:
    """Every silver order with its customer's name, segment and country, if known."""
    return joins.enrich_orders(silver_orders(spark, root), Catalog(spark, root).customer_ref())


def orders_without_customer(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders whose customer is not in the lookup."""
    return joins.orders_without_customer(silver_orders(spark, root), Catalog(spark, root).customer_ref())


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and customers of every status per customer country."""
    return marts.revenue_by_country(orders_with_customer(spark, root))


def sales_by_segment_month(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, revenue and customers per month and customer segment."""
    return marts.sales_by_segment_month(orders_with_customer(spark, root))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """The customer summary rolled up by segment."""
    return marts.segment_summary(marts.customer_summary(silver_orders(spark, root)),
                                 Catalog(spark, root).customer_ref())
