"""Batch construction of the conformed, joined and gold layers from stored feeds.

These helpers read a feed, apply raw lineage and conformance in one narrow
plan, and compose the views on top.  Only a join that two aggregations read
is stored in between.  Otherwise Catalyst sees each job end to end, prunes
unused columns down to the Parquet scan and pushes the raw-column parts of
the rules into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import AS_OF
from ..operators import customers as cust
from ..operators import merchants as merch
from ..operators import risk
from ..operators import views
from ..operators.conform import conform
from ..operators.quality import raw_records
from ..session import shuffle_files_removed
from ..sources.feeds import read_feed
from ..sources.tables import stored


def raw(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Raw (bronze) rows of a feed: landed records plus lineage."""
    return raw_records(read_feed(spark, data_dir, entity))


def silver(spark: SparkSession, data_dir: str, entity: str, as_of: str = AS_OF,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Conformed rows of a feed.

    ``keep`` carries extra feed columns such as ``landed_at``; the feed is then
    conformed directly, so its landing columns are still there to carry.
    """
    source = read_feed(spark, data_dir, entity) if keep else raw(spark, data_dir, entity)
    return conform(entity, source, as_of, keep=keep)


def silver_set(spark: SparkSession, data_dir: str, entities: str, as_of: str = AS_OF):
    """Conformed tables for a string of entity letters, e.g. "tom"."""
    names = {"t": "transactions", "o": "orders", "m": "merchants", "c": "customers",
             "p": "payments", "y": "payouts", "d": "disputes"}
    return [silver(spark, data_dir, names[x], as_of) for x in entities]


def settlement_view(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The settlement view over freshly conformed feeds."""
    return views.settlement_ops(*silver_set(spark, data_dir, "tomy", as_of))


def customer_service_view(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The customer-service view over freshly conformed feeds."""
    return views.customer_service(*silver_set(spark, data_dir, "tocpmd", as_of))


def customer_activity(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """What lifetime measures need of the customer-service view, joined once and stored."""
    view = customer_service_view(spark, data_dir, as_of)
    with shuffle_files_removed(spark):  # the joins' files are of no use once their rows are stored
        return stored(view.select(*cust.LIFETIME_INPUTS), "customer-activity")


def risk_view(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The risk view over freshly conformed feeds."""
    return views.risk_operations(*silver_set(spark, data_dir, "tocpmd", as_of))


def merchant_operations_view(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The merchant-operations view over freshly conformed feeds."""
    return views.merchant_operations(*silver_set(spark, data_dir, "tomy", as_of))


def unified_view(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The unified wide table over freshly conformed feeds."""
    return views.unified_transactions(*silver_set(spark, data_dir, "tomcpd", as_of))


def merchant_performance_table(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Gold merchant performance over the merchant-operations view."""
    operations = merchant_operations_view(spark, data_dir, as_of)
    return merch.merchant_performance(operations, silver(spark, data_dir, "payouts", as_of))


def customer_analytics_table(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Gold customer analytics over the customer-service view."""
    return cust.customer_analytics(customer_activity(spark, data_dir, as_of), as_of)


def risk_monitoring_table(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Gold risk monitoring over the risk view."""
    return risk.risk_fraud_monitoring(risk_view(spark, data_dir, as_of))
