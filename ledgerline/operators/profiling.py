"""Profiles of the raw feeds before any cleaning: duplicates, orphans, lateness.

Every profile is a grouped aggregation with map-side partial aggregation, so
a feed is scanned once per profile and only partial counts cross the
shuffle; a key that holds a large share of the rows is combined inside each
task before it is exchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import pct, quote
from ..sources.feeds import ENTITIES, FEEDS

# Foreign keys between feeds: (child entity, column, parent entity).
RELATIONS = (
    ("orders", "merchant_id", "merchants"),
    ("orders", "customer_id", "customers"),
    ("payments", "customer_id", "customers"),
    ("transactions", "order_id", "orders"),
    ("transactions", "payment_id", "payments"),
    ("payouts", "merchant_id", "merchants"),
    ("disputes", "txn_id", "transactions"),
)


def duplicate_profile(entity: str, feed: DataFrame) -> DataFrame:
    """Re-delivered rows and repeated keys of one raw feed.

    Distinct rows compare every column with NULLs equal; keys are the first
    column with ASCII spaces trimmed, case kept.
    """
    key = FEEDS[entity].key
    copies = feed.groupBy(*feed.columns).agg(F.expr("count(1) AS copies"))
    per_key = (copies.groupBy(F.expr(f"trim({key}) AS k"))
               .agg(F.expr("count(1) AS versions"), F.expr("sum(copies) AS rows")))
    return per_key.agg(
        F.expr(f"{quote(entity)} AS feed"),
        F.expr("CAST(sum(rows) AS BIGINT) AS total_rows"),
        F.expr("CAST(sum(versions) AS BIGINT) AS distinct_rows"),
        F.expr("CAST(sum(rows) - sum(versions) AS BIGINT) AS duplicate_rows"),
        F.expr("CAST(coalesce(sum(CASE WHEN k IS NULL THEN rows END), 0) AS BIGINT) AS key_nulls"),
        F.expr("CAST(count(k) AS BIGINT) AS distinct_keys"),
        F.expr("CAST(count_if(k IS NOT NULL AND versions >= 2) AS BIGINT) AS repeated_keys"),
    )


def duplicate_records(feeds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [duplicate_profile(e, feeds[e]) for e in ENTITIES if e in feeds])


def referential_orphans(feeds: dict[str, DataFrame]) -> DataFrame:
    """Child rows per foreign key whose trimmed reference matches no parent id.

    The parent side is reduced to its distinct trimmed ids before the join,
    so it is at most one row per id whatever the repetitions in the feed.
    """
    reports = []
    for child, column, parent in RELATIONS:
        parent_key = FEEDS[parent].key
        ids = (feeds[parent].selectExpr(f"trim({parent_key}) AS parent_id")
               .where("parent_id IS NOT NULL").distinct())
        refs = feeds[child].selectExpr(f"trim({column}) AS ref")
        joined = refs.join(ids, F.expr("ref = parent_id"), "left")
        orphans = "count_if(ref IS NOT NULL AND parent_id IS NULL)"
        reports.append(joined.agg(
            F.expr(f"{quote(child + '.' + column)} AS relation"),
            F.expr("CAST(count(1) AS BIGINT) AS child_rows"),
            F.expr("CAST(count_if(ref IS NULL) AS BIGINT) AS null_refs"),
            F.expr(f"CAST({orphans} AS BIGINT) AS orphan_rows"),
            F.expr(f"{pct(orphans, 'count(1)', cast_to='DECIMAL(10,2)')} AS orphan_pct"),
        ))
    return reduce(DataFrame.unionByName, reports)


def late_arrivals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Landing lag (landed_at minus event time, whole seconds) per feed."""
    reports = []
    for entity in ENTITIES:
        if entity not in feeds:
            continue
        event = FEEDS[entity].event_time
        lag = feeds[entity].selectExpr(
            f"{event} IS NULL AS missing",
            f"(unix_micros(landed_at) - unix_micros({event})) DIV 1000000 AS lag")
        reports.append(lag.agg(
            F.expr(f"{quote(entity)} AS feed"),
            F.expr("CAST(count(1) AS BIGINT) AS rows"),
            F.expr("CAST(count_if(missing) AS BIGINT) AS no_event_time"),
            F.expr("CAST(count_if(lag < 0) AS BIGINT) AS negative_lag"),
            F.expr("CAST(count_if(lag > 3600) AS BIGINT) AS over_1h"),
            F.expr("CAST(count_if(lag > 86400) AS BIGINT) AS over_1d"),
            F.expr("CAST(max(lag) AS BIGINT) AS max_lag_seconds"),
        ))
    return reduce(DataFrame.unionByName, reports)


def landing_inventory(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every landed file of every feed with its record count and landing span."""
    listings = []
    for entity in ENTITIES:
        if entity not in feeds:
            continue
        listings.append(feeds[entity].groupBy("source_file").agg(
            F.expr("count(1) AS record_count"),
            F.expr("min(landed_at) AS first_landed_at"),
            F.expr("max(landed_at) AS last_landed_at"),
        ).selectExpr(f"{quote(entity)} AS feed", "source_file",
                     "substring_index(source_file, '/', -1) AS file_name",
                     "record_count", "first_landed_at", "last_landed_at"))
    return reduce(DataFrame.unionByName, listings)


def orders_after_transactions(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transaction rows that landed before the first landing of their order.

    Inputs are conformed orders and transactions that still carry
    ``landed_at``.  Orders are reduced to their earliest landing per id before
    the join; every transaction copy is kept.
    """
    first = (orders.groupBy("order_id").agg(F.expr("min(landed_at) AS order_landed_at"))
             .alias("o"))
    t = transactions.selectExpr("txn_id", "order_id", "landed_at AS txn_landed_at").alias("t")
    return (t.join(first, F.expr("t.order_id = o.order_id AND o.order_landed_at > t.txn_landed_at"),
                   "inner")
            .selectExpr("t.txn_id AS txn_id", "t.order_id AS order_id", "t.txn_landed_at",
                        "o.order_landed_at",
                        "(unix_micros(o.order_landed_at) - unix_micros(t.txn_landed_at)) DIV 1000000"
                        " AS wait_seconds"))
