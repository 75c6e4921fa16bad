"""The seven landing feeds: names, declared schemas and readers.

A feed arrives as files of records.  Each record carries the landing file it
came in (``source_file``) and its arrival time (``landed_at``).  Feeds are
stored as one Parquet table per feed under a data folder, named
``<table>.parquet``; JSON Lines landing folders are read by
:mod:`ledgerline.streaming.bronze`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    entity: str          # entity name used in reports: merchants, orders, ...
    table: str           # stored feed table name
    raw_table: str       # raw (bronze) table name
    source_system: str   # tag of the system that sends it
    key: str             # first column, the record id
    event_time: str      # column holding the business event time
    ddl: str             # declared schema of the known fields


FEEDS = {
    f.entity: f for f in (
        Feed("merchants", "merchant_feed", "psp_merchants", "psp_onboarding", "merchant_id",
             "created_at",
             "merchant_id STRING, legal_name STRING, mcc STRING, country STRING, "
             "kyb_status STRING, pricing_tier STRING, risk_level STRING, created_at TIMESTAMP"),
        Feed("customers", "customer_feed", "psp_customers", "psp_gateway", "customer_id",
             "created_at",
             "customer_id STRING, email_hash STRING, phone_hash STRING, customer_type STRING, "
             "created_at TIMESTAMP"),
        Feed("payments", "instrument_feed", "psp_payment_instruments", "psp_gateway", "payment_id",
             "first_seen_at",
             "payment_id STRING, customer_id STRING, brand STRING, bin STRING, last4 STRING, "
             "expiry_month BIGINT, expiry_year BIGINT, wallet_type STRING, status STRING, "
             "first_seen_at TIMESTAMP"),
        Feed("orders", "order_feed", "psp_orders", "psp_gateway", "order_id", "created_at",
             "order_id STRING, merchant_id STRING, customer_id STRING, currency STRING, "
             "subtotal_cents BIGINT, tax_cents BIGINT, tip_cents BIGINT, "
             "total_amount_cents BIGINT, channel STRING, created_at TIMESTAMP"),
        Feed("transactions", "txn_feed", "psp_transactions", "psp_gateway", "txn_id",
             "authorized_at",
             "txn_id STRING, order_id STRING, payment_id STRING, currency STRING, "
             "amount_cents BIGINT, state STRUCT<state_name: STRING, timestamp: BIGINT>, "
             "response_code STRING, three_ds STRING, fees_total_cents BIGINT, "
             "network_fee_cents BIGINT, processor_name STRING, authorized_at TIMESTAMP"),
        Feed("payouts", "payout_feed", "psp_payouts", "psp_funding", "payout_id", "paid_at",
             "payout_id STRING, merchant_id STRING, batch_day DATE, currency STRING, "
             "gross_cents BIGINT, fees_cents BIGINT, reserve_cents BIGINT, net_cents BIGINT, "
             "transaction_count BIGINT, status STRING, paid_at TIMESTAMP"),
        Feed("disputes", "dispute_feed", "psp_disputes", "psp_disputes", "dispute_id", "opened_at",
             "dispute_id STRING, txn_id STRING, reason_code STRING, stage STRING, "
             "liability STRING, status STRING, amount_cents BIGINT, opened_at TIMESTAMP, "
             "closed_at TIMESTAMP"),
    )
}

ENTITIES = tuple(FEEDS)

LINEAGE_DDL = "source_file STRING, landed_at TIMESTAMP"


def feed_schema(entity: str, with_lineage: bool = True) -> T.StructType:
    """Declared schema of a feed, optionally with its landing columns."""
    ddl = FEEDS[entity].ddl + (", " + LINEAGE_DDL if with_lineage else "")
    return T.StructType.fromDDL(ddl)


def feed_path(data_dir: str, entity: str) -> str:
    return f"{data_dir.rstrip('/')}/{FEEDS[entity].table}.parquet"


def read_feed(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read one stored feed as a batch DataFrame with its declared schema.

    Giving the schema skips footer-based schema inference (a job per read
    over many files on a large table).  Fields added to a feed later are
    not part of the declared schema; the raw ingest stream admits them.
    """
    return spark.read.schema(feed_schema(entity)).parquet(feed_path(data_dir, entity))


def read_feeds(spark: SparkSession, data_dir: str, entities=ENTITIES) -> dict[str, DataFrame]:
    """Read several stored feeds, keyed by entity."""
    return {e: read_feed(spark, data_dir, e) for e in entities}
