"""Approximate, sampled, graph and learned risk analytics over the stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approximate, clusters, model, velocity
from . import layers


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 successful amounts per merchant and month."""
    t, o = layers.silver_set(spark, data_dir, "to")
    return approximate.amount_quantiles(approximate.successful_per_merchant(t, o))


def heavy_hitter_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments carrying at least 0.1% of all transaction rows."""
    return approximate.heavy_hitters(layers.silver(spark, data_dir, "transactions"))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Risk-weighted reproducible sample of scored transactions."""
    return approximate.review_sample(layers.risk_monitoring_table(spark, data_dir), seed)


def instrument_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 1h/24h attempts and 24h declines per instrument at each attempt."""
    return velocity.instrument_velocity(layers.silver(spark, data_dir, "transactions"))


def linked_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked through shared instruments or contact hashes."""
    c, t, o = layers.silver_set(spark, data_dir, "cto")
    return clusters.linked_customer_clusters(c, t, o)


def fraud_dispute_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-transaction fraud probability learned from past fraud disputes."""
    scored, _ = model.fraud_dispute_model(layers.risk_view(spark, data_dir))
    return scored
