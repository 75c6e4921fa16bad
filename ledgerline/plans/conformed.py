"""Conformed (silver) tables of the seven feeds.

``silver_<entity>_batch`` conforms a stored feed in one batch plan;
``silver_<entity>`` runs the production path: the feed is appended to its
raw table by a checkpointed stream, and the conformed table is appended by a
second checkpointed stream that reads the raw table incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import layers


def silver_merchants_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed merchants computed in one batch plan."""
    return layers.silver(spark, data_dir, "merchants")


def silver_customers_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed customers computed in one batch plan."""
    return layers.silver(spark, data_dir, "customers")


def silver_instruments_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed payment instruments computed in one batch plan."""
    return layers.silver(spark, data_dir, "payments")


def silver_orders_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed orders computed in one batch plan."""
    return layers.silver(spark, data_dir, "orders")


def silver_transactions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed transactions computed in one batch plan."""
    return layers.silver(spark, data_dir, "transactions")


def silver_payouts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed payouts computed in one batch plan."""
    return layers.silver(spark, data_dir, "payouts")


def silver_disputes_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed disputes computed in one batch plan."""
    return layers.silver(spark, data_dir, "disputes")
