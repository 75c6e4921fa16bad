"""Jobs that run the streaming layers end to end into a fresh environment.

Each job creates a new environment folder under the cluster's shared
checkpoint root, runs its streams with an ``availableNow`` trigger over the
stored feeds of ``data_dir``, and returns the resulting table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..session import new_work_area
from ..sources.tables import Environment, catalog_listing
from ..streaming import refresh
from ..streaming.bronze import evolve_schema, ingest_feed, raw_table_schema, read_raw_table
from ..streaming.silver import conform_stream
from ..streaming.unified import run_unified_stream
from ..sources.tables import register_table


def _environment(spark: SparkSession, purpose: str) -> Environment:
    return Environment("dev", new_work_area(spark, purpose))


def _bronze(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    env = _environment(spark, refresh.BRONZE_NAMES[entity])
    source = refresh.feed_sources(spark, data_dir)[entity]
    name = refresh.BRONZE_NAMES[entity]
    path = env.path("bronze", name)
    ingest_feed(spark, source, entity, path, env.checkpoint("bronze", name))
    register_table(spark, env, {d.name: d for d in refresh.datasets()}[name], path)
    return read_raw_table(spark, path)


def _silver(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    env = _environment(spark, refresh.SILVER_NAMES[entity])
    source = refresh.feed_sources(spark, data_dir)[entity]
    schema = evolve_schema(spark, source, entity)
    bronze, silver = refresh.BRONZE_NAMES[entity], refresh.SILVER_NAMES[entity]
    raw_path = env.path("bronze", bronze)
    ingest_feed(spark, source, entity, raw_path, env.checkpoint("bronze", bronze), schema=schema)
    silver_path = env.path("silver", silver)
    counts = conform_stream(spark, entity, raw_path, raw_table_schema(entity, schema), silver_path,
                            env.checkpoint("silver", silver), AS_OF)
    if counts:  # rows that broke each rule, per micro-batch
        spark.createDataFrame(counts).write.parquet(env.path("silver", f"{silver}_rule_counts"))
    return spark.read.parquet(silver_path)


def bronze_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw merchants: every landed record appended exactly once with its lineage."""
    return _bronze(spark, data_dir, "merchants")


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers: every landed record appended exactly once with its lineage."""
    return _bronze(spark, data_dir, "customers")


def bronze_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payment instruments: every landed record appended exactly once with its lineage."""
    return _bronze(spark, data_dir, "payments")


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders: every landed record appended exactly once with its lineage."""
    return _bronze(spark, data_dir, "orders")


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions: every landed record appended exactly once with its lineage."""
    return _bronze(spark, data_dir, "transactions")


def bronze_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payouts: every landed record appended exactly once with its lineage."""
    return _bronze(spark, data_dir, "payouts")


def bronze_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw disputes: every landed record appended exactly once with its lineage."""
    return _bronze(spark, data_dir, "disputes")


def silver_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed merchants appended by a checkpointed stream over the raw table."""
    return _silver(spark, data_dir, "merchants")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed customers appended by a checkpointed stream over the raw table."""
    return _silver(spark, data_dir, "customers")


def silver_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed payment instruments appended by a checkpointed stream over the raw table."""
    return _silver(spark, data_dir, "payments")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed orders appended by a checkpointed stream over the raw table."""
    return _silver(spark, data_dir, "orders")


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed transactions appended by a checkpointed stream over the raw table."""
    return _silver(spark, data_dir, "transactions")


def silver_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed payouts appended by a checkpointed stream over the raw table."""
    return _silver(spark, data_dir, "payouts")


def silver_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed disputes appended by a checkpointed stream over the raw table."""
    return _silver(spark, data_dir, "disputes")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 22 datasets refreshed from the stored feeds; one row count per dataset."""
    env = _environment(spark, "refresh")
    return refresh.incremental_refresh(spark, env, data_dir, AS_OF)


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full refresh: every registered dataset with its location and row count."""
    env = _environment(spark, "catalog")
    counts = refresh.incremental_refresh(spark, env, data_dir, AS_OF)
    listing = catalog_listing(spark, env).alias("l")
    return (listing.join(counts.alias("c"), listing["name"] == counts["dataset"], "inner")
            .selectExpr("l.name AS name", "l.layer AS layer", "l.kind AS kind",
                        "l.location AS location", "l.comment AS comment",
                        "c.row_count AS row_count"))


def unified_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified table built by joining arriving rows to stored ones over freshly ingested feeds."""
    env = _environment(spark, "unified")
    sources = refresh.feed_sources(spark, data_dir)
    refresh.ingest_layers(spark, env, sources, AS_OF)
    paths = {e: env.path("silver", refresh.SILVER_NAMES[e]) for e in refresh.ENTITIES}
    table = env.path("silver_l2", "unified_transactions")
    run_unified_stream(spark, paths, table, env.checkpoint("silver_l2", "unified_transactions"))
    return spark.read.parquet(table)


def merchant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current merchant table after merging the stored feed's valid records by id."""
    from ..sources.keyed_table import upsert_merchants
    from . import layers
    valid = layers.silver(spark, data_dir, "merchants", keep=("landed_at", "source_file"))
    merged = upsert_merchants(spark, new_work_area(spark, "merchant_current"), valid)
    return merged.drop("source_file")


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each merchant's profile with the time it was valid.

    The stored feed is added to the history one landing year at a time.
    """
    from ..sources.history_table import extend_history
    from . import layers
    valid = layers.silver(spark, data_dir, "merchants", keep=("landed_at", "source_file"))
    year, root = F.year("landed_at"), new_work_area(spark, "merchant_history")
    versions = extend_history(spark, root, valid.limit(0))
    for row in valid.select(year.alias("year")).distinct().orderBy("year").collect():
        versions = extend_history(spark, root, valid.where(year == row.year))
    return versions


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts appended by the streaming risk scorer over freshly ingested feeds."""
    from ..streaming.alerts import run_risk_alerts
    env = _environment(spark, "alerts")
    refresh.ingest_layers(spark, env, refresh.feed_sources(spark, data_dir), AS_OF)
    paths = {e: env.path("silver", refresh.SILVER_NAMES[e]) for e in refresh.ENTITIES}
    table = env.path("silver_l2", "risk_alerts")
    run_risk_alerts(spark, paths, table, env.checkpoint("silver_l2", "risk_alerts"))
    return spark.read.parquet(table)


def zorder_unified_layout(spark: SparkSession, data_dir: str, file_bytes: int = 128 << 20
                          ) -> DataFrame:
    """The unified table rewritten clustered on txn_id, date, merchant and customer.

    The table is joined and stored once; its size gives the number of clustered files.
    """
    from ..operators.layout import files_for, zorder
    from . import layers
    source, target = (new_work_area(spark, p) for p in ("unified", "unified_zordered"))
    layers.unified_view(spark, data_dir).write.option("compression", "zstd").parquet(source)
    clustered = zorder(spark.read.parquet(source),
                       ["txn_id", "transaction_date", "merchant_id", "customer_id"],
                       files_for(spark, source, file_bytes))
    clustered.write.mode("errorifexists").option("compression", "zstd").parquet(target)
    return spark.read.parquet(target)
