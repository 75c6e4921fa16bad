"""The daily refresh: new landed files through every layer, then stop.

Layers run in dependency order: seven raw tables and seven conformed tables
(checkpointed streams that only take new input), the streaming unified
table, then the four operational views and three gold tables, which are
recomputed from the stored conformed tables and replaced whole.  Rerunning
with no new input adds nothing to the streaming tables and rewrites the
views with the same content; a run stopped midway resumes from the
checkpoints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import quote
from ..operators import customers as cust
from ..operators import merchants as merch
from ..operators import risk, views
from ..session import shuffle_files_removed
from ..sources.feeds import ENTITIES, FEEDS, feed_path
from ..sources.tables import Dataset, Environment, materialize, register_table, stored_meanwhile
from .bronze import ingest_feed, raw_table_schema, remembered_schema
from .silver import conform_stream
from .unified import run_unified_stream

# Query names of the raw and conformed tables of each feed.
BRONZE_NAMES = {"merchants": "bronze_merchants", "customers": "bronze_customers",
                "payments": "bronze_instruments", "orders": "bronze_orders",
                "transactions": "bronze_transactions", "payouts": "bronze_payouts",
                "disputes": "bronze_disputes"}
SILVER_NAMES = {e: n.replace("bronze_", "silver_") for e, n in BRONZE_NAMES.items()}

GRAINS = {"merchants": "merchant record", "customers": "customer record",
          "payments": "payment instrument record", "orders": "order record",
          "transactions": "transaction state record", "payouts": "payout record",
          "disputes": "dispute record"}


def datasets() -> list[Dataset]:
    """The 22 datasets of a refresh with their comments and tags."""
    out = []
    for entity in ENTITIES:
        feed = FEEDS[entity]
        tags = {"domain": entity, "grain": GRAINS[entity], "source_system": feed.source_system}
        out.append(Dataset(BRONZE_NAMES[entity], "bronze", "streaming",
                           f"Raw {entity} records as landed, with landing lineage", tags))
        out.append(Dataset(SILVER_NAMES[entity], "silver", "streaming",
                           f"Conformed {entity}: trimmed, normalised, typed, rule-checked", tags))
    out += [
        Dataset("unified_transactions", "silver_l2", "streaming",
                "Wide fact table of transactions with order, merchant, customer, card, disputes",
                {"domain": "transactions", "grain": "transaction x dispute",
                 "source_system": "derived"}),
        Dataset("settlement_ops", "silver_l2", "materialized",
                "Transactions with fees, merchant and same-day payouts, with settlement flags",
                {"domain": "settlement", "grain": "transaction x payout", "source_system": "derived"}),
        Dataset("customer_service", "silver_l2", "materialized",
                "Transactions with customer, card, order and disputes, with triage flags",
                {"domain": "support", "grain": "transaction x dispute", "source_system": "derived"}),
        Dataset("risk_operations", "silver_l2", "materialized",
                "Transactions with entity ages, rule-based risk scores and review flags",
                {"domain": "risk", "grain": "transaction x dispute", "source_system": "derived"}),
        Dataset("merchant_operations", "silver_l2", "materialized",
                "Merchant profile with daily activity, same-day payouts and health flags",
                {"domain": "merchants", "grain": "merchant day x payout", "source_system": "derived"}),
        Dataset("merchant_performance", "gold", "materialized",
                "Daily merchant performance with payout totals, shares, rating and tier",
                {"domain": "merchants", "grain": "merchant day x payout", "source_system": "derived"}),
        Dataset("customer_analytics", "gold", "materialized",
                "Customer lifetime measures, segments and health score",
                {"domain": "customers", "grain": "customer", "source_system": "derived"}),
        Dataset("risk_fraud_monitoring", "gold", "materialized",
                "Transactions rescored with order hour, fraud indicators and actions",
                {"domain": "risk", "grain": "transaction x dispute", "source_system": "derived"}),
    ]
    return out


def _stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can read: folders as they are, a single file by a glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def feed_sources(spark: SparkSession, landing: str) -> dict[str, str]:
    """Stream sources of the seven stored feeds under a landing folder."""
    return {e: _stream_source(spark, feed_path(landing, e)) for e in ENTITIES}


def ingest_layers(spark: SparkSession, env: Environment, sources: dict[str, str],
                  as_of: str, source_format: str = "parquet",
                  entities: tuple[str, ...] = ENTITIES) -> list[dict[str, object]]:
    """Raw and conformed streaming tables of the feeds; returns the rule reports."""
    by_name = {d.name: d for d in datasets()}
    reports = []
    for entity in entities:
        bronze = by_name[BRONZE_NAMES[entity]]
        silver = by_name[SILVER_NAMES[entity]]
        schema = remembered_schema(spark, sources[entity], entity,
                                   f"{env.root.rstrip('/')}/_schemas/{bronze.name}", source_format)
        raw_path = env.path("bronze", bronze.name)
        ingest_feed(spark, sources[entity], entity, raw_path,
                    env.checkpoint("bronze", bronze.name), source_format, schema)
        register_table(spark, env, bronze, raw_path)
        silver_path = env.path("silver", silver.name)
        for record in conform_stream(spark, entity, raw_path, raw_table_schema(entity, schema),
                                     silver_path, env.checkpoint("silver", silver.name), as_of):
            reports.append({"feed": entity, **record})
        register_table(spark, env, silver, silver_path)
    return reports


def build_views(spark: SparkSession, env: Environment, as_of: str) -> None:
    """Unified stream, then the four views and three gold tables, replaced whole."""
    by_name = {d.name: d for d in datasets()}
    paths = {e: env.path("silver", SILVER_NAMES[e]) for e in ENTITIES}
    unified_path = env.path("silver_l2", "unified_transactions")
    run_unified_stream(spark, paths, unified_path,
                       env.checkpoint("silver_l2", "unified_transactions"))
    register_table(spark, env, by_name["unified_transactions"], unified_path)

    s = {e: spark.read.parquet(p) for e, p in paths.items()}
    t, o, m, c, p, y, d = (s["transactions"], s["orders"], s["merchants"], s["customers"],
                           s["payments"], s["payouts"], s["disputes"])
    built = {}

    def build(name: str, df: DataFrame) -> None:
        built[name] = spark.read.parquet(materialize(df, env, by_name[name]))

    build("settlement_ops", views.settlement_ops(t, o, m, y))
    with stored_meanwhile(views.transaction_context(t, o, c, p, m, d), "transaction-context") as context:
        build("customer_service", views.service_projection(context))
        build("risk_operations", views.risk_projection(context))
    build("merchant_operations", views.merchant_operations(t, o, m, y))
    gold = (("merchant_performance", merch.merchant_performance(built["merchant_operations"], y)),
            ("customer_analytics", cust.customer_analytics(built["customer_service"], as_of)),
            ("risk_fraud_monitoring", risk.risk_fraud_monitoring(built["risk_operations"])))
    for name, df in gold:
        materialize(df, env, by_name[name])


def row_counts(spark: SparkSession, env: Environment) -> DataFrame:
    """One row per dataset with its layer and the row count of its stored data."""
    counts = []
    for ds in datasets():
        table = spark.table(f"`{env.database(ds.layer)}`.`{ds.name}`")
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count"))
                      .selectExpr(f"{quote(ds.name)} AS dataset", f"{quote(ds.layer)} AS layer",
                                  "row_count"))
    return reduce(DataFrame.unionByName, counts)


def incremental_refresh(spark: SparkSession, env: Environment, landing: str, as_of: str,
                        source_format: str = "parquet") -> DataFrame:
    """Run every layer once over newly landed input; return per-dataset row counts."""
    sources = feed_sources(spark, landing) if source_format == "parquet" else {
        e: f"{landing.rstrip('/')}/{e}" for e in ENTITIES}
    reports = ingest_layers(spark, env, sources, as_of, source_format)
    if reports:
        rule_names = sorted({k for r in reports for k in r} - {"feed", "batch_id", "input_rows"})
        schema = T.StructType(
            [T.StructField("feed", T.StringType()), T.StructField("batch_id", T.LongType()),
             T.StructField("input_rows", T.LongType())]
            + [T.StructField(n, T.LongType()) for n in rule_names])
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in reports]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(
            f"{env.root.rstrip('/')}/_reports/rule_counts")
    with shuffle_files_removed(spark):
        build_views(spark, env, as_of)
    return row_counts(spark, env)
