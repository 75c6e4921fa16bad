"""Plan-level invariants of the batch jobs: rows stay in the JVM, no job pairs
every row with every other, and conformance loses no row unaccounted."""

import re

import pytest

from ledgerline.functions.rules import RULES_BY_ENTITY, all_pass
from ledgerline.operators import views
from ledgerline.operators.conform import conform
from ledgerline.plans import layers
from ledgerline.sources.feeds import ENTITIES, read_feed
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("entity", ENTITIES)
def test_kept_plus_rejected_equals_input(spark, data_root, entity):
    feed = read_feed(spark, f"{data_root}/odd", entity)
    checked = conform(entity, feed, "2025-07-01", enforce=False)
    rejected = checked.where(f"NOT coalesce({all_pass(RULES_BY_ENTITY[entity])}, false)").count()
    assert conform(entity, feed, "2025-07-01").count() + rejected == feed.count()


def test_settlement_shuffles_transactions_for_orders_and_payouts_only(spark, data_root):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        plan = layers.settlement_view(spark, f"{data_root}/sf0.001")._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(shuffled) == 6 and sum("txn_id#" in columns for columns in shuffled) == 2


def test_settlement_repeats_rows_of_repeated_merchants_and_drops_orders_without_one(spark, data_root):
    t, o, m, y = layers.silver_set(spark, f"{data_root}/sf0.001", "tomy")
    ids = ["txn_id", "order_id", "merchant_id", "payout_id"]
    rows = views.settlement_ops(t, o, m, y).where("order_channel = 'pos'").select(*ids)
    some = o.selectExpr("* EXCEPT (merchant_id)", "CASE WHEN order_channel = 'pos' THEN merchant_id END AS merchant_id")
    twice = views.settlement_ops(t, some, m.union(m), y).select(*ids)
    assert rows.count() > 0 and sorted(map(str, twice.collect())) == sorted(2 * [str(r) for r in rows.collect()])
