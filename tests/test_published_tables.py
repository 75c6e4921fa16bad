"""Published tables: counts per run, unreadable files and columns that appear later."""

import glob
from ledgerline.operators.model import fraud_dispute_model
from ledgerline.plans import layers
from ledgerline.session import new_work_area
from ledgerline.sources.tables import Dataset, register_table, run_environment

RAW = Dataset("payouts_raw", "bronze", "streaming", "Raw payouts")


def _publish(spark, rows, env=None):
    env = env or run_environment(spark, "published")
    path = new_work_area(spark, "payouts")
    rows.write.parquet(path)
    register_table(spark, env, RAW, path)
    return env, path


def test_a_column_that_appears_later_is_published(spark):
    env, _ = _publish(spark, spark.range(3))
    _publish(spark, spark.range(3).selectExpr("id", "'x' AS promo_code"), env)
    table = spark.table(f"`{env.database('bronze')}`.`payouts_raw`")
    assert {r.promo_code for r in table.collect()} == {"x"}


def test_fraud_probabilities_match_the_share_of_fraud(spark, data_root):
    scored, _ = fraud_dispute_model(layers.risk_view(spark, f"{data_root}/sf0.01"))
    mean, share = scored.selectExpr("avg(fraud_probability)", "avg(int(fraud_disputed))").first()
    assert share / 3 < mean < share * 3
