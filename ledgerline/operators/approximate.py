"""Approximate and sampled analytics: quantiles, heavy hitters, review samples.

These trade exactness for bounded memory per group: quantiles use Spark's
Greenwald-Khanna sketch (``percentile_approx``), heavy hitters use the
frequent-items summary of Karp, Schenker and Papadimitriou
(``DataFrame.stat.freqItems``) to find a bounded candidate set that is then
counted exactly, and samples are drawn by hashing the transaction id so the
same seed gives the same sample whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import select_as


def successful_per_merchant(t: DataFrame, o: DataFrame) -> DataFrame:
    """Successful transactions, one row per (txn_id, merchant) through the order."""
    tx = select_as(t.where("is_successful"), "t", ["txn_id", "order_id", "transaction_date",
                                                   "transaction_amount"])
    od = select_as(o, "o", ["order_id", "merchant_id"])
    return (tx.join(od, F.expr("t.order_id = o.order_id"), "inner")
            .groupBy(F.expr("o.merchant_id AS merchant_id"), F.expr("t.txn_id AS txn_id"))
            .agg(F.expr("max(t.transaction_amount) AS amount"),
                 F.expr("max(t.transaction_date) AS transaction_date")))


def amount_quantiles(per_txn: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, p90 and p99 amounts per merchant and month.

    With ``accuracy`` a, each returned value is an actual amount of the group
    whose rank is within n / a of the exact rank.
    """
    return (per_txn.groupBy("merchant_id", F.expr("trunc(transaction_date, 'month') AS month"))
            .agg(F.expr("count(1) AS transactions"),
                 F.expr(f"percentile_approx(amount, array(0.5, 0.9, 0.99), {int(accuracy)}) AS q"))
            .selectExpr("merchant_id", "month", "transactions", "q[0] AS p50", "q[1] AS p90",
                        "q[2] AS p99"))


def heavy_hitters(t: DataFrame, column: str = "payment_id", share: float = 0.001) -> DataFrame:
    """Values of ``column`` carried by at least ``share`` of all rows, with row counts.

    A frequent-items pass at half the share returns every value above it
    (possibly with false positives) in a summary of at most 2 / share
    entries; only those candidates are counted exactly, with the candidate
    list broadcast because its size is bounded by the summary, not the data.
    """
    rows = t.where(f"{column} IS NOT NULL").select(column)
    candidates = (rows.stat.freqItems([column], support=share / 2)
                  .selectExpr(f"explode({column}_freqItems) AS candidate"))
    total = rows.select(F.count(F.lit(1))).scalar()
    counted = (rows.join(F.broadcast(candidates), F.expr(f"{column} = candidate"), "inner")
               .groupBy(column).agg(F.expr("count(1) AS estimated_rows")))
    return counted.where(F.col("estimated_rows") >= total * F.lit(share))


# Review inclusion probability per risk class.
REVIEW_RATES = (("critical", 1.0), ("high", 0.5), ("medium", 0.05), ("low", 0.005))


def review_sample(scored: DataFrame, seed: int = 7) -> DataFrame:
    """Stratified, reproducible sample of scored transactions for manual review.

    One row per txn_id is kept (the smallest by score and action, so reruns
    agree), then each transaction is included independently with the rate of
    its risk class, using a uniform draw from a 64-bit hash of (txn_id, seed).
    """
    per_txn = (scored.groupBy("txn_id")
               .agg(F.expr("min(struct(risk_classification, total_risk_score, recommended_action))"
                           " AS r"))
               .selectExpr("txn_id", "r.risk_classification AS risk_classification",
                           "r.total_risk_score AS total_risk_score",
                           "r.recommended_action AS recommended_action"))
    rate = " ".join(f"WHEN '{label}' THEN {p}" for label, p in REVIEW_RATES)
    draw = f"(xxhash64(txn_id, {int(seed)}) & 9223372036854775807) / 9.223372036854775807E18"
    return per_txn.where(f"{draw} < CASE risk_classification {rate} ELSE 0 END")
