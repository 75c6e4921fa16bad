"""Evidence for contesting fraud disputes, and how well risk scores would have caught fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import pct
from ..sources.tables import stored


def dispute_evidence(current_disputes: DataFrame, disputes: DataFrame, transactions: DataFrame,
                     orders: DataFrame) -> DataFrame:
    """Earlier undisputed payments of the same customer to the same merchant, per open fraud dispute.

    The few open disputes come first: only orders of their customers at their merchants are
    joined to payments, so a busy customer's other payments are never paired with each other.
    """
    t = transactions.select("txn_id", "order_id", "payment_id", "transaction_authorized_at",
                            "is_successful", "is_3ds_authenticated")
    o = orders.select("order_id", "customer_id", "merchant_id")
    opened = current_disputes.where("NOT is_dispute_closed AND dispute_category = 'fraud_related'").select(
        "dispute_id", "txn_id")
    cases = stored(opened.join(t, "txn_id").join(o, "order_id").selectExpr(
        "dispute_id", "txn_id", "customer_id", "merchant_id", "payment_id AS disputed_card",
        "transaction_authorized_at AS disputed_at", "is_3ds_authenticated").distinct(), "fraud-cases")
    theirs = o.join(cases.select("customer_id", "merchant_id").distinct(), ["customer_id", "merchant_id"], "left_semi")
    prior = (t.where("is_successful").join(theirs, "order_id")
             .join(disputes.select("txn_id").distinct(), "txn_id", "left_anti")
             .selectExpr("txn_id AS prior_id", "customer_id", "merchant_id", "payment_id", "transaction_authorized_at AS at"))
    found = (cases.join(prior, ["customer_id", "merchant_id"]).where("at < disputed_at AND prior_id <> txn_id")
             .groupBy("dispute_id", "prior_id").agg(F.expr("bool_or(payment_id = disputed_card) AS same_card"),
                                                    F.expr("min(at) AS at"))
             .groupBy("dispute_id").agg(F.expr("count(1) AS prior_payments"),
                                        F.expr("count_if(same_card) AS same_card_payments"),
                                        F.expr("min(at) AS first_prior_at"),
                                        F.expr("sort_array(collect_list(prior_id)) AS prior_txn_ids")))
    return (cases.groupBy("dispute_id", "txn_id").agg(F.expr("bool_or(is_3ds_authenticated) AS is_3ds_authenticated"))
            .join(found, "dispute_id", "left")
            .selectExpr("dispute_id", "txn_id", "is_3ds_authenticated", "coalesce(prior_payments, 0) AS prior_payments",
                        "coalesce(same_card_payments, 0) AS same_card_payments", "first_prior_at",
                        "coalesce(prior_txn_ids, CAST(array() AS ARRAY<STRING>)) AS prior_txn_ids"))


def risk_score_backtest(monitoring: DataFrame) -> DataFrame:
    """What each risk-score threshold would have flagged: fraud caught, and good payments held up.

    Transactions are counted once per score in a single pass; as scores range from -10 to
    100, adding the counts up from the highest score takes no more than 111 rows.
    """
    each = monitoring.groupBy("txn_id").agg(
        F.expr("max(total_risk_score) AS threshold"), F.expr("max(transaction_amount) AS amount"),
        F.expr("bool_or(confirmed_fraud) AS fraud"))
    by_score = each.groupBy("threshold").agg(
        F.expr("count(1) AS flagged"), F.expr("count_if(fraud) AS fraud_caught"),
        F.expr("coalesce(sum(CASE WHEN fraud THEN amount END), 0) AS fraud_amount"),
        F.expr("coalesce(sum(CASE WHEN NOT fraud THEN amount END), 0) AS good_amount"))
    from_top = Window.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    summed = by_score.select("threshold", *(F.sum(c).over(from_top).alias(c) for c in by_score.columns[1:]),
                             F.expr("sum(fraud_caught) OVER () AS all_fraud"))
    return summed.selectExpr(
        "CAST(threshold AS INT) AS threshold", "flagged", "fraud_caught",
        "CAST(fraud_amount AS DECIMAL(28,2)) AS fraud_amount", "CAST(good_amount AS DECIMAL(28,2)) AS good_amount",
        pct("fraud_caught", "flagged", cast_to="DECIMAL(10,2)") + " AS precision_pct",
        pct("fraud_caught", "all_fraud", cast_to="DECIMAL(10,2)") + " AS recall_pct")


def compromised_merchants(transactions: DataFrame, orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Merchants where cards had been used before fraud hit them, compared with all merchants.

    Uses are summed up per merchant and card before they are counted, so neither repeated rows
    nor a card that is used everywhere weigh more than once.
    """
    uses = stored(transactions.select("txn_id", "order_id", "payment_id", "transaction_authorized_at")
                  .join(orders.select("order_id", "merchant_id"), "order_id")
                  .selectExpr("txn_id", "merchant_id", "payment_id", "transaction_authorized_at AS at"), "card-uses")
    fraud = disputes.where("dispute_category = 'fraud_related'").select("txn_id").distinct()
    stolen = uses.join(fraud, "txn_id", "left_semi").groupBy("payment_id").agg(F.min("at").alias("fraud_at"))
    exposed = "CASE WHEN at < fraud_at THEN at END"
    cards = stored(uses.join(stolen, "payment_id", "left").groupBy("merchant_id", "payment_id").agg(
        F.expr(f"min({exposed}) AS first_at"), F.expr(f"max({exposed}) AS last_at")), "merchant-cards")
    everywhere = cards.groupBy("payment_id").agg(F.expr("count(first_at) > 0 AS exposed")).agg(
        F.expr("count_if(exposed) / count(1) AS share"))
    return (cards.groupBy("merchant_id").agg(
        F.expr("count(1) AS cards"), F.expr("count(first_at) AS stolen_cards"),
        F.expr("min(first_at) AS first_exposed_at"), F.expr("max(last_at) AS last_exposed_at"))
        .where("stolen_cards > 0").crossJoin(F.broadcast(everywhere))  # one row
        .selectExpr("merchant_id", "cards", "stolen_cards",
                    pct("stolen_cards", "cards", cast_to="DECIMAL(10,2)") + " AS stolen_pct",
                    "stolen_cards / cards / share AS lift", "first_exposed_at", "last_exposed_at"))
