"""A learned per-transaction fraud probability from past fraud disputes.

Complements the rule-based scores: a logistic regression (Spark ML, trained
with distributed gradient aggregation) over the same signals the rules use
- amount, authentication, night hour, card, customer and merchant ages and
risk levels, channel and brand - with the label "the transaction received a
fraud dispute".  One row per transaction attempt; a hash of the txn_id
assigns a stable held-out fifth that is never trained on, and the held-out
area under the ROC curve measures the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored

NUMERIC = ("amount", "order_hour", "transaction_hour", "card_age_days", "customer_age_days",
           "merchant_age_days", "customer_tenure_days", "authenticated", "wallet", "flagged",
           "vip", "high_value")
CATEGORICAL = ("card_brand", "order_channel", "merchant_risk_level", "three_ds_status")


def fraud_training_rows(risk_view: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """One row per transaction with features, the fraud label and its split."""
    per_txn = risk_view.groupBy("txn_id").agg(
        F.expr("max(merchant_id) AS merchant_id"), F.expr("max(customer_id) AS customer_id"),
        F.expr("CAST(max(transaction_amount) AS DOUBLE) AS amount"),
        F.expr("CAST(max(order_hour) AS DOUBLE) AS order_hour"),
        F.expr("CAST(max(transaction_hour) AS DOUBLE) AS transaction_hour"),
        F.expr("CAST(coalesce(max(days_since_payment_first_seen), 0) AS DOUBLE) AS card_age_days"),
        F.expr("CAST(coalesce(max(days_since_customer_created), 0) AS DOUBLE) AS customer_age_days"),
        F.expr("CAST(coalesce(max(days_since_merchant_created), 0) AS DOUBLE) AS merchant_age_days"),
        F.expr("CAST(coalesce(max(customer_tenure_days), 0) AS DOUBLE) AS customer_tenure_days"),
        F.expr("CAST(bool_or(is_3ds_authenticated) AS DOUBLE) AS authenticated"),
        F.expr("CAST(bool_or(is_wallet_payment) AS DOUBLE) AS wallet"),
        F.expr("CAST(bool_or(is_flagged_customer) AS DOUBLE) AS flagged"),
        F.expr("CAST(bool_or(is_vip_customer) AS DOUBLE) AS vip"),
        F.expr("CAST(bool_or(is_high_value_order) AS DOUBLE) AS high_value"),
        F.expr("coalesce(max(card_brand), 'unknown') AS card_brand"),
        F.expr("coalesce(max(order_channel), 'unknown') AS order_channel"),
        F.expr("coalesce(max(merchant_risk_level), 'unknown') AS merchant_risk_level"),
        F.expr("coalesce(max(three_ds_status), 'unknown') AS three_ds_status"),
        F.expr("CAST(coalesce(bool_or(is_fraud_dispute), false) AS DOUBLE) AS label"))
    draw = "(xxhash64(txn_id, 17) & 9223372036854775807) / 9.223372036854775807E18"
    return per_txn.selectExpr("*", f"{draw} < {holdout_share} AS held_out")


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                               maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fraud_dispute_model(risk_view: DataFrame) -> tuple[DataFrame, float]:
    """Train on the non-held-out transactions; score every transaction.

    Fraud is rare, so each class is weighted by the inverse of its share in
    the training rows; the fitted odds are then scaled back to true shares.  Returns the scored rows and the held-out ROC AUC.
    """
    rows = stored(fraud_training_rows(risk_view), "fraud-training-rows")
    train = rows.where("NOT held_out")
    positives = train.where("label = 1").count()
    total = train.count()
    if positives == 0 or positives == total:
        raise ValueError("training rows need both fraud and non-fraud transactions")
    weight_pos = total / (2.0 * positives)
    weight_neg = total / (2.0 * (total - positives))
    weighted = rows.withColumn("weight", F.when(F.col("label") == 1, weight_pos)
                               .otherwise(weight_neg))
    fitted = _pipeline().fit(weighted.where("NOT held_out"))
    weighted_odds = F.exp(vector_to_array("rawPrediction")[1])
    odds = weighted_odds * (weight_neg / weight_pos)
    scored = fitted.transform(weighted).withColumn("fraud_probability", odds / (1 + odds))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(
        scored.where("held_out"))
    result = scored.selectExpr("txn_id", "merchant_id", "customer_id", "fraud_probability",
                               "label = 1 AS fraud_disputed", "held_out")
    return result, auc
