"""Rule-based risk scores, fraud indicators and recommended actions.

All scores are sums of ``CASE`` expressions evaluated per row; the gold risk
table adds no shuffle on top of the risk view it reads.  Amounts are in
currency units.  A NULL condition scores 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.expressions import flag

# Merchant risk level points; a not-approved KYB status adds 10.
MERCHANT_LEVEL_POINTS = (("critical", 30), ("high", 20), ("medium", 10))
# Transaction amount points, for an amount strictly above the bound.
AMOUNT_POINTS = ((1000, 15), (500, 10), (100, 5))
# Total score classes, for a total at least the bound.
RISK_CLASSES = ((70, "critical"), (50, "high"), (30, "medium"))
INDICATORS = (
    "confirmed_fraud", "suspected_fraud", "flagged_customer_decline", "high_value_no_auth",
    "new_card_high_value", "new_customer_high_value", "late_night_high_value",
)


def merchant_risk_score(risk_level: str, kyb_approved: str) -> str:
    level = " ".join(f"WHEN {risk_level} = '{name}' THEN {points}"
                     for name, points in MERCHANT_LEVEL_POINTS)
    return f"(CASE {level} ELSE 0 END + CASE WHEN NOT {kyb_approved} THEN 10 ELSE 0 END)"


def customer_risk_score(flagged: str, tenure_days: str, vip: str) -> str:
    return (f"(CASE WHEN {flagged} THEN 30 WHEN {tenure_days} < 7 THEN 20 "
            f"WHEN {tenure_days} < 30 THEN 10 ELSE 0 END + CASE WHEN {vip} THEN -10 ELSE 0 END)")


def pattern_risk_score(amount: str, authenticated: str, hour: str, card_age_days: str) -> str:
    size = " ".join(f"WHEN {amount} > {bound} THEN {points}" for bound, points in AMOUNT_POINTS)
    return (f"(CASE {size} ELSE 0 END"
            f" + CASE WHEN NOT {authenticated} THEN 15 ELSE 0 END"
            f" + CASE WHEN {hour} < 6 THEN 10 ELSE 0 END"
            f" + CASE WHEN {card_age_days} < 1 THEN 10 ELSE 0 END)")


def score_columns(hour: str) -> list[str]:
    """The three component scores over risk-view column names."""
    return [
        merchant_risk_score("merchant_risk_level", "is_merchant_kyb_approved")
        + " AS merchant_risk_score",
        customer_risk_score("is_flagged_customer", "customer_tenure_days", "is_vip_customer")
        + " AS customer_risk_score",
        pattern_risk_score("transaction_amount", "is_3ds_authenticated", hour,
                           "days_since_payment_first_seen") + " AS transaction_pattern_risk_score",
    ]


TOTAL = "least(merchant_risk_score + customer_risk_score + transaction_pattern_risk_score, 100)"


def risk_scores(df: DataFrame, hour_source: str = "order") -> DataFrame:
    """The three component scores and their capped total for risk-view rows.

    ``hour_source`` picks the night-time hour: ``"authorisation"`` uses the
    transaction hour, ``"order"`` the order hour.  The total is capped at 100
    but has no floor, so it ranges from -10 to 100.
    """
    hour = "transaction_hour" if hour_source == "authorisation" else "order_hour"
    return (df.selectExpr("txn_id", "dispute_id", *score_columns(hour))
            .selectExpr("*", f"{TOTAL} AS total_risk_score"))


def risk_classification(total: str) -> str:
    whens = " ".join(f"WHEN {total} >= {bound} THEN '{label}'" for bound, label in RISK_CLASSES)
    return f"CASE {whens} ELSE 'low' END"


FRAUD_INDICATORS = (
    ("confirmed_fraud", flag("is_fraud_dispute")),
    ("suspected_fraud", flag("has_dispute AND dispute_category = 'fraud_related'")),
    ("flagged_customer_decline", flag("is_flagged_customer AND is_declined")),
    ("high_value_no_auth", flag("NOT is_3ds_authenticated AND transaction_amount > 200")),
    ("new_card_high_value", flag("days_since_payment_first_seen = 0 AND transaction_amount > 100")),
    ("new_customer_high_value", flag("days_since_customer_created < 1 AND transaction_amount > 200")),
    ("late_night_high_value", flag("order_hour < 2 AND transaction_amount > 300")),
)

INDICATOR_COUNT = " + ".join(f"CAST({name} AS INT)" for name in INDICATORS)


def recommended_action(total: str, count: str) -> str:
    return (f"CASE WHEN confirmed_fraud OR {count} >= 3 THEN 'block_merchant' "
            f"WHEN {total} >= 70 THEN 'manual_review' "
            f"WHEN {flag('has_dispute AND NOT is_dispute_closed')} THEN 'monitor' "
            f"WHEN {total} >= 50 THEN 'enhanced_monitoring' ELSE 'normal' END")


MONITORING_PASS_THROUGH = (
    "txn_id", "transaction_date", "transaction_authorized_at", "order_id", "merchant_id",
    "merchant_legal_name", "merchant_category_code", "merchant_country", "merchant_risk_level",
    "is_merchant_high_risk", "customer_id", "customer_type", "is_vip_customer",
    "is_flagged_customer", "customer_tenure_days", "payment_id", "card_brand", "card_bin",
    "wallet_type", "is_wallet_payment", "transaction_amount", "transaction_currency",
    "transaction_state", "transaction_state_category", "response_code",
    "response_code_description", "is_successful", "is_failed", "is_declined", "three_ds_status",
    "is_3ds_authenticated", "has_dispute", "dispute_id", "dispute_reason_code",
    "dispute_category", "dispute_stage", "dispute_status", "liability_party", "is_dispute_won",
    "is_dispute_lost", "is_merchant_liable", "is_fraud_dispute", "is_dispute_escalated",
    "dispute_severity_level", "dispute_amount", "dispute_opened_at", "dispute_closed_at",
    "dispute_age_days", "order_channel", "is_ecommerce_order", "order_size_category",
    "is_high_value_order", "order_hour", "order_day_of_week", "days_since_customer_created",
    "days_since_merchant_created", "days_since_payment_first_seen",
)


def risk_fraud_monitoring(risk_view: DataFrame) -> DataFrame:
    """Gold risk monitoring: every risk-view row rescored with the order hour.

    The view's own scores (authorisation hour) are ignored.  Adds the capped
    total, its class, seven fraud indicators, their count and an action.
    A fraud dispute sets both confirmed and suspected fraud, so it alone
    counts two indicators.
    """
    scored = risk_view.selectExpr(
        *MONITORING_PASS_THROUGH, "is_dispute_closed",
        "fees_total_amount AS transaction_fees", "net_amount AS merchant_net_revenue",
        *score_columns("order_hour"),
        *[f"{expr} AS {name}" for name, expr in FRAUD_INDICATORS],
    ).selectExpr("*", f"{TOTAL} AS total_risk_score", f"{INDICATOR_COUNT} AS fraud_indicator_count")
    return scored.selectExpr(
        *MONITORING_PASS_THROUGH,
        "transaction_fees", "merchant_net_revenue",
        "merchant_risk_score", "customer_risk_score", "transaction_pattern_risk_score",
        "total_risk_score",
        f"{risk_classification('total_risk_score')} AS risk_classification",
        *INDICATORS,
        "fraud_indicator_count",
        f"{recommended_action('total_risk_score', 'fraud_indicator_count')} AS recommended_action",
        "current_timestamp() AS gold_created_at",
    )
