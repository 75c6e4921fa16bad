"""Conformance of raw feed records into the silver tables.

Each ``conform_*`` function is one projection followed by one filter: ids are
trimmed, enums case-normalised, cents converted to DECIMAL money, derived
flags and bands added, and the entity's named rules applied to the
normalised values.  They are narrow transformations (no shuffle), work the
same on a batch or a streaming DataFrame, and leave the rule filter where
Catalyst can push the parts that touch raw columns into the Parquet scan.

Some derived fields deliberately read the *raw* value rather than the
normalised one (for example a transaction in state ``COMPLETED`` is not
successful, and response code ``'00 '`` counts as declined); all outputs are
computed in a single ``select`` so an input column is never shadowed by an
output of the same name.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from ..functions.expressions import (
    as_of_date, band_below, band_upto, flag, in_list, lookup, money, quote, ratio,
)
from ..functions.rules import (
    CUSTOMER_RULES, DISPUTE_RULES, MERCHANT_RULES, ORDER_RULES, PAYMENT_RULES,
    PAYOUT_RULES, TRANSACTION_RULES, Rule, all_pass,
)

# Merchant category code ranges (inclusive, compared as strings) and labels.
MCC_RANGES = (
    ("5411", "5499", "grocery"),
    ("5811", "5814", "food_and_beverage"),
    ("5541", "5542", "fuel"),
    ("5912", "5912", "pharmacy"),
    ("5200", "5261", "home_improvement"),
    ("5600", "5699", "apparel"),
    ("7011", "7033", "lodging"),
    ("4511", "4599", "travel"),
)

# Transaction response codes and their meaning; anything else is other_decline.
RESPONSE_CODES = (
    ("00", "approved"),
    ("05", "do_not_honor"),
    ("51", "insufficient_funds"),
    ("54", "expired_card"),
    ("61", "exceeds_limit"),
    ("65", "activity_limit"),
)

# Raw transaction state names grouped into lifecycle categories.
STATE_CATEGORIES = (
    (("completed", "closed"), "terminal_success"),
    (("failed", "cancelled"), "terminal_failure"),
    (("disputed", "under_review", "chargeback"), "disputed"),
    (("refunded", "refund_pending"), "refunded"),
)
SUCCESS_STATES = ("completed", "closed")
FAILED_STATES = ("declined", "failed")
DISPUTED_STATES = ("disputed", "under_review", "chargeback")

# Dispute reason codes (upper-cased) grouped into categories.
DISPUTE_CATEGORIES = (
    (("FRAUD",), "fraud_related"),
    (("PRODUCT_NOT_RECEIVED", "NOT_AS_DESCRIBED"), "service_issue"),
    (("DUPLICATE", "CREDIT_NOT_PROCESSED"), "processing_error"),
    (("SUBSCRIPTION_CANCELED",), "subscription_issue"),
    (("UNAUTHORIZED",), "unauthorized"),
)

# Card brand network tiers; other brands have no tier.
NETWORK_TIERS = (
    (("visa", "mastercard", "discover"), "general"),
    (("amex",), "premium"),
    (("diners",), "specialty"),
)

# Dispute stage severity, lowest to highest.
STAGE_SEVERITY = (("inquiry", 1), ("chargeback", 2), ("pre_arbitration", 3), ("arbitration", 4))

# Upper bounds (exclusive) of the order and payout size bands, in cents.
ORDER_SIZE_BANDS = ((2000, "small"), (5000, "medium"), (10000, "large"))
PAYOUT_SIZE_BANDS = ((50000, "small"), (200000, "medium"), (500000, "large"))

# Dispute age (days, inclusive upper bounds) and service-level status.
SLA_BANDS = ((7, "within_sla"), (30, "approaching_sla"), (60, "sla_warning"))

def _lineage(raw: DataFrame, keep: Sequence[str]) -> list[str]:
    """Carry the raw table's ingestion time (a feed read directly has none yet),
    stamp the processing time and pass through any requested raw columns."""
    ingested = "_ingested_at" if "_ingested_at" in raw.columns else "current_timestamp()"
    return [f"{ingested} AS _ingested_at", "current_timestamp() AS _processed_at",
            *[f"`{c}`" for c in keep]]


def _project(raw: DataFrame, columns: list[tuple[str, str]], rules: Sequence[Rule],
             keep: Sequence[str], enforce: bool) -> DataFrame:
    out = raw.selectExpr(*[f"{expr} AS {name}" for name, expr in columns], *_lineage(raw, keep))
    return out.filter(all_pass(rules)) if enforce else out


def conform_merchants(raw: DataFrame, keep: Sequence[str] = (), enforce: bool = True) -> DataFrame:
    """Merchants: trimmed ids and names, normalised statuses, category group."""
    category = " ".join(f"WHEN mcc BETWEEN {quote(low)} AND {quote(high)} THEN {quote(label)}"
                        for low, high, label in MCC_RANGES)
    columns = [
        ("merchant_id", "trim(merchant_id)"),
        ("legal_name", "trim(legal_name)"),
        ("merchant_category_code", "mcc"),
        ("country_code", "upper(country)"),
        ("kyb_status", "lower(kyb_status)"),
        ("pricing_tier", "lower(pricing_tier)"),
        ("risk_level", "lower(risk_level)"),
        ("is_kyb_approved", flag("lower(kyb_status) = 'approved'")),
        ("is_high_risk", flag("lower(risk_level) IN ('high', 'critical')")),
        ("is_enterprise", flag("lower(pricing_tier) = 'enterprise'")),
        ("mcc_category", f"CASE {category} ELSE 'other' END"),
        ("merchant_created_at", "created_at"),
    ]
    return _project(raw, columns, MERCHANT_RULES, keep, enforce)


def conform_customers(raw: DataFrame, as_of: str | None, keep: Sequence[str] = (),
                      enforce: bool = True) -> DataFrame:
    """Customers: lower-cased hashes and type, VIP/flagged flags, tenure in days."""
    columns = [
        ("customer_id", "trim(customer_id)"),
        ("email_hash", "lower(email_hash)"),
        ("phone_hash", "lower(phone_hash)"),
        ("customer_type", "lower(customer_type)"),
        ("is_vip_customer", flag("lower(customer_type) = 'vip'")),
        ("is_flagged_customer", flag("lower(customer_type) = 'flagged'")),
        ("customer_tenure_days", f"datediff({as_of_date(as_of)}, to_date(created_at))"),
        ("customer_created_at", "created_at"),
    ]
    return _project(raw, columns, CUSTOMER_RULES, keep, enforce)


def conform_payments(raw: DataFrame, as_of: str | None, keep: Sequence[str] = (),
                     enforce: bool = True) -> DataFrame:
    """Payment instruments: masked card, wallet, expiry and network tier.

    The expiry date is only built for a month in 1..12, so an impossible
    month yields NULL (not expired) instead of an error; such rows are
    dropped by the expiry rule anyway.
    """
    expiry = ("CASE WHEN expiry_month BETWEEN 1 AND 12 AND expiry_year BETWEEN 1 AND 9999 "
              "THEN make_date(CAST(expiry_year AS INT), CAST(expiry_month AS INT), 1) END")
    columns = [
        ("payment_id", "trim(payment_id)"),
        ("customer_id", "trim(customer_id)"),
        ("card_brand", "lower(brand)"),
        ("card_bin", "bin"),
        ("card_last4_masked", "concat('****-', last4)"),
        ("card_last4", "last4"),
        ("card_expiry_month", "expiry_month"),
        ("card_expiry_year", "expiry_year"),
        ("wallet_type", "CASE WHEN wallet_type IS NULL THEN 'card_only' ELSE lower(wallet_type) END"),
        ("payment_status", "lower(status)"),
        ("is_active", flag("lower(status) = 'active'")),
        ("is_wallet_payment", "wallet_type IS NOT NULL"),
        ("is_expired", flag(f"{expiry} < {as_of_date(as_of)}")),
        ("card_network_tier", lookup("lower(brand)", NETWORK_TIERS, None)),
        ("payment_first_seen_at", "first_seen_at"),
    ]
    return _project(raw, columns, PAYMENT_RULES, keep, enforce)


def conform_orders(raw: DataFrame, keep: Sequence[str] = (), enforce: bool = True) -> DataFrame:
    """Orders: money amounts, tax and tip rates, channel, size band, calendar."""
    columns = [
        ("order_id", "trim(order_id)"),
        ("merchant_id", "trim(merchant_id)"),
        ("customer_id", "trim(customer_id)"),
        ("order_currency", "currency"),
        ("subtotal_cents", "subtotal_cents"),
        ("tax_cents", "tax_cents"),
        ("tip_cents", "tip_cents"),
        ("total_amount_cents", "total_amount_cents"),
        ("subtotal_amount", money("subtotal_cents")),
        ("tax_amount", money("tax_cents")),
        ("tip_amount", money("tip_cents")),
        ("total_amount", money("total_amount_cents")),
        ("tax_rate", ratio("tax_cents * 1.0BD", "subtotal_cents")),
        ("tip_rate", ratio("tip_cents * 1.0BD", "subtotal_cents")),
        ("order_channel", "lower(channel)"),
        ("is_ecommerce_order", flag("lower(channel) = 'ecommerce'")),
        ("has_tip", flag("tip_cents > 0")),
        ("is_high_value_order", flag("total_amount_cents >= 10000")),
        ("order_size_category", band_below("total_amount_cents", ORDER_SIZE_BANDS, "extra_large")),
        ("order_created_at", "created_at"),
        ("order_date", "to_date(created_at)"),
        ("order_hour", "hour(created_at)"),
        ("order_day_of_week", "dayofweek(created_at)"),
    ]
    return _project(raw, columns, ORDER_RULES, keep, enforce)


def conform_transactions(raw: DataFrame, keep: Sequence[str] = (),
                         enforce: bool = True) -> DataFrame:
    """Transactions: flattened state, decoded response, fees, net and outcome flags."""
    state = "state.state_name"
    responses = " ".join(f"WHEN response_code = {quote(code)} THEN {quote(label)}"
                         for code, label in RESPONSE_CODES)
    columns = [
        ("txn_id", "trim(txn_id)"),
        ("order_id", "trim(order_id)"),
        ("payment_id", "trim(payment_id)"),
        ("transaction_currency", "currency"),
        ("amount_cents", "amount_cents"),
        ("transaction_amount", money("amount_cents")),
        ("transaction_state", f"lower({state})"),
        ("state_timestamp", "from_unixtime(CAST(state.timestamp / 1000 AS BIGINT))"),
        ("transaction_state_category", lookup(state, STATE_CATEGORIES, "in_progress")),
        ("response_code", "trim(response_code)"),
        ("response_code_description", f"CASE {responses} ELSE 'other_decline' END"),
        ("three_ds_status", "lower(three_ds)"),
        ("is_3ds_authenticated", flag("three_ds IN ('frictionless', 'challenge')")),
        ("fees_total_cents", "fees_total_cents"),
        ("fees_total_amount", money("fees_total_cents")),
        ("network_fee_cents", "network_fee_cents"),
        ("network_fee_amount", money("network_fee_cents")),
        ("effective_fee_rate_pct", ratio("fees_total_cents * 100.0BD", "amount_cents")),
        ("net_amount_cents", "amount_cents - fees_total_cents"),
        ("net_amount", money("amount_cents - fees_total_cents")),
        ("processor_name", "lower(processor_name)"),
        ("is_successful", flag(f"{state} IN {in_list(SUCCESS_STATES)}")),
        ("is_failed", flag(f"{state} IN {in_list(FAILED_STATES)}")),
        ("is_disputed", flag(f"{state} IN {in_list(DISPUTED_STATES)}")),
        ("is_declined", flag("response_code <> '00'")),
        ("transaction_authorized_at", "authorized_at"),
        ("transaction_date", "to_date(authorized_at)"),
        ("transaction_hour", "hour(authorized_at)"),
        ("transaction_day_of_week", "dayofweek(authorized_at)"),
    ]
    return _project(raw, columns, TRANSACTION_RULES, keep, enforce)


def conform_payouts(raw: DataFrame, keep: Sequence[str] = (), enforce: bool = True) -> DataFrame:
    """Payouts: money amounts, fee/reserve/net rates, size band, settlement delay.

    The average amount per payout transaction divides in floating point, as
    gross / count is generally not a finite decimal.
    """
    columns = [
        ("payout_id", "trim(payout_id)"),
        ("merchant_id", "trim(merchant_id)"),
        ("payout_batch_date", "batch_day"),
        ("payout_currency", "currency"),
        ("gross_cents", "gross_cents"),
        ("fees_cents", "fees_cents"),
        ("reserve_cents", "reserve_cents"),
        ("net_cents", "net_cents"),
        ("gross_amount", money("gross_cents")),
        ("fees_amount", money("fees_cents")),
        ("reserve_amount", money("reserve_cents")),
        ("net_amount", money("net_cents")),
        ("effective_fee_rate_pct", ratio("fees_cents * 100.0BD", "gross_cents")),
        ("reserve_rate_pct", ratio("reserve_cents * 100.0BD", "gross_cents")),
        ("net_margin_pct", ratio("net_cents * 100.0BD", "gross_cents")),
        ("payout_transaction_count", "transaction_count"),
        ("avg_transaction_amount",
         "try_cast(try_divide(try_divide(gross_cents, transaction_count), 100.0BD) "
         "AS DECIMAL(18,2))"),
        ("payout_status", "lower(status)"),
        ("is_payout_completed", flag("lower(status) = 'paid'")),
        ("is_payout_failed", flag("lower(status) = 'failed'")),
        ("is_payout_in_transit", flag("lower(status) = 'in_transit'")),
        ("payout_size_category", band_below("gross_cents", PAYOUT_SIZE_BANDS, "extra_large")),
        ("is_large_payout", flag("gross_cents >= 100000")),
        ("payout_paid_at", "paid_at"),
        ("settlement_delay_days", "datediff(to_date(paid_at), batch_day)"),
    ]
    return _project(raw, columns, PAYOUT_RULES, keep, enforce)


def conform_disputes(raw: DataFrame, as_of: str | None, keep: Sequence[str] = (),
                     enforce: bool = True) -> DataFrame:
    """Disputes: reason category, stage severity, age, outcome and SLA band."""
    age = f"datediff(coalesce(to_date(closed_at), {as_of_date(as_of)}), to_date(opened_at))"
    severity = " ".join(f"WHEN lower(stage) = {quote(name)} THEN {level}"
                        for name, level in STAGE_SEVERITY)
    columns = [
        ("dispute_id", "trim(dispute_id)"),
        ("txn_id", "trim(txn_id)"),
        ("dispute_reason_code", "upper(reason_code)"),
        ("dispute_category", lookup("upper(reason_code)", DISPUTE_CATEGORIES, "other")),
        ("dispute_stage", "lower(stage)"),
        ("liability_party", "lower(liability)"),
        ("dispute_status", "lower(status)"),
        ("stage_severity_level", f"CASE {severity} END"),
        ("dispute_amount_cents", "amount_cents"),
        ("dispute_amount", money("amount_cents")),
        ("dispute_opened_at", "opened_at"),
        ("dispute_closed_at", "closed_at"),
        ("dispute_age_days", age),
        ("dispute_opened_date", "to_date(opened_at)"),
        ("dispute_closed_date", "to_date(closed_at)"),
        ("is_dispute_closed", "closed_at IS NOT NULL"),
        ("is_dispute_won", flag("lower(status) = 'won'")),
        ("is_dispute_lost", flag("lower(status) = 'lost'")),
        ("is_merchant_liable", flag("lower(liability) = 'merchant'")),
        ("is_issuer_liable", flag("lower(liability) = 'issuer'")),
        ("is_fraud_dispute", flag("upper(reason_code) = 'FRAUD'")),
        ("is_escalated", flag("lower(stage) IN ('pre_arbitration', 'arbitration')")),
        ("sla_status", band_upto(age, SLA_BANDS, "sla_breached")),
    ]
    return _project(raw, columns, DISPUTE_RULES, keep, enforce)


def conform(entity: str, raw: DataFrame, as_of: str | None = None, keep: Sequence[str] = (),
            enforce: bool = True) -> DataFrame:
    """Dispatch to the conformer of an entity."""
    if entity in ("customers", "payments", "disputes"):
        return CONFORMERS[entity](raw, as_of, keep=keep, enforce=enforce)
    return CONFORMERS[entity](raw, keep=keep, enforce=enforce)


CONFORMERS = {
    "merchants": conform_merchants,
    "customers": conform_customers,
    "payments": conform_payments,
    "orders": conform_orders,
    "transactions": conform_transactions,
    "payouts": conform_payouts,
    "disputes": conform_disputes,
}
