"""Named row-quality rules of the conformed (silver) tables.

A rule is a Spark SQL predicate over the *conformed* columns, so it is
tested after trimming and case normalisation.  A row is kept only when every
rule of its entity is TRUE; a rule whose test is NULL drops the row as well.

The rule names and their allowed value sets are part of each conformed
table's published definition, so they are written out plainly here.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from .expressions import in_list

# Allowed values of the enumerated fields.
CURRENCIES = ("USD", "GBP", "CAD", "AUD")
COUNTRIES = ("US", "GB", "CA", "AU")
KYB_STATUSES = ("pending", "approved", "rejected", "review")
PRICING_TIERS = ("standard", "premium", "enterprise")
RISK_LEVELS = ("low", "medium", "high", "critical")
CUSTOMER_TYPES = ("regular", "vip", "flagged")
CARD_BRANDS = ("visa", "mastercard", "amex", "discover", "diners")
CHANNELS = ("ecommerce", "pos", "mobile", "ivr")
PROCESSORS = ("mastercard_network", "discover_network", "visa_network", "amex_network")
THREE_DS = ("not_supported", "attempted", "frictionless", "challenge")
PAYOUT_STATUSES = ("paid", "pending", "in_transit", "failed")
DISPUTE_STAGES = ("inquiry", "chargeback", "pre_arbitration", "arbitration")
DISPUTE_STATUSES = ("open", "pending_evidence", "won", "lost")
LIABILITIES = ("merchant", "issuer", "shared")


@dataclass(frozen=True)
class Rule:
    """A named predicate, as Spark SQL text over conformed columns."""

    name: str
    sql: str


def not_null(c: str) -> str:
    return f"{c} IS NOT NULL"


def one_of(c: str, values: Sequence[str]) -> str:
    return f"{c} IN {in_list(values)}"


def positive(c: str) -> str:
    return f"{c} > 0"


def digits(c: str, n: int) -> str:
    """Exactly n ASCII digits."""
    return f"length({c}) = {n} AND {c} RLIKE '^[0-9]{{{n}}}$'"


def within(c: str, low: int, high: int) -> str:
    return f"{c} BETWEEN {low} AND {high}"


def not_blank(c: str) -> str:
    return f"{c} IS NOT NULL AND length(trim({c})) > 0"


def hashed(c: str) -> str:
    """'hash' followed by at least one more character (LIKE 'hash_%', '_' is a wildcard)."""
    return f"{c} IS NOT NULL AND {c} LIKE 'hash_%'"


def off_by_at_most(c: str, parts: str, cents: int) -> str:
    return f"abs({c} - ({parts})) <= {cents}"


MERCHANT_RULES = (
    Rule("valid_merchant_id", not_null("merchant_id")),
    Rule("valid_legal_name", not_blank("legal_name")),
    Rule("valid_mcc", digits("merchant_category_code", 4)),
    Rule("valid_country", one_of("country_code", COUNTRIES)),
    Rule("valid_kyb_status", one_of("kyb_status", KYB_STATUSES)),
    Rule("valid_pricing_tier", one_of("pricing_tier", PRICING_TIERS)),
    Rule("valid_risk_level", one_of("risk_level", RISK_LEVELS)),
    Rule("valid_created_at", not_null("merchant_created_at")),
)

CUSTOMER_RULES = (
    Rule("valid_customer_id", not_null("customer_id")),
    Rule("valid_email_hash", hashed("email_hash")),
    Rule("valid_phone_hash", hashed("phone_hash")),
    Rule("valid_customer_type", one_of("customer_type", CUSTOMER_TYPES)),
    Rule("valid_created_at", not_null("customer_created_at")),
)

PAYMENT_RULES = (
    Rule("valid_payment_id", not_null("payment_id")),
    Rule("valid_customer_id", not_null("customer_id")),
    Rule("valid_card_brand", one_of("card_brand", CARD_BRANDS)),
    Rule("valid_card_bin", digits("card_bin", 6)),
    Rule("valid_card_last4", digits("card_last4", 4)),
    Rule("valid_expiry_month", within("card_expiry_month", 1, 12)),
    Rule("valid_expiry_year", within("card_expiry_year", 2024, 2035)),
)

ORDER_RULES = (
    Rule("valid_order_id", not_null("order_id")),
    Rule("valid_merchant_id", not_null("merchant_id")),
    Rule("valid_customer_id", not_null("customer_id")),
    Rule("valid_currency", one_of("order_currency", CURRENCIES)),
    Rule("valid_total", positive("total_amount_cents")),
    Rule("valid_amount_sum", off_by_at_most(
        "total_amount_cents", "subtotal_cents + tax_cents + tip_cents", 2)),
    Rule("valid_created_at", not_null("order_created_at")),
    Rule("valid_channel", one_of("order_channel", CHANNELS)),
)

TRANSACTION_RULES = (
    Rule("valid_txn_id", not_null("txn_id")),
    Rule("valid_order_id", not_null("order_id")),
    Rule("valid_payment_id", not_null("payment_id")),
    Rule("valid_amount", positive("amount_cents")),
    Rule("valid_currency", one_of("transaction_currency", CURRENCIES)),
    Rule("valid_state", not_null("transaction_state")),
    Rule("valid_response_code", not_null("response_code")),
    Rule("valid_authorized_at", not_null("transaction_authorized_at")),
    Rule("valid_processor", one_of("processor_name", PROCESSORS)),
    Rule("valid_three_ds", one_of("three_ds_status", THREE_DS)),
)

PAYOUT_RULES = (
    Rule("valid_payout_id", not_null("payout_id")),
    Rule("valid_merchant_id", not_null("merchant_id")),
    Rule("valid_batch_date", not_null("payout_batch_date")),
    Rule("valid_currency", one_of("payout_currency", CURRENCIES)),
    Rule("valid_gross", positive("gross_cents")),
    Rule("valid_net_calculation", off_by_at_most(
        "net_cents", "gross_cents - fees_cents - reserve_cents", 2)),
    Rule("valid_status", one_of("payout_status", PAYOUT_STATUSES)),
    Rule("valid_paid_at", not_null("payout_paid_at")),
)

DISPUTE_RULES = (
    Rule("valid_dispute_id", not_null("dispute_id")),
    Rule("valid_txn_id", not_null("txn_id")),
    Rule("valid_reason_code", not_null("dispute_reason_code")),
    Rule("valid_amount", positive("dispute_amount_cents")),
    Rule("valid_stage", one_of("dispute_stage", DISPUTE_STAGES)),
    Rule("valid_opened_at", not_null("dispute_opened_at")),
    Rule("valid_date_logic",
         "dispute_closed_at IS NULL OR dispute_closed_at >= dispute_opened_at"),
    Rule("valid_status", one_of("dispute_status", DISPUTE_STATUSES)),
    Rule("valid_liability", one_of("liability_party", LIABILITIES)),
)

# Checked on the wide unified table after its joins.
UNIFIED_RULES = (
    Rule("valid_txn_id", not_null("txn_id")),
    Rule("valid_order_id", not_null("order_id")),
    Rule("valid_merchant_id", not_null("merchant_id")),
    Rule("valid_customer_id", not_null("customer_id")),
)

RULES_BY_ENTITY = {
    "merchants": MERCHANT_RULES,
    "customers": CUSTOMER_RULES,
    "payments": PAYMENT_RULES,
    "orders": ORDER_RULES,
    "transactions": TRANSACTION_RULES,
    "payouts": PAYOUT_RULES,
    "disputes": DISPUTE_RULES,
}


def passes(rule: Rule) -> str:
    """TRUE only when the rule's test is TRUE (NULL counts as a failure)."""
    return f"coalesce(({rule.sql}), false)"


def all_pass(rules: Sequence[Rule]) -> str:
    """Conjunction of the rules; NULL (and so dropped by a filter) when one is NULL.

    Left as a plain conjunction so Catalyst can push the parts that test raw
    columns (IS NOT NULL, ranges, IN lists) into the Parquet scan.
    """
    return " AND ".join(f"({r.sql})" for r in rules)
