"""Joined operational views (silver L2) and the wide unified fact table.

Each view takes conformed DataFrames, joins them with the helpers of
:mod:`ledgerline.operators.joins` and projects a fixed column list.  Inputs
are pruned to the columns the view needs before the join, so every shuffle
carries only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import flag
from ..functions.rules import UNIFIED_RULES, all_pass
from .joins import (
    arrived_last, attach_disputes, attach_payouts, join_customer, join_instrument, join_merchant,
    join_order, select_as,
)
from .merchants import daily_merchant_summary, DAILY_MEASURES
from .risk import merchant_risk_score, customer_risk_score, pattern_risk_score


def _cols(specs: str) -> list[str]:
    """Turn "t.a, o.b:c" into "t.a AS a", "o.b AS c": ":" gives the output name."""
    out = []
    for spec in specs.split(","):
        spec = spec.strip()
        if not spec:
            continue
        name, _, rename = spec.partition(":")
        out.append(f"{name} AS {rename or name.split('.', 1)[1]}")
    return out


def _needed(specs: str, alias: str, extra: tuple[str, ...] = ()) -> list[str]:
    names = [s.strip().partition(":")[0] for s in specs.split(",") if s.strip()]
    cols = [n.split(".", 1)[1] for n in names if n.startswith(alias + ".")]
    return list(dict.fromkeys([*extra, *cols]))


SETTLEMENT_COLUMNS = """
t.txn_id, t.transaction_date, t.transaction_authorized_at, t.transaction_state,
t.transaction_state_category, t.transaction_amount, t.transaction_currency, t.response_code,
t.response_code_description, t.processor_name, t.is_successful, t.is_failed, t.is_declined,
t.fees_total_amount, t.fees_total_cents, t.network_fee_amount, t.network_fee_cents,
t.effective_fee_rate_pct, t.net_amount, t.net_amount_cents,
o.order_id, o.subtotal_amount, o.tax_amount, o.tip_amount, o.total_amount:order_total_amount,
o.order_channel, o.is_ecommerce_order, o.is_high_value_order,
m.merchant_id, m.legal_name:merchant_legal_name, m.merchant_category_code,
m.country_code:merchant_country, m.pricing_tier:merchant_pricing_tier,
m.risk_level:merchant_risk_level, m.is_kyb_approved, m.is_high_risk, m.is_enterprise,
y.payout_id, y.payout_status, y.gross_amount:payout_gross_amount,
y.fees_amount:payout_fees_amount, y.net_amount:payout_net_amount, y.settlement_delay_days,
y.is_payout_completed, y.is_payout_failed, y.is_payout_in_transit, y.payout_paid_at
"""


def settlement_ops(t: DataFrame, o: DataFrame, m: DataFrame, y: DataFrame) -> DataFrame:
    """Each transaction with its order, merchant and same-day payouts.

    One row per (transaction, order, merchant, payout of that merchant whose
    batch day equals the transaction date), or one with NULL payout fields.
    Merchants are joined to orders, so that transactions are not shuffled
    for them once merchants are too many to broadcast.
    """
    spec = SETTLEMENT_COLUMNS
    orders = join_merchant(select_as(o, "o", _needed(spec, "o", ("merchant_id",))),
                           select_as(m, "m", _needed(spec, "m", ("merchant_id",))))
    joined = attach_payouts(
        join_order(select_as(t, "t", _needed(spec, "t", ("order_id",))), orders),
        select_as(y, "y", _needed(spec, "y", ("merchant_id", "payout_batch_date"))),
        "m.merchant_id", "t.transaction_date")
    return joined.selectExpr(
        *_cols(spec),
        "y.payout_id IS NULL AS payout_pending",
        f"{flag('y.settlement_delay_days > 3')} AS settlement_delayed",
        f"{flag('t.effective_fee_rate_pct > 5')} AS large_fee_variance",
        f"{flag('t.is_successful AND y.is_payout_failed')} AS settlement_mismatch",
        "current_timestamp() AS _processed_at",
    )


CUSTOMER_SERVICE_COLUMNS = """
t.txn_id, t.transaction_date, t.transaction_authorized_at, t.transaction_state,
t.transaction_state_category, t.transaction_amount, t.transaction_currency, t.response_code,
t.response_code_description, t.is_successful, t.is_failed, t.is_declined, t.is_disputed,
o.order_id, o.subtotal_amount, o.tax_amount, o.tip_amount, o.total_amount:order_total_amount,
o.order_channel, o.is_ecommerce_order, o.has_tip, o.is_high_value_order, o.order_size_category,
o.order_created_at, o.tip_rate,
m.merchant_id, m.country_code:merchant_country,
c.customer_id, c.customer_type, c.email_hash:customer_email_hash,
c.phone_hash:customer_phone_hash, c.is_vip_customer, c.is_flagged_customer,
c.customer_tenure_days, c.customer_created_at,
p.payment_id, p.card_brand, p.card_last4_masked, p.wallet_type, p.payment_status,
p.is_wallet_payment, p.is_expired:is_payment_expired, p.card_network_tier,
t.three_ds_status, t.is_3ds_authenticated,
d.dispute_id, d.dispute_reason_code, d.dispute_category, d.dispute_stage, d.dispute_status,
d.dispute_amount, d.dispute_age_days, d.is_dispute_closed, d.is_dispute_won, d.is_dispute_lost,
d.is_merchant_liable, d.is_fraud_dispute, d.sla_status:dispute_sla_status
"""


def _context(spec: str, t: DataFrame, o: DataFrame, c: DataFrame, p: DataFrame, m: DataFrame,
             d: DataFrame, c_extra: tuple[str, ...] = (), p_extra: tuple[str, ...] = (),
             m_extra: tuple[str, ...] = (), newest: str | None = None, loading: bool = False) -> DataFrame:
    """Transactions joined to order, customer, instrument, merchant and disputes.

    With ``newest``, the alias of one side, only combinations whose row of that side arrived last.
    ``loading`` says that this side holds its whole table, not a few new rows.
    """
    arrival = ("_processed_at",) if newest else ()
    tx = select_as(t, "t", _needed(spec, "t", ("order_id", "payment_id", "txn_id", *arrival)))
    od = select_as(o, "o", _needed(spec, "o", ("order_id", "customer_id", "merchant_id", *arrival)))
    parents = {
        "c": (join_customer, select_as(c, "c", _needed(spec, "c", ("customer_id", *c_extra, *arrival)))),
        "p": (join_instrument, select_as(p, "p", _needed(spec, "p", ("payment_id", *p_extra, *arrival)))),
        "m": (join_merchant, select_as(m, "m", _needed(spec, "m", ("merchant_id", *m_extra, *arrival)))),
    }
    disputes = select_as(d, "d", _needed(spec, "d", ("txn_id",)))
    if newest is None or loading:
        # Each side takes its own parents first, so no join moves the columns of all tables at once.
        join_p, join_m, join_c = (parents[a] for a in "pmc")
        tx = join_p[0](attach_disputes(tx, disputes) if newest in (None, "t") else tx, join_p[1])
        joined = join_order(tx, join_c[0](join_m[0](od, join_m[1]), join_c[1]))
        if newest is None:
            return joined
        joined = joined.where(arrived_last(newest))
        return joined if newest == "t" else attach_disputes(joined, disputes)
    # New parents are few: joined first, they leave few rows for the other joins.
    if newest == "p":
        join, side = parents.pop(newest)
        tx = join(tx, side)
    elif newest in parents:
        join, side = parents.pop(newest)
        od = join(od, side)
    joined = join_order(tx, od)
    for join, side in parents.values():
        joined = join(joined, side)
    return attach_disputes(joined.where(arrived_last(newest)), disputes)


def transaction_context(t: DataFrame, o: DataFrame, c: DataFrame, p: DataFrame, m: DataFrame,
                        d: DataFrame) -> DataFrame:
    """The joined rows behind both the customer-service and the risk view, to be stored once.

    Each table's columns are one struct named by its alias, so both projections read them alike.
    """
    joined = _context(f"{CUSTOMER_SERVICE_COLUMNS}, {RISK_COLUMNS}", t, o, c, p, m, d,
                      m_extra=("merchant_created_at",))
    return joined.selectExpr(*[f"struct({a}.*) AS {a}" for a in "tocpmd"])


def customer_service(t: DataFrame, o: DataFrame, c: DataFrame, p: DataFrame, m: DataFrame,
                     d: DataFrame) -> DataFrame:
    """Each transaction with customer, card, merchant, order and dispute details.

    One row per dispute of the transaction (or one without), with triage
    flags: open dispute, refund candidate and customer at risk.
    """
    return service_projection(_context(CUSTOMER_SERVICE_COLUMNS, t, o, c, p, m, d))


def service_projection(joined: DataFrame) -> DataFrame:
    """The columns of the customer-service view from an aliased t/o/c/p/m/d join."""
    return joined.selectExpr(
        *_cols(CUSTOMER_SERVICE_COLUMNS),
        "d.dispute_id IS NOT NULL AS has_dispute",
        f"{flag('d.dispute_id IS NOT NULL AND NOT d.is_dispute_closed')} AS has_open_dispute",
        f"{flag("t.is_failed AND t.response_code IN ('51', '61')")} AS is_refund_candidate",
        f"{flag('c.is_flagged_customer OR (c.customer_tenure_days < 7 AND t.is_declined)')}"
        " AS customer_at_risk",
        "current_timestamp() AS _processed_at",
    )


RISK_COLUMNS = """
t.txn_id, t.transaction_date, t.transaction_authorized_at, t.transaction_state,
t.transaction_state_category, t.transaction_amount, t.transaction_currency, t.response_code,
t.response_code_description, t.is_successful, t.is_failed, t.is_declined, t.is_disputed,
t.transaction_hour, t.transaction_day_of_week, t.three_ds_status, t.is_3ds_authenticated,
t.fees_total_amount, t.net_amount,
o.order_id, o.order_channel, o.is_ecommerce_order, o.is_high_value_order, o.order_size_category,
o.order_hour, o.order_day_of_week,
m.merchant_id, m.legal_name:merchant_legal_name, m.merchant_category_code,
m.country_code:merchant_country, m.risk_level:merchant_risk_level,
m.is_kyb_approved:is_merchant_kyb_approved, m.is_high_risk:is_merchant_high_risk,
c.customer_id, c.customer_type, c.is_vip_customer, c.is_flagged_customer, c.customer_tenure_days,
p.payment_id, p.card_brand, p.card_bin, p.wallet_type, p.is_wallet_payment,
p.payment_first_seen_at,
d.dispute_id, d.dispute_reason_code, d.dispute_category, d.dispute_stage, d.dispute_status,
d.liability_party, d.dispute_amount, d.dispute_opened_at, d.dispute_closed_at,
d.dispute_age_days, d.is_dispute_closed, d.is_dispute_won, d.is_dispute_lost,
d.is_merchant_liable, d.is_fraud_dispute, d.is_escalated:is_dispute_escalated,
d.stage_severity_level:dispute_severity_level
"""


def risk_operations(t: DataFrame, o: DataFrame, c: DataFrame, p: DataFrame, m: DataFrame,
                    d: DataFrame, newest: str | None = None, loading: bool = False) -> DataFrame:
    """Each transaction with entity ages, three risk scores and review flags.

    Scores here take the night-time hour from the authorisation time.  ``newest`` limits the
    rows to those completed by a row of that side (t, o, c, p or m).
    """
    joined = _context(RISK_COLUMNS, t, o, c, p, m, d, c_extra=("customer_created_at",),
                      m_extra=("merchant_created_at",), newest=newest, loading=loading)
    return risk_projection(joined)


def risk_projection(joined: DataFrame) -> DataFrame:
    """The columns of the risk view from an aliased t/o/c/p/m/d join."""
    card_age = "datediff(t.transaction_date, to_date(p.payment_first_seen_at))"
    merchant_score = merchant_risk_score("m.risk_level", "m.is_kyb_approved")
    customer_score = customer_risk_score("c.is_flagged_customer", "c.customer_tenure_days",
                                         "c.is_vip_customer")
    pattern_score = pattern_risk_score("t.transaction_amount", "t.is_3ds_authenticated",
                                       "t.transaction_hour", card_age)
    scored = joined.selectExpr(
        *_cols(RISK_COLUMNS),
        "d.dispute_id IS NOT NULL AS has_dispute",
        *_entity_ages(),
        f"{merchant_score} AS merchant_risk_score",
        f"{customer_score} AS customer_risk_score",
        f"{pattern_score} AS transaction_pattern_risk_score",
        f"{flag('d.is_fraud_dispute')} AS confirmed_fraud",
        f"{flag("d.dispute_id IS NOT NULL AND d.dispute_category = 'fraud_related'")}"
        " AS suspected_fraud",
    )
    total = "merchant_risk_score + customer_risk_score + transaction_pattern_risk_score"
    return scored.selectExpr(
        "*", f"{total} >= 50 AS high_risk_transaction", f"{total} >= 70 AS needs_manual_review",
        "current_timestamp() AS _processed_at")


def _entity_ages() -> list[str]:
    """Calendar days from customer, merchant and card creation to the transaction date."""
    return [
        "datediff(t.transaction_date, to_date(c.customer_created_at)) AS days_since_customer_created",
        "datediff(t.transaction_date, to_date(m.merchant_created_at)) AS days_since_merchant_created",
        "datediff(t.transaction_date, to_date(p.payment_first_seen_at))"
        " AS days_since_payment_first_seen",
    ]


MERCHANT_PROFILE_COLUMNS = """
m.merchant_id, m.legal_name:merchant_legal_name, m.merchant_category_code, m.mcc_category,
m.country_code:merchant_country, m.kyb_status:merchant_kyb_status,
m.pricing_tier:merchant_pricing_tier, m.risk_level:merchant_risk_level, m.is_kyb_approved,
m.is_high_risk, m.is_enterprise, m.merchant_created_at
"""

MERCHANT_PAYOUT_COLUMNS = """
y.payout_id, y.payout_status, y.gross_amount:payout_gross_amount,
y.fees_amount:payout_fees_amount, y.net_amount:payout_net_amount, y.settlement_delay_days,
y.is_payout_completed, y.is_payout_failed
"""


def merchant_operations(t: DataFrame, o: DataFrame, m: DataFrame, y: DataFrame) -> DataFrame:
    """Merchant profile with each day of activity, same-day payouts and health flags.

    The daily summary is aggregated before the joins, so the payout join sees
    one row per merchant-day; a day with several payouts repeats its measures
    once per payout.  Days without transactions are absent.
    """
    daily = daily_merchant_summary(t, o).alias("a")
    profile = select_as(m, "m", _needed(MERCHANT_PROFILE_COLUMNS, "m", ("kyb_status",)))
    joined = profile.join(daily, F.expr("m.merchant_id = a.merchant_id"), "inner")
    joined = attach_payouts(
        joined, select_as(y, "y", _needed(MERCHANT_PAYOUT_COLUMNS, "y",
                                           ("merchant_id", "payout_batch_date"))),
        "m.merchant_id", "a.transaction_date")
    return joined.selectExpr(
        *_cols(MERCHANT_PROFILE_COLUMNS),
        "a.transaction_date AS transaction_date",
        *[f"a.{c} AS {c}" for c in DAILY_MEASURES],
        *_cols(MERCHANT_PAYOUT_COLUMNS),
        f"{flag("m.kyb_status <> 'approved'")} AS kyb_action_needed",
        f"{flag('a.success_rate_pct < 85')} AS high_decline_rate",
        f"{flag('y.payout_id IS NULL AND a.daily_gross_revenue > 0')} AS payout_overdue",
        f"{flag('m.is_high_risk AND a.daily_gross_revenue > 5000')} AS high_risk_high_volume",
        "current_timestamp() AS _processed_at",
    )


UNIFIED_COLUMNS = """
t.txn_id, t.transaction_state, t.transaction_state_category, t.state_timestamp,
t.transaction_amount, t.amount_cents, t.transaction_currency, t.response_code,
t.response_code_description, t.three_ds_status, t.is_3ds_authenticated, t.fees_total_amount,
t.fees_total_cents, t.network_fee_amount, t.network_fee_cents, t.effective_fee_rate_pct,
t.net_amount, t.net_amount_cents, t.processor_name, t.is_successful, t.is_failed, t.is_disputed,
t.is_declined, t.transaction_authorized_at, t.transaction_date, t.transaction_hour,
t.transaction_day_of_week,
o.order_id, o.order_currency, o.subtotal_amount, o.subtotal_cents, o.tax_amount, o.tax_cents,
o.tip_amount, o.tip_cents, o.total_amount:order_total_amount,
o.total_amount_cents:order_total_amount_cents, o.tax_rate, o.tip_rate, o.order_channel,
o.is_ecommerce_order, o.has_tip, o.is_high_value_order, o.order_size_category,
o.order_created_at, o.order_date, o.order_hour, o.order_day_of_week,
m.merchant_id, m.legal_name:merchant_legal_name, m.merchant_category_code,
m.country_code:merchant_country, m.kyb_status:merchant_kyb_status,
m.pricing_tier:merchant_pricing_tier, m.risk_level:merchant_risk_level,
m.is_kyb_approved:is_merchant_kyb_approved, m.is_high_risk:is_merchant_high_risk,
m.is_enterprise:is_merchant_enterprise, m.merchant_created_at,
c.customer_id, c.email_hash:customer_email_hash, c.phone_hash:customer_phone_hash,
c.customer_type, c.is_vip_customer, c.is_flagged_customer, c.customer_tenure_days,
c.customer_created_at,
p.payment_id, p.card_brand, p.card_bin, p.card_last4_masked, p.card_expiry_month,
p.card_expiry_year, p.wallet_type, p.payment_status, p.is_active:is_active_payment,
p.is_wallet_payment, p.is_expired:is_payment_expired, p.card_network_tier,
p.payment_first_seen_at,
d.dispute_id, d.dispute_reason_code, d.dispute_stage, d.dispute_category, d.liability_party,
d.dispute_status, d.dispute_amount, d.dispute_amount_cents, d.dispute_opened_at,
d.dispute_closed_at, d.dispute_age_days, d.is_dispute_closed, d.is_dispute_won,
d.is_dispute_lost, d.is_merchant_liable, d.is_fraud_dispute, d.is_escalated:is_dispute_escalated,
d.stage_severity_level:dispute_severity_level
"""


def unified_projection(joined: DataFrame) -> DataFrame:
    """The 107 columns of the unified table from an aliased t/o/m/c/p/d join."""
    return joined.selectExpr(
        *_cols(UNIFIED_COLUMNS),
        "d.dispute_id IS NOT NULL AS has_dispute",
        *_entity_ages(),
        "unix_timestamp(t.transaction_authorized_at) - unix_timestamp(o.order_created_at)"
        " AS order_to_auth_seconds",
        "t.net_amount AS merchant_net_revenue",
        "t.fees_total_amount AS psp_revenue",
        "o.total_amount - t.net_amount AS total_psp_fees",
        "current_timestamp() AS unified_created_at",
    )


def keep_unified_valid(df: DataFrame) -> DataFrame:
    """The unified table's own rules: its four ids must be present."""
    return df.filter(all_pass(UNIFIED_RULES))


def unified_transactions(t: DataFrame, o: DataFrame, m: DataFrame, c: DataFrame, p: DataFrame,
                         d: DataFrame, newest: str | None = None, loading: bool = False) -> DataFrame:
    """Wide fact table: each transaction with order, merchant, customer, card, disputes.

    ``newest`` limits the rows to those completed by a row of that side (t, o, c, p or m).
    """
    spec = UNIFIED_COLUMNS
    joined = _context(spec, t, o, c, p, m, d, c_extra=("customer_created_at",),
                      m_extra=("merchant_created_at",), p_extra=("payment_first_seen_at",),
                      newest=newest, loading=loading)
    return keep_unified_valid(unified_projection(joined))
