"""Named rules drop exactly their violating rows; derived fields read raw values
where the conformed definitions say so.  All rows are made up."""

from decimal import Decimal

from ledgerline.functions.rules import RULES_BY_ENTITY
from ledgerline.operators.conform import conform
from ledgerline.operators.quality import expectation_counts, rule_violations

from feeds import GOLDEN, day, frame, ts

AS_OF = "2025-07-01"


def _row(entity, **changes):
    """The golden row of an entity with some fields replaced (by position name)."""
    from ledgerline.sources.feeds import feed_schema
    names = [f.name for f in feed_schema(entity, with_lineage=False).fields]
    row = list(GOLDEN[entity][0])
    for key, value in changes.items():
        row[names.index(key)] = value
    return tuple(row)


# One violating row per rule, keyed by rule name.
VIOLATIONS = {
    "merchants": {
        "valid_merchant_id": dict(merchant_id=None),
        "valid_legal_name": dict(legal_name="   "),
        "valid_mcc": dict(mcc="58A2"),
        "valid_country": dict(country="de"),
        "valid_kyb_status": dict(kyb_status=None),
        "valid_pricing_tier": dict(pricing_tier="gold"),
        "valid_risk_level": dict(risk_level="extreme"),
        "valid_created_at": dict(created_at=None),
    },
    "customers": {
        "valid_customer_id": dict(customer_id=None),
        "valid_email_hash": dict(email_hash="sha_1"),
        "valid_phone_hash": dict(phone_hash=None),
        "valid_customer_type": dict(customer_type="guest"),
        "valid_created_at": dict(created_at=None),
    },
    "payments": {
        "valid_payment_id": dict(payment_id=None),
        "valid_customer_id": dict(customer_id=None),
        "valid_card_brand": dict(brand="jcb"),
        "valid_card_bin": dict(bin="41111"),
        "valid_card_last4": dict(last4="42"),
        "valid_expiry_month": dict(expiry_month=13),
        "valid_expiry_year": dict(expiry_year=2019),
    },
    "orders": {
        "valid_order_id": dict(order_id=None),
        "valid_merchant_id": dict(merchant_id=None),
        "valid_customer_id": dict(customer_id=None),
        "valid_currency": dict(currency="usd"),
        "valid_total": dict(total_amount_cents=0, subtotal_cents=0, tax_cents=0, tip_cents=0),
        "valid_amount_sum": dict(total_amount_cents=36903),
        "valid_created_at": dict(created_at=None),
        "valid_channel": dict(channel="web"),
    },
    "transactions": {
        "valid_txn_id": dict(txn_id=None),
        "valid_order_id": dict(order_id=None),
        "valid_payment_id": dict(payment_id=None),
        "valid_amount": dict(amount_cents=-5),
        "valid_currency": dict(currency="EUR"),
        "valid_state": dict(state=None),
        "valid_response_code": dict(response_code=None),
        "valid_authorized_at": dict(authorized_at=None),
        "valid_processor": dict(processor_name="jcb_network"),
        "valid_three_ds": dict(three_ds="none"),
    },
    "payouts": {
        "valid_payout_id": dict(payout_id=None),
        "valid_merchant_id": dict(merchant_id=None),
        "valid_batch_date": dict(batch_day=None),
        "valid_currency": dict(currency="EUR"),
        "valid_gross": dict(gross_cents=0, fees_cents=0, reserve_cents=0, net_cents=0),
        "valid_net_calculation": dict(net_cents=35691),
        "valid_status": dict(status="resolved"),
        "valid_paid_at": dict(paid_at=None),
    },
    "disputes": {
        "valid_dispute_id": dict(dispute_id=None),
        "valid_txn_id": dict(txn_id=None),
        "valid_reason_code": dict(reason_code=None),
        "valid_amount": dict(amount_cents=0),
        "valid_stage": dict(stage="appeal"),
        "valid_opened_at": dict(opened_at=None, closed_at=None),
        "valid_date_logic": dict(closed_at=ts("2025-06-01 00:00:00")),
        "valid_status": dict(status="resolved"),
        "valid_liability": dict(liability="bank"),
    },
}


def test_every_rule_has_a_violating_row():
    assert {e: set(v) for e, v in VIOLATIONS.items()} == {
        e: {r.name for r in rules} for e, rules in RULES_BY_ENTITY.items()}
    assert sum(len(v) for v in VIOLATIONS.values()) == 55


def test_each_rule_drops_its_row_and_keeps_the_valid_one(spark):
    feeds = {}
    for entity, cases in VIOLATIONS.items():
        rows = [GOLDEN[entity][0]] + [_row(entity, **changes) for changes in cases.values()]
        feeds[entity] = frame(spark, entity, rows)
        kept = conform(entity, feeds[entity], AS_OF)
        assert kept.count() == 1, entity
    counts = {(r.feed, r.rule_name): r for r in expectation_counts(feeds, AS_OF).collect()}
    for entity, cases in VIOLATIONS.items():
        for rule in cases:
            row = counts[(entity, rule)]
            assert row.failed_rows >= 1 and row.kept_rows == 1
            assert row.input_rows == len(cases) + 1
    listed = rule_violations(feeds, AS_OF).groupBy("feed", "rule_name").count().collect()
    assert {(r.feed, r.rule_name): r["count"] for r in listed} == {
        k: v.failed_rows for k, v in counts.items() if v.failed_rows}


def test_tolerance_of_two_cents(spark):
    orders = frame(spark, "orders", [_row("orders", total_amount_cents=36902),
                                     _row("orders", total_amount_cents=36897)])
    assert conform("orders", orders).count() == 1
    payouts = frame(spark, "payouts", [_row("payouts", net_cents=35690),
                                       _row("payouts", net_cents=35685)])
    assert conform("payouts", payouts).count() == 1


def test_raw_values_drive_outcome_flags(spark):
    rows = [
        _row("transactions", txn_id="a", state=("COMPLETED", 1)),
        _row("transactions", txn_id="b", response_code="00 "),
        _row("transactions", txn_id="c", three_ds="Challenge"),
        _row("transactions", txn_id="d", state=("declined", 1)),
        _row("transactions", txn_id="e", state=("cancelled", 1)),
        _row("transactions", txn_id="f", state=("settled", 1)),
    ]
    out = {r.txn_id: r for r in conform("transactions", frame(spark, "transactions", rows))
           .collect()}
    assert out["a"].transaction_state == "completed" and not out["a"].is_successful
    assert out["b"].response_code == "00" and out["b"].is_declined
    assert out["b"].response_code_description == "other_decline"
    assert out["c"].three_ds_status == "challenge" and not out["c"].is_3ds_authenticated
    assert out["d"].is_failed and out["d"].transaction_state_category == "in_progress"
    assert not out["e"].is_failed and out["e"].transaction_state_category == "terminal_failure"
    assert not out["f"].is_successful and out["f"].transaction_state_category == "in_progress"


def test_zero_divisors_and_impossible_dates_give_null_not_error(spark):
    orders = frame(spark, "orders", [_row("orders", subtotal_cents=0, tax_cents=0, tip_cents=500,
                                          total_amount_cents=500)])
    o = conform("orders", orders).collect()[0]
    assert o.tax_rate is None and o.tip_rate is None and o.has_tip
    payouts = frame(spark, "payouts", [_row("payouts", transaction_count=0)])
    assert conform("payouts", payouts).collect()[0].avg_transaction_amount is None
    cards = frame(spark, "payments", [_row("payments", expiry_month=13)])
    assert conform("payments", cards, AS_OF).count() == 0
    assert conform("payments", cards, AS_OF, enforce=False).collect()[0].is_expired is False


def test_wildcard_hash_and_expiry_boundary(spark):
    customers = frame(spark, "customers", [_row("customers", email_hash="hashX123")])
    assert conform("customers", customers, AS_OF).count() == 1
    card = frame(spark, "payments", [_row("payments", expiry_month=7, expiry_year=2025)])
    assert conform("payments", card, "2025-07-02").collect()[0].is_expired
    assert not conform("payments", card, "2025-07-01").collect()[0].is_expired


def test_pending_payout_without_paid_time_is_dropped(spark):
    payouts = frame(spark, "payouts", [_row("payouts", status="pending", paid_at=None)])
    assert conform("payouts", payouts).count() == 0


def test_money_and_rates_are_exact_decimals(spark):
    orders = frame(spark, "orders", [_row("orders", subtotal_cents=3, tax_cents=1, tip_cents=2,
                                          total_amount_cents=6)])
    o = conform("orders", orders).collect()[0]
    assert o.total_amount == Decimal("0.06")
    assert (o.tax_rate, o.tip_rate) == (Decimal("0.3333"), Decimal("0.6667"))
    payouts = frame(spark, "payouts", [_row("payouts", gross_cents=7571, fees_cents=299,
                                            reserve_cents=11, net_cents=7261,
                                            transaction_count=2)])
    assert conform("payouts", payouts).collect()[0].avg_transaction_amount == Decimal("37.86")
    assert day("2025-06-15")
