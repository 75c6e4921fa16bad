"""One hand-computed payment through every layer, to catch errors that a
second implementation in SQL could share."""

from decimal import Decimal

import pytest

from ledgerline.plans import layers

from feeds import GOLDEN, scratch, write_feeds


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_feeds(spark, scratch(tmp_path_factory.mktemp("golden")), GOLDEN)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_conformed_layers(spark, golden):
    m = one(layers.silver(spark, golden, "merchants"))
    assert (m.merchant_id, m.country_code, m.mcc_category) == ("m1", "US", "food_and_beverage")
    assert m.is_high_risk and not m.is_kyb_approved
    c = one(layers.silver(spark, golden, "customers"))
    assert c.customer_tenure_days == 16
    p = one(layers.silver(spark, golden, "payments"))
    assert (p.card_last4_masked, p.wallet_type, p.card_network_tier) == ("****-0042", "card_only",
                                                                         "general")
    assert not p.is_wallet_payment and not p.is_expired
    o = one(layers.silver(spark, golden, "orders"))
    assert o.total_amount == Decimal("369.00")
    assert (o.tax_rate, o.tip_rate) == (Decimal("0.0800"), Decimal("0.1500"))
    assert (o.order_size_category, o.order_hour, o.order_day_of_week) == ("extra_large", 5, 1)
    t = one(layers.silver(spark, golden, "transactions"))
    assert t.transaction_state_category == "terminal_success"
    assert t.state_timestamp == "2025-06-15 06:00:01"
    assert t.response_code_description == "approved" and not t.is_3ds_authenticated
    assert (t.effective_fee_rate_pct, t.net_amount) == (Decimal("2.9810"), Decimal("358.00"))
    y = one(layers.silver(spark, golden, "payouts"))
    assert (y.effective_fee_rate_pct, y.payout_size_category, y.settlement_delay_days) == (
        Decimal("3.0136"), "small", 4)
    d = one(layers.silver(spark, golden, "disputes"))
    assert (d.dispute_category, d.stage_severity_level, d.dispute_age_days, d.sla_status) == (
        "processing_error", 1, 8, "approaching_sla")
