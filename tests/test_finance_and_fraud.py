"""Laws of the balance, restatement, evidence and backtest reports over small made-up rows."""

from datetime import timedelta

from feeds import GOLDEN, day, ts, write_feeds, scratch

from ledgerline.operators import finance
from ledgerline.plans import reports


def feeds(**changes):
    return {**GOLDEN, **changes}


def payment(txn, order="o1", card="p1", state="completed", at="2025-06-15 06:00:01", state_ms=1749967201500, **landed):
    row = (txn, order, card, "USD", 36900, (state, state_ms), "00", "attempted", 1100, 12, "visa_network", ts(at))
    return (*row, "f", ts(landed["landed"])) if landed else row


def order(name, merchant="m1", customer="c1", landed="2025-06-15 07:00:00"):
    return (name, merchant, customer, "USD", 30000, 2400, 4500, 36900, "ecommerce", ts("2025-06-15 05:59:58"), "f", ts(landed))


def test_a_balance_carries_the_one_before(spark, data_root):
    rows = reports.merchant_balances(spark, f"{data_root}/sf0.001").orderBy("merchant_id", "day").collect()
    assert rows
    for before, row in zip([None, *rows], rows):
        start = before.balance if before and before.merchant_id == row.merchant_id else 0
        assert row.balance == start + row.credited - row.paid_out


def test_an_older_state_that_lands_later_is_not_credited(spark, tmp_path):
    late = payment("t1", state="pending", state_ms=1, landed="2025-06-20 00:00:00")
    root = write_feeds(spark, scratch(tmp_path), feeds(transactions=[*GOLDEN["transactions"], late]))
    out = [(str(r.day), float(r.credited), float(r.paid_out), float(r.balance), float(r.reserve_held))
           for r in reports.merchant_balances(spark, root).orderBy("day").collect()]
    assert out == [("2025-06-15", 358.0, 0.0, 358.0, 0.0), ("2025-06-19", 0.0, 356.88, 1.12, 1.0)]


def test_a_refresh_sees_what_landed_by_six_in_the_morning(spark, tmp_path):
    landings = ["2025-06-16 06:00:00", "2025-06-16 06:00:00.000001", "2025-06-18 05:00:00"]
    root = write_feeds(spark, scratch(tmp_path), feeds(
        orders=[order("o1")], transactions=[payment(f"t{k}", landed=at) for k, at in enumerate(landings)]))
    row, = reports.revenue_restatements(spark, root).collect()
    assert (row.late_rows, float(row.first_gross), float(row.restatement), str(row.settled_on)) == (2, 369.0, 738.0, "2025-06-18")


def test_evidence_is_earlier_undisputed_and_of_the_same_customer_and_merchant(spark, tmp_path):
    dispute = lambda name, txn, reason="fraud": (name, txn, reason, "inquiry", "merchant", "open", 36900, ts("2025-06-23 10:00:00"), None)
    root = write_feeds(spark, scratch(tmp_path), feeds(
        orders=[order("o1"), order("o1"), order("o2", merchant="m2"), order("o3", customer="c2")],
        transactions=[payment("t1"), payment("t2", at="2025-06-14 01:00:00"), payment("t3", card="p2", at="2025-06-13 01:00:00"),
                      payment("t4", at="2025-06-15 06:00:01"), payment("t5", state="declined", at="2025-06-12 01:00:00"),
                      payment("t6", at="2025-06-11 01:00:00"), payment("t7", order="o2", at="2025-06-11 01:00:00"),
                      payment("t8", order="o3", at="2025-06-11 01:00:00")],
        disputes=[dispute("d1", "t1"), dispute("d2", "t6", "duplicate"), dispute("d3", "t7"), dispute("d4", "missing")]))
    out = {r.dispute_id: (r.prior_txn_ids, r.prior_payments, r.same_card_payments, str(r.first_prior_at))
           for r in reports.dispute_evidence(spark, root).collect()}
    assert out == {"d1": (["t2", "t3"], 2, 1, "2025-06-13 01:00:00"), "d3": ([], 0, 0, "None")}


def payout(name, cents, at, merchant="m1"):
    return (name, merchant, day("2025-06-15"), "USD", cents, 0, 0, cents, 1, "paid", ts(at))


def test_payouts_settle_the_oldest_payments_first(spark, tmp_path):
    root = write_feeds(spark, scratch(tmp_path), feeds(
        orders=[order("o1"), order("o2", merchant="m2")],
        transactions=[payment("t2", at="2025-06-16 01:00:00"), payment("t1"), payment("t1"), payment("t3", at="2025-06-17 01:00:00"),
                      payment("t4", order="o2"), payment("t5", state="pending")],
        payouts=[payout("y2", 40000, "2025-06-18 09:00:00"), payout("y1", 36900, "2025-06-17 09:00:00")]))
    out = {(r.txn_id, r.payout_id): float(r.allocated_amount) for r in reports.settlement_allocation(spark, root).collect()}
    assert out == {("t1", "y1"): 369.0, ("t2", "y2"): 369.0, ("t3", "y2"): 31.0, ("t3", None): 338.0, ("t4", None): 369.0}


def test_a_payout_longer_than_a_stretch_is_carried_on(spark, data_root, monkeypatch):
    rows = lambda: sorted(map(str, reports.settlement_allocation(spark, f"{data_root}/sf0.001").collect()))
    whole = rows()
    monkeypatch.setattr(finance, "STRETCH_CENTS", 5_000)
    assert whole and rows() == whole


def test_an_outage_and_a_wave_of_declines_stand_out(spark, tmp_path):
    """Made-up days: two payments each, then none on the 30th day and eight declined ones on the 31st."""
    start = ts("2025-05-01 06:00:00")
    paid = [payment(f"t{d}-{k}", at=str(start + timedelta(days=d))) for d in range(29) for k in range(2)]
    declined = [(*payment(f"x{k}", at=str(start + timedelta(days=30)))[:6], "05", *payment("x")[7:11], start + timedelta(days=30))
                for k in range(8)]
    root = write_feeds(spark, scratch(tmp_path), feeds(orders=[order("o1"), order("o1")], transactions=[*paid, *declined, paid[0]]))
    out = {(str(r.day), r.kind): (r.observed, round(r.expected, 3)) for r in reports.merchant_anomalies(spark, root)
           .where("day <= '2025-05-31'").collect()}
    assert out == {("2025-05-30", "volume_drop"): (0, 2.0), ("2025-05-31", "volume_surge"): (8, 1.929),
                   ("2025-05-31", "decline_surge"): (8, 0.0)}


def test_a_card_counts_as_exposed_only_before_its_first_fraud(spark, tmp_path):
    fraud = lambda name, txn: (name, txn, "fraud", "inquiry", "merchant", "open", 36900, ts("2025-06-23 10:00:00"), None)
    root = write_feeds(spark, scratch(tmp_path), feeds(
        orders=[order("o1"), order("o2", merchant="m2"), order("o3", merchant="m3")],
        transactions=[payment("t1", at="2025-06-10 01:00:00"), payment("t2", order="o2", at="2025-06-12 01:00:00"),
                      payment("t3", order="o3", at="2025-06-13 01:00:00"), payment("t4", card="p2", at="2025-06-11 01:00:00"),
                      payment("t1", at="2025-06-10 01:00:00")],
        disputes=[fraud("d1", "t2"), fraud("d2", "t2"), fraud("d3", "t3")]))
    row, = reports.compromised_merchants(spark, root).collect()
    assert (row.merchant_id, row.cards, row.stolen_cards, float(row.stolen_pct), row.lift) == ("m1", 2, 1, 50.0, 1.0)


def test_disputes_opened_later_change_no_expectation(spark, tmp_path):
    dispute = lambda name, txn, at: (name, txn, "fraud", "inquiry", "merchant", "open", 36900, ts(at), None)
    transactions = [payment("t1", at="2025-06-01 01:00:00"), payment("t2", at="2025-06-02 01:00:00"),
                    payment("t3", at="2025-06-25 01:00:00")]
    known = [dispute("d1", "t1", "2025-06-11 10:00:00")]
    out = [reports.expected_disputes(spark, write_feeds(spark, scratch(tmp_path), feeds(
        orders=[order("o1")], transactions=transactions, disputes=found))).collect()
        for found in (known, [*known, dispute("d2", "t2", "2025-07-01 00:00:00")])]
    # A tenth day after payment saw one of two payments disputed, and only t3 has yet to reach it.
    assert out[0] == out[1]
    row, = out[0]
    assert (row.payments, float(row.disputed_amount), row.expected_amount) == (3, 369.0, 184.5)
