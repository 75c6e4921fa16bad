"""Open payouts by age: latest version, bands and totals against a plain computation."""

import datetime as dt

from ledgerline.operators.reports import settlement_ageing


def test_each_payout_counts_once_by_its_latest_version(spark):
    day, landed = (lambda age: dt.date(2025, 7, 1) - dt.timedelta(age)), dt.datetime(2025, 6, 30)
    later = landed + dt.timedelta(1)
    rows = [("p1", "m", day(2), "pending", 10, landed), ("p1", "m", day(2), "pending", 10, landed),
            ("p2", "m", day(3), "in_transit", 5, landed), ("p3", "m", day(61), "pending", 7, landed),
            ("p4", "m", day(4), "pending", 7, landed), ("p4", "m", day(4), "paid", 7, later)]
    payouts = spark.createDataFrame(
        [(*r[:4], str(r[4]), r[5]) for r in rows], "payout_id string, merchant_id string, payout_batch_date date, "
        "payout_status string, net string, landed_at timestamp").selectExpr(
        "payout_id", "merchant_id", "payout_batch_date", "'USD' AS payout_currency",
        "CAST(net AS DECIMAL(18,2)) AS net_amount", "payout_status", "landed_at")
    out = {r.age_band: tuple(r)[3:] for r in settlement_ageing(payouts, "2025-07-01").collect()}
    assert out == {"0-3": (1, 1, 15, day(3)), "over_60": (1, 0, 7, day(61))}
