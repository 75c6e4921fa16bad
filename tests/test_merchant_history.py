"""Merchant versions under any batches, and payments judged by the version of their moment."""

import random

from feeds import frame, scratch, ts

from ledgerline.operators.conform import conform_merchants
from ledgerline.operators.merchant_history import merchant_sightings, merchant_versions, unapproved_processing
from ledgerline.sources.history_table import extend_history

CREATED = ts("2024-01-01 00:00:00")


def merchant(name, status, landed, file="f1"):
    return (name, "Acme", "5812", "US", status, "standard", "low", CREATED, file, ts(f"2025-0{landed} 00:00:00"))


SENT = [merchant("m1", "pending", "1-01"), merchant("m1", "approved", "2-01"), merchant("m1", "approved", "2-15"),
        merchant("m1", "rejected", "3-01", "f1"), merchant("m1", "review", "3-01", "f2"),
        merchant("m1", "approved", "4-01"), merchant("m1", "approved", "4-01"), merchant("m2", "approved", "2-01"),
        merchant("m2", "nonsense", "3-01")]
EXPECTED = [("m1", "pending", 1, 2), ("m1", "approved", 2, 3), ("m1", "review", 3, 4), ("m1", "approved", 4, None),
            ("m2", "approved", 2, None)]


def rows(spark, sent):
    return conform_merchants(frame(spark, "merchants", sent), keep=("landed_at", "source_file"))


def read(versions):
    out = [(r.merchant_id, r.kyb_status, r.valid_from.month, r.valid_to and r.valid_to.month) for r in versions.collect()]
    assert all(r.is_current == (r.valid_to is None) for r in versions.collect())
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_any_order_of_batches_gives_the_same_history(spark, tmp_path):
    shuffled = random.Random(4).sample(SENT, len(SENT))
    for batches in ([SENT], [SENT[:2], SENT[2:5], SENT[5:]], [shuffled[:4], shuffled[2:7], shuffled[6:]]):
        root = scratch(tmp_path)
        for batch in batches:
            versions = extend_history(spark, root, rows(spark, batch))
        assert read(versions) == EXPECTED


def test_payments_are_judged_by_the_status_of_their_moment(spark):
    moments = ["2024-12-31 23:00:00", "2025-01-01 00:00:00", "2025-01-31 23:59:59", "2025-02-01 00:00:00", "2025-03-01 00:00:00"]
    payments = spark.createDataFrame([(f"o{k}", ts(m), True) for k, m in enumerate(moments)] + [("o9", ts(moments[1]), False)],
                                     "order_id string, transaction_authorized_at timestamp, is_successful boolean").selectExpr(
        "*", "to_date(transaction_authorized_at) AS transaction_date", "1.50BD AS transaction_amount")
    orders = spark.createDataFrame([(f"o{k}", "m1") for k in range(10)] + [("o4", "m2")], "order_id string, merchant_id string")

    def judged(sent):
        versions = merchant_versions(merchant_sightings(rows(spark, sent)))
        return {(r.merchant_id, r.status_then): (r.transactions, float(r.amount), r.status_now)
                for r in unapproved_processing(payments, orders, versions).collect()}

    first = judged(SENT[:3])
    assert first == {("m1", "unknown"): (1, 1.5, "approved"), ("m1", "pending"): (2, 3.0, "approved"),
                     ("m2", "unknown"): (1, 1.5, None)}
    later = judged([*SENT[:3], merchant("m1", "rejected", "5-01")])
    assert {k: v[:2] for k, v in later.items()} == {k: v[:2] for k, v in first.items()}
