"""Finance reports over time: what merchants are owed, which payout settled which payment, how
published revenue changed later, and what disputes are still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored

SUM28 = "DECIMAL(28,2)"
CAPTURED_STATES = "('completed', 'closed', 'settled')"
STRETCH_CENTS = 10_000_000  # length of the stretches into which a merchant's payments are cut


def merchant_balances(transactions: DataFrame, orders: DataFrame, payouts: DataFrame) -> DataFrame:
    """Running balance owed to each merchant: captured payments less payouts made, day by day.

    All inputs hold one current row per id.  Entries are added up per merchant and day before
    the balance is carried forward, so a merchant's window holds no more rows than days.
    Currencies are added without conversion; payments without an order belong to no merchant.
    """
    t = transactions.where(f"transaction_state IN {CAPTURED_STATES}").select("order_id", "transaction_date", "net_amount")
    credits = t.join(orders.select("order_id", "merchant_id"), "order_id").selectExpr(
        "merchant_id", "transaction_date AS day", "net_amount AS credited", "0BD AS paid_out", "0BD AS reserved")
    debits = payouts.where("payout_status = 'paid'").selectExpr(
        "merchant_id", "to_date(payout_paid_at) AS day", "0BD AS credited", "net_amount AS paid_out",
        "reserve_amount AS reserved")
    total = lambda c: F.expr(f"CAST(coalesce(sum({c}), 0) AS {SUM28}) AS {c}")
    daily = credits.unionByName(debits).groupBy("merchant_id", "day").agg(*map(total, ("credited", "paid_out", "reserved")))
    so_far = Window.partitionBy("merchant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "merchant_id", "day", "credited", "paid_out",
        F.sum(F.expr("credited - paid_out")).over(so_far).cast(SUM28.lower()).alias("balance"),
        F.sum("reserved").over(so_far).cast(SUM28.lower()).alias("reserve_held"))


def revenue_restatements(transactions: DataFrame, orders: DataFrame, refresh_hour: int = 6) -> DataFrame:
    """Merchant days whose revenue changed after it was first published, as rows landed late.

    Both inputs are conformed rows with ``landed_at``.  A payment is known once it and its order
    have landed.  A refresh runs every day at ``refresh_hour`` and first publishes the day before.
    """
    t = transactions.selectExpr("order_id", "transaction_date", "landed_at AS payment_landed_at")
    o = orders.selectExpr("order_id", "merchant_id", "total_amount", "landed_at AS order_landed_at")
    known = t.join(o, "order_id").selectExpr(
        "merchant_id", "transaction_date", "total_amount", "greatest(payment_landed_at, order_landed_at) AS known_at")
    published = f"CAST(date_add(transaction_date, 1) AS TIMESTAMP) + INTERVAL '{int(refresh_hour)}' HOUR"
    # The first refresh at or after a moment is on the day after the last instant before that moment.
    settled = f"date_add(to_date(max(known_at) - INTERVAL '{int(refresh_hour)}' HOUR - INTERVAL '0.000001' SECOND), 1)"
    return (known.withColumn("late", F.expr(f"known_at > {published}")).groupBy("merchant_id", "transaction_date").agg(
        F.expr("count_if(late) AS late_rows"),
        F.expr(f"CAST(coalesce(sum(CASE WHEN NOT late THEN total_amount END), 0) AS {SUM28}) AS first_gross"),
        F.expr(f"CAST(sum(total_amount) AS {SUM28}) AS final_gross"),
        F.expr(f"{settled} AS settled_on")).where("late_rows > 0")
        .selectExpr("merchant_id", "transaction_date", "late_rows", "first_gross", "final_gross",
                    f"CAST(final_gross - first_gross AS {SUM28}) AS restatement", "settled_on"))


def _laid_end_to_end(rows: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` to rows of merchant_id, at, id, cents: each begins where the one before ends.

    Days are added up first, so that no window holds more than one day of a merchant.
    """
    rows = rows.where("cents > 0").withColumn("day", F.expr("to_date(at)"))
    earlier = Window.partitionBy("merchant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("merchant_id", "day").agg(F.sum("cents").alias("total")).select(
        "merchant_id", "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    that_day = Window.partitionBy("merchant_id", "day").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(days, ["merchant_id", "day"]).withColumn(
        "end", F.col("before") + F.sum("cents").over(that_day)).withColumn("start", F.expr("end - cents"))


def settlement_allocation(transactions: DataFrame, orders: DataFrame, payouts: DataFrame) -> DataFrame:
    """The payouts that settled each captured payment, oldest first and cent by cent.

    All inputs hold one current row per id.  A merchant's payments are laid end to end on one
    line and its payouts on another.  Wherever a payment or payout begins, a new part begins,
    which belongs to the last payment and the last payout that began up to there.  Lines are cut
    into stretches of equal length, and only the last of each stretch is carried on, so a busy
    merchant's line is spread over many tasks and no payment is paired with every payout.
    """
    cents = lambda c: f"CAST({c} * 100 AS BIGINT) AS cents"
    captured = transactions.where(f"transaction_state IN {CAPTURED_STATES}").join(
        orders.select("order_id", "merchant_id"), "order_id").selectExpr(
        "merchant_id", "transaction_authorized_at AS at", "txn_id AS id", cents("transaction_amount"))
    paid = payouts.where("payout_status = 'paid'").selectExpr(
        "merchant_id", "payout_paid_at AS at", "payout_id AS id", cents("gross_amount"))
    payments, covers = (stored(_laid_end_to_end(rows).select("merchant_id", "start", "end", "id", "at"), name)
                        for rows, name in ((captured, "captured-payments"), (paid, "paid-payouts")))
    # What follows the last payout is covered by none.
    uncovered = payments.select("merchant_id").distinct().join(
        covers.groupBy("merchant_id").agg(F.max("end").alias("end")), "merchant_id", "left").selectExpr(
        "merchant_id", "coalesce(end, 0) AS start", "CAST(NULL AS BIGINT) AS end", "CAST(NULL AS STRING) AS id",
        "CAST(NULL AS TIMESTAMP) AS at")
    part = F.struct("start", "end", "id", "at")
    none = F.lit(None)
    begun = payments.select("merchant_id", "start", part.alias("payment"), none.alias("payout")).unionByName(
        covers.unionByName(uncovered).select("merchant_id", "start", none.alias("payment"), part.alias("payout")))
    begun = begun.groupBy("merchant_id", F.expr(f"start DIV {STRETCH_CENTS}").alias("stretch"), "start").agg(
        F.max("payment").alias("payment"), F.max("payout").alias("payout"))
    before = Window.partitionBy("merchant_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = begun.groupBy("merchant_id", "stretch").agg(F.max("payment").alias("p"), F.max("payout").alias("y")).select(
        "merchant_id", "stretch", F.max("p").over(before).alias("old_payment"), F.max("y").over(before).alias("old_payout"))
    inside = Window.partitionBy("merchant_id", "stretch").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    return (begun.withColumns({c: F.max(c).over(inside) for c in ("payment", "payout")})
            .join(carried, ["merchant_id", "stretch"])
            .select("merchant_id", "start", F.coalesce("payment", "old_payment").alias("payment"),
                    F.coalesce("payout", "old_payout").alias("payout"))
            .where("payment.end > start")
            .selectExpr("merchant_id", "payment.id AS txn_id", "payout.id AS payout_id", "payout.at AS paid_at",
                        "CAST((least(payment.end, payout.end) - start) * 0.01BD AS DECIMAL(18,2)) AS allocated_amount"))


def expected_disputes(transactions: DataFrame, orders: DataFrame, disputes: DataFrame, as_of: str) -> DataFrame:
    """Disputed amounts still to come per merchant, on payments made before ``as_of``.

    All inputs hold one current row per id.  Past disputes give the share of all payments that is
    disputed so many days later; a payment expects the shares of the days it has yet to reach.
    Shares are worked out over days, of which there are few however many payments there are.
    """
    day = f"DATE '{as_of}'"
    payments = stored(transactions.where(f"NOT is_declined AND transaction_date < {day}").join(
        orders.select("order_id", "merchant_id"), "order_id").selectExpr(
        "txn_id", "merchant_id", "transaction_date", f"datediff({day}, transaction_date) AS age",
        "transaction_amount AS amount"), "accepted-payments")
    known = stored(disputes.where(f"dispute_opened_at < {day}").select("txn_id", "dispute_opened_at", "dispute_amount").join(
        payments, "txn_id").groupBy("merchant_id", F.expr(
            "greatest(datediff(to_date(dispute_opened_at), transaction_date), 0) AS age")).agg(
        F.sum("dispute_amount").alias("disputed")), "known-disputes")
    aged = stored(payments.groupBy("merchant_id", "age").agg(F.count("*").alias("payments"), F.sum("amount").alias("amount")),
                  "payments-by-age")
    days = aged.selectExpr("age", "amount", "0BD AS disputed").unionByName(
        known.selectExpr("age", "0BD AS amount", "disputed")).groupBy("age").agg(
        F.sum("amount").alias("amount"), F.sum("disputed").alias("disputed"))
    oldest_first = Window.orderBy(F.desc("age"))
    older = F.sum("amount").over(oldest_first.rowsBetween(Window.unboundedPreceding, -1))
    to_come = days.select("age", F.col("disputed").cast("double").alias("disputed"), older.cast("double").alias("older")).select(
        "age", F.sum(F.expr("coalesce(try_divide(disputed, older), 0)")).over(
            oldest_first.rowsBetween(Window.unboundedPreceding, 0)).alias("share"))
    return (aged.join(to_come, "age").groupBy("merchant_id").agg(
        F.sum("payments").alias("payments"), F.expr(f"CAST(sum(amount) AS {SUM28}) AS amount"),
        F.expr("sum(CAST(amount AS DOUBLE) * share) AS expected_amount"))
        .join(known.groupBy("merchant_id").agg(F.sum("disputed").alias("disputed")), "merchant_id", "left")
        .selectExpr("merchant_id", "payments", "amount", f"CAST(coalesce(disputed, 0) AS {SUM28}) AS disputed_amount",
                    "expected_amount"))
