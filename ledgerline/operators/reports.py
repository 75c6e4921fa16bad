"""Operational and finance reports over conformed tables and joined views.

Where a report counts *distinct* transactions under several conditions, it
first reduces to one row per (group, transaction) and then counts rows; two
plain aggregations replace a multi-column ``count(DISTINCT ...)`` that Spark
would plan as an ``Expand`` copying every row once per distinct column.
Rankings and shares are computed after aggregation, on small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import as_of_date, band_from, band_upto, count_of, pct, pct_of_amounts
from ..sources.tables import stored
from .joins import select_as

PCT10 = "DECIMAL(10,2)"
SUM28 = "DECIMAL(28,2)"


def _with_orders(t: DataFrame, o: DataFrame, t_cols: list[str], o_cols: list[str]) -> DataFrame:
    """Transactions inner-joined to their orders, pruned to the given columns."""
    tx = select_as(t, "t", list(dict.fromkeys(["order_id", *t_cols])))
    od = select_as(o, "o", list(dict.fromkeys(["order_id", *o_cols])))
    return tx.join(od, F.expr("t.order_id = o.order_id"), "inner").selectExpr(
        *[f"t.{c} AS {c}" for c in t_cols if c != "order_id"], "t.order_id AS order_id",
        *[f"o.{c} AS {c}" for c in o_cols if c != "order_id"])


def success_rate_by_channel(t: DataFrame, o: DataFrame) -> DataFrame:
    """Authorisation success and decline rates per order channel and month."""
    j = _with_orders(t, o, ["transaction_date", "is_successful", "is_declined", "is_failed",
                            "transaction_amount"], ["order_channel"])
    return (j.groupBy(F.expr("order_channel"), F.expr("trunc(transaction_date, 'month') AS month"))
            .agg(F.expr("count(1) AS attempts"),
                 F.expr(f"{count_of('is_successful')} AS successful"),
                 F.expr(f"{count_of('is_declined')} AS declined"),
                 F.expr(f"{count_of('is_failed')} AS failed"),
                 F.expr(f"{pct(count_of('is_successful'), 'count(1)', cast_to=PCT10)} AS success_rate_pct"),
                 F.expr(f"{pct(count_of('is_declined'), 'count(1)', cast_to=PCT10)} AS decline_rate_pct"),
                 F.expr("CAST(coalesce(sum(CASE WHEN is_successful THEN transaction_amount END), 0)"
                        f" AS {SUM28}) AS gross_amount")))


def payment_method_performance(t: DataFrame, p: DataFrame, d: DataFrame) -> DataFrame:
    """Outcomes per (card brand, wallet, network tier), counting each transaction once."""
    tx = select_as(t, "t", ["txn_id", "payment_id", "is_successful", "is_3ds_authenticated",
                            "transaction_amount", "effective_fee_rate_pct"])
    pm = select_as(p, "p", ["payment_id", "card_brand", "wallet_type", "card_network_tier"])
    ds = select_as(d, "d", ["txn_id", "dispute_id"])
    joined = (tx.join(pm, F.expr("t.payment_id = p.payment_id"), "inner")
              .join(ds, F.expr("t.txn_id = d.txn_id"), "left"))
    per_txn = (joined.groupBy(F.expr("p.card_brand AS card_brand"),
                              F.expr("p.wallet_type AS wallet_type"),
                              F.expr("p.card_network_tier AS card_network_tier"),
                              F.expr("t.txn_id AS txn_id"))
               .agg(F.expr("bool_or(t.is_successful) AS successful"),
                    F.expr("bool_or(t.is_3ds_authenticated) AS authenticated"),
                    F.expr("max(t.transaction_amount) AS amount"),
                    F.expr("max(t.effective_fee_rate_pct) AS fee_rate"),
                    F.expr("bool_or(d.dispute_id IS NOT NULL) AS disputed")))
    return (per_txn.groupBy("card_brand", "wallet_type", "card_network_tier")
            .agg(F.expr("count(1) AS transactions"),
                 F.expr("CAST(count_if(successful) AS BIGINT) AS successful"),
                 F.expr(f"{pct('count_if(successful)', 'count(1)', cast_to=PCT10)} AS success_rate_pct"),
                 F.expr(f"{pct('count_if(authenticated)', 'count(1)', cast_to=PCT10)} AS authenticated_pct"),
                 F.expr(f"CAST(sum(amount) AS {SUM28}) AS total_amount"),
                 F.expr("CAST(round(avg(fee_rate), 4) AS DECIMAL(12,4)) AS avg_fee_rate_pct"),
                 F.expr("CAST(count_if(disputed) AS BIGINT) AS disputed")))


def payout_reconciliation(t: DataFrame, o: DataFrame, y: DataFrame) -> DataFrame:
    """Captured transaction amounts and fees against payouts per merchant and day.

    ``t`` must carry the raw ``state`` struct: a transaction is captured when
    its raw state is completed, closed or settled.  Each captured transaction
    counts once.  The two sides are pre-aggregated per (merchant, day) and
    then full-outer joined, so the join sees one row per side and key.
    """
    captured_rows = _with_orders(
        t.where("state.state_name IN ('completed', 'closed', 'settled')"), o,
        ["txn_id", "transaction_date", "transaction_amount", "fees_total_amount"], ["merchant_id"])
    per_txn = (captured_rows.groupBy("merchant_id", "transaction_date", "txn_id")
               .agg(F.expr("max(transaction_amount) AS amount"),
                    F.expr("max(fees_total_amount) AS fees")))
    captured = (per_txn.groupBy("merchant_id", F.expr("transaction_date AS day"))
                .agg(F.expr("sum(amount) AS captured_amount"), F.expr("sum(fees) AS captured_fees"),
                     F.expr("count(1) AS captured_txns"))).alias("c")
    paid = (y.groupBy("merchant_id", F.expr("payout_batch_date AS day"))
            .agg(F.expr("count(1) AS payouts"), F.expr("sum(gross_amount) AS paid_gross"),
                 F.expr("sum(net_amount) AS paid_net"))).alias("y")
    joined = captured.join(paid, F.expr("c.merchant_id = y.merchant_id AND c.day = y.day"),
                           "full_outer")
    sides = joined.selectExpr(
        "coalesce(c.merchant_id, y.merchant_id) AS merchant_id", "coalesce(c.day, y.day) AS day",
        f"CAST(coalesce(c.captured_amount, 0) AS {SUM28}) AS captured_amount",
        f"CAST(coalesce(c.captured_fees, 0) AS {SUM28}) AS captured_fees",
        "CAST(coalesce(y.payouts, 0) AS BIGINT) AS payouts",
        f"CAST(coalesce(y.paid_gross, 0) AS {SUM28}) AS paid_gross",
        f"CAST(coalesce(y.paid_net, 0) AS {SUM28}) AS paid_net",
        "coalesce(c.captured_txns, 0) AS captured_txns")
    return sides.selectExpr(
        "merchant_id", "day", "captured_amount", "captured_fees", "payouts", "paid_gross",
        "paid_net", f"CAST(paid_gross - captured_amount AS {SUM28}) AS gap",
        "CASE WHEN payouts = 0 THEN 'no_payout' WHEN captured_txns = 0 THEN 'no_transactions' "
        "WHEN abs(paid_gross - captured_amount) <= 0.01 * captured_amount THEN 'balanced' "
        "ELSE 'mismatch' END AS status")


def dispute_trends(current: DataFrame) -> DataFrame:
    """Weekly dispute counts, amounts and outcomes per category (Monday weeks)."""
    won = count_of("dispute_status = 'won'")
    lost = count_of("dispute_status = 'lost'")
    escalated = count_of("dispute_stage IN ('pre_arbitration', 'arbitration')")
    return (current.groupBy(F.expr("trunc(to_date(dispute_opened_at), 'week') AS week"),
                            "dispute_category")
            .agg(F.expr("count(1) AS disputes"),
                 F.expr(f"CAST(sum(dispute_amount) AS {SUM28}) AS amount"),
                 F.expr(f"{won} AS won"),
                 F.expr(f"{lost} AS lost"),
                 F.expr(f"{count_of('NOT is_dispute_closed')} AS still_open"),
                 F.expr(f"{escalated} AS escalated"),
                 F.expr(f"{pct(won, f'{won} + {lost}', cast_to=PCT10)} AS win_rate_pct")))


# Dispute age in days (inclusive upper bounds) and its service-level band.
SLA_BANDS = ((7, "within_sla"), (30, "approaching_sla"), (60, "sla_warning"))


def _disputed_merchants(disputes: DataFrame, t: DataFrame, o: DataFrame) -> DataFrame:
    """Distinct (txn_id, merchant_id) pairs of disputed transactions, through their order.

    The few disputed transactions are picked before the join to orders.
    """
    disputed = t.select("txn_id", "order_id").join(disputes.select("txn_id"), "txn_id", "left_semi")
    return _with_orders(disputed, o, ["txn_id"], ["merchant_id"]).distinct()


def dispute_sla_backlog(current: DataFrame, t: DataFrame, o: DataFrame,
                        as_of: str | None) -> DataFrame:
    """Open disputes per merchant and service-level band with amounts at stake."""
    age = f"datediff({as_of_date(as_of)}, to_date(d.dispute_opened_at))"
    open_disputes = current.where("NOT is_dispute_closed")
    owners = _disputed_merchants(open_disputes, t, o).alias("x")
    joined = open_disputes.alias("d").join(owners, F.expr("d.txn_id = x.txn_id"), "inner").selectExpr(
        "x.merchant_id AS merchant_id", "d.dispute_amount AS dispute_amount", f"{age} AS age")
    return (joined.groupBy("merchant_id",
                           F.expr(f"{band_upto('age', SLA_BANDS, 'sla_breached')} AS sla_status"))
            .agg(F.expr("count(1) AS open_disputes"),
                 F.expr(f"CAST(sum(dispute_amount) AS {SUM28}) AS amount_at_stake"),
                 F.expr("CAST(max(age) AS INT) AS oldest_age_days")))


# Monthly chargeback ratio levels (percent of successful transactions).
DISPUTE_RATIO_LEVELS = ((1.5, "excessive"), (0.9, "elevated"))


def merchant_dispute_ratio(current: DataFrame, t: DataFrame, o: DataFrame) -> DataFrame:
    """Disputed over successful transactions per merchant and transaction month."""
    successful = (_with_orders(t.where("is_successful"), o, ["txn_id", "transaction_date"],
                               ["merchant_id"])
                  .selectExpr("merchant_id", "trunc(transaction_date, 'month') AS month", "txn_id")
                  .distinct().alias("s"))
    disputed = current.select("txn_id").distinct().alias("d")
    joined = successful.join(disputed, F.expr("s.txn_id = d.txn_id"), "left")
    counted = (joined.groupBy(F.expr("s.merchant_id AS merchant_id"), F.expr("s.month AS month"))
               .agg(F.expr("count(1) AS successful"),
                    F.expr("CAST(count_if(d.txn_id IS NOT NULL) AS BIGINT) AS disputed")))
    ratio = pct("disputed", "successful", cast_to=PCT10)
    return counted.selectExpr(
        "merchant_id", "month", "successful", "disputed", f"{ratio} AS ratio_pct",
        f"{band_from(ratio, DISPUTE_RATIO_LEVELS, 'normal')} AS level")


def decline_reasons_by_processor(t: DataFrame) -> DataFrame:
    """Decline reason mix per processor and 3-D Secure status.

    The share divides by all declined rows of the processor, computed over
    the already aggregated result (a few rows per processor).
    """
    counts = (t.where("is_declined")
              .groupBy("processor_name", "three_ds_status", "response_code_description")
              .agg(F.expr("count(1) AS declines")))
    return counts.selectExpr(
        "processor_name", "three_ds_status", "response_code_description", "declines",
        pct("declines", "sum(declines) OVER (PARTITION BY processor_name)", cast_to=PCT10)
        + " AS share_pct")


def order_retries(t: DataFrame, o: DataFrame) -> DataFrame:
    """Payment attempts per order: tries, declined tries, paid, retry span."""
    j = _with_orders(t, o, ["txn_id", "is_declined", "is_successful",
                            "transaction_authorized_at"], ["merchant_id"])
    per_attempt = (j.groupBy("order_id", "txn_id")
                   .agg(F.expr("min(merchant_id) AS merchant_id"),
                        F.expr("bool_or(is_declined) AS declined"),
                        F.expr("bool_or(is_successful) AS successful"),
                        F.expr("min(transaction_authorized_at) AS first_at"),
                        F.expr("max(transaction_authorized_at) AS last_at")))
    return (per_attempt.groupBy("order_id")
            .agg(F.expr("min(merchant_id) AS merchant_id"),
                 F.expr("count(1) AS attempts"),
                 F.expr("CAST(count_if(declined) AS BIGINT) AS declined_attempts"),
                 F.expr("bool_or(successful) AS paid"),
                 F.expr("min(first_at) AS first_attempt_at"),
                 F.expr("max(last_at) AS last_attempt_at"))
            .selectExpr("*", "(unix_micros(last_attempt_at) - unix_micros(first_attempt_at))"
                             " DIV 1000000 AS retry_seconds"))


def hourly_volume(t: DataFrame) -> DataFrame:
    """Volume and success by weekday (Sunday = 1) and UTC hour."""
    return (t.groupBy("transaction_day_of_week", "transaction_hour")
            .agg(F.expr("count(1) AS attempts"),
                 F.expr(f"{count_of('is_successful')} AS successful"),
                 F.expr(f"CAST(sum(transaction_amount) AS {SUM28}) AS amount"),
                 F.expr("CAST(round(try_divide(sum(transaction_amount), count(1)), 2)"
                        " AS DECIMAL(22,2)) AS avg_amount")))


def currency_daily_totals(t: DataFrame) -> DataFrame:
    """Daily processed volume per currency, never added across currencies."""
    def successful_sum(c: str) -> str:
        return f"CAST(coalesce(sum(CASE WHEN is_successful THEN {c} END), 0) AS {SUM28})"
    return (t.groupBy("transaction_date", "transaction_currency")
            .agg(F.expr("count(1) AS attempts"),
                 F.expr(f"{count_of('is_successful')} AS successful"),
                 F.expr(successful_sum("transaction_amount") + " AS gross"),
                 F.expr(successful_sum("fees_total_amount") + " AS fees"),
                 F.expr(successful_sum("net_amount") + " AS net")))


def merchant_monthly_rollup(daily: DataFrame, m: DataFrame) -> DataFrame:
    """Monthly revenue rolled up by country, category and merchant.

    ``daily`` is the daily merchant summary.  A merchant with several records
    takes its greatest country and category.  One ``rollup`` produces the
    merchant, category, country and month levels in a single aggregation; the
    grand total is left out.
    """
    profile = m.groupBy("merchant_id").agg(F.expr("max(country_code) AS merchant_country"),
                                           F.expr("max(mcc_category) AS mcc_category"))
    days = daily.join(profile, "merchant_id").selectExpr(
        "trunc(transaction_date, 'month') AS month", "merchant_country", "mcc_category",
        "merchant_id", "daily_gross_revenue AS gross", "daily_net_revenue AS net",
        "daily_transaction_count AS transactions")
    rolled = (days.rollup("month", "merchant_country", "mcc_category", "merchant_id")
              .agg(F.expr("grouping_id() AS gid"),
                   F.expr(f"CAST(sum(gross) AS {SUM28}) AS gross"),
                   F.expr(f"CAST(sum(net) AS {SUM28}) AS net"),
                   F.expr("CAST(sum(transactions) AS BIGINT) AS transactions"),
                   F.expr("count(1) AS active_days")))
    level = ("CASE gid WHEN 0 THEN 'merchant' WHEN 1 THEN 'category' WHEN 3 THEN 'country' "
             "WHEN 7 THEN 'month' END")
    return (rolled.where("gid IN (0, 1, 3, 7)")
            .selectExpr(f"{level} AS level", "month", "merchant_country", "mcc_category",
                        "merchant_id", "gross", "net", "transactions", "active_days"))


def top_merchants_by_country(t: DataFrame, o: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the most successful volume per country (ties by id)."""
    per_txn = (_with_orders(t.where("is_successful"), o, ["txn_id", "transaction_amount"],
                            ["merchant_id"])
               .groupBy("merchant_id", "txn_id").agg(F.expr("max(transaction_amount) AS amount")))
    per_merchant = (per_txn.groupBy("merchant_id")
                    .agg(F.expr(f"CAST(sum(amount) AS {SUM28}) AS volume"),
                         F.expr("count(1) AS transactions")).alias("v"))
    profile = (m.groupBy("merchant_id")
               .agg(F.expr("max(country_code) AS merchant_country"),
                    F.expr("max(legal_name) AS merchant_legal_name")).alias("m"))
    ranked = per_merchant.join(profile, F.expr("v.merchant_id = m.merchant_id"), "inner").selectExpr(
        "m.merchant_country AS merchant_country", "v.merchant_id AS merchant_id",
        "m.merchant_legal_name AS merchant_legal_name", "v.volume AS volume",
        "v.transactions AS transactions",
        "CAST(row_number() OVER (PARTITION BY m.merchant_country "
        "ORDER BY v.volume DESC, v.merchant_id ASC) AS INT) AS rank")
    return ranked.where(f"rank <= {int(k)}").select(
        "merchant_country", "rank", "merchant_id", "merchant_legal_name", "volume", "transactions")


def bin_risk_summary(risk_view: DataFrame) -> DataFrame:
    """Decline, authentication and fraud-dispute rates per card BIN."""
    per_txn = (risk_view.groupBy("card_bin", "txn_id")
               .agg(F.expr("min(payment_id) AS payment_id"),
                    F.expr("bool_or(is_declined) AS declined"),
                    F.expr("bool_or(NOT is_3ds_authenticated) AS unauthenticated"),
                    F.expr("bool_or(coalesce(is_fraud_dispute, false)) AS fraud_disputed")))
    return (per_txn.groupBy("card_bin")
            .agg(F.expr("count(1) AS transactions"),
                 F.expr("count(DISTINCT payment_id) AS instruments"),
                 F.expr("CAST(count_if(declined) AS BIGINT) AS declined"),
                 F.expr("CAST(count_if(unauthenticated) AS BIGINT) AS unauthenticated"),
                 F.expr("CAST(count_if(fraud_disputed) AS BIGINT) AS fraud_disputed"),
                 F.expr(pct("count_if(declined)", "count(1)", cast_to=PCT10) + " AS decline_rate_pct"),
                 F.expr(pct("count_if(fraud_disputed)", "count(1)", cast_to=PCT10)
                        + " AS fraud_rate_pct")))


def card_expiry_exposure(instruments: DataFrame, t: DataFrame, as_of: str | None,
                         horizon: str = "2025-10-01", window_days: int = 90) -> DataFrame:
    """Active cards used in the trailing window that are expired or expire before ``horizon``.

    ``instruments`` is one row per payment_id (the latest landed version).
    """
    today = as_of_date(as_of)
    recent = (t.where(f"datediff({today}, transaction_date) BETWEEN 0 AND {int(window_days)}")
              .groupBy("payment_id")
              .agg(F.expr("max(transaction_date) AS last_used_date"),
                   F.expr("count(1) AS recent_transactions")).alias("r"))
    expiry = "make_date(CAST(p.card_expiry_year AS INT), CAST(p.card_expiry_month AS INT), 1)"
    status = (f"CASE WHEN {expiry} < {today} THEN 'expired' "
              f"WHEN {expiry} < DATE '{horizon}' THEN 'expiring' END")
    cards = instruments.where("is_active").alias("p")
    return (cards.join(recent, F.expr("p.payment_id = r.payment_id"), "inner")
            .selectExpr("p.payment_id AS payment_id", "p.customer_id AS customer_id",
                        "p.card_brand AS card_brand", "p.card_expiry_year AS card_expiry_year",
                        "p.card_expiry_month AS card_expiry_month", f"{status} AS status",
                        "r.last_used_date AS last_used_date",
                        "r.recent_transactions AS recent_transactions")
            .where("status IS NOT NULL"))


def customer_cohorts(t: DataFrame, o: DataFrame) -> DataFrame:
    """Monthly retention of customers by the month of their first transaction.

    Activity is reduced to distinct (customer, month) and stored, as it is read four times;
    every cohort gets a row for each month up to the last month in the data,
    zero-filled where nobody returned.
    """
    activity = stored(_with_orders(t, o, ["transaction_date"], ["customer_id"])
                      .selectExpr("customer_id", "trunc(transaction_date, 'month') AS month")
                      .distinct(), "customer-months")
    first = activity.groupBy("customer_id").agg(F.expr("min(month) AS cohort_month"))
    a, f = activity.alias("a"), first.alias("f")
    active = (a.join(f, F.expr("a.customer_id = f.customer_id"), "inner")
              .groupBy(F.expr("f.cohort_month AS cohort_month"),
                       F.expr("CAST(months_between(a.month, f.cohort_month) AS INT) AS months_since"))
              .agg(F.expr("count(1) AS active_customers")).alias("n"))
    last_month = activity.select(F.max("month")).scalar()
    sizes = (first.groupBy("cohort_month").agg(F.expr("count(1) AS cohort_size"))
             .withColumn("last_month", last_month))
    grid = sizes.selectExpr(
        "cohort_month", "cohort_size",
        "explode(sequence(0, CAST(months_between(last_month, cohort_month) AS INT))) AS months_since"
    ).alias("g")
    return (grid.join(active, F.expr("g.cohort_month = n.cohort_month AND g.months_since = n.months_since"),
                      "left")
            .selectExpr("g.cohort_month AS cohort_month", "g.months_since AS months_since",
                        "g.cohort_size AS cohort_size",
                        "coalesce(n.active_customers, 0) AS active_customers",
                        pct("coalesce(n.active_customers, 0)", "g.cohort_size", cast_to=PCT10)
                        + " AS retention_pct"))


def merchant_fee_margin(t: DataFrame, o: DataFrame, m: DataFrame) -> DataFrame:
    """Provider fee revenue, network cost and margin by merchant pricing tier and month.

    Successful transactions count once each; fees and volume are added across
    currencies without conversion.  The margin is fees minus network fees.
    """
    per_txn = (_with_orders(t.where("is_successful"), o,
                            ["txn_id", "transaction_date", "transaction_amount",
                             "fees_total_amount", "network_fee_amount"], ["merchant_id"])
               .groupBy("merchant_id", "txn_id")
               .agg(F.expr("max(transaction_date) AS transaction_date"),
                    F.expr("max(transaction_amount) AS amount"),
                    F.expr("max(fees_total_amount) AS fees"),
                    F.expr("max(network_fee_amount) AS network_fees"))).alias("x")
    tiers = m.groupBy("merchant_id").agg(F.expr("max(pricing_tier) AS pricing_tier")).alias("m")
    joined = per_txn.join(tiers, F.expr("x.merchant_id = m.merchant_id"), "inner")
    summed = (joined.groupBy(F.expr("m.pricing_tier AS pricing_tier"),
                             F.expr("trunc(x.transaction_date, 'month') AS month"))
              .agg(F.expr("count(1) AS transactions"),
                   F.expr(f"CAST(sum(x.amount) AS {SUM28}) AS volume"),
                   F.expr(f"CAST(sum(x.fees) AS {SUM28}) AS fees"),
                   F.expr(f"CAST(sum(x.network_fees) AS {SUM28}) AS network_fees")))
    return summed.selectExpr(
        "pricing_tier", "month", "transactions", "volume", "fees", "network_fees",
        f"CAST(fees - network_fees AS {SUM28}) AS margin",
        f"{pct_of_amounts('fees', 'volume', cast_to=PCT10)} AS effective_fee_rate_pct",
        f"{pct_of_amounts('fees - network_fees', 'fees', cast_to=PCT10)} AS margin_pct")


def refund_rates(t: DataFrame, o: DataFrame) -> DataFrame:
    """Share of each merchant's monthly transactions that ended refunded, and the amount."""
    per_txn = (_with_orders(t, o, ["txn_id", "transaction_date", "transaction_amount",
                                   "transaction_state_category"], ["merchant_id"])
               .groupBy("merchant_id", "txn_id")
               .agg(F.expr("max(transaction_date) AS transaction_date"),
                    F.expr("max(transaction_amount) AS amount"),
                    F.expr("bool_or(transaction_state_category = 'refunded') AS refunded")))
    return (per_txn.groupBy("merchant_id", F.expr("trunc(transaction_date, 'month') AS month"))
            .agg(F.expr("count(1) AS transactions"),
                 F.expr("CAST(count_if(refunded) AS BIGINT) AS refunded"),
                 F.expr(f"CAST(coalesce(sum(CASE WHEN refunded THEN amount END), 0) AS {SUM28})"
                        " AS refunded_amount"),
                 F.expr(pct("count_if(refunded)", "count(1)", cast_to=PCT10)
                        + " AS refund_rate_pct")))


def dispute_liability_summary(disputes: DataFrame, t: DataFrame, o: DataFrame) -> DataFrame:
    """Dispute counts and amounts by liability party and outcome per merchant and month.

    ``disputes`` are conformed rows with ``landed_at``; each dispute counts
    once, in its latest version (latest landing, then highest severity, then
    greatest status), in the month it was opened, under the merchant of its
    transaction's order.  ``lost_amount`` sizes the chargeback losses.
    """
    latest = (disputes.groupBy("dispute_id")
              .agg(F.expr("max_by(struct(txn_id, liability_party, dispute_status, dispute_amount, "
                          "dispute_opened_at, is_dispute_closed), "
                          "struct(landed_at, stage_severity_level, dispute_status)) AS r"))
              .selectExpr("r.*").alias("d"))
    owners = _disputed_merchants(disputes, t, o).alias("x")
    joined = latest.join(owners, F.expr("d.txn_id = x.txn_id"), "inner")
    won = count_of("d.dispute_status = 'won'")
    lost = count_of("d.dispute_status = 'lost'")
    return (joined.groupBy(F.expr("x.merchant_id AS merchant_id"),
                           F.expr("trunc(to_date(d.dispute_opened_at), 'month') AS month"),
                           F.expr("d.liability_party AS liability_party"))
            .agg(F.expr("count(1) AS disputes"),
                 F.expr(f"CAST(sum(d.dispute_amount) AS {SUM28}) AS amount"),
                 F.expr(f"{won} AS won"),
                 F.expr(f"{lost} AS lost"),
                 F.expr(f"{count_of('NOT d.is_dispute_closed')} AS still_open"),
                 F.expr("CAST(coalesce(sum(CASE WHEN d.dispute_status = 'lost' "
                        f"THEN d.dispute_amount END), 0) AS {SUM28}) AS lost_amount")))


def settlement_ageing(payouts: DataFrame, as_of: str) -> DataFrame:
    """Payouts still pending or in transit, by age band per merchant and currency.

    ``payouts`` are conformed rows with ``landed_at``, including those without a payment
    time, which pending payouts lack.  Each payout counts once, in its latest landed version.
    """
    versions = ", ".join(c for c in payouts.columns if c != "landed_at")
    latest = (payouts.groupBy("payout_id").agg(F.expr(f"max(struct(landed_at, {versions})) AS r"))
              .select("r.*").where("payout_status IN ('pending', 'in_transit')")
              .withColumn("age", F.expr(f"datediff(DATE'{as_of}', payout_batch_date)")))
    band = ("CASE WHEN age <= 3 THEN '0-3' WHEN age <= 7 THEN '4-7' WHEN age <= 30 THEN '8-30' "
            "WHEN age <= 60 THEN '31-60' ELSE 'over_60' END")
    return latest.groupBy("merchant_id", "payout_currency", F.expr(band).alias("age_band")).agg(
        F.expr("count_if(payout_status = 'pending') AS pending_payouts"),
        F.expr("count_if(payout_status = 'in_transit') AS in_transit_payouts"),
        F.expr(f"CAST(sum(net_amount) AS {SUM28}) AS net_amount"),
        F.expr("min(payout_batch_date) AS oldest_batch_date"))
