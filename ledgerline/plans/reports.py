"""Operational, finance and risk reports built on the conformed tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import AS_OF
from ..operators import anomalies, finance, fraud_cases, merchant_history as history, reports
from ..operators.current_state import dispute_current_state, latest_instruments, latest_rows
from ..functions.rules import PAYOUT_RULES
from ..operators.conform import conform_payouts
from ..operators.merchants import daily_merchant_summary
from ..sources.feeds import read_feed
from . import layers


def _current_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispute_current_state(layers.silver(spark, data_dir, "disputes", keep=("landed_at",)))


def success_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success and decline rates per order channel and month."""
    return reports.success_rate_by_channel(*layers.silver_set(spark, data_dir, "to"))


def payment_method_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per card brand, wallet and network tier."""
    return reports.payment_method_performance(*layers.silver_set(spark, data_dir, "tpd"))


def payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured transactions against payouts per merchant and day."""
    t = layers.silver(spark, data_dir, "transactions", keep=("state",))
    o, y = layers.silver_set(spark, data_dir, "oy")
    return reports.payout_reconciliation(t, o, y)


def dispute_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly dispute counts, amounts and outcomes per category."""
    return reports.dispute_trends(_current_disputes(spark, data_dir))


def dispute_sla_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open disputes per merchant and service-level band."""
    t, o = layers.silver_set(spark, data_dir, "to")
    return reports.dispute_sla_backlog(_current_disputes(spark, data_dir), t, o, AS_OF)


def merchant_dispute_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly chargeback ratio per merchant with its level."""
    t, o = layers.silver_set(spark, data_dir, "to")
    return reports.merchant_dispute_ratio(_current_disputes(spark, data_dir), t, o)


def decline_reasons_by_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decline reason mix per processor and 3-D Secure status."""
    return reports.decline_reasons_by_processor(layers.silver(spark, data_dir, "transactions"))


def order_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment attempts per order: tries, declined tries, paid, retry span."""
    return reports.order_retries(*layers.silver_set(spark, data_dir, "to"))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and success by weekday and hour."""
    return reports.hourly_volume(layers.silver(spark, data_dir, "transactions"))


def currency_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily processed volume per currency."""
    return reports.currency_daily_totals(layers.silver(spark, data_dir, "transactions"))


def merchant_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by country, category and merchant with subtotals."""
    t, o, m = layers.silver_set(spark, data_dir, "tom")
    return reports.merchant_monthly_rollup(daily_merchant_summary(t, o), m)


def top_merchants_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with the most successful volume per country."""
    return reports.top_merchants_by_country(*layers.silver_set(spark, data_dir, "tom"))


def bin_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decline, authentication and fraud-dispute rates per card BIN."""
    return reports.bin_risk_summary(layers.risk_view(spark, data_dir))


def card_expiry_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recently used active cards that are expired or expire soon."""
    instruments = latest_instruments(
        layers.silver(spark, data_dir, "payments", keep=("landed_at", "source_file")))
    return reports.card_expiry_exposure(instruments, layers.silver(spark, data_dir, "transactions"),
                                        AS_OF)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of customers by first-transaction month."""
    return reports.customer_cohorts(*layers.silver_set(spark, data_dir, "to"))


def merchant_fee_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee revenue, network cost and margin per pricing tier and month."""
    return reports.merchant_fee_margin(*layers.silver_set(spark, data_dir, "tom"))


def refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded share and amount of each merchant's monthly transactions."""
    return reports.refund_rates(*layers.silver_set(spark, data_dir, "to"))


def dispute_liability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispute counts and amounts by liability party and outcome per merchant-month."""
    t, o = layers.silver_set(spark, data_dir, "to")
    disputes = layers.silver(spark, data_dir, "disputes", keep=("landed_at",))
    return reports.dispute_liability_summary(disputes, t, o)


def settlement_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open payouts by age band, merchant and currency, to chase delayed settlements."""
    checked = conform_payouts(read_feed(spark, data_dir, "payouts"), keep=("landed_at",), enforce=False)
    rules = " AND ".join(f"({r.sql})" for r in PAYOUT_RULES if r.name != "valid_paid_at")
    return reports.settlement_ageing(checked.where(rules), AS_OF)


def _current_rows(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The latest landed valid row of each id."""
    return latest_rows(layers.silver(spark, data_dir, entity, keep=("landed_at",)), f"{entity[:-1]}_id", "landed_at")


def _current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid row of each transaction with the latest state, however late an earlier one landed."""
    rows = layers.silver(spark, data_dir, "transactions", keep=("landed_at", "state"))
    return latest_rows(rows.withColumn("state", F.col("state.timestamp")), "txn_id", "state", "landed_at")


def unapproved_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments processed while the merchant's business verification was not approved."""
    merchants = layers.silver(spark, data_dir, "merchants", keep=("landed_at", "source_file"))
    return history.unapproved_processing(_current_transactions(spark, data_dir), _current_rows(spark, data_dir, "orders"),
                                         history.merchant_versions(history.merchant_sightings(merchants)))


def merchant_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance owed to each merchant, day by day, with the reserves still held."""
    return finance.merchant_balances(_current_transactions(spark, data_dir), *(
        _current_rows(spark, data_dir, e) for e in ("orders", "payouts")))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant days whose revenue changed after it was first published."""
    return finance.revenue_restatements(*(
        layers.silver(spark, data_dir, e, keep=("landed_at",)) for e in ("transactions", "orders")))


def dispute_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier undisputed payments by the customer of each open fraud dispute to the same merchant."""
    return fraud_cases.dispute_evidence(_current_disputes(spark, data_dir), *layers.silver_set(spark, data_dir, "dto"))


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud that each risk-score threshold would have caught, and good payments it would have held up."""
    return fraud_cases.risk_score_backtest(layers.risk_monitoring_table(spark, data_dir))


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants where cards later hit by fraud had been used more often than elsewhere."""
    return fraud_cases.compromised_merchants(*layers.silver_set(spark, data_dir, "tod"))


def merchant_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a merchant's payments or declines depart sharply from its own recent past."""
    return anomalies.merchant_anomalies(*layers.silver_set(spark, data_dir, "to"), AS_OF)


def settlement_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payouts that settled each captured payment, and the parts that none has settled yet."""
    return finance.settlement_allocation(_current_transactions(spark, data_dir), *(
        _current_rows(spark, data_dir, e) for e in ("orders", "payouts")))


def expected_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputed amounts still to come on each merchant's payments, to size reserves."""
    return finance.expected_disputes(_current_transactions(spark, data_dir), _current_rows(spark, data_dir, "orders"),
                                     _current_disputes(spark, data_dir), AS_OF)
