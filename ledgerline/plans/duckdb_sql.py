"""Independent SQL statements of what several jobs return, for DuckDB.

Each constant is one SQL query over the stored feeds registered as views
under their table names (``order_feed``, ``txn_feed``, ...).  They restate
the conformance and aggregation rules in plain SQL so that tests can compare
the Spark jobs against a second engine.  Columns whose value is the run time
(``_ingested_at``, ``_processed_at``) are left out.

``trim(x, ' ')`` strips ASCII spaces only, like Spark's TRIM.  Spark rounds
DECIMAL results half up, while DuckDB divides decimals in floating point, so
every division here is done in integers:
``round_half_up(a / b, k)`` is ``(2·|a|·10^k + |b|) // (2·|b|)`` units of
10^-k with the sign of a·b.
"""

from __future__ import annotations

AS_OF = "DATE '2025-07-01'"


def _div(num: str, den: str, places: int, type_: str) -> str:
    """SQL for num / den rounded half up to ``places`` decimals, NULL when den is 0."""
    scale = 10 ** places
    unit = "0." + "0" * (places - 1) + "1" if places else "1"
    return (f"TRY_CAST(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST(sign({num}) * sign({den}) * ((2 * abs(CAST({num} AS HUGEINT)) * {scale} "
            f"+ abs(CAST({den} AS HUGEINT))) // (2 * abs(CAST({den} AS HUGEINT)))) "
            f"AS DECIMAL(38,0)) * {unit} END AS {type_})")


def _money(cents: str) -> str:
    return f"TRY_CAST({cents} * 0.01 AS DECIMAL(18,2))"


def _flag(cond: str) -> str:
    return f"coalesce({cond}, false)"


CONFORMED_ORDERS_SQL = f"""
SELECT
  trim(order_id, ' ') AS order_id, trim(merchant_id, ' ') AS merchant_id, trim(customer_id, ' ') AS customer_id,
  currency AS order_currency, subtotal_cents, tax_cents, tip_cents, total_amount_cents,
  {_money('subtotal_cents')} AS subtotal_amount, {_money('tax_cents')} AS tax_amount,
  {_money('tip_cents')} AS tip_amount, {_money('total_amount_cents')} AS total_amount,
  {_div('tax_cents', 'subtotal_cents', 4, 'DECIMAL(8,4)')} AS tax_rate,
  {_div('tip_cents', 'subtotal_cents', 4, 'DECIMAL(8,4)')} AS tip_rate,
  lower(channel) AS order_channel,
  {_flag("lower(channel) = 'ecommerce'")} AS is_ecommerce_order,
  {_flag('tip_cents > 0')} AS has_tip,
  {_flag('total_amount_cents >= 10000')} AS is_high_value_order,
  CASE WHEN total_amount_cents < 2000 THEN 'small' WHEN total_amount_cents < 5000 THEN 'medium'
       WHEN total_amount_cents < 10000 THEN 'large' ELSE 'extra_large' END AS order_size_category,
  created_at AS order_created_at, CAST(created_at AS DATE) AS order_date,
  CAST(hour(created_at) AS INTEGER) AS order_hour,
  CAST(dayofweek(created_at) + 1 AS INTEGER) AS order_day_of_week
FROM order_feed
WHERE trim(order_id, ' ') IS NOT NULL AND trim(merchant_id, ' ') IS NOT NULL
  AND trim(customer_id, ' ') IS NOT NULL AND currency IN ('USD', 'GBP', 'CAD', 'AUD')
  AND total_amount_cents > 0
  AND abs(total_amount_cents - (subtotal_cents + tax_cents + tip_cents)) <= 2
  AND created_at IS NOT NULL AND lower(channel) IN ('ecommerce', 'pos', 'mobile', 'ivr')
"""

CONFORMED_TRANSACTIONS_SQL = f"""
SELECT
  trim(txn_id, ' ') AS txn_id, trim(order_id, ' ') AS order_id, trim(payment_id, ' ') AS payment_id,
  currency AS transaction_currency, amount_cents, {_money('amount_cents')} AS transaction_amount,
  lower(state.state_name) AS transaction_state,
  strftime(to_timestamp(CAST(trunc(state.timestamp / 1000) AS BIGINT)) AT TIME ZONE 'UTC',
           '%Y-%m-%d %H:%M:%S') AS state_timestamp,
  CASE WHEN state.state_name IN ('completed', 'closed') THEN 'terminal_success'
       WHEN state.state_name IN ('failed', 'cancelled') THEN 'terminal_failure'
       WHEN state.state_name IN ('disputed', 'under_review', 'chargeback') THEN 'disputed'
       WHEN state.state_name IN ('refunded', 'refund_pending') THEN 'refunded'
       ELSE 'in_progress' END AS transaction_state_category,
  trim(response_code, ' ') AS response_code,
  CASE response_code WHEN '00' THEN 'approved' WHEN '05' THEN 'do_not_honor'
       WHEN '51' THEN 'insufficient_funds' WHEN '54' THEN 'expired_card'
       WHEN '61' THEN 'exceeds_limit' WHEN '65' THEN 'activity_limit'
       ELSE 'other_decline' END AS response_code_description,
  lower(three_ds) AS three_ds_status,
  {_flag("three_ds IN ('frictionless', 'challenge')")} AS is_3ds_authenticated,
  fees_total_cents, {_money('fees_total_cents')} AS fees_total_amount,
  network_fee_cents, {_money('network_fee_cents')} AS network_fee_amount,
  {_div('fees_total_cents * 100', 'amount_cents', 4, 'DECIMAL(8,4)')} AS effective_fee_rate_pct,
  amount_cents - fees_total_cents AS net_amount_cents,
  {_money('(amount_cents - fees_total_cents)')} AS net_amount,
  lower(processor_name) AS processor_name,
  {_flag("state.state_name IN ('completed', 'closed')")} AS is_successful,
  {_flag("state.state_name IN ('declined', 'failed')")} AS is_failed,
  {_flag("state.state_name IN ('disputed', 'under_review', 'chargeback')")} AS is_disputed,
  {_flag("response_code <> '00'")} AS is_declined,
  authorized_at AS transaction_authorized_at, CAST(authorized_at AS DATE) AS transaction_date,
  CAST(hour(authorized_at) AS INTEGER) AS transaction_hour,
  CAST(dayofweek(authorized_at) + 1 AS INTEGER) AS transaction_day_of_week
FROM txn_feed
WHERE trim(txn_id, ' ') IS NOT NULL AND trim(order_id, ' ') IS NOT NULL AND trim(payment_id, ' ') IS NOT NULL
  AND amount_cents > 0 AND currency IN ('USD', 'GBP', 'CAD', 'AUD')
  AND lower(state.state_name) IS NOT NULL AND trim(response_code, ' ') IS NOT NULL
  AND authorized_at IS NOT NULL
  AND lower(processor_name) IN ('mastercard_network', 'discover_network', 'visa_network',
                                'amex_network')
  AND lower(three_ds) IN ('not_supported', 'attempted', 'frictionless', 'challenge')
"""

CONFORMED_MERCHANTS_SQL = """
SELECT
  trim(merchant_id, ' ') AS merchant_id, trim(legal_name, ' ') AS legal_name,
  mcc AS merchant_category_code, upper(country) AS country_code,
  lower(kyb_status) AS kyb_status, lower(pricing_tier) AS pricing_tier,
  lower(risk_level) AS risk_level,
  coalesce(lower(kyb_status) = 'approved', false) AS is_kyb_approved,
  coalesce(lower(risk_level) IN ('high', 'critical'), false) AS is_high_risk,
  coalesce(lower(pricing_tier) = 'enterprise', false) AS is_enterprise,
  CASE WHEN mcc BETWEEN '5411' AND '5499' THEN 'grocery'
       WHEN mcc BETWEEN '5811' AND '5814' THEN 'food_and_beverage'
       WHEN mcc BETWEEN '5541' AND '5542' THEN 'fuel'
       WHEN mcc = '5912' THEN 'pharmacy'
       WHEN mcc BETWEEN '5200' AND '5261' THEN 'home_improvement'
       WHEN mcc BETWEEN '5600' AND '5699' THEN 'apparel'
       WHEN mcc BETWEEN '7011' AND '7033' THEN 'lodging'
       WHEN mcc BETWEEN '4511' AND '4599' THEN 'travel'
       ELSE 'other' END AS mcc_category,
  created_at AS merchant_created_at
FROM merchant_feed
WHERE trim(merchant_id, ' ') IS NOT NULL AND trim(legal_name, ' ') IS NOT NULL
  AND length(trim(legal_name, ' ')) > 0
  AND length(mcc) = 4 AND regexp_full_match(mcc, '[0-9]{4}')
  AND upper(country) IN ('US', 'GB', 'CA', 'AU')
  AND lower(kyb_status) IN ('pending', 'approved', 'rejected', 'review')
  AND lower(pricing_tier) IN ('standard', 'premium', 'enterprise')
  AND lower(risk_level) IN ('low', 'medium', 'high', 'critical')
  AND created_at IS NOT NULL
"""

CONFORMED_CUSTOMERS_SQL = f"""
SELECT
  trim(customer_id, ' ') AS customer_id, lower(email_hash) AS email_hash,
  lower(phone_hash) AS phone_hash, lower(customer_type) AS customer_type,
  coalesce(lower(customer_type) = 'vip', false) AS is_vip_customer,
  coalesce(lower(customer_type) = 'flagged', false) AS is_flagged_customer,
  CAST({AS_OF} - CAST(created_at AS DATE) AS INTEGER) AS customer_tenure_days,
  created_at AS customer_created_at
FROM customer_feed
WHERE trim(customer_id, ' ') IS NOT NULL
  AND lower(email_hash) LIKE 'hash_%' AND lower(phone_hash) LIKE 'hash_%'
  AND lower(customer_type) IN ('regular', 'vip', 'flagged')
  AND created_at IS NOT NULL
"""

CONFORMED_PAYMENTS_SQL = f"""
SELECT
  trim(payment_id, ' ') AS payment_id, trim(customer_id, ' ') AS customer_id,
  lower(brand) AS card_brand, bin AS card_bin, '****-' || last4 AS card_last4_masked,
  last4 AS card_last4, expiry_month AS card_expiry_month, expiry_year AS card_expiry_year,
  CASE WHEN wallet_type IS NULL THEN 'card_only' ELSE lower(wallet_type) END AS wallet_type,
  lower(status) AS payment_status,
  coalesce(lower(status) = 'active', false) AS is_active,
  wallet_type IS NOT NULL AS is_wallet_payment,
  coalesce(CASE WHEN expiry_month BETWEEN 1 AND 12
                THEN make_date(expiry_year, expiry_month, 1) END < {AS_OF}, false) AS is_expired,
  CASE WHEN lower(brand) IN ('visa', 'mastercard', 'discover') THEN 'general'
       WHEN lower(brand) = 'amex' THEN 'premium'
       WHEN lower(brand) = 'diners' THEN 'specialty' END AS card_network_tier,
  first_seen_at AS payment_first_seen_at
FROM instrument_feed
WHERE trim(payment_id, ' ') IS NOT NULL AND trim(customer_id, ' ') IS NOT NULL
  AND lower(brand) IN ('visa', 'mastercard', 'amex', 'discover', 'diners')
  AND length(bin) = 6 AND regexp_full_match(bin, '[0-9]{{6}}')
  AND length(last4) = 4 AND regexp_full_match(last4, '[0-9]{{4}}')
  AND expiry_month BETWEEN 1 AND 12 AND expiry_year BETWEEN 2024 AND 2035
"""

CONFORMED_PAYOUTS_SQL = f"""
SELECT
  trim(payout_id, ' ') AS payout_id, trim(merchant_id, ' ') AS merchant_id,
  batch_day AS payout_batch_date, currency AS payout_currency,
  gross_cents, fees_cents, reserve_cents, net_cents,
  {_money('gross_cents')} AS gross_amount, {_money('fees_cents')} AS fees_amount,
  {_money('reserve_cents')} AS reserve_amount, {_money('net_cents')} AS net_amount,
  {_div('fees_cents * 100', 'gross_cents', 4, 'DECIMAL(8,4)')} AS effective_fee_rate_pct,
  {_div('reserve_cents * 100', 'gross_cents', 4, 'DECIMAL(8,4)')} AS reserve_rate_pct,
  {_div('net_cents * 100', 'gross_cents', 4, 'DECIMAL(8,4)')} AS net_margin_pct,
  transaction_count AS payout_transaction_count,
  {_div('gross_cents', 'transaction_count * 100', 2, 'DECIMAL(18,2)')} AS avg_transaction_amount,
  lower(status) AS payout_status,
  coalesce(lower(status) = 'paid', false) AS is_payout_completed,
  coalesce(lower(status) = 'failed', false) AS is_payout_failed,
  coalesce(lower(status) = 'in_transit', false) AS is_payout_in_transit,
  CASE WHEN gross_cents < 50000 THEN 'small' WHEN gross_cents < 200000 THEN 'medium'
       WHEN gross_cents < 500000 THEN 'large' ELSE 'extra_large' END AS payout_size_category,
  coalesce(gross_cents >= 100000, false) AS is_large_payout,
  paid_at AS payout_paid_at,
  CAST(CAST(paid_at AS DATE) - batch_day AS INTEGER) AS settlement_delay_days
FROM payout_feed
WHERE trim(payout_id, ' ') IS NOT NULL AND trim(merchant_id, ' ') IS NOT NULL AND batch_day IS NOT NULL
  AND currency IN ('USD', 'GBP', 'CAD', 'AUD') AND gross_cents > 0
  AND abs(net_cents - (gross_cents - fees_cents - reserve_cents)) <= 2
  AND lower(status) IN ('paid', 'pending', 'in_transit', 'failed') AND paid_at IS NOT NULL
"""

CONFORMED_DISPUTES_SQL = f"""
SELECT
  trim(dispute_id, ' ') AS dispute_id, trim(txn_id, ' ') AS txn_id,
  upper(reason_code) AS dispute_reason_code,
  CASE WHEN upper(reason_code) = 'FRAUD' THEN 'fraud_related'
       WHEN upper(reason_code) IN ('PRODUCT_NOT_RECEIVED', 'NOT_AS_DESCRIBED') THEN 'service_issue'
       WHEN upper(reason_code) IN ('DUPLICATE', 'CREDIT_NOT_PROCESSED') THEN 'processing_error'
       WHEN upper(reason_code) = 'SUBSCRIPTION_CANCELED' THEN 'subscription_issue'
       WHEN upper(reason_code) = 'UNAUTHORIZED' THEN 'unauthorized'
       ELSE 'other' END AS dispute_category,
  lower(stage) AS dispute_stage, lower(liability) AS liability_party,
  lower(status) AS dispute_status,
  CAST(CASE lower(stage) WHEN 'inquiry' THEN 1 WHEN 'chargeback' THEN 2
       WHEN 'pre_arbitration' THEN 3 WHEN 'arbitration' THEN 4 END AS INTEGER)
    AS stage_severity_level,
  amount_cents AS dispute_amount_cents, {_money('amount_cents')} AS dispute_amount,
  opened_at AS dispute_opened_at, closed_at AS dispute_closed_at,
  CAST(coalesce(CAST(closed_at AS DATE), {AS_OF}) - CAST(opened_at AS DATE) AS INTEGER)
    AS dispute_age_days,
  CAST(opened_at AS DATE) AS dispute_opened_date, CAST(closed_at AS DATE) AS dispute_closed_date,
  closed_at IS NOT NULL AS is_dispute_closed,
  coalesce(lower(status) = 'won', false) AS is_dispute_won,
  coalesce(lower(status) = 'lost', false) AS is_dispute_lost,
  coalesce(lower(liability) = 'merchant', false) AS is_merchant_liable,
  coalesce(lower(liability) = 'issuer', false) AS is_issuer_liable,
  coalesce(upper(reason_code) = 'FRAUD', false) AS is_fraud_dispute,
  coalesce(lower(stage) IN ('pre_arbitration', 'arbitration'), false) AS is_escalated,
  CASE WHEN coalesce(CAST(closed_at AS DATE), {AS_OF}) - CAST(opened_at AS DATE) <= 7
         THEN 'within_sla'
       WHEN coalesce(CAST(closed_at AS DATE), {AS_OF}) - CAST(opened_at AS DATE) <= 30
         THEN 'approaching_sla'
       WHEN coalesce(CAST(closed_at AS DATE), {AS_OF}) - CAST(opened_at AS DATE) <= 60
         THEN 'sla_warning'
       ELSE 'sla_breached' END AS sla_status
FROM dispute_feed
WHERE trim(dispute_id, ' ') IS NOT NULL AND trim(txn_id, ' ') IS NOT NULL AND reason_code IS NOT NULL
  AND amount_cents > 0
  AND lower(stage) IN ('inquiry', 'chargeback', 'pre_arbitration', 'arbitration')
  AND opened_at IS NOT NULL AND (closed_at IS NULL OR closed_at >= opened_at)
  AND lower(status) IN ('open', 'pending_evidence', 'won', 'lost')
  AND lower(liability) IN ('merchant', 'issuer', 'shared')
"""


def _pct_count(part: str, whole: str) -> str:
    return _div(f"({part}) * 100", whole, 2, "DECIMAL(38,2)")


def _count_if(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


DAILY_MERCHANT_SUMMARY_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
j AS (
  SELECT t.*, o.merchant_id, o.customer_id, o.total_amount, o.total_amount_cents,
         o.is_ecommerce_order, o.order_channel
  FROM t JOIN o ON t.order_id = o.order_id
)
SELECT
  merchant_id, transaction_date,
  CAST(count(DISTINCT txn_id) AS BIGINT) AS daily_transaction_count,
  CAST(count(DISTINCT order_id) AS BIGINT) AS daily_order_count,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS daily_unique_customers,
  {_count_if('is_successful')} AS successful_transactions,
  {_count_if('is_failed')} AS failed_transactions,
  {_count_if('is_declined')} AS declined_transactions,
  {_pct_count(_count_if('is_successful'), 'count(*)')} AS success_rate_pct,
  {_pct_count(_count_if('is_declined'), 'count(*)')} AS decline_rate_pct,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS daily_gross_revenue,
  {_div('sum(total_amount_cents)', 'count(total_amount_cents) * 100', 6, 'DECIMAL(22,6)')}
    AS avg_order_value,
  min(total_amount) AS min_order_value, max(total_amount) AS max_order_value,
  CAST(sum(fees_total_amount) AS DECIMAL(28,2)) AS daily_total_fees,
  CAST(sum(network_fee_amount) AS DECIMAL(28,2)) AS daily_network_fees,
  {_div('CAST(sum(effective_fee_rate_pct) * 10000 AS HUGEINT)',
        'count(effective_fee_rate_pct) * 10000', 8, 'DECIMAL(12,8)')} AS avg_fee_rate_pct,
  CAST(sum(net_amount) AS DECIMAL(28,2)) AS daily_net_revenue,
  {_count_if('is_ecommerce_order')} AS ecommerce_transactions,
  {_count_if("order_channel = 'pos'")} AS pos_transactions,
  {_count_if("order_channel = 'mobile'")} AS mobile_transactions,
  {_count_if('is_3ds_authenticated')} AS authenticated_3ds_count,
  CAST(count(DISTINCT payment_id) AS BIGINT) AS unique_payment_instruments
FROM j
GROUP BY merchant_id, transaction_date
"""

DAILY_PAYOUTS_SQL = f"""
WITH y AS ({CONFORMED_PAYOUTS_SQL})
SELECT
  merchant_id, payout_batch_date,
  CAST(count(DISTINCT payout_id) AS BIGINT) AS daily_payout_count,
  CAST(sum(gross_amount) AS DECIMAL(28,2)) AS daily_payout_gross,
  CAST(sum(fees_amount) AS DECIMAL(28,2)) AS daily_payout_fees,
  CAST(sum(reserve_amount) AS DECIMAL(28,2)) AS daily_payout_reserves,
  CAST(sum(net_amount) AS DECIMAL(28,2)) AS daily_payout_net,
  CAST(sum(payout_transaction_count) AS BIGINT) AS payout_transaction_volume,
  {_div('CAST(sum(effective_fee_rate_pct) * 10000 AS HUGEINT)',
        'count(effective_fee_rate_pct) * 10000', 8, 'DECIMAL(12,8)')} AS avg_payout_fee_rate_pct,
  {_count_if('is_payout_completed')} AS completed_payouts,
  {_count_if('is_payout_failed')} AS failed_payouts,
  avg(settlement_delay_days) AS avg_settlement_delay_days
FROM y
GROUP BY merchant_id, payout_batch_date
"""


HOURLY_VOLUME_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL})
SELECT transaction_day_of_week, transaction_hour,
  CAST(count(*) AS BIGINT) AS attempts, {_count_if('is_successful')} AS successful,
  CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS amount,
  {_div('sum(amount_cents)', 'count(*) * 100', 2, 'DECIMAL(22,2)')} AS avg_amount
FROM t GROUP BY transaction_day_of_week, transaction_hour
"""


def _successful_sum(column: str) -> str:
    return f"CAST(coalesce(sum({column}) FILTER (WHERE is_successful), 0) AS DECIMAL(28,2))"


CURRENCY_DAILY_TOTALS_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL})
SELECT transaction_date, transaction_currency,
  CAST(count(*) AS BIGINT) AS attempts, {_count_if('is_successful')} AS successful,
  {_successful_sum('transaction_amount')} AS gross, {_successful_sum('fees_total_amount')} AS fees,
  {_successful_sum('net_amount')} AS net
FROM t GROUP BY transaction_date, transaction_currency
"""

DECLINE_REASONS_BY_PROCESSOR_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}),
c AS (SELECT processor_name, three_ds_status, response_code_description,
             CAST(count(*) AS BIGINT) AS declines
      FROM t WHERE is_declined GROUP BY 1, 2, 3)
SELECT processor_name, three_ds_status, response_code_description, declines,
  {_div('declines * 100', 'sum(declines) OVER (PARTITION BY processor_name)', 2, 'DECIMAL(10,2)')}
    AS share_pct
FROM c
"""

SUCCESS_RATE_BY_CHANNEL_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
j AS (SELECT t.*, o.order_channel FROM t JOIN o ON t.order_id = o.order_id)
SELECT order_channel, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS attempts, {_count_if('is_successful')} AS successful,
  {_count_if('is_declined')} AS declined, {_count_if('is_failed')} AS failed,
  {_div(_count_if('is_successful') + ' * 100', 'count(*)', 2, 'DECIMAL(10,2)')} AS success_rate_pct,
  {_div(_count_if('is_declined') + ' * 100', 'count(*)', 2, 'DECIMAL(10,2)')} AS decline_rate_pct,
  {_successful_sum('transaction_amount')} AS gross_amount
FROM j GROUP BY 1, 2
"""

# (entity, feed table, key column, event-time column) of the seven feeds.
_FEEDS = (
    ("merchants", "merchant_feed", "merchant_id", "created_at"),
    ("customers", "customer_feed", "customer_id", "created_at"),
    ("payments", "instrument_feed", "payment_id", "first_seen_at"),
    ("orders", "order_feed", "order_id", "created_at"),
    ("transactions", "txn_feed", "txn_id", "authorized_at"),
    ("payouts", "payout_feed", "payout_id", "paid_at"),
    ("disputes", "dispute_feed", "dispute_id", "opened_at"),
)

LANDING_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS feed, source_file, regexp_extract(source_file, '[^/]*$') AS file_name,
  CAST(count(*) AS BIGINT) AS record_count, min(landed_at) AS first_landed_at,
  max(landed_at) AS last_landed_at
FROM {table} GROUP BY source_file""" for entity, table, _, _ in _FEEDS)

LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS feed, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {event} IS NULL) AS BIGINT) AS no_event_time,
  CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative_lag,
  CAST(count(*) FILTER (WHERE lag > 3600) AS BIGINT) AS over_1h,
  CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS over_1d,
  CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM (SELECT {event}, CAST(trunc((epoch_us(landed_at) - epoch_us({event})) / 1000000.0) AS BIGINT)
        AS lag FROM {table})""" for entity, table, _, event in _FEEDS)

DUPLICATE_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS feed,
  (SELECT CAST(count(*) AS BIGINT) FROM {table}) AS total_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM {table})
    - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM {table} WHERE {key} IS NULL) AS key_nulls,
  (SELECT CAST(count(DISTINCT trim({key}, ' ')) AS BIGINT) FROM {table}) AS distinct_keys,
  (SELECT CAST(count(*) AS BIGINT) FROM (
     SELECT trim({key}, ' ') AS k FROM (SELECT DISTINCT * FROM {table})
     WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS repeated_keys"""
    for entity, table, key, _ in _FEEDS)

# (child feed, child column, parent feed, parent key, relation name) of every foreign key.
_RELATIONS = (
    ("order_feed", "merchant_id", "merchant_feed", "merchant_id", "orders.merchant_id"),
    ("order_feed", "customer_id", "customer_feed", "customer_id", "orders.customer_id"),
    ("instrument_feed", "customer_id", "customer_feed", "customer_id", "payments.customer_id"),
    ("txn_feed", "order_id", "order_feed", "order_id", "transactions.order_id"),
    ("txn_feed", "payment_id", "instrument_feed", "payment_id", "transactions.payment_id"),
    ("payout_feed", "merchant_id", "merchant_feed", "merchant_id", "payouts.merchant_id"),
    ("dispute_feed", "txn_id", "txn_feed", "txn_id", "disputes.txn_id"),
)

REFERENTIAL_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE ref IS NULL) AS BIGINT) AS null_refs,
  CAST(count(*) FILTER (WHERE ref IS NOT NULL AND ref NOT IN (
    SELECT trim({pkey}, ' ') FROM {parent} WHERE {pkey} IS NOT NULL)) AS BIGINT) AS orphan_rows,
  {_div(f"count(*) FILTER (WHERE ref IS NOT NULL AND ref NOT IN (SELECT trim({pkey}, ' ') FROM {parent} WHERE {pkey} IS NOT NULL)) * 100", 'count(*)', 2, 'DECIMAL(10,2)')}
    AS orphan_pct
FROM (SELECT trim({column}, ' ') AS ref FROM {child})"""
    for child, column, parent, pkey, name in _RELATIONS)

ORDER_RETRIES_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
a AS (SELECT t.order_id, t.txn_id, min(o.merchant_id) AS merchant_id,
             bool_or(t.is_declined) AS declined, bool_or(t.is_successful) AS successful,
             min(t.transaction_authorized_at) AS first_at,
             max(t.transaction_authorized_at) AS last_at
      FROM t JOIN o ON t.order_id = o.order_id GROUP BY t.order_id, t.txn_id)
SELECT order_id, min(merchant_id) AS merchant_id, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE declined) AS BIGINT) AS declined_attempts,
  bool_or(successful) AS paid, min(first_at) AS first_attempt_at, max(last_at) AS last_attempt_at,
  CAST(trunc((epoch_us(max(last_at)) - epoch_us(min(first_at))) / 1000000.0) AS BIGINT)
    AS retry_seconds
FROM a GROUP BY order_id
"""

TOP_MERCHANTS_BY_COUNTRY_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
m AS ({CONFORMED_MERCHANTS_SQL}),
s AS (SELECT o.merchant_id, t.txn_id, max(t.transaction_amount) AS amount
      FROM t JOIN o ON t.order_id = o.order_id WHERE t.is_successful GROUP BY 1, 2),
v AS (SELECT merchant_id, sum(amount) AS volume, CAST(count(*) AS BIGINT) AS transactions
      FROM s GROUP BY 1),
p AS (SELECT merchant_id, max(country_code) AS merchant_country,
             max(legal_name) AS merchant_legal_name FROM m GROUP BY 1),
r AS (SELECT p.merchant_country, v.merchant_id, p.merchant_legal_name,
             CAST(v.volume AS DECIMAL(28,2)) AS volume, v.transactions,
             CAST(row_number() OVER (PARTITION BY p.merchant_country
                                     ORDER BY v.volume DESC, v.merchant_id) AS INTEGER) AS rank
      FROM v JOIN p ON v.merchant_id = p.merchant_id)
SELECT merchant_country, rank, merchant_id, merchant_legal_name, volume, transactions
FROM r WHERE rank <= 10
"""


CUSTOMER_LIFETIME_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
c AS ({CONFORMED_CUSTOMERS_SQL}), p AS ({CONFORMED_PAYMENTS_SQL}),
m AS ({CONFORMED_MERCHANTS_SQL}), d AS ({CONFORMED_DISPUTES_SQL}),
v AS (
  SELECT t.txn_id, t.transaction_date, t.transaction_amount, t.amount_cents,
         t.transaction_currency, t.is_successful, t.is_failed, t.is_declined,
         t.is_3ds_authenticated, o.order_id, o.total_amount_cents, o.tip_amount, o.tip_rate,
         o.has_tip, o.is_ecommerce_order, o.order_channel, o.is_high_value_order,
         m.merchant_id, m.country_code AS merchant_country,
         c.customer_id, c.customer_type, c.email_hash AS customer_email_hash,
         c.phone_hash AS customer_phone_hash, c.is_vip_customer, c.is_flagged_customer,
         c.customer_tenure_days, c.customer_created_at,
         p.payment_id, p.card_brand, p.is_wallet_payment,
         d.dispute_id, d.dispute_amount, d.is_fraud_dispute,
         d.dispute_id IS NOT NULL AS has_dispute
  FROM t JOIN o ON t.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id
  JOIN p ON t.payment_id = p.payment_id JOIN m ON o.merchant_id = m.merchant_id
  LEFT JOIN d ON t.txn_id = d.txn_id)
SELECT customer_id, customer_type, customer_email_hash, customer_phone_hash, is_vip_customer,
  is_flagged_customer, customer_tenure_days, customer_created_at,
  CAST(count(DISTINCT txn_id) AS BIGINT) AS lifetime_transaction_count,
  CAST(count(DISTINCT order_id) AS BIGINT) AS lifetime_order_count,
  CAST(count(DISTINCT merchant_id) AS BIGINT) AS unique_merchants_count,
  CAST(count(DISTINCT payment_id) AS BIGINT) AS unique_payment_methods,
  {_count_if('is_successful')} AS successful_transactions,
  {_count_if('is_failed')} AS failed_transactions,
  {_count_if('is_declined')} AS declined_transactions,
  {_pct_count(_count_if('is_successful'), 'count(*)')} AS customer_success_rate_pct,
  CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS lifetime_gross_value,
  CAST(coalesce(sum(transaction_amount) FILTER (WHERE is_successful), 0) AS DECIMAL(28,2))
    AS lifetime_net_value,
  {_div('sum(amount_cents)', 'count(amount_cents) * 100', 6, 'DECIMAL(22,6)')} AS avg_transaction_amount,
  min(transaction_amount) AS min_transaction_amount, max(transaction_amount) AS max_transaction_amount,
  {_div('sum(total_amount_cents)', 'count(total_amount_cents) * 100', 6, 'DECIMAL(22,6)')}
    AS avg_order_value,
  CAST(sum(tip_amount) AS DECIMAL(28,2)) AS lifetime_tips_given,
  {_div('CAST(sum(tip_rate) * 10000 AS HUGEINT)', 'count(tip_rate) * 10000', 8, 'DECIMAL(12,8)')}
    AS avg_tip_rate,
  {_count_if('has_tip')} AS orders_with_tips,
  {_count_if('is_ecommerce_order')} AS ecommerce_orders,
  {_count_if("order_channel = 'pos'")} AS pos_orders,
  {_count_if("order_channel = 'mobile'")} AS mobile_orders,
  {_count_if("order_channel = 'ivr'")} AS ivr_orders,
  {_count_if('is_wallet_payment')} AS wallet_transactions,
  {_pct_count(_count_if('is_wallet_payment'), 'count(*)')} AS wallet_usage_pct,
  {_count_if("card_brand = 'visa'")} AS visa_transactions,
  {_count_if("card_brand = 'mastercard'")} AS mastercard_transactions,
  {_count_if("card_brand = 'amex'")} AS amex_transactions,
  {_count_if('is_3ds_authenticated')} AS authenticated_transactions,
  {_pct_count(_count_if('is_3ds_authenticated'), 'count(*)')} AS authentication_rate_pct,
  {_count_if('has_dispute')} AS total_disputes,
  {_count_if('is_fraud_dispute')} AS fraud_disputes,
  CAST(sum(dispute_amount) AS DECIMAL(28,2)) AS total_disputed_amount,
  min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
  CAST(max(transaction_date) - min(transaction_date) AS INTEGER) AS customer_active_days,
  CAST({AS_OF} - max(transaction_date) AS INTEGER) AS days_since_last_transaction,
  {_div('count(DISTINCT txn_id)', 'max(transaction_date) - min(transaction_date)', 2, 'DECIMAL(38,2)')}
    AS avg_transactions_per_day,
  {_count_if('is_high_value_order')} AS high_value_orders,
  {_pct_count(_count_if('is_high_value_order'), 'count(*)')} AS high_value_order_pct,
  CAST(count(DISTINCT merchant_country) AS BIGINT) AS countries_transacted,
  CAST(count(DISTINCT transaction_currency) AS BIGINT) AS currencies_used,
  {_count_if(f'{AS_OF} - transaction_date <= 30')} AS transactions_last_30d,
  CAST(coalesce(sum(transaction_amount) FILTER (WHERE {AS_OF} - transaction_date <= 30), 0)
       AS DECIMAL(28,2)) AS spend_last_30d,
  {_count_if(f'{AS_OF} - transaction_date <= 90')} AS transactions_last_90d,
  CAST(coalesce(sum(transaction_amount) FILTER (WHERE {AS_OF} - transaction_date <= 90), 0)
       AS DECIMAL(28,2)) AS spend_last_90d
FROM v
GROUP BY customer_id, customer_type, customer_email_hash, customer_phone_hash, is_vip_customer,
  is_flagged_customer, customer_tenure_days, customer_created_at
"""


def _band_from(value: str, bounds: tuple, otherwise: str) -> str:
    whens = " ".join(f"WHEN {value} >= {b} THEN '{label}'" for b, label in bounds)
    return f"CASE {whens} ELSE '{otherwise}' END"


MERCHANT_OPERATIONS_SQL = f"""
WITH a AS ({DAILY_MERCHANT_SUMMARY_SQL}), m AS ({CONFORMED_MERCHANTS_SQL}),
y AS ({CONFORMED_PAYOUTS_SQL})
SELECT m.merchant_id, m.legal_name AS merchant_legal_name, m.merchant_category_code,
  m.mcc_category, m.country_code AS merchant_country, m.kyb_status AS merchant_kyb_status,
  m.pricing_tier AS merchant_pricing_tier, m.risk_level AS merchant_risk_level, m.is_kyb_approved,
  m.is_high_risk, m.is_enterprise, m.merchant_created_at, a.transaction_date,
  a.daily_transaction_count, a.daily_order_count, a.daily_unique_customers,
  a.successful_transactions, a.failed_transactions, a.declined_transactions, a.success_rate_pct,
  a.decline_rate_pct, a.daily_gross_revenue, a.avg_order_value, a.min_order_value,
  a.max_order_value, a.daily_total_fees, a.daily_network_fees, a.avg_fee_rate_pct,
  a.daily_net_revenue, a.ecommerce_transactions, a.pos_transactions, a.mobile_transactions,
  a.authenticated_3ds_count, a.unique_payment_instruments,
  y.payout_id, y.payout_status, y.gross_amount AS payout_gross_amount,
  y.fees_amount AS payout_fees_amount, y.net_amount AS payout_net_amount,
  y.settlement_delay_days, y.is_payout_completed, y.is_payout_failed,
  coalesce(m.kyb_status <> 'approved', false) AS kyb_action_needed,
  coalesce(a.success_rate_pct < 85, false) AS high_decline_rate,
  coalesce(y.payout_id IS NULL AND a.daily_gross_revenue > 0, false) AS payout_overdue,
  coalesce(m.is_high_risk AND a.daily_gross_revenue > 5000, false) AS high_risk_high_volume
FROM m JOIN a ON m.merchant_id = a.merchant_id
LEFT JOIN y ON m.merchant_id = y.merchant_id AND a.transaction_date = y.payout_batch_date
"""

MERCHANT_PERFORMANCE_SQL = f"""
WITH v AS ({MERCHANT_OPERATIONS_SQL}), p AS ({DAILY_PAYOUTS_SQL})
SELECT v.merchant_id, v.merchant_legal_name, v.merchant_category_code, v.merchant_country,
  v.merchant_kyb_status, v.merchant_pricing_tier, v.merchant_risk_level, v.is_kyb_approved,
  v.is_high_risk, v.is_enterprise, v.transaction_date,
  CAST(dayofweek(v.transaction_date) + 1 AS INTEGER) AS day_of_week,
  CAST(weekofyear(v.transaction_date) AS INTEGER) AS week_of_year,
  CAST(month(v.transaction_date) AS INTEGER) AS month,
  CAST(quarter(v.transaction_date) AS INTEGER) AS quarter,
  CAST(year(v.transaction_date) AS INTEGER) AS year,
  v.daily_transaction_count, v.daily_order_count, v.daily_unique_customers,
  v.successful_transactions, v.failed_transactions, v.declined_transactions, v.success_rate_pct,
  v.decline_rate_pct, v.daily_gross_revenue, v.avg_order_value, v.min_order_value,
  v.max_order_value, v.daily_total_fees, v.daily_network_fees, v.avg_fee_rate_pct,
  v.daily_net_revenue,
  {_div('CAST(v.daily_net_revenue * 100 AS HUGEINT) * 100',
        'CAST(v.daily_gross_revenue * 100 AS HUGEINT)', 2, 'DECIMAL(38,2)')} AS net_margin_pct,
  v.ecommerce_transactions, v.pos_transactions, v.mobile_transactions,
  {_div('v.ecommerce_transactions * 100', 'v.daily_transaction_count', 2, 'DECIMAL(38,2)')}
    AS ecommerce_pct,
  v.authenticated_3ds_count, v.unique_payment_instruments,
  {_div('v.authenticated_3ds_count * 100', 'v.daily_transaction_count', 2, 'DECIMAL(38,2)')}
    AS authentication_rate_pct,
  p.daily_payout_count, p.daily_payout_gross, p.daily_payout_fees, p.daily_payout_reserves,
  p.daily_payout_net, p.payout_transaction_volume, p.avg_payout_fee_rate_pct,
  p.completed_payouts, p.failed_payouts, p.avg_settlement_delay_days,
  {_band_from('v.success_rate_pct', ((95, 'excellent'), (90, 'good'), (85, 'fair')), 'poor')}
    AS performance_rating,
  {_band_from('v.daily_gross_revenue', ((10000, 'high'), (5000, 'medium'), (1000, 'low')), 'minimal')}
    AS revenue_tier
FROM v LEFT JOIN p ON v.merchant_id = p.merchant_id AND v.transaction_date = p.payout_batch_date
"""

CUSTOMER_ANALYTICS_SQL = f"""
WITH l AS ({CUSTOMER_LIFETIME_SQL})
SELECT customer_id, customer_type, customer_email_hash, customer_phone_hash, is_vip_customer,
  is_flagged_customer, customer_tenure_days, customer_created_at, lifetime_transaction_count,
  lifetime_order_count, unique_merchants_count, unique_payment_methods, successful_transactions,
  failed_transactions, declined_transactions, customer_success_rate_pct, lifetime_gross_value,
  lifetime_net_value, avg_transaction_amount, min_transaction_amount, max_transaction_amount,
  avg_order_value, lifetime_tips_given, avg_tip_rate, orders_with_tips,
  {_div('orders_with_tips * 100', 'lifetime_order_count', 2, 'DECIMAL(38,2)')} AS tip_frequency_pct,
  ecommerce_orders, pos_orders, mobile_orders, ivr_orders,
  {_div('ecommerce_orders * 100', 'lifetime_transaction_count', 2, 'DECIMAL(38,2)')}
    AS ecommerce_preference_pct,
  wallet_transactions, wallet_usage_pct, visa_transactions, mastercard_transactions,
  amex_transactions, authenticated_transactions, authentication_rate_pct, total_disputes,
  fraud_disputes, total_disputed_amount, first_transaction_date, last_transaction_date,
  customer_active_days, days_since_last_transaction, avg_transactions_per_day, high_value_orders,
  high_value_order_pct, countries_transacted, currencies_used, transactions_last_30d,
  spend_last_30d, transactions_last_90d, spend_last_90d,
  {_band_from('lifetime_net_value', ((10000, 'whale'), (5000, 'high_value'), (1000, 'medium_value'), (100, 'low_value')), 'minimal')}
    AS value_segment,
  CASE WHEN days_since_last_transaction <= 7 THEN 'active'
       WHEN days_since_last_transaction <= 30 THEN 'engaged'
       WHEN days_since_last_transaction <= 90 THEN 'at_risk' ELSE 'churned' END AS lifecycle_stage,
  {_band_from('avg_transactions_per_day', ((1.0, 'very_frequent'), (0.1, 'frequent'), (0.01, 'occasional')), 'rare')}
    AS frequency_segment,
  CASE WHEN is_flagged_customer THEN 'flagged' WHEN fraud_disputes > 0 THEN 'fraud_history'
       WHEN customer_success_rate_pct < 80 THEN 'high_decline_rate'
       WHEN total_disputes > 3 THEN 'dispute_prone' ELSE 'normal' END AS risk_profile,
  CAST(round(customer_success_rate_pct * 0.3
             + coalesce(least(avg_transactions_per_day * 100, 100), 100) * 0.2
             + (CASE WHEN days_since_last_transaction <= 30 THEN 100
                     ELSE 100 - least(days_since_last_transaction, 100) END) * 0.3
             + least(lifetime_transaction_count * 2, 100) * 0.2, 2) AS DECIMAL(38,2))
    AS customer_health_score
FROM l
"""


def _with_columns(sql: str, table: str, extra: str) -> str:
    """A conformed statement that also carries some raw columns of its feed."""
    return sql.replace(f"\nFROM {table}\n", f",\n  {extra}\nFROM {table}\n", 1)


TRANSACTION_CURRENT_STATE_SQL = f"""
WITH t AS ({_with_columns(CONFORMED_TRANSACTIONS_SQL, 'txn_feed',
                          'landed_at, state.timestamp AS state_ms')}),
r AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY state_ms IS NOT NULL DESC,
                 state_ms DESC, landed_at DESC, transaction_state DESC) AS pick FROM t),
g AS (SELECT txn_id, CAST(count(*) AS BIGINT) AS state_rows,
             CAST(count(DISTINCT transaction_state) AS BIGINT) AS distinct_states,
             bool_or(EXISTS (SELECT 1 FROM t t2 WHERE t2.txn_id = t1.txn_id
                             AND t2.state_ms > t1.state_ms AND t2.landed_at < t1.landed_at))
               AS out_of_order
      FROM t t1 GROUP BY txn_id)
SELECT r.txn_id, r.order_id, r.payment_id, r.transaction_state AS current_state,
  make_timestamp(r.state_ms * 1000) AS state_time, g.state_rows, g.distinct_states,
  g.out_of_order
FROM r JOIN g ON r.txn_id = g.txn_id WHERE r.pick = 1
"""

DISPUTE_CURRENT_STATE_SQL = f"""
WITH d AS ({_with_columns(CONFORMED_DISPUTES_SQL, 'dispute_feed', 'landed_at')}),
r AS (SELECT *, row_number() OVER (PARTITION BY dispute_id ORDER BY landed_at DESC,
                 stage_severity_level DESC, dispute_status DESC) AS pick,
             row_number() OVER (PARTITION BY dispute_id ORDER BY landed_at ASC,
                 stage_severity_level ASC) AS first_pick,
             count(*) OVER (PARTITION BY dispute_id) AS versions FROM d),
f AS (SELECT dispute_id, stage_severity_level AS first_level FROM r WHERE first_pick = 1)
SELECT r.dispute_id, r.txn_id, r.dispute_stage, r.dispute_status, r.dispute_category,
  r.dispute_amount, r.dispute_opened_at, r.dispute_closed_at, r.is_dispute_closed,
  CAST(r.versions AS BIGINT) AS versions,
  coalesce(r.stage_severity_level > f.first_level, false) AS escalated_since_first
FROM r JOIN f ON r.dispute_id = f.dispute_id WHERE r.pick = 1
"""

PAYOUT_RECONCILIATION_SQL = f"""
WITH t AS ({_with_columns(CONFORMED_TRANSACTIONS_SQL, 'txn_feed', 'state.state_name AS raw_state')}),
o AS ({CONFORMED_ORDERS_SQL}), y AS ({CONFORMED_PAYOUTS_SQL}),
x AS (SELECT o.merchant_id, t.transaction_date AS day, t.txn_id,
             max(t.transaction_amount) AS amount, max(t.fees_total_amount) AS fees
      FROM t JOIN o ON t.order_id = o.order_id
      WHERE t.raw_state IN ('completed', 'closed', 'settled') GROUP BY 1, 2, 3),
c AS (SELECT merchant_id, day, sum(amount) AS captured_amount, sum(fees) AS captured_fees,
             count(*) AS captured_txns FROM x GROUP BY 1, 2),
p AS (SELECT merchant_id, payout_batch_date AS day, count(*) AS payouts,
             sum(gross_amount) AS paid_gross, sum(net_amount) AS paid_net FROM y GROUP BY 1, 2),
s AS (SELECT coalesce(c.merchant_id, p.merchant_id) AS merchant_id, coalesce(c.day, p.day) AS day,
             CAST(coalesce(c.captured_amount, 0) AS DECIMAL(28,2)) AS captured_amount,
             CAST(coalesce(c.captured_fees, 0) AS DECIMAL(28,2)) AS captured_fees,
             CAST(coalesce(p.payouts, 0) AS BIGINT) AS payouts,
             CAST(coalesce(p.paid_gross, 0) AS DECIMAL(28,2)) AS paid_gross,
             CAST(coalesce(p.paid_net, 0) AS DECIMAL(28,2)) AS paid_net,
             coalesce(c.captured_txns, 0) AS captured_txns
      FROM c FULL OUTER JOIN p ON c.merchant_id = p.merchant_id AND c.day = p.day)
SELECT merchant_id, day, captured_amount, captured_fees, payouts, paid_gross, paid_net,
  CAST(paid_gross - captured_amount AS DECIMAL(28,2)) AS gap,
  CASE WHEN payouts = 0 THEN 'no_payout' WHEN captured_txns = 0 THEN 'no_transactions'
       WHEN abs(paid_gross - captured_amount) <= 0.01 * captured_amount THEN 'balanced'
       ELSE 'mismatch' END AS status
FROM s
"""

PAYMENT_METHOD_PERFORMANCE_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), p AS ({CONFORMED_PAYMENTS_SQL}),
d AS ({CONFORMED_DISPUTES_SQL}),
x AS (SELECT p.card_brand, p.wallet_type, p.card_network_tier, t.txn_id,
             bool_or(t.is_successful) AS successful, bool_or(t.is_3ds_authenticated) AS authed,
             max(t.transaction_amount) AS amount, max(t.effective_fee_rate_pct) AS fee_rate,
             bool_or(d.dispute_id IS NOT NULL) AS disputed
      FROM t JOIN p ON t.payment_id = p.payment_id LEFT JOIN d ON t.txn_id = d.txn_id
      GROUP BY 1, 2, 3, 4)
SELECT card_brand, wallet_type, card_network_tier, CAST(count(*) AS BIGINT) AS transactions,
  {_count_if('successful')} AS successful,
  {_div(_count_if('successful') + ' * 100', 'count(*)', 2, 'DECIMAL(10,2)')} AS success_rate_pct,
  {_div(_count_if('authed') + ' * 100', 'count(*)', 2, 'DECIMAL(10,2)')} AS authenticated_pct,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
  {_div('CAST(sum(fee_rate) * 10000 AS HUGEINT)', 'count(fee_rate) * 10000', 4, 'DECIMAL(12,4)')}
    AS avg_fee_rate_pct,
  {_count_if('disputed')} AS disputed
FROM x GROUP BY 1, 2, 3
"""

INSTRUMENT_VELOCITY_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}),
a AS (SELECT txn_id, payment_id, transaction_authorized_at AS at, bool_or(is_declined) AS declined
      FROM t GROUP BY 1, 2, 3)
SELECT a.txn_id, a.payment_id, a.at AS transaction_authorized_at,
  CAST(count(*) FILTER (WHERE b.at > a.at - INTERVAL 1 HOUR) AS BIGINT) AS attempts_1h,
  CAST(count(*) AS BIGINT) AS attempts_24h,
  CAST(count(*) FILTER (WHERE b.declined) AS BIGINT) AS declines_24h,
  count(*) FILTER (WHERE b.at > a.at - INTERVAL 1 HOUR) >= 5
    OR count(*) FILTER (WHERE b.declined) >= 3 AS burst
FROM a JOIN a b ON a.payment_id = b.payment_id AND b.at <= a.at
  AND b.at > a.at - INTERVAL 24 HOUR
GROUP BY a.txn_id, a.payment_id, a.at
"""

CUSTOMER_COHORTS_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
act AS (SELECT DISTINCT o.customer_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month
        FROM t JOIN o ON t.order_id = o.order_id),
f AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1),
n AS (SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, act.month) AS INTEGER) AS ms,
             count(*) AS active
      FROM act JOIN f ON act.customer_id = f.customer_id GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT s.cohort_month, s.cohort_size, CAST(unnest(range(0,
             datediff('month', s.cohort_month, (SELECT max(month) FROM act)) + 1)) AS INTEGER) AS ms
      FROM s)
SELECT g.cohort_month, g.ms AS months_since, CAST(g.cohort_size AS BIGINT) AS cohort_size,
  CAST(coalesce(n.active, 0) AS BIGINT) AS active_customers,
  {_div('coalesce(n.active, 0) * 100', 'g.cohort_size', 2, 'DECIMAL(10,2)')} AS retention_pct
FROM g LEFT JOIN n ON g.cohort_month = n.cohort_month AND g.ms = n.ms
"""

MERCHANT_MONTHLY_ROLLUP_SQL = f"""
WITH v AS ({MERCHANT_OPERATIONS_SQL}),
d AS (SELECT merchant_id, transaction_date, max(merchant_country) AS merchant_country,
             max(mcc_category) AS mcc_category, max(daily_gross_revenue) AS gross,
             max(daily_net_revenue) AS net, max(daily_transaction_count) AS transactions
      FROM v GROUP BY 1, 2),
r AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, merchant_country,
             mcc_category, merchant_id, GROUPING(month, merchant_country, mcc_category, merchant_id) AS gid,
             CAST(sum(gross) AS DECIMAL(28,2)) AS gross, CAST(sum(net) AS DECIMAL(28,2)) AS net,
             CAST(sum(transactions) AS BIGINT) AS transactions, CAST(count(*) AS BIGINT) AS active_days
      FROM d GROUP BY GROUPING SETS ((month, merchant_country, mcc_category, merchant_id),
                                     (month, merchant_country, mcc_category),
                                     (month, merchant_country), (month)))
SELECT CASE gid WHEN 0 THEN 'merchant' WHEN 1 THEN 'category' WHEN 3 THEN 'country'
                WHEN 7 THEN 'month' END AS level,
  month, merchant_country, mcc_category, merchant_id, gross, net, transactions, active_days
FROM r
"""


def _sla(age: str) -> str:
    return (f"CASE WHEN {age} <= 7 THEN 'within_sla' WHEN {age} <= 30 THEN 'approaching_sla' "
            f"WHEN {age} <= 60 THEN 'sla_warning' ELSE 'sla_breached' END")


DISPUTE_TRENDS_SQL = f"""
WITH c AS ({DISPUTE_CURRENT_STATE_SQL})
SELECT CAST(date_trunc('week', CAST(dispute_opened_at AS DATE)) AS DATE) AS week, dispute_category,
  CAST(count(*) AS BIGINT) AS disputes, CAST(sum(dispute_amount) AS DECIMAL(28,2)) AS amount,
  {_count_if("dispute_status = 'won'")} AS won, {_count_if("dispute_status = 'lost'")} AS lost,
  {_count_if('NOT is_dispute_closed')} AS still_open,
  {_count_if("dispute_stage IN ('pre_arbitration', 'arbitration')")} AS escalated,
  {_div(_count_if("dispute_status = 'won'") + ' * 100',
        _count_if("dispute_status IN ('won', 'lost')"), 2, 'DECIMAL(10,2)')} AS win_rate_pct
FROM c GROUP BY 1, 2
"""

DISPUTE_SLA_BACKLOG_SQL = f"""
WITH c AS ({DISPUTE_CURRENT_STATE_SQL}), t AS ({CONFORMED_TRANSACTIONS_SQL}),
o AS ({CONFORMED_ORDERS_SQL}),
x AS (SELECT DISTINCT t.txn_id, o.merchant_id FROM t JOIN o ON t.order_id = o.order_id),
j AS (SELECT x.merchant_id, c.dispute_amount,
             CAST({AS_OF} - CAST(c.dispute_opened_at AS DATE) AS INTEGER) AS age
      FROM c JOIN x ON c.txn_id = x.txn_id WHERE NOT c.is_dispute_closed)
SELECT merchant_id, {_sla('age')} AS sla_status, CAST(count(*) AS BIGINT) AS open_disputes,
  CAST(sum(dispute_amount) AS DECIMAL(28,2)) AS amount_at_stake,
  CAST(max(age) AS INTEGER) AS oldest_age_days
FROM j GROUP BY 1, 2
"""

MERCHANT_DISPUTE_RATIO_SQL = f"""
WITH c AS ({DISPUTE_CURRENT_STATE_SQL}), t AS ({CONFORMED_TRANSACTIONS_SQL}),
o AS ({CONFORMED_ORDERS_SQL}),
s AS (SELECT DISTINCT o.merchant_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
             t.txn_id
      FROM t JOIN o ON t.order_id = o.order_id WHERE t.is_successful),
k AS (SELECT s.merchant_id, s.month, CAST(count(*) AS BIGINT) AS successful,
             CAST(count(*) FILTER (WHERE s.txn_id IN (SELECT txn_id FROM c)) AS BIGINT) AS disputed
      FROM s GROUP BY 1, 2)
SELECT merchant_id, month, successful, disputed,
  {_div('disputed * 100', 'successful', 2, 'DECIMAL(10,2)')} AS ratio_pct,
  CASE WHEN {_div('disputed * 100', 'successful', 2, 'DECIMAL(10,2)')} >= 1.5 THEN 'excessive'
       WHEN {_div('disputed * 100', 'successful', 2, 'DECIMAL(10,2)')} >= 0.9 THEN 'elevated'
       ELSE 'normal' END AS level
FROM k
"""

ORDERS_AFTER_TRANSACTIONS_SQL = f"""
WITH t AS ({_with_columns(CONFORMED_TRANSACTIONS_SQL, 'txn_feed', 'landed_at')}),
o AS ({_with_columns(CONFORMED_ORDERS_SQL, 'order_feed', 'landed_at')}),
f AS (SELECT order_id, min(landed_at) AS order_landed_at FROM o GROUP BY 1)
SELECT t.txn_id, t.order_id, t.landed_at AS txn_landed_at, f.order_landed_at,
  CAST(trunc((epoch_us(f.order_landed_at) - epoch_us(t.landed_at)) / 1000000.0) AS BIGINT)
    AS wait_seconds
FROM t JOIN f ON t.order_id = f.order_id WHERE f.order_landed_at > t.landed_at
"""

CARD_EXPIRY_EXPOSURE_SQL = f"""
WITH p AS ({_with_columns(CONFORMED_PAYMENTS_SQL, 'instrument_feed', 'landed_at, source_file')}),
t AS ({CONFORMED_TRANSACTIONS_SQL}),
l AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY payment_id ORDER BY landed_at DESC, source_file DESC NULLS LAST,
        customer_id DESC NULLS LAST, card_brand DESC NULLS LAST, card_bin DESC NULLS LAST,
        card_last4 DESC NULLS LAST, card_expiry_year DESC NULLS LAST,
        card_expiry_month DESC NULLS LAST, wallet_type DESC NULLS LAST,
        payment_status DESC NULLS LAST) AS pick FROM p) WHERE pick = 1),
r AS (SELECT payment_id, max(transaction_date) AS last_used_date,
             CAST(count(*) AS BIGINT) AS recent_transactions
      FROM t WHERE {AS_OF} - transaction_date BETWEEN 0 AND 90 GROUP BY 1),
e AS (SELECT l.payment_id, l.customer_id, l.card_brand, l.card_expiry_year, l.card_expiry_month,
             CASE WHEN make_date(l.card_expiry_year, l.card_expiry_month, 1) < {AS_OF} THEN 'expired'
                  WHEN make_date(l.card_expiry_year, l.card_expiry_month, 1) < DATE '2025-10-01'
                    THEN 'expiring' END AS status,
             r.last_used_date, r.recent_transactions
      FROM l JOIN r ON l.payment_id = r.payment_id WHERE l.is_active)
SELECT * FROM e WHERE status IS NOT NULL
"""

SETTLEMENT_OPS_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
m AS ({CONFORMED_MERCHANTS_SQL}), y AS ({CONFORMED_PAYOUTS_SQL})
SELECT t.txn_id, t.transaction_date, t.transaction_authorized_at, t.transaction_state,
  t.transaction_state_category, t.transaction_amount, t.transaction_currency, t.response_code,
  t.response_code_description, t.processor_name, t.is_successful, t.is_failed, t.is_declined,
  t.fees_total_amount, t.fees_total_cents, t.network_fee_amount, t.network_fee_cents,
  t.effective_fee_rate_pct, t.net_amount, t.net_amount_cents,
  o.order_id, o.subtotal_amount, o.tax_amount, o.tip_amount, o.total_amount AS order_total_amount,
  o.order_channel, o.is_ecommerce_order, o.is_high_value_order,
  m.merchant_id, m.legal_name AS merchant_legal_name, m.merchant_category_code,
  m.country_code AS merchant_country, m.pricing_tier AS merchant_pricing_tier,
  m.risk_level AS merchant_risk_level, m.is_kyb_approved, m.is_high_risk, m.is_enterprise,
  y.payout_id, y.payout_status, y.gross_amount AS payout_gross_amount,
  y.fees_amount AS payout_fees_amount, y.net_amount AS payout_net_amount,
  y.settlement_delay_days, y.is_payout_completed, y.is_payout_failed, y.is_payout_in_transit,
  y.payout_paid_at,
  y.payout_id IS NULL AS payout_pending,
  coalesce(y.settlement_delay_days > 3, false) AS settlement_delayed,
  coalesce(t.effective_fee_rate_pct > 5, false) AS large_fee_variance,
  coalesce(t.is_successful AND y.is_payout_failed, false) AS settlement_mismatch
FROM t JOIN o ON t.order_id = o.order_id JOIN m ON o.merchant_id = m.merchant_id
LEFT JOIN y ON m.merchant_id = y.merchant_id AND t.transaction_date = y.payout_batch_date
"""

RISK_SCORES_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
c AS ({CONFORMED_CUSTOMERS_SQL}), p AS ({CONFORMED_PAYMENTS_SQL}),
m AS ({CONFORMED_MERCHANTS_SQL}), d AS ({CONFORMED_DISPUTES_SQL}),
v AS (
  SELECT t.txn_id, d.dispute_id,
    CASE m.risk_level WHEN 'critical' THEN 30 WHEN 'high' THEN 20 WHEN 'medium' THEN 10 ELSE 0 END
      + CASE WHEN NOT m.is_kyb_approved THEN 10 ELSE 0 END AS merchant_risk_score,
    CASE WHEN c.is_flagged_customer THEN 30 WHEN c.customer_tenure_days < 7 THEN 20
         WHEN c.customer_tenure_days < 30 THEN 10 ELSE 0 END
      + CASE WHEN c.is_vip_customer THEN -10 ELSE 0 END AS customer_risk_score,
    CASE WHEN t.transaction_amount > 1000 THEN 15 WHEN t.transaction_amount > 500 THEN 10
         WHEN t.transaction_amount > 100 THEN 5 ELSE 0 END
      + CASE WHEN NOT t.is_3ds_authenticated THEN 15 ELSE 0 END
      + CASE WHEN o.order_hour < 6 THEN 10 ELSE 0 END
      + CASE WHEN t.transaction_date - CAST(p.payment_first_seen_at AS DATE) < 1 THEN 10 ELSE 0 END
      AS transaction_pattern_risk_score
  FROM t JOIN o ON t.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id
  JOIN p ON t.payment_id = p.payment_id JOIN m ON o.merchant_id = m.merchant_id
  LEFT JOIN d ON t.txn_id = d.txn_id)
SELECT txn_id, dispute_id, CAST(merchant_risk_score AS INTEGER) AS merchant_risk_score,
  CAST(customer_risk_score AS INTEGER) AS customer_risk_score,
  CAST(transaction_pattern_risk_score AS INTEGER) AS transaction_pattern_risk_score,
  CAST(least(merchant_risk_score + customer_risk_score + transaction_pattern_risk_score, 100)
       AS INTEGER) AS total_risk_score
FROM v
"""


HEAVY_HITTER_INSTRUMENTS_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL})
SELECT payment_id, CAST(count(*) AS BIGINT) AS estimated_rows
FROM t WHERE payment_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.001 * (SELECT count(*) FROM t WHERE payment_id IS NOT NULL)
"""

MERCHANT_UPSERT_SQL = f"""
WITH m AS ({_with_columns(CONFORMED_MERCHANTS_SQL, 'merchant_feed', 'landed_at, source_file')}),
r AS (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY landed_at DESC,
                                   source_file DESC) AS pick,
             count(*) OVER (PARTITION BY merchant_id) AS versions FROM m)
SELECT merchant_id, legal_name, merchant_category_code, country_code, kyb_status, pricing_tier,
  risk_level, is_kyb_approved, is_high_risk, is_enterprise, mcc_category, merchant_created_at,
  landed_at, CAST(versions AS BIGINT) AS versions
FROM r WHERE pick = 1
"""

BIN_RISK_SUMMARY_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
c AS ({CONFORMED_CUSTOMERS_SQL}), p AS ({CONFORMED_PAYMENTS_SQL}),
m AS ({CONFORMED_MERCHANTS_SQL}), d AS ({CONFORMED_DISPUTES_SQL}),
x AS (SELECT p.card_bin, t.txn_id, min(p.payment_id) AS payment_id,
             bool_or(t.is_declined) AS declined, bool_or(NOT t.is_3ds_authenticated) AS unauth,
             bool_or(coalesce(d.is_fraud_dispute, false)) AS fraud
      FROM t JOIN o ON t.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id
      JOIN p ON t.payment_id = p.payment_id JOIN m ON o.merchant_id = m.merchant_id
      LEFT JOIN d ON t.txn_id = d.txn_id GROUP BY 1, 2)
SELECT card_bin, CAST(count(*) AS BIGINT) AS transactions,
  CAST(count(DISTINCT payment_id) AS BIGINT) AS instruments, {_count_if('declined')} AS declined,
  {_count_if('unauth')} AS unauthenticated, {_count_if('fraud')} AS fraud_disputed,
  {_div(_count_if('declined') + ' * 100', 'count(*)', 2, 'DECIMAL(10,2)')} AS decline_rate_pct,
  {_div(_count_if('fraud') + ' * 100', 'count(*)', 2, 'DECIMAL(10,2)')} AS fraud_rate_pct
FROM x GROUP BY 1
"""

# Each named rule of each feed as a predicate over the raw feed columns.
_RAW_RULES = {
    ("merchants", "merchant_feed"): (
        ("valid_merchant_id", "trim(merchant_id, ' ') IS NOT NULL"),
        ("valid_legal_name", "trim(legal_name, ' ') IS NOT NULL AND length(trim(legal_name, ' ')) > 0"),
        ("valid_mcc", "length(mcc) = 4 AND regexp_full_match(mcc, '[0-9]{4}')"),
        ("valid_country", "upper(country) IN ('US', 'GB', 'CA', 'AU')"),
        ("valid_kyb_status", "lower(kyb_status) IN ('pending', 'approved', 'rejected', 'review')"),
        ("valid_pricing_tier", "lower(pricing_tier) IN ('standard', 'premium', 'enterprise')"),
        ("valid_risk_level", "lower(risk_level) IN ('low', 'medium', 'high', 'critical')"),
        ("valid_created_at", "created_at IS NOT NULL")),
    ("customers", "customer_feed"): (
        ("valid_customer_id", "trim(customer_id, ' ') IS NOT NULL"),
        ("valid_email_hash", "lower(email_hash) LIKE 'hash_%'"),
        ("valid_phone_hash", "lower(phone_hash) LIKE 'hash_%'"),
        ("valid_customer_type", "lower(customer_type) IN ('regular', 'vip', 'flagged')"),
        ("valid_created_at", "created_at IS NOT NULL")),
    ("payments", "instrument_feed"): (
        ("valid_payment_id", "trim(payment_id, ' ') IS NOT NULL"),
        ("valid_customer_id", "trim(customer_id, ' ') IS NOT NULL"),
        ("valid_card_brand", "lower(brand) IN ('visa', 'mastercard', 'amex', 'discover', 'diners')"),
        ("valid_card_bin", "length(bin) = 6 AND regexp_full_match(bin, '[0-9]{6}')"),
        ("valid_card_last4", "length(last4) = 4 AND regexp_full_match(last4, '[0-9]{4}')"),
        ("valid_expiry_month", "expiry_month BETWEEN 1 AND 12"),
        ("valid_expiry_year", "expiry_year BETWEEN 2024 AND 2035")),
    ("orders", "order_feed"): (
        ("valid_order_id", "trim(order_id, ' ') IS NOT NULL"),
        ("valid_merchant_id", "trim(merchant_id, ' ') IS NOT NULL"),
        ("valid_customer_id", "trim(customer_id, ' ') IS NOT NULL"),
        ("valid_currency", "currency IN ('USD', 'GBP', 'CAD', 'AUD')"),
        ("valid_total", "total_amount_cents > 0"),
        ("valid_amount_sum", "abs(total_amount_cents - (subtotal_cents + tax_cents + tip_cents)) <= 2"),
        ("valid_created_at", "created_at IS NOT NULL"),
        ("valid_channel", "lower(channel) IN ('ecommerce', 'pos', 'mobile', 'ivr')")),
    ("transactions", "txn_feed"): (
        ("valid_txn_id", "trim(txn_id, ' ') IS NOT NULL"),
        ("valid_order_id", "trim(order_id, ' ') IS NOT NULL"),
        ("valid_payment_id", "trim(payment_id, ' ') IS NOT NULL"),
        ("valid_amount", "amount_cents > 0"),
        ("valid_currency", "currency IN ('USD', 'GBP', 'CAD', 'AUD')"),
        ("valid_state", "lower(state.state_name) IS NOT NULL"),
        ("valid_response_code", "trim(response_code, ' ') IS NOT NULL"),
        ("valid_authorized_at", "authorized_at IS NOT NULL"),
        ("valid_processor", "lower(processor_name) IN ('mastercard_network', 'discover_network', "
                            "'visa_network', 'amex_network')"),
        ("valid_three_ds", "lower(three_ds) IN ('not_supported', 'attempted', 'frictionless', "
                           "'challenge')")),
    ("payouts", "payout_feed"): (
        ("valid_payout_id", "trim(payout_id, ' ') IS NOT NULL"),
        ("valid_merchant_id", "trim(merchant_id, ' ') IS NOT NULL"),
        ("valid_batch_date", "batch_day IS NOT NULL"),
        ("valid_currency", "currency IN ('USD', 'GBP', 'CAD', 'AUD')"),
        ("valid_gross", "gross_cents > 0"),
        ("valid_net_calculation", "abs(net_cents - (gross_cents - fees_cents - reserve_cents)) <= 2"),
        ("valid_status", "lower(status) IN ('paid', 'pending', 'in_transit', 'failed')"),
        ("valid_paid_at", "paid_at IS NOT NULL")),
    ("disputes", "dispute_feed"): (
        ("valid_dispute_id", "trim(dispute_id, ' ') IS NOT NULL"),
        ("valid_txn_id", "trim(txn_id, ' ') IS NOT NULL"),
        ("valid_reason_code", "reason_code IS NOT NULL"),
        ("valid_amount", "amount_cents > 0"),
        ("valid_stage", "lower(stage) IN ('inquiry', 'chargeback', 'pre_arbitration', 'arbitration')"),
        ("valid_opened_at", "opened_at IS NOT NULL"),
        ("valid_date_logic", "closed_at IS NULL OR closed_at >= opened_at"),
        ("valid_status", "lower(status) IN ('open', 'pending_evidence', 'won', 'lost')"),
        ("valid_liability", "lower(liability) IN ('merchant', 'issuer', 'shared')")),
}

EXPECTATION_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS feed, '{name}' AS rule_name,
  (SELECT CAST(count(*) AS BIGINT) FROM {table}) AS input_rows,
  (SELECT CAST(count(*) FILTER (WHERE NOT coalesce({test}, false)) AS BIGINT) FROM {table})
    AS failed_rows,
  (SELECT CAST(count(*) FILTER (WHERE {' AND '.join(f'coalesce({t}, false)' for _, t in rules)})
          AS BIGINT) FROM {table}) AS kept_rows"""
    for (entity, table), rules in _RAW_RULES.items() for name, test in rules)


MERCHANT_FEE_MARGIN_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
m AS ({CONFORMED_MERCHANTS_SQL}),
x AS (SELECT o.merchant_id, t.txn_id, max(t.transaction_date) AS transaction_date,
             max(t.transaction_amount) AS amount, max(t.fees_total_amount) AS fees,
             max(t.network_fee_amount) AS network_fees
      FROM t JOIN o ON t.order_id = o.order_id WHERE t.is_successful GROUP BY 1, 2),
p AS (SELECT merchant_id, max(pricing_tier) AS pricing_tier FROM m GROUP BY 1),
s AS (SELECT p.pricing_tier, CAST(date_trunc('month', x.transaction_date) AS DATE) AS month,
             CAST(count(*) AS BIGINT) AS transactions,
             CAST(sum(x.amount) AS DECIMAL(28,2)) AS volume,
             CAST(sum(x.fees) AS DECIMAL(28,2)) AS fees,
             CAST(sum(x.network_fees) AS DECIMAL(28,2)) AS network_fees
      FROM x JOIN p ON x.merchant_id = p.merchant_id GROUP BY 1, 2)
SELECT pricing_tier, month, transactions, volume, fees, network_fees,
  CAST(fees - network_fees AS DECIMAL(28,2)) AS margin,
  {_div('CAST(fees * 100 AS HUGEINT) * 100', 'CAST(volume * 100 AS HUGEINT)', 2, 'DECIMAL(10,2)')}
    AS effective_fee_rate_pct,
  {_div('CAST((fees - network_fees) * 100 AS HUGEINT) * 100', 'CAST(fees * 100 AS HUGEINT)', 2,
        'DECIMAL(10,2)')} AS margin_pct
FROM s
"""

REFUND_RATES_SQL = f"""
WITH t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
x AS (SELECT o.merchant_id, t.txn_id, max(t.transaction_date) AS transaction_date,
             max(t.transaction_amount) AS amount,
             bool_or(t.transaction_state_category = 'refunded') AS refunded
      FROM t JOIN o ON t.order_id = o.order_id GROUP BY 1, 2)
SELECT merchant_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS transactions, {_count_if('refunded')} AS refunded,
  CAST(coalesce(sum(amount) FILTER (WHERE refunded), 0) AS DECIMAL(28,2)) AS refunded_amount,
  {_div(_count_if('refunded') + ' * 100', 'count(*)', 2, 'DECIMAL(10,2)')} AS refund_rate_pct
FROM x GROUP BY 1, 2
"""


DISPUTE_LIABILITY_SUMMARY_SQL = f"""
WITH d AS ({_with_columns(CONFORMED_DISPUTES_SQL, 'dispute_feed', 'landed_at')}),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dispute_id ORDER BY landed_at DESC,
        stage_severity_level DESC, dispute_status DESC) AS pick FROM d) WHERE pick = 1),
t AS ({CONFORMED_TRANSACTIONS_SQL}), o AS ({CONFORMED_ORDERS_SQL}),
x AS (SELECT DISTINCT t.txn_id, o.merchant_id FROM t JOIN o ON t.order_id = o.order_id)
SELECT x.merchant_id, CAST(date_trunc('month', CAST(l.dispute_opened_at AS DATE)) AS DATE) AS month,
  l.liability_party, CAST(count(*) AS BIGINT) AS disputes,
  CAST(sum(l.dispute_amount) AS DECIMAL(28,2)) AS amount,
  {_count_if("l.dispute_status = 'won'")} AS won, {_count_if("l.dispute_status = 'lost'")} AS lost,
  {_count_if('NOT l.is_dispute_closed')} AS still_open,
  CAST(coalesce(sum(l.dispute_amount) FILTER (WHERE l.dispute_status = 'lost'), 0)
       AS DECIMAL(28,2)) AS lost_amount
FROM l JOIN x ON l.txn_id = x.txn_id GROUP BY 1, 2, 3
"""


def _latest(conformed: str, feed: str, key: str, columns: str, state_time: bool = False) -> str:
    """SQL for the latest landed valid row of each id; ties go to the greatest values in column order."""
    order = ["landed_at", *columns.replace("\n", " ").split(", ")]
    if state_time:
        order.insert(0, "state.timestamp")
    ranks = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in order)
    source = _with_columns(conformed, feed, "landed_at" + (", state" if state_time else ""))
    return f"SELECT * FROM ({source}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {ranks}) = 1"


_LATEST_TRANSACTIONS = _latest(CONFORMED_TRANSACTIONS_SQL, "txn_feed", "txn_id", """order_id, payment_id,
 transaction_currency, amount_cents, transaction_state, state_timestamp, transaction_state_category, response_code,
 response_code_description, three_ds_status, is_3ds_authenticated, fees_total_cents, network_fee_cents, processor_name,
 is_successful, is_failed, is_disputed, is_declined, transaction_authorized_at""", state_time=True)
_LATEST_ORDERS = _latest(CONFORMED_ORDERS_SQL, "order_feed", "order_id", """merchant_id, customer_id, order_currency,
 subtotal_cents, tax_cents, tip_cents, total_amount_cents, order_channel, order_created_at""")
_LATEST_PAYOUTS = _latest(CONFORMED_PAYOUTS_SQL, "payout_feed", "payout_id", """merchant_id, payout_batch_date,
 payout_currency, gross_cents, fees_cents, reserve_cents, net_cents, payout_transaction_count, payout_status,
 payout_paid_at""")

_PROFILE = "legal_name, merchant_category_code, country_code, kyb_status, pricing_tier, risk_level"

MERCHANT_HISTORY_SQL = f"""
WITH m AS ({_with_columns(CONFORMED_MERCHANTS_SQL, 'merchant_feed', 'landed_at, source_file')}),
one AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY merchant_id, landed_at ORDER BY source_file DESC,
  {', '.join(f'{c} DESC' for c in _PROFILE.split(', '))}) = 1),
changed AS (SELECT *, ({_PROFILE}) IS DISTINCT FROM lag(({_PROFILE})) OVER (PARTITION BY merchant_id ORDER BY landed_at)
  AS opens FROM one),
v AS (SELECT merchant_id, {_PROFILE}, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY merchant_id ORDER BY landed_at) AS valid_to FROM changed WHERE opens)
SELECT *, valid_to IS NULL AS is_current FROM v
"""

UNAPPROVED_PROCESSING_SQL = f"""
WITH h AS ({MERCHANT_HISTORY_SQL}), t AS ({_LATEST_TRANSACTIONS}), o AS ({_LATEST_ORDERS}),
judged AS (SELECT o.merchant_id, t.transaction_amount, t.transaction_authorized_at AS paid_at, coalesce((SELECT h.kyb_status
  FROM h WHERE h.merchant_id = o.merchant_id AND h.valid_from <= t.transaction_authorized_at
  AND (h.valid_to IS NULL OR h.valid_to > t.transaction_authorized_at)), 'unknown') AS status_then
  FROM t JOIN o ON t.order_id = o.order_id WHERE t.is_successful)
SELECT j.merchant_id, status_then, count(*) AS transactions, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS amount,
  min(paid_at) AS first_at, max(paid_at) AS last_at, any_value(h.kyb_status) AS status_now
FROM judged j LEFT JOIN h ON h.merchant_id = j.merchant_id AND h.is_current
WHERE status_then <> 'approved' GROUP BY 1, 2
"""

MERCHANT_BALANCES_SQL = f"""
WITH t AS ({_LATEST_TRANSACTIONS}), o AS ({_LATEST_ORDERS}), y AS ({_LATEST_PAYOUTS}),
entries AS (
  SELECT o.merchant_id, t.transaction_date AS day, coalesce(t.net_amount, 0) AS credit, 0 AS debit, 0 AS reserve
  FROM t JOIN o ON t.order_id = o.order_id WHERE t.transaction_state IN ('completed', 'closed', 'settled')
  UNION ALL SELECT merchant_id, CAST(payout_paid_at AS DATE), 0, coalesce(net_amount, 0), coalesce(reserve_amount, 0)
  FROM y WHERE payout_status = 'paid'),
days AS (SELECT DISTINCT merchant_id, day FROM entries)
SELECT d.merchant_id, d.day, CAST(sum(credit) FILTER (e.day = d.day) AS DECIMAL(28,2)) AS credited,
  CAST(sum(debit) FILTER (e.day = d.day) AS DECIMAL(28,2)) AS paid_out,
  CAST(sum(credit) - sum(debit) AS DECIMAL(28,2)) AS balance, CAST(sum(reserve) AS DECIMAL(28,2)) AS reserve_held
FROM days d JOIN entries e ON e.merchant_id = d.merchant_id AND e.day <= d.day GROUP BY 1, 2
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH t AS ({_with_columns(CONFORMED_TRANSACTIONS_SQL, 'txn_feed', 'landed_at')}),
o AS ({_with_columns(CONFORMED_ORDERS_SQL, 'order_feed', 'landed_at')}),
j AS (SELECT o.merchant_id, t.transaction_date, o.total_amount, greatest(t.landed_at, o.landed_at) AS known_at
  FROM t JOIN o ON t.order_id = o.order_id),
r AS (SELECT *, CAST(known_at AS DATE) + (epoch_us(known_at) % 86400000000 > 6 * 3600000000)::INT AS seen_on
  FROM j)
SELECT merchant_id, transaction_date, count(*) FILTER (seen_on > transaction_date + 1) AS late_rows,
  CAST(coalesce(sum(total_amount) FILTER (seen_on <= transaction_date + 1), 0) AS DECIMAL(28,2)) AS first_gross,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS final_gross,
  CAST(coalesce(sum(total_amount) FILTER (seen_on > transaction_date + 1), 0) AS DECIMAL(28,2)) AS restatement,
  max(seen_on) AS settled_on
FROM r GROUP BY 1, 2 HAVING max(seen_on) > transaction_date + 1
"""

DISPUTE_EVIDENCE_SQL = f"""
WITH s AS ({DISPUTE_CURRENT_STATE_SQL}), d AS ({CONFORMED_DISPUTES_SQL}),
j AS (SELECT t.*, o.customer_id, o.merchant_id FROM ({CONFORMED_TRANSACTIONS_SQL}) t
  JOIN ({CONFORMED_ORDERS_SQL}) o ON t.order_id = o.order_id),
c AS (SELECT s.dispute_id, j.* FROM s JOIN j ON s.txn_id = j.txn_id
  WHERE NOT s.is_dispute_closed AND s.dispute_category = 'fraud_related'),
p AS (SELECT c.dispute_id, j.txn_id, bool_or(j.payment_id = c.payment_id) AS same_card, min(j.transaction_authorized_at) AS at
  FROM c JOIN j ON j.customer_id = c.customer_id AND j.merchant_id = c.merchant_id AND j.txn_id <> c.txn_id
  AND j.transaction_authorized_at < c.transaction_authorized_at
  WHERE j.is_successful AND j.txn_id NOT IN (SELECT txn_id FROM d) GROUP BY 1, 2)
SELECT x.dispute_id, x.txn_id, x.is_3ds_authenticated, count(p.txn_id) AS prior_payments,
  count(*) FILTER (p.same_card) AS same_card_payments, min(p.at) AS first_prior_at,
  coalesce(string_agg(p.txn_id, ',' ORDER BY p.txn_id), '') AS prior_txns
FROM (SELECT dispute_id, txn_id, bool_or(is_3ds_authenticated) AS is_3ds_authenticated FROM c GROUP BY 1, 2) x
LEFT JOIN p ON p.dispute_id = x.dispute_id GROUP BY 1, 2, 3
"""

RISK_SCORE_BACKTEST_SQL = f"""
WITH r AS ({RISK_SCORES_SQL.replace("SELECT txn_id,", "SELECT txn_id, transaction_amount,").replace(
    " d.dispute_id,", " d.dispute_id, t.transaction_amount,")}), d AS ({CONFORMED_DISPUTES_SQL}),
e AS (SELECT r.txn_id, max(total_risk_score) AS score, max(transaction_amount) AS amount,
  r.txn_id IN (SELECT txn_id FROM d WHERE is_fraud_dispute) AS fraud FROM r GROUP BY 1)
SELECT s.score AS threshold, count(*) AS flagged, count(*) FILTER (fraud) AS fraud_caught,
  CAST(coalesce(sum(amount) FILTER (fraud), 0) AS DECIMAL(28,2)) AS fraud_amount,
  CAST(coalesce(sum(amount) FILTER (NOT fraud), 0) AS DECIMAL(28,2)) AS good_amount,
  {_div('(count(*) FILTER (fraud)) * 100', 'count(*)', 2, 'DECIMAL(10,2)')} AS precision_pct,
  {_div('(count(*) FILTER (fraud)) * 100', 'any_value((SELECT count(*) FROM e WHERE fraud))', 2, 'DECIMAL(10,2)')} AS recall_pct
FROM (SELECT DISTINCT score FROM e) s JOIN e ON e.score >= s.score GROUP BY 1
"""

COMPROMISED_MERCHANTS_SQL = f"""
WITH d AS ({CONFORMED_DISPUTES_SQL}),
j AS (SELECT t.txn_id, t.payment_id, t.transaction_authorized_at AS used_at, o.merchant_id
  FROM ({CONFORMED_TRANSACTIONS_SQL}) t JOIN ({CONFORMED_ORDERS_SQL}) o ON t.order_id = o.order_id),
f AS (SELECT payment_id, min(used_at) AS fraud_at FROM j
  WHERE txn_id IN (SELECT txn_id FROM d WHERE dispute_category = 'fraud_related') GROUP BY 1),
e AS (SELECT j.* FROM j JOIN f ON j.payment_id = f.payment_id AND j.used_at < f.fraud_at),
s AS (SELECT merchant_id, count(DISTINCT payment_id) AS stolen_cards, min(used_at) AS first_exposed_at,
  max(used_at) AS last_exposed_at FROM e GROUP BY 1),
c AS (SELECT merchant_id, count(DISTINCT payment_id) AS cards FROM j GROUP BY 1)
SELECT c.merchant_id, cards, stolen_cards, {_div('stolen_cards * 100', 'cards', 2, 'DECIMAL(10,2)')} AS stolen_pct,
  stolen_cards / cards / ((SELECT count(DISTINCT payment_id) FROM e) / (SELECT count(DISTINCT payment_id) FROM j)) AS lift,
  first_exposed_at, last_exposed_at
FROM c JOIN s ON c.merchant_id = s.merchant_id
"""

MERCHANT_ANOMALIES_SQL = f"""
WITH j AS (SELECT o.merchant_id, t.transaction_date AS day, t.txn_id, t.is_declined
  FROM ({CONFORMED_TRANSACTIONS_SQL}) t JOIN ({CONFORMED_ORDERS_SQL}) o ON t.order_id = o.order_id),
a AS (SELECT merchant_id, day, count(DISTINCT txn_id) AS n, count(DISTINCT txn_id) FILTER (is_declined) AS d FROM j GROUP BY 1, 2),
c AS (SELECT merchant_id, first, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), TIMESTAMP '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT merchant_id, min(day) AS first FROM a GROUP BY 1)),
x AS (SELECT c.merchant_id, c.first, c.day, coalesce(n, 0) AS n, coalesce(d, 0) AS d
  FROM c LEFT JOIN a ON a.merchant_id = c.merchant_id AND a.day = c.day),
w AS (SELECT x.merchant_id, x.day, any_value(x.n) AS n, any_value(x.d) AS d, avg(b.n) AS m, stddev_pop(b.n) AS s,
  sum(b.d) / nullif(sum(b.n), 0) AS p
  FROM x JOIN x b ON b.merchant_id = x.merchant_id AND b.day BETWEEN x.day - 28 AND x.day - 1
  WHERE x.day >= x.first + 28 GROUP BY 1, 2)
SELECT merchant_id, day, 'volume_drop' AS kind, n AS observed, m AS expected FROM w WHERE n < m - 3 * s - 1e-9
UNION ALL SELECT merchant_id, day, 'volume_surge', n, m FROM w WHERE n >= 5 AND n > m + 3 * s + 1e-9
UNION ALL SELECT merchant_id, day, 'decline_surge', d, n * p FROM w WHERE d >= 5 AND d > n * p + 3 * sqrt(n * p * (1 - p)) + 1e-9
"""

SETTLEMENT_ALLOCATION_SQL = f"""
WITH t AS (SELECT o.merchant_id, t.txn_id, t.transaction_amount AS amount, sum(t.transaction_amount) OVER (
    PARTITION BY o.merchant_id ORDER BY t.transaction_authorized_at, t.txn_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM ({_LATEST_TRANSACTIONS}) t JOIN ({_LATEST_ORDERS}) o ON t.order_id = o.order_id
  WHERE t.transaction_state IN ('completed', 'closed', 'settled')),
y AS (SELECT merchant_id, payout_id, payout_paid_at AS paid_at, gross_amount AS amount, sum(gross_amount) OVER (
    PARTITION BY merchant_id ORDER BY payout_paid_at, payout_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM ({_LATEST_PAYOUTS}) WHERE payout_status = 'paid'),
settled AS (SELECT t.merchant_id, t.txn_id, y.payout_id, y.paid_at,
  least(t.upto, y.upto) - greatest(t.upto - t.amount, y.upto - y.amount) AS part
  FROM t JOIN y ON t.merchant_id = y.merchant_id),
every AS (SELECT * FROM settled WHERE part > 0 UNION ALL
  SELECT t.merchant_id, t.txn_id, NULL, NULL, least(t.amount, t.upto - coalesce(z.total, 0))
  FROM t LEFT JOIN (SELECT merchant_id, sum(amount) AS total FROM y GROUP BY 1) z ON t.merchant_id = z.merchant_id)
SELECT merchant_id, txn_id, payout_id, paid_at, CAST(part AS DECIMAL(18,2)) AS allocated_amount FROM every WHERE part > 0
"""

EXPECTED_DISPUTES_SQL = f"""
WITH p AS (SELECT t.txn_id, o.merchant_id, t.transaction_date AS day, t.transaction_amount AS amount
  FROM ({_LATEST_TRANSACTIONS}) t JOIN ({_LATEST_ORDERS}) o ON t.order_id = o.order_id
  WHERE NOT t.is_declined AND t.transaction_date < DATE '2025-07-01'),
k AS (SELECT p.merchant_id, s.dispute_amount AS amount, greatest(CAST(s.dispute_opened_at AS DATE) - p.day, 0) AS lag
  FROM ({DISPUTE_CURRENT_STATE_SQL}) s JOIN p ON s.txn_id = p.txn_id WHERE s.dispute_opened_at < TIMESTAMP '2025-07-01'),
r AS (SELECT lag, CAST(sum(amount) AS DOUBLE) / (SELECT sum(amount) FROM p WHERE day < DATE '2025-07-01' - CAST(k.lag AS INTEGER)) AS rate
  FROM k GROUP BY lag),
e AS (SELECT merchant_id, count(*) AS payments, sum(amount) AS amount, sum(CAST(amount AS DOUBLE) * coalesce(
  (SELECT sum(rate) FROM r WHERE r.lag >= DATE '2025-07-01' - p.day), 0)) AS expected_amount FROM p GROUP BY 1)
SELECT merchant_id, payments, CAST(amount AS DECIMAL(28,2)) AS amount, CAST(coalesce((SELECT sum(k.amount) FROM k
  WHERE k.merchant_id = e.merchant_id), 0) AS DECIMAL(28,2)) AS disputed_amount, round(expected_amount, 6) AS expected_amount FROM e
"""
