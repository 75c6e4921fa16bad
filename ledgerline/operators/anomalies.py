"""Days on which a merchant departs from its own recent past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_DAYS = 28
FEWEST = 5  # payments, or declines, below which a surge means nothing

# A count departs if it is more than three standard deviations from what was expected. Both
# sides are multiplied out and squared, so whole numbers decide and rounding has no say.
_SPREAD = f"9 * ({HISTORY_DAYS} * squares - CAST(n_sum AS DECIMAL(18,0)) * n_sum)"
_OFF = f"CAST({HISTORY_DAYS} * n - n_sum AS DECIMAL(18,0))"
_DECLINES_OFF = "CAST(d * n_sum - n * d_sum AS DECIMAL(18,0))"
_DECLINES_SPREAD = "9 * CAST(n * d_sum AS DECIMAL(18,0)) * CAST(n_sum - d_sum AS DECIMAL(18,0))"
KINDS = (
    ("volume_drop", f"{_OFF} < 0 AND {_OFF} * {_OFF} > {_SPREAD}", "n", f"n_sum / {HISTORY_DAYS}D"),
    ("volume_surge", f"n >= {FEWEST} AND {_OFF} > 0 AND {_OFF} * {_OFF} > {_SPREAD}", "n", f"n_sum / {HISTORY_DAYS}D"),
    ("decline_surge", f"n_sum > 0 AND d >= {FEWEST} AND {_DECLINES_OFF} > 0 AND "
                      f"{_DECLINES_OFF} * {_DECLINES_OFF} > {_DECLINES_SPREAD}", "d", "n * (d_sum / CAST(n_sum AS DOUBLE))"),
)


def merchant_anomalies(transactions: DataFrame, orders: DataFrame, as_of: str) -> DataFrame:
    """Drops and surges of payments, and surges of declines, per merchant and day before ``as_of``.

    A day is measured against the 28 days before it.  Days without payments count too, so an
    outage shows.  Payments are counted per day first; windows then hold one row a day.
    """
    each = (transactions.select("order_id", "txn_id", "transaction_date", "is_declined")
            .join(orders.select("order_id", "merchant_id"), "order_id")
            .groupBy("merchant_id", "transaction_date", "txn_id").agg(F.expr("bool_or(is_declined) AS declined")))
    active = each.groupBy("merchant_id", F.col("transaction_date").alias("day")).agg(
        F.expr("count(1) AS n"), F.expr("count_if(declined) AS d"))
    last = f"date_sub(DATE '{as_of}', 1)"
    days = active.groupBy("merchant_id").agg(F.min("day").alias("first")).where(
        f"date_add(first, {HISTORY_DAYS}) <= {last}").selectExpr(
        "merchant_id", "first", f"explode(sequence(first, {last})) AS day")
    before = Window.partitionBy("merchant_id").orderBy("day").rowsBetween(-HISTORY_DAYS, -1)
    judged = (days.join(active, ["merchant_id", "day"], "left")
              .selectExpr("merchant_id", "first", "day", "coalesce(n, 0) AS n", "coalesce(d, 0) AS d")
              .withColumns({"n_sum": F.sum("n").over(before), "d_sum": F.sum("d").over(before),
                            "squares": F.sum(F.expr("CAST(n * n AS DECIMAL(18,0))")).over(before)})
              .where(f"day >= date_add(first, {HISTORY_DAYS})"))
    found = ", ".join(f"CASE WHEN {test} THEN struct('{kind}' AS kind, {observed} AS observed, {expected} AS expected) END"
                      for kind, test, observed, expected in KINDS)
    return (judged.selectExpr("merchant_id", "day", f"explode(array_compact(array({found}))) AS a")
            .select("merchant_id", "day", "a.kind", "a.observed", "a.expected"))
