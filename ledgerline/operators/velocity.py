"""Velocity checks per payment instrument over trailing time windows.

An attempt counts from its own time until it leaves the window, so each one is an
event that adds to its instrument's counts and, an hour and a day later, events that
take it off again.  A running sum over these events gives every trailing count, in time
linear in the attempts.  Events are summed per instrument and hour first; running
totals of those hours carry over, so that a shared card spreads over as many tasks as
it has busy hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3600 * 1_000_000
DAY_US = 24 * HOUR_US
COUNTS = ("attempts_1h", "attempts_24h", "declines_24h")


def instrument_velocity(t: DataFrame, burst_attempts_1h: int = 5,
                        burst_declines_24h: int = 3) -> DataFrame:
    """Attempts in the trailing hour and day, and declines in the day, per attempt."""
    attempts = (t.groupBy("txn_id", "payment_id", "transaction_authorized_at")
                .agg(F.expr("int(coalesce(bool_or(is_declined), false)) AS declined"))
                .selectExpr("*", "unix_micros(transaction_authorized_at) AS at_us"))
    events = attempts.selectExpr(
        "txn_id", "payment_id", "transaction_authorized_at",
        f"""inline(array(
            struct(at_us AS us, 1 AS attempts_1h, 1 AS attempts_24h, declined AS declines_24h, true AS own),
            struct(at_us + {HOUR_US} AS us, -1 AS attempts_1h, 0 AS attempts_24h, 0 AS declines_24h, false AS own),
            struct(at_us + {DAY_US} AS us, 0 AS attempts_1h, -1 AS attempts_24h, -declined AS declines_24h,
                   false AS own)))""").withColumn("hour", F.expr(f"floor(us / {HOUR_US})"))
    before = Window.partitionBy("payment_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("payment_id", "hour").agg(*(F.sum(c).alias(c) for c in COUNTS))
               .select(F.col("payment_id").alias("card"), F.col("hour").alias("card_hour"),
                       *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in COUNTS)))
    within = Window.partitionBy("payment_id", "hour").orderBy("us").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumns({c: F.sum(c).over(within) for c in COUNTS}).where("own")
    return counted.join(carried, F.expr("payment_id <=> card AND hour <=> card_hour")).selectExpr(
        "txn_id", "payment_id", "transaction_authorized_at",
        *(f"CAST({c} + {c}_before AS BIGINT) AS {c}" for c in COUNTS)).withColumn(
        "burst", F.expr(f"attempts_1h >= {int(burst_attempts_1h)} OR declines_24h >= {int(burst_declines_24h)}"))
