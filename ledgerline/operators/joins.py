"""Equi-joins that attach context to conformed transactions.

Join strategy is left to adaptive query execution: it measures each side at
runtime and broadcasts only a side under ``spark.sql.autoBroadcastJoinThreshold``
(merchants, a few thousand rows, normally qualifies), otherwise it shuffles
both sides on the key and splits skewed partitions (the shared hot card on
``payment_id``, the hot merchants on ``merchant_id``).  Nothing here forces a
broadcast of a table that grows with the data.

Repeated keys multiply rows: the joins never deduplicate silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_as(df: DataFrame, alias: str, columns: list[str]) -> DataFrame:
    """Prune a side to the columns a view needs and give it an alias."""
    return df.select(*columns).alias(alias)


def join_order(t: DataFrame, o: DataFrame) -> DataFrame:
    """Transactions (alias t) to their order (alias o); orphans vanish."""
    return t.join(o, F.expr("t.order_id = o.order_id"), "inner")


def join_merchant(df: DataFrame, m: DataFrame) -> DataFrame:
    """Attach the order's merchant (alias m)."""
    return df.join(m, F.expr("o.merchant_id = m.merchant_id"), "inner")


def join_customer(df: DataFrame, c: DataFrame) -> DataFrame:
    """Attach the order's customer (alias c), not the card owner."""
    return df.join(c, F.expr("o.customer_id = c.customer_id"), "inner")


def join_instrument(df: DataFrame, p: DataFrame) -> DataFrame:
    """Attach the payment instrument (alias p) used by the transaction."""
    return df.join(p, F.expr("t.payment_id = p.payment_id"), "inner")


def arrived_last(newest: str, aliases: str = "tocpm") -> str:
    """Whether the row of ``newest`` reached its table after the rows it is joined to.

    Of rows that arrived at the same moment the first in ``aliases`` counts as the last, so
    exactly one alias of a combination fulfils this.
    """
    place = aliases.index(newest)
    return " AND ".join(
        f"{other}._processed_at {'<' if i < place else '<='} {newest}._processed_at"
        for i, other in enumerate(aliases) if other != newest)


def attach_disputes(df: DataFrame, d: DataFrame) -> DataFrame:
    """Left join disputes (alias d): one row per dispute, or one without."""
    return df.join(d, F.expr("t.txn_id = d.txn_id"), "left")


def attach_payouts(df: DataFrame, y: DataFrame, merchant: str, day: str) -> DataFrame:
    """Left join payouts (alias y) of the same merchant whose batch day is ``day``.

    One row per matching payout; a day without a payout keeps one row with
    NULL payout fields.  Currency is not part of the match.
    """
    return df.join(
        y, F.expr(f"{merchant} = y.merchant_id AND {day} = y.payout_batch_date"), "left")
