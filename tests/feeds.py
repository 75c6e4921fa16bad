"""Builders for small feed tables that tests write out and read back.

Rows are given in the field order of each feed's declared schema; the
landing file and time are appended (defaults below).  All values are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from ledgerline.sources.feeds import FEEDS, feed_schema

T0 = dt.datetime(2025, 6, 30, 12, 0, 0)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def frame(spark, entity: str, rows: list[tuple], source_file: str | None = None,
          landed_at: dt.datetime = T0):
    """A feed DataFrame; each row may already end with (source_file, landed_at)."""
    width = len(feed_schema(entity, with_lineage=False).fields)
    full = []
    for row in rows:
        if len(row) == width:
            row = (*row, source_file or f"{entity}/part-00001.jsonl", landed_at)
        full.append(row)
    return spark.createDataFrame(full, feed_schema(entity, with_lineage=True))


def write_feeds(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each feed (missing feeds empty) as <root>/<table>.parquet; returns root."""
    os.makedirs(root, exist_ok=True)
    for entity, feed in FEEDS.items():
        frame(spark, entity, tables.get(entity, [])).coalesce(1).write.parquet(
            f"{root}/{feed.table}.parquet")
    return root


def scratch(tmp_path) -> str:
    return str(tmp_path / uuid.uuid4().hex[:8])


# One payment through every layer, as of 2025-07-01 (made-up values).
GOLDEN = {
    "merchants": [(" m1 ", "Acme Foods", "5812", "us", "Review", "standard", "HIGH",
                   ts("2024-07-01 00:00:00"))],
    "customers": [("c1", "hash_a", "hash_b", "regular", ts("2025-06-15 00:30:00"))],
    "payments": [("p1", "c1", "Visa", "411111", "0042", 7, 2025, None, "active",
                  ts("2025-06-15 01:00:00"))],
    "orders": [("o1", "m1", "c1", "USD", 30000, 2400, 4500, 36900, "ecommerce",
                ts("2025-06-15 05:59:58"))],
    "transactions": [("t1", "o1", "p1", "USD", 36900, ("completed", 1749967201500), "00",
                      "attempted", 1100, 12, "visa_network", ts("2025-06-15 06:00:01"))],
    "payouts": [("y1", "m1", day("2025-06-15"), "USD", 36900, 1112, 100, 35688, 1, "paid",
                 ts("2025-06-19 09:00:00"))],
    "disputes": [("d1", "t1", "duplicate", "inquiry", "merchant", "open", 36900,
                  ts("2025-06-23 10:00:00"), None)],
}
