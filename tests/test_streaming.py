"""Streaming layers: exactly-once appends across runs, late parents, schema
growth and keyed merges.  All rows are made up."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.conform import conform
from ledgerline.operators.quality import raw_records
from ledgerline.operators.risk import risk_fraud_monitoring
from ledgerline.operators.views import risk_operations
from ledgerline.plans import layers
from ledgerline.streaming.bronze import (
    evolve_schema, ingest_feed, raw_table_schema, read_raw_table, remembered_schema,
)
from ledgerline.streaming.silver import conform_stream

from feeds import GOLDEN, frame, scratch

AS_OF = "2025-07-01"
FEED_COLUMNS = ["order_id", "merchant_id", "customer_id", "currency", "subtotal_cents",
                "tax_cents", "tip_cents", "total_amount_cents", "channel", "created_at"]


def _orders(spark, ids, landed):
    base = GOLDEN["orders"][0]
    return frame(spark, "orders", [(i, *base[1:]) for i in ids], landed_at=landed)


def test_raw_ingest_is_exactly_once_across_runs(spark, tmp_path):
    root = scratch(tmp_path)
    landing, table, cp = f"{root}/landing", f"{root}/raw", f"{root}/cp"
    first = _orders(spark, ["a", "b", "b"], dt.datetime(2025, 1, 1))
    second = _orders(spark, [" c ", "d"], dt.datetime(2025, 1, 2))
    first.write.parquet(landing, mode="append")
    ingest_feed(spark, landing, "orders", table, cp)
    assert read_raw_table(spark, table).count() == 3
    ingest_feed(spark, landing, "orders", table, cp)      # nothing new landed
    assert read_raw_table(spark, table).count() == 3
    second.write.parquet(landing, mode="append")
    ingest_feed(spark, landing, "orders", table, cp)
    raw = read_raw_table(spark, table)
    got = sorted(tuple(r) for r in raw.select(*FEED_COLUMNS).collect())
    expected = sorted(tuple(r) for r in first.union(second).select(*FEED_COLUMNS).collect())
    assert got == expected
    assert {r._source_file_name for r in raw.collect()} == {"part-00001.jsonl"}


def test_conformed_stream_equals_batch_conformance(spark, tmp_path):
    root = scratch(tmp_path)
    feed = _orders(spark, ["a", " b", None], dt.datetime(2025, 1, 1))
    feed.write.parquet(f"{root}/landing")
    schema = evolve_schema(spark, f"{root}/landing", "orders")
    ingest_feed(spark, f"{root}/landing", "orders", f"{root}/raw", f"{root}/cp1", schema=schema)
    report = conform_stream(spark, "orders", f"{root}/raw", raw_table_schema("orders", schema),
                            f"{root}/silver", f"{root}/cp2", AS_OF)
    stream_rows = spark.read.parquet(f"{root}/silver").drop("_ingested_at", "_processed_at")
    batch_rows = conform("orders", raw_records(feed)).drop("_ingested_at", "_processed_at")
    assert sorted(stream_rows.collect()) == sorted(batch_rows.collect())
    assert sum(r["valid_order_id"] for r in report) == 1
    assert sum(r["input_rows"] for r in report) == 3


def test_new_field_becomes_nullable_column_and_stops_at_raw(spark, tmp_path):
    root = scratch(tmp_path)
    landing, table, cp = f"{root}/landing", f"{root}/raw", f"{root}/cp"
    _orders(spark, ["a"], dt.datetime(2025, 1, 1)).write.parquet(landing, mode="append")
    ingest_feed(spark, landing, "orders", table, cp, schema=evolve_schema(spark, landing, "orders"))
    (_orders(spark, ["b"], dt.datetime(2025, 1, 2)).withColumn("promo_code", F.lit("P1"))
     .write.parquet(landing, mode="append"))
    ingest_feed(spark, landing, "orders", table, cp, schema=evolve_schema(spark, landing, "orders"))
    raw = read_raw_table(spark, table)
    assert {(r.order_id, r.promo_code) for r in raw.collect()} == {("a", None), ("b", "P1")}
    assert "promo_code" not in conform("orders", raw).columns


def _silver_tables(spark, root, feeds):
    paths = {}
    for entity, df in feeds.items():
        raw = f"{root}/raw_{entity}"
        df.write.parquet(f"{root}/land_{entity}", mode="append")
        schema = evolve_schema(spark, f"{root}/land_{entity}", entity)
        ingest_feed(spark, f"{root}/land_{entity}", entity, raw, f"{root}/cpr_{entity}",
                    schema=schema)
        conform_stream(spark, entity, raw, raw_table_schema(entity, schema), f"{root}/s_{entity}",
                       f"{root}/cps_{entity}", AS_OF)
        paths[entity] = f"{root}/s_{entity}"
    return paths


def _merchant_rows(spark):
    base = GOLDEN["merchants"][0]
    rows = [("m1", *base[1:], "f1", dt.datetime(2025, 1, 1)),
            ("m1", base[1], base[2], base[3], "approved", *base[5:], "f2", dt.datetime(2025, 2, 1)),
            ("m1", base[1], base[2], base[3], "bogus", *base[5:], "f3", dt.datetime(2025, 3, 1)),
            ("m2", *base[1:], "f1", dt.datetime(2025, 1, 1)),
            ("m2", *base[1:], "f1", dt.datetime(2025, 1, 1))]
    feed = frame(spark, "merchants", rows)
    return conform("merchants", feed, keep=("landed_at", "source_file"))


def test_schema_looks_at_each_landed_file_once(spark, tmp_path):
    landing, memory = scratch(tmp_path), scratch(tmp_path)
    _orders(spark, ["a"], dt.datetime(2025, 1, 1)).withColumn("promo_code", F.lit("P1")).write.parquet(landing)
    first = remembered_schema(spark, landing, "orders", memory)
    for old in pathlib.Path(landing).glob("part-*.parquet"):
        old.write_bytes(b"no parquet")      # made unreadable: opening it again would fail
    for crc in pathlib.Path(landing).glob(".*.crc"):
        crc.write_bytes(b"")
    assert remembered_schema(spark, landing, "orders", memory) == first
    (_orders(spark, ["b"], dt.datetime(2025, 1, 2)).withColumn("gift", F.lit(True))
     .write.mode("append").parquet(landing))
    assert remembered_schema(spark, landing, "orders", memory).names == [*first.names, "gift"]
