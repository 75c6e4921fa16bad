"""Raw-table lineage and quality reporting over the named rules.

``raw_records`` turns landed feed records into raw (bronze) rows: the feed
columns unchanged plus landing lineage.  ``expectation_counts`` and
``rule_violations`` report what conformance drops, computed in one pass over
each feed with map-side partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import file_name, quote
from ..functions.rules import RULES_BY_ENTITY, all_pass, passes
from ..sources.feeds import ENTITIES, FEEDS
from .conform import conform

def raw_records(feed: DataFrame, ingested_at: str = "current_timestamp()") -> DataFrame:
    """Landed records as raw rows: feed columns as they arrived plus lineage.

    ``_source_file`` is the landing file, ``_source_file_name`` its last path
    part, ``_source_file_modified`` its landing time and ``_ingested_at`` the
    time of this run.  Nothing is trimmed, cast or filtered.
    """
    data_columns = [f"`{c}`" for c in feed.columns if c not in ("source_file", "landed_at")]
    return feed.selectExpr(
        *data_columns,
        f"{ingested_at} AS _ingested_at",
        "source_file AS _source_file",
        f"{file_name('source_file')} AS _source_file_name",
        "landed_at AS _source_file_modified",
    )


def _checked(entity: str, feed: DataFrame, as_of: str | None, keep: tuple[str, ...]) -> DataFrame:
    """Conformed columns of every input row, rules not yet enforced."""
    return conform(entity, feed, as_of, keep=keep, enforce=False)


def expectation_counts(feeds: dict[str, DataFrame], as_of: str | None) -> DataFrame:
    """Per feed and rule: input rows, rows failing the rule, rows kept.

    One aggregation per feed computes every rule count together with the
    input and kept totals, so each feed is scanned once and the shuffle
    carries a single partial-aggregate row per task.
    """
    reports = []
    for entity in ENTITIES:
        if entity not in feeds:
            continue
        rules = RULES_BY_ENTITY[entity]
        checked = _checked(entity, feeds[entity], as_of, ())
        totals = checked.agg(
            F.expr("count(1) AS input_rows"),
            F.expr(f"count_if(coalesce({all_pass(rules)}, false)) AS kept_rows"),
            *[F.expr(f"count_if(NOT {passes(r)}) AS fail_{i}") for i, r in enumerate(rules)],
        )
        pairs = ", ".join(f"{quote(r.name)}, fail_{i}" for i, r in enumerate(rules))
        reports.append(totals.selectExpr(
            f"{quote(entity)} AS feed", "input_rows", "kept_rows",
            f"stack({len(rules)}, {pairs}) AS (rule_name, failed_rows)")
            .select("feed", "rule_name", "input_rows", "failed_rows", "kept_rows"))
    return reduce(DataFrame.unionByName, reports)


def rule_violations(feeds: dict[str, DataFrame], as_of: str | None) -> DataFrame:
    """Quarantine listing: one row per (rejected input row, rule it breaks).

    Each row keeps its record id exactly as landed, its landing file and time,
    so operators can trace and repair it.  Generated by a per-row explode of
    the failed rule names; no shuffle.
    """
    listings = []
    for entity in ENTITIES:
        if entity not in feeds:
            continue
        rules = RULES_BY_ENTITY[entity]
        key = FEEDS[entity].key
        feed = feeds[entity].withColumn("__record_id", F.col(key))
        checked = _checked(entity, feed, as_of, ("__record_id", "source_file", "landed_at"))
        names = ", ".join(f"CASE WHEN NOT {passes(r)} THEN {quote(r.name)} END" for r in rules)
        listings.append(checked.selectExpr(
            f"{quote(entity)} AS feed", "__record_id AS record_id", "source_file", "landed_at",
            f"explode(filter(array({names}), x -> x IS NOT NULL)) AS rule_name"))
    return reduce(DataFrame.unionByName, listings)
