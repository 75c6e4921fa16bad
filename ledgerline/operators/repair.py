"""Repair of rejected records whose only fault is stray spaces or letter case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import rules
from ..functions.expressions import quote
from ..functions.rules import RULES_BY_ENTITY, passes
from ..sources.feeds import FEEDS, feed_schema
from .conform import conform

# Feed fields that a rule compares with a set of allowed words or codes.
SPELLINGS = {
    "merchants": {"country": rules.COUNTRIES, "kyb_status": rules.KYB_STATUSES,
                  "pricing_tier": rules.PRICING_TIERS, "risk_level": rules.RISK_LEVELS},
    "customers": {"customer_type": rules.CUSTOMER_TYPES},
    "payments": {"brand": rules.CARD_BRANDS},
    "orders": {"currency": rules.CURRENCIES, "channel": rules.CHANNELS},
    "transactions": {"currency": rules.CURRENCIES, "processor_name": rules.PROCESSORS, "three_ds": rules.THREE_DS},
    "payouts": {"currency": rules.CURRENCIES, "status": rules.PAYOUT_STATUSES},
    "disputes": {"stage": rules.DISPUTE_STAGES, "status": rules.DISPUTE_STATUSES, "liability": rules.LIABILITIES},
}
LANDING = ("record_id", "source_file", "landed_at", "repaired_rules")


def _ascii_lower(text: str) -> str:
    """Lower case for A-Z only; other alphabets keep their letters."""
    return f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _repaired(field: T.StructField, allowed: tuple[str, ...]) -> str:
    """SQL for a field without outer spaces, in its allowed spelling where it has one."""
    if isinstance(field.dataType, T.StructType):
        parts = ", ".join(f"{quote(f.name)}, " + (f"trim({field.name}.{f.name})" if isinstance(f.dataType, T.StringType)
                                                 else f"{field.name}.{f.name}") for f in field.dataType.fields)
        return f"CASE WHEN {field.name} IS NOT NULL THEN named_struct({parts}) END"
    if not isinstance(field.dataType, T.StringType):
        return field.name
    text = f"trim({field.name})"
    if not allowed:
        return text
    spelt = " ".join(f"WHEN {quote(word.lower())} THEN {quote(word)}" for word in allowed)
    return f"CASE {_ascii_lower(text)} {spelt} ELSE {text} END"


def repair_rejected(entity: str, feed: DataFrame, as_of: str | None) -> DataFrame:
    """Conformed rows of one feed that break a rule as landed, but none once repaired.

    Each keeps its first column, landing file and landing time as landed, and the names of
    the rules that it broke, in order.  Everything happens row by row, without a shuffle.
    """
    named = RULES_BY_ENTITY[entity]
    broken = ", ".join(f"CASE WHEN NOT {passes(r)} THEN {quote(r.name)} END" for r in named)
    fields = feed_schema(entity, with_lineage=False).fields
    landed = feed.withColumn("landed", F.struct(*(f.name for f in fields), "source_file", "landed_at"))
    rejected = (conform(entity, landed, as_of, keep=("landed",), enforce=False)
                .selectExpr("landed.*", f"array_sort(filter(array({broken}), x -> x IS NOT NULL)) AS repaired_rules")
                .where("size(repaired_rules) > 0"))
    repaired = rejected.selectExpr(f"{FEEDS[entity].key} AS record_id", "source_file", "landed_at", "repaired_rules", *(
        f"{_repaired(f, SPELLINGS[entity].get(f.name, ()))} AS {f.name}" for f in fields))
    return conform(entity, repaired, as_of, keep=LANDING)
