"""Versions of merchant profiles over time, and payments judged by the version of their day.

A *sighting* is what was known of a merchant at one landing instant.  Versions are runs of
equal sightings, so they can always be derived anew, whatever the order in which batches
of sightings were added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored

PROFILE = ("legal_name", "merchant_category_code", "country_code", "kyb_status", "pricing_tier",
           "risk_level")


def merchant_sightings(merchants: DataFrame) -> DataFrame:
    """One row per merchant and landing instant: the greatest source_file, then the greatest profile.

    ``merchants`` are valid conformed rows, or earlier sightings, with ``landed_at`` and
    ``source_file``.  Applied to its own result along with other rows it picks the same winners
    as on all rows at once.
    """
    return (merchants.groupBy("merchant_id", "landed_at")
            .agg(F.expr(f"max(struct(source_file, {', '.join(PROFILE)})) AS r"))
            .select("merchant_id", "landed_at", "r.*"))


def merchant_versions(sightings: DataFrame) -> DataFrame:
    """Each profile with the time it was valid: from its first sighting until another profile's."""
    in_order = Window.partitionBy("merchant_id").orderBy("landed_at")
    profile = F.struct(*PROFILE)
    return (sightings.withColumn("opens", ~profile.eqNullSafe(F.lag(profile).over(in_order)))
            .where("opens").withColumn("valid_to", F.lead("landed_at").over(in_order))
            .selectExpr("merchant_id", *PROFILE, "landed_at AS valid_from", "valid_to",
                        "valid_to IS NULL AS is_current"))


def unapproved_processing(transactions: DataFrame, orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Successful payments of merchants that were not approved when they were authorised.

    ``transactions`` and ``orders`` hold one current row per id.  A merchant's versions are first
    matched to the days on which it was paid; each payment then meets only the versions of its
    own day, and a merchant with very many payments is dealt over its days.
    """
    t = transactions.where("is_successful").selectExpr(
        "order_id", "transaction_amount", "transaction_authorized_at AS at", "transaction_date AS day").alias("t")
    paid = stored(t.join(orders.select("order_id", "merchant_id").alias("o"), "order_id")
                  .select("merchant_id", "day", "at", "transaction_amount"), "successful-payments")
    v = versions.selectExpr("merchant_id", "kyb_status", "valid_from", "valid_to").alias("v")
    days = paid.select("merchant_id", "day").distinct().alias("d")
    of_day = days.join(v, F.expr("d.merchant_id = v.merchant_id AND to_date(v.valid_from) <= d.day "
                                 "AND (v.valid_to IS NULL OR to_date(v.valid_to) >= d.day)")).selectExpr(
        "d.merchant_id", "d.day", "kyb_status", "valid_from", "valid_to").alias("v")
    then = F.expr("p.merchant_id = v.merchant_id AND p.day = v.day AND p.at >= v.valid_from "
                  "AND (v.valid_to IS NULL OR p.at < v.valid_to)")
    judged = paid.alias("p").join(of_day, then, "left").selectExpr(
        "p.merchant_id", "coalesce(v.kyb_status, 'unknown') AS status_then", "p.transaction_amount", "p.at")
    totals = judged.where("status_then <> 'approved'").groupBy("merchant_id", "status_then").agg(
        F.expr("count(1) AS transactions"), F.expr("CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS amount"),
        F.expr("min(at) AS first_at"), F.expr("max(at) AS last_at"))
    now = versions.where("is_current").selectExpr("merchant_id", "kyb_status AS status_now")
    return totals.join(now, "merchant_id", "left")
