"""Connected components by alternating large-star and small-star steps.

A large-star step links every neighbour above a node to the least node in the
neighbourhood; a small-star step does so for the neighbours below.  Long chains shorten by
a factor each time, and in the end each component is a star around its least node.  The
neighbours of a node are dealt over several shares, so a node that a large part of all
links ends in doesn't burden one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.storage import stored

SHARES = 16


def _with_least(links: DataFrame) -> DataFrame:
    """Add ``least``: the smallest among ``node`` and all its ``other`` ends."""
    dealt = links.withColumn("share", F.pmod(F.xxhash64("other"), F.lit(SHARES)))
    parts = dealt.groupBy("node", "share").agg(F.min("other").alias("least"))
    whole = parts.groupBy("node").agg(F.min("least").alias("least"), F.collect_list("share").alias("shares"))
    return dealt.join(whole.select("node", F.least("node", "least").alias("least"), F.explode("shares").alias("share")),
                      ["node", "share"])


def _links(high: str, low: str) -> list:
    return [F.col(high).alias("high"), F.col(low).alias("low")]


def _is_stars(links: DataFrame) -> bool:
    """Whether every node either is a centre or has a single link to one."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up")).unionAll(
        links.select(F.col("low").alias("node"), F.lit(0).alias("up")).distinct())
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("low")).where(
        "ups > 1 OR (ups = 1 AND low = 0)").isEmpty()


def component_centres(edges: DataFrame) -> DataFrame:
    """Centre (the least node) of every node in ``edges`` (a, b): stored columns node, centre.

    Edges have no direction, may repeat, and may join a node to itself, which adds nothing.
    Rows with a null end are ignored. Nodes without an edge to another node aren't listed.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "component-links")
    while not _is_stars(links):
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        large = _with_least(both).where("other > node").select(*_links("other", "least")).distinct()
        small = _with_least(large.select(F.col("high").alias("node"), F.col("low").alias("other")))
        links = stored(small.select(*_links("other", "least")).unionAll(small.select(*_links("node", "least")))
                       .where("high <> low").distinct(), "component-links")
    centres = links.select(F.col("low").alias("node"), F.col("low").alias("centre")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("centre")).unionAll(centres)
