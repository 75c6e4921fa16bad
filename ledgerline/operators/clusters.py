"""Customer clusters linked by shared payment instruments or contact hashes.

Links are built as *stars*: every customer sharing a key (an email hash, a
phone hash, an instrument) is linked to the smallest customer id holding
that key, so a key held by k customers yields k - 1 edges rather than
k·(k-1)/2 pairs.  Connected components are then found by alternating *large-star* and
*small-star* steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014): neighbours of a node are linked to the smallest of them instead, first those
above the node, then those below it.  Long chains shorten by a factor each round, so
the rounds grow with the logarithm of a component's size.  Each round's links are
checkpointed to the shared checkpoint folder, which bounds lineage and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(memberships: DataFrame) -> DataFrame:
    """Edges (src, dst) linking each member of a key to the key's smallest member.

    ``memberships`` has columns ``key`` and ``node``.
    """
    distinct = memberships.select("key", "node").distinct()
    centres = distinct.groupBy("key").agg(F.expr("min(node) AS centre"))
    return (distinct.join(centres, "key")
            .where("node <> centre")
            .selectExpr("node AS src", "centre AS dst"))


def _distinct_links(pairs: DataFrame) -> DataFrame:
    """Links (high, low) between different nodes, each once."""
    return pairs.where("high <> low").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (treated as
    undirected).  Rounds go on until the links no longer change; then each node is
    linked to its component's smallest node alone.
    """
    links = _distinct_links(edges.selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low")).checkpoint()
    seen = None
    while True:
        state = links.selectExpr("count(1)", "bit_xor(xxhash64(high, low))").first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = links.selectExpr("high AS node", "low AS other").unionByName(
            links.selectExpr("low AS node", "high AS other"))
        smallest = both.groupBy("node").agg(F.expr("least(node, min(other)) AS low"))
        above = _distinct_links(both.where("other > node").join(smallest, "node")
                                .selectExpr("other AS high", "low"))
        centres = above.groupBy("high").agg(F.expr("min(low) AS centre"))
        links = _distinct_links(
            above.join(centres, "high")
            .select(F.explode(F.expr("array(high, low)")).alias("high"), F.col("centre").alias("low"))
        ).checkpoint()
    return nodes.select("node").distinct().join(
        links.withColumnRenamed("high", "node"), "node", "left").selectExpr(
            "node", "coalesce(low, node) AS label")


def linked_customer_clusters(customers: DataFrame, transactions: DataFrame, orders: DataFrame,
                             hot_instrument_share: float = 0.01,
                             max_hash_holders: int = 1000) -> DataFrame:
    """Customers linked directly or transitively by shared instruments or hashes.

    Nodes are conformed customer ids.  An instrument used by at least
    ``hot_instrument_share`` of all transactions (a shared or test card) and a
    hash held by more than ``max_hash_holders`` customers are not links.
    Returns one row per customer in a component of two or more, with the
    component's smallest customer id and its size.
    """
    node_ids = customers.select(F.col("customer_id").alias("node")).distinct()
    hashes = reduce(DataFrame.unionByName, [
        customers.selectExpr(f"'{kind}:' || {kind} AS key", "customer_id AS node")
        .where(f"{kind} IS NOT NULL")
        for kind in ("email_hash", "phone_hash")])
    holders = hashes.distinct().groupBy("key").agg(F.expr("count(1) AS holders"))
    hash_links = hashes.join(holders.where(f"holders <= {int(max_hash_holders)}"), "key")

    tx = transactions.select("order_id", "payment_id").alias("t")
    od = orders.select("order_id", "customer_id").alias("o")
    uses = (tx.join(od, F.expr("t.order_id = o.order_id"))
            .selectExpr("t.payment_id AS payment_id", "o.customer_id AS node"))
    usage = transactions.groupBy("payment_id").agg(F.expr("count(1) AS uses"))
    total = transactions.select(F.count(F.lit(1))).scalar()
    hot = usage.where(F.col("uses") >= total * F.lit(hot_instrument_share)).select("payment_id")
    card_links = (uses.join(hot, "payment_id", "left_anti")
                  .selectExpr("'card:' || payment_id AS key", "node"))

    members = (hash_links.select("key", "node").unionByName(card_links)
               .join(node_ids, "node", "left_semi"))
    labels = connected_components(node_ids, star_edges(members))
    sizes = labels.groupBy("label").agg(F.expr("count(1) AS cluster_size"))
    return (labels.join(sizes.where("cluster_size >= 2"), "label")
            .selectExpr("node AS customer_id", "label AS cluster_id", "cluster_size"))
