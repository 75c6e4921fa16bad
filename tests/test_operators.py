"""Custom operators checked against brute-force versions on small made-up rows."""

import datetime as dt
import random
from decimal import Decimal

from ledgerline.operators import approximate, clusters, velocity

START = dt.datetime(2025, 3, 1, 0, 0, 0)


def test_velocity_matches_pairwise_counts_across_day_boundaries(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        card = "hot" if i % 3 else f"pm{i % 7}"
        at = START + dt.timedelta(minutes=rng.randrange(0, 4 * 24 * 60), microseconds=rng.randrange(2))
        rows.append((f"t{i}", card, at, rng.random() < 0.3))
    rows.append(("t0", rows[0][1], rows[0][2], True))            # a repeated attempt row
    rows.append(("tie", rows[5][1], rows[5][2], False))          # same instant as another
    df = spark.createDataFrame(rows, "txn_id string, payment_id string, "
                                     "transaction_authorized_at timestamp, is_declined boolean")
    got = {(r.txn_id, r.payment_id, r.transaction_authorized_at): r
           for r in velocity.instrument_velocity(df).collect()}
    attempts = {}
    for txn, card, at, declined in rows:
        key = (txn, card, at)
        attempts[key] = attempts.get(key, False) or declined
    assert set(got) == set(attempts)
    for (txn, card, at), _ in attempts.items():
        same = [(k, d) for k, d in attempts.items() if k[1] == card]
        in_hour = sum(1 for k, _ in same if at - dt.timedelta(hours=1) < k[2] <= at)
        in_day = [(k, d) for k, d in same if at - dt.timedelta(hours=24) < k[2] <= at]
        r = got[(txn, card, at)]
        assert r.attempts_1h == in_hour
        assert r.attempts_24h == len(in_day)
        assert r.declines_24h == sum(1 for _, d in in_day if d)
        assert r.burst == (in_hour >= 5 or r.declines_24h >= 3)


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    chain = [(nodes[i], nodes[i + 1]) for i in range(40, 70)]     # a long path
    extra = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(40)]
    edges = chain + extra
    labels = clusters.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.label for r in labels.collect()} == _components(nodes, edges)


def test_a_long_chain_settles_in_few_rounds(spark):
    order = [0, *range(299, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    labels = clusters.connected_components(spark.range(301).withColumnRenamed("id", "node"), edges)
    assert {r.node: r.label for r in labels.collect()} == {n: 0 for n in range(300)} | {300: 300}


def test_customer_links_skip_hot_cards_and_crowded_hashes(spark):
    customers = spark.createDataFrame(
        [("c1", "hash_shared", "hash_p1"), ("c2", "hash_shared", "hash_p2"),
         ("c3", "hash_e3", "hash_p3"), ("c4", "hash_e4", "hash_p4"), ("c5", "hash_e5", "hash_p5"),
         ("c6", "hash_e6", "hash_p6")], "customer_id string, email_hash string, phone_hash string")
    orders = spark.createDataFrame([(f"o{i}", f"c{i}") for i in range(1, 7)],
                                   "order_id string, customer_id string")
    # c3 and c4 share card k1 (well under 1% of rows); every order also uses the
    # hot card (about 9% of rows); the rest are single-use cards.
    txns = [("t1", "o3", "k1"), ("t2", "o4", "k1")] + [
        (f"h{i}", f"o{1 + i % 6}", "hot") for i in range(30)] + [
        (f"u{i}", "o5", f"single{i}") for i in range(300)]
    transactions = spark.createDataFrame(txns, "txn_id string, order_id string, payment_id string")
    out = {r.customer_id: (r.cluster_id, r.cluster_size) for r in
           clusters.linked_customer_clusters(customers, transactions, orders).collect()}
    assert out == {"c1": ("c1", 2), "c2": ("c1", 2), "c3": ("c3", 2), "c4": ("c3", 2)}


def test_star_edges_are_linear_in_group_size(spark):
    members = spark.createDataFrame([("k", f"n{i}") for i in range(50)], "key string, node string")
    assert clusters.star_edges(members).count() == 49


def test_heavy_hitters_find_every_heavy_value(spark):
    rows = [("hot",)] * 300 + [(f"mid{i}",) for i in range(5) for _ in range(3)] + \
           [(f"p{i}",) for i in range(2000)]
    df = spark.createDataFrame(rows, "payment_id string")
    n = len(rows)
    out = {r.payment_id: r.estimated_rows for r in approximate.heavy_hitters(df).collect()}
    exact = {}
    for (p,) in rows:
        exact[p] = exact.get(p, 0) + 1
    for p, c in exact.items():
        if c > 0.001 * n:
            assert p in out
        if c < 0.0005 * n:
            assert p not in out
    for p, c in out.items():
        assert abs(c - exact[p]) <= 0.0005 * n


def test_quantiles_are_group_values_within_rank_bounds(spark):
    rng = random.Random(9)
    rows = [("m1", f"t{i}", Decimal(rng.randrange(100, 100000)) / 100, dt.date(2025, 1, 5))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "merchant_id string, txn_id string, amount decimal(18,2), "
                                     "transaction_date date")
    r = approximate.amount_quantiles(df).collect()[0]
    values = sorted(x[2] for x in rows)
    n = len(values)
    assert r.transactions == n and r.p50 <= r.p90 <= r.p99
    for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        assert values[int((q - 0.01) * n) - 1] <= v <= values[min(n - 1, int((q + 0.01) * n))]


def test_review_sample_is_reproducible_and_keeps_every_critical(spark):
    classes = ["critical", "high", "medium", "low"]
    rows = [(f"t{i}", classes[i % 4], 10, "normal") for i in range(4000)]
    df = spark.createDataFrame(rows, "txn_id string, risk_classification string, "
                                     "total_risk_score int, recommended_action string")
    a = {r.txn_id for r in approximate.review_sample(df, seed=3).collect()}
    b = {r.txn_id for r in approximate.review_sample(df.repartition(7), seed=3).collect()}
    assert a == b
    assert {f"t{i}" for i in range(0, 4000, 4)} <= a
    high = sum(1 for t in a if int(t[1:]) % 4 == 1)
    assert 500 - 110 <= high <= 500 + 110
