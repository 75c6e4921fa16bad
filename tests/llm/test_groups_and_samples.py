"""Resampling, centroid clusters and near-duplicate groups against brute force over small made-up rows."""

import hashlib
import math
import re
from zlib import crc32

import numpy as np
import pytest

from ledgerline.llm import centroids, components, minhash, resampling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _resampled(rows, target, percent, least_words):
    """The definition, document by document."""
    def buckets(text):
        words = [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))]
        return len(words), [crc32(f) % 10000 for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]

    docs = [(i, *buckets(t)) for i, t in rows]
    corpus, wanted = np.zeros(10000, int), np.zeros(10000, int)
    for _, _, found in docs:
        np.add.at(corpus, found, 1)
    for text in target:
        np.add.at(wanted, buckets(text)[1], 1)
    gain = lambda b: math.floor(1000 * math.log((int(wanted[b]) + 1) * (int(corpus.sum()) + 10000) / (
        (int(corpus[b]) + 1) * (int(wanted.sum()) + 10000))))
    out, able = [], []
    for i, words, found in docs:
        weight = sum(map(gain, found)) // len(found) if found else 0
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
            able += [(-score, i)] if words >= least_words else []
        out.append([i, len(found), weight, score, None])
    for rank, (_, i) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        next(r for r in out if r[0] == i and r[4] is None)[4] = rank
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("head", [(0, 0), (3, 2), (20_000, 50_000)])
def test_sample_equals_definition_whatever_the_head(documents, prose, monkeypatch, head):
    monkeypatch.setattr(resampling, "HEAD_WORDS", head[0])
    monkeypatch.setattr(resampling, "HEAD_PAIRS", head[1])
    rows = [(k, prose(k % 5, 10 + 4 * k)) for k in range(12)]
    rows += [(20, None), (21, ""), (22, "ÄB aB_ab`AB 7é\x00x"), (23, prose(1, 40)), (23, prose(1, 40)), (None, prose(2, 40)),
             (24, "same " * 3000)]
    target = [prose(2, 50), None, "", "same same"]
    out = resampling.resample(documents(rows), documents(enumerate(target)), percent=50)
    assert sorted(map(tuple, out.collect()), key=str) == _resampled(rows, target, 50, 20)


def test_nothing_is_drawn_from_no_documents(documents):
    assert resampling.resample(documents([]), documents([(1, "a b")])).count() == 0
    out = resampling.resample(documents([(1, "a b")]), documents([])).collect()
    assert [(r.n_features, r["rank"]) for r in out] == [(3, None)]


def test_nearest_centroid_is_exact_with_ties_to_the_smaller_number():
    rng = np.random.default_rng(3)
    for dimensions, count in ((1, 1), (2, 7), (16, 40)):
        vectors, points = rng.integers(-6, 7, (300, dimensions)), rng.integers(-6, 7, (count, dimensions))
        exact = ((vectors[:, None] - points) ** 2).sum(2)
        which, distance = centroids.nearest(vectors, points)
        assert (which == exact.argmin(1)).all() and (distance == exact.min(1)).all()


def _clustered(rows, clusters, rounds):
    ids, vectors = [i for i, _ in rows], np.array([v for _, v in rows])
    digest = lambda k: (ids[k] is None, hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest(), rows[k][1])
    points = vectors[sorted(range(len(ids)), key=digest)[:clusters]]
    for turn in range(rounds + 1):
        exact = ((vectors[:, None] - points) ** 2).sum(2)
        which = exact.argmin(1)
        if turn < rounds:
            points = np.stack([vectors[which == k].sum(0) // (which == k).sum() if (which == k).any() else points[k]
                               for k in range(len(points))])
    return sorted(zip(ids, which.tolist(), exact.min(1).tolist()), key=str), points.tolist()


def test_clusters_equal_definition(spark):
    rng = np.random.default_rng(5)
    rows = [(k, v) for k, v in enumerate(rng.integers(-300, 300, (60, 3)).tolist())]
    rows += [(7, rows[7][1]), (None, [1, 2, 3]), (None, [4, 4, 4])]
    odd = [(90, None), (91, []), (92, [1, 2]), (93, [1, None, 2]), (94, [1, 2, 3, 4])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, vector array<long>, cluster int")
    found = centroids.cluster_vectors(table, dimensions=3, clusters=8, rounds=3)
    assigned, points = _clustered(rows, 8, 3)
    assert sorted(map(tuple, found.assigned.collect()), key=str) == assigned
    for row in found.centroids.collect():
        mine = [d for _, c, d in assigned if c == row.cluster]
        assert (row.centroid, row.vectors, row.cluster_inertia) == (points[row.cluster], len(mine), sum(mine))


def test_few_or_no_vectors_make_few_or_no_clusters(spark):
    table = spark.createDataFrame([(1, [5]), (2, [9])], "vec_id long, vector array<long>")
    found = centroids.cluster_vectors(table, dimensions=1)
    assert (found.centroids.count(), {r.distance for r in found.assigned.collect()}) == (2, {0})
    none = centroids.cluster_vectors(table, dimensions=2)
    assert (none.centroids.count(), none.assigned.count()) == (0, 0)


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 200)]
    edges = spark.createDataFrame([*chain, *star, *star, (300, 300), (None, 5), (401, 400)], "a long, b long")
    out = dict(map(tuple, components.component_centres(edges).collect()))
    assert out == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 200)}, 400: 400, 401: 400}


def _grouped(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {(w,) for w in words})
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return sorted((i, len(s), min(rows[k][0] for k, other in enumerate(group) if other == g))
                  for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("block", [minhash.BLOCK, 400])
def test_near_duplicate_groups_equal_brute_force(documents, prose, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    base = prose(1, 200).split()
    rows = [(k, " ".join([*base[:k * 7], *(f"x{k}y{n}" for n in range(6)), *base[k * 7 + 6:]])) for k in range(1, 20)]
    rows += [(40 + k, " ".join(base[k * 12:] + prose(9, k * 12).split())) for k in range(6)]
    rows += [(60, prose(2)), (61, prose(2).upper()), (61, prose(2)), (62, "one"), (63, "ONE\t"), (64, "one, two"), (65, None),
             (66, ""), (67, " \n"), (3, prose(7)), (68, prose(7) + " end"), (69, "é É é É")]
    out = minhash.near_duplicate_groups(documents([*rows, (None, prose(2))]))
    assert sorted(map(tuple, out.collect())) == _grouped(rows)


def test_no_documents_make_no_groups(documents):
    assert minhash.near_duplicate_groups(documents([])).count() == 0
