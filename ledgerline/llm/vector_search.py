"""Exact nearest vectors by inner product, through M-trees.

Vectors are lifted by one coordinate onto a sphere, where a larger inner product means a
smaller Euclidean distance, so a metric tree applies.  Its pages hold routing vectors with
covering radii and distances to the parent.  A block of queries goes through the tree
together, so each page costs one matrix product for all of them.  Every query first looks
at the page nearest to it; the triangle inequality on stored distances then rules out pages
unopened and entries uncomputed.  Each task builds a tree over its share of the vectors and
reads the queries in blocks from shared storage, so neither side is held whole anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.session import new_work_area

PAGE = 128  # entries per page
TREE_VECTORS = 50_000  # vectors per tree, which bounds a task's memory
QUERY_BLOCK = 1024  # queries searched together
NONE = -np.iinfo(np.int64).max  # the score of a place without a vector


class Page(NamedTuple):
    """Entries of one node. A leaf has ids; an inner page has radii and pages."""

    vectors: np.ndarray
    to_parent: np.ndarray
    ids: np.ndarray | None
    radii: np.ndarray | None
    pages: list | None


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - point) ** 2).sum(1))


def build_tree(vectors: np.ndarray, ids: np.ndarray, parent: np.ndarray | None = None) -> Page:
    """Bulk-load a tree: route each vector to the nearest of a few that lie far apart."""
    above = np.zeros(len(vectors)) if parent is None else _distances(vectors, parent)
    if len(vectors) <= PAGE:
        return Page(vectors, above, ids, None, None)
    count = min(PAGE, -(-len(vectors) // PAGE))
    seeds, nearest = [0], _distances(vectors, vectors[0])
    which = np.zeros(len(vectors), np.int64)
    for k in range(1, count):
        far = int(nearest.argmax())
        if nearest[far] == 0:
            break
        seeds.append(far)
        distance = _distances(vectors, vectors[far])
        which = np.where(distance < nearest, k, which)
        nearest = np.minimum(nearest, distance)
    if len(seeds) == 1:  # all vectors are equal, so any split serves
        which = np.arange(len(vectors)) * count // len(vectors)
        seeds = [int(np.flatnonzero(which == k)[0]) for k in range(count)]
    groups = [np.flatnonzero(which == k) for k in range(len(seeds))]
    return Page(vectors[seeds], above[seeds], None, np.array([nearest[g].max() for g in groups]),
                [build_tree(vectors[g], ids[g], vectors[s]) for g, s in zip(groups, seeds)])


def search(tree: Page, queries: np.ndarray, own_ids: np.ndarray, k: int, sphere: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores and their vec_ids for each query, best first; ties go to smaller ids.

    Places that no vector fills have the score ``NONE``.
    """
    points = queries.astype(float)
    spread = (points ** 2).sum(1) + sphere
    slack = 1e-5 * np.sqrt(spread)  # far above the rounding errors of distances
    exact = np.sqrt(spread.max() * sphere) < 2 ** 52  # products of floats are whole numbers then
    scores = np.full((len(queries), k), NONE)
    ids = np.zeros((len(queries), k), np.int64)
    reach = np.full(len(queries), np.inf)  # distance beyond which nothing can enter

    def visit(page: Page, some: np.ndarray, from_parent: np.ndarray, nearest_only: bool) -> None:
        """Search a page for some queries, given their distances to its routing vector."""
        radii = 0.0 if page.radii is None else page.radii
        able = np.abs(from_parent[:, None] - page.to_parent) - radii <= reach[some, None]
        some, entries = some[able.any(1)], np.flatnonzero(able.any(0))
        if not len(some):
            return
        vectors = page.vectors[entries, :-1]
        if page.ids is not None:
            products = (points[some] @ vectors.T).astype(np.int64) if exact else queries[some] @ vectors.astype(np.int64).T
            enter(some, products, page.ids[entries])
            return
        distances = np.sqrt(np.maximum(spread[some, None] - 2 * (points[some] @ vectors.T), 0))
        wanted = np.ones(distances.shape, bool)
        if nearest_only:
            wanted = distances.argmin(1)[:, None] == np.arange(len(entries))
        for i, entry in enumerate(entries):
            chosen = wanted[:, i] & (distances[:, i] - page.radii[entry] <= reach[some])
            if chosen.any():
                visit(page.pages[entry], some[chosen], distances[chosen, i], nearest_only)

    def enter(some: np.ndarray, products: np.ndarray, vec_ids: np.ndarray) -> None:
        """Keep the best of what some queries had and of a leaf's vectors."""
        products[own_ids[some, None] == vec_ids] = NONE
        better = products.max(1) >= scores[some, -1]
        some, products = some[better], products[better]
        all_scores = np.hstack([scores[some], products])
        all_ids = np.hstack([ids[some], np.broadcast_to(vec_ids, products.shape)])
        best = np.lexsort((all_ids, -all_scores))[:, :k]
        scores[some], ids[some] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
        worst = scores[some, -1]
        bound = np.sqrt(np.maximum(spread[some] - 2.0 * worst, 0)) + slack[some]
        reach[some] = np.where(worst == NONE, reach[some], np.minimum(reach[some], bound))

    everyone, start = np.arange(len(queries)), np.zeros(len(queries))
    visit(tree, everyone, start, nearest_only=True)  # the reach found there rules out pages from the start
    scores[:] = NONE
    visit(tree, everyone, start, nearest_only=False)
    return scores, ids


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and integer vectors, by vector length, up to ``most`` at a time."""
    waiting: dict[int, list] = {}
    for batch in batches:
        for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"]):
            rows = waiting.setdefault(len(vector), [])
            rows.append((vec_id, vector.values.to_numpy()))
            if len(rows) == most:
                yield _stack(waiting.pop(len(vector)))
    for rows in waiting.values():
        yield _stack(rows)


def _stack(rows: list) -> tuple[np.ndarray, np.ndarray]:
    return np.array([r[0] for r in rows]), np.stack([r[1] for r in rows])


def _queries(folder: str, length: int) -> Iterator[pa.RecordBatch]:
    """The stored queries of one vector length."""
    system, root = fs.FileSystem.from_uri(folder)
    files = [f.path for f in system.get_file_info(fs.FileSelector(root)) if f.path.endswith(".parquet")]
    for path in sorted(files):
        with system.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(QUERY_BLOCK):
                yield batch.filter(pc.equal(pc.list_value_length(batch["vector"]), length))


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    ``vectors`` has vec_id and vector (array<long>); ``is_query`` is the SQL condition that
    chooses the queries among them. Returns query_id, rank from 1, vec_id and score; ties go
    to the smaller vec_id, and a query is no candidate for itself. Rows with a null id, a
    null vector or null components take no part; vectors are compared with those of their
    own length. Repeated rows count once.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), "vector").where(
        "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)").distinct()
    folder = new_work_area(vectors.sparkSession, "vector-queries")
    usable.where(is_query).write.parquet(folder)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, TREE_VECTORS):
            norms = (block.astype(float) ** 2).sum(1)
            sphere = float(norms.max())
            tree = build_tree(np.column_stack([block, np.sqrt(sphere - norms)]), ids)
            for query_ids, queries in _blocks(_queries(folder, block.shape[1]), QUERY_BLOCK):
                scores, vec_ids = search(tree, queries, query_ids, k, sphere)
                filled = scores != NONE
                columns = {"query_id": np.repeat(query_ids, filled.sum(1)), "vec_id": vec_ids[filled], "score": scores[filled]}
                yield pa.record_batch({n: pa.array(c, pa.int64()) for n, c in columns.items()})

    found = usable.mapInArrow(nearest, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
