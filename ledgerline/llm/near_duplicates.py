"""Documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

Texts with the same shingles form one class and are compared once.  MinHash signatures of
the classes are cut into bands of fixed length, and classes that share a band are
candidates.  Bands are as long as the target recall at the threshold allows, which keeps
chance matches out.  Candidates that hang together are then compared exactly, in blocks of
bounded size, so that no pair of a large group is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.storage import join_small, stored
from ledgerline.llm.text import mix, owners, parts, string_hashes, word_codes
from ledgerline.operators.clusters import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 40
LONGEST_PREFIX = 12
TARGET_RECALL = 0.999  # of pairs exactly at the threshold; closer pairs are found more surely
BLOCK = 512  # classes on either side of one exact comparison


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, recall: float = TARGET_RECALL) -> int:
    """Longest prefix with which at least one tree finds a pair at ``threshold`` often enough."""
    for length in range(LONGEST_PREFIX, 1, -1):
        if 1 - (1 - threshold ** length) ** trees >= recall:
            return length
    return 1


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit shingles of each text, sorted, and how many each has.

    A text with fewer words has one shingle, made of all its words; one without words has none.
    """
    words = word_codes(texts)
    if not len(words.codes):
        return np.zeros(0, np.uint64), words.counts
    hashed = string_hashes(words.vocabulary)[words.codes]
    row, place = owners(words.counts), np.arange(len(words.codes))
    left = np.repeat(np.cumsum(words.counts), words.counts) - place  # words from here to the text's end
    total = np.zeros(len(hashed), np.uint64)
    for at in range(size):
        inside = left > at
        total[inside] = mix(total[inside] + hashed[place[inside] + at] + np.uint64(at + 1))
    whole = (left >= size) | (left == np.minimum(words.counts, size)[row])
    row, total = row[whole], total[whole]
    order = np.lexsort((total, row))
    row, total = row[order], total[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (total[1:] != total[:-1])
    return total[new], np.bincount(row[new], minlength=len(texts))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    depth = prefix_length()
    factors = (mix(np.arange(1, TREES * depth + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    for batch in batches:
        for a, b in parts(batch["text"], 2 << 20):
            values, counts = shingles(batch["text"].slice(a, b - a))
            some = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[some]
            short = values.astype(np.uint32)
            keys = np.zeros((len(some), TREES), np.uint64)
            for k, factor in enumerate(factors if len(some) else ()):
                least = np.minimum.reduceat(short * factor ^ (short >> np.uint32(15)), starts)
                tree = k // depth
                keys[:, tree] = mix(keys[:, tree] + least + np.uint64(tree + 1))
            # Sums of scrambled shingles tell sets apart whatever their order.
            shape = np.zeros(b - a, np.uint64)
            if len(some):
                shape[some] = mix(np.add.reduceat(mix(values + np.uint64(7)), starts) + counts[some].astype(np.uint64))
            ends = np.cumsum(counts > 0) * TREES
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(a, b - a),
                "shape": pa.array(shape.view(np.int64), mask=counts == 0),
                "keys": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                                 pa.array(keys.reshape(-1).view(np.int64)))})


def _compare(key: tuple, group: pa.Table) -> pa.Table:
    """Similar classes between two blocks (or within one): links and a shared label per class."""
    first, second = key[1].as_py(), key[2].as_py()
    rows = group.sort_by("rep")
    rows = rows.take(np.unique(rows["rep"].to_numpy(), return_index=True)[1])
    reps, weights = rows["rep"].to_numpy(), rows["copies"].to_numpy()
    blocks = rows["block"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    values, where = np.unique(np.concatenate(sets), return_inverse=True)
    row = owners(sizes)
    order = np.argsort(where, kind="stable")
    holders, begin = row[order], np.searchsorted(where[order], np.arange(len(values) + 1))
    ends = np.cumsum(sizes)
    links, label = np.zeros(len(reps), np.int64), np.arange(len(reps))
    for i in range(len(reps)):
        own = where[ends[i] - sizes[i]:ends[i]]
        spans = begin[own + 1] - begin[own]
        own, spans = own[spans > 1], spans[spans > 1]
        if not len(own):
            continue
        at = np.repeat(begin[own] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        shared = np.bincount(holders[at], minlength=len(reps))
        near = shared * (1 + THRESHOLD) >= THRESHOLD * (sizes + sizes[i]) - 1e-9
        near[i] = False
        if first != second:
            near &= blocks != blocks[i]
        links[i] = weights[near].sum()
        joined = np.unique(label[np.append(np.flatnonzero(near), i)])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return pa.table({"rep": reps, "links": links, "root": reps[label]})


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, links.

    ``class_id`` is the least doc_id among all documents that chains of similar pairs join
    to it; ``links`` counts the documents that are similar to it directly. Texts without
    words (null and empty ones too) are similar to nothing. Rows with a null doc_id are
    left out. A repeated row counts as one more similar document; rows that share an id but
    not a text are not told apart.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, shape long, keys array<long>"), "near-signatures")
    classes = stored(signed.where("shape IS NOT NULL").groupBy("shape").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"),
                                                 F.any_value("keys").alias("keys")), "near-classes")
    entries = classes.select("rep", F.posexplode("keys").alias("tree", "prefix"))
    nodes = stored(entries.groupBy("tree", "prefix").agg(F.min("rep").alias("hub"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "near-prefixes")
    edges = stored(join_small(entries, nodes, ["tree", "prefix"], "inner").where("rep <> hub")
                   .select(F.col("rep").alias("src"), F.col("hub").alias("dst")).distinct(), "near-candidates")
    ends = edges.select(F.col("src").alias("node")).union(edges.select("dst"))
    groups = stored(connected_components(ends, edges), "near-groups")
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    members = join_small(groups, stored(groups.groupBy("label").agg(blocks), "near-sizes"), ["label"], "inner")
    members = members.join(classes.select(F.col("rep").alias("node"), "copies"), "node")
    members = stored(members.select(F.col("node").alias("doc_id"), "label", "copies", "blocks", F.pmod(
        F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")), "near-members")

    @F.arrow_udf("binary")
    def shingle_set(column: pa.Array) -> pa.Array:
        values, counts = shingles(column)
        ends = np.cumsum(counts)
        return pa.array([values[e - c:e].tobytes() for c, e in zip(counts, ends)], pa.binary())

    pairs = join_small(texts, members, ["doc_id"], "inner").select("label", F.col("doc_id").alias("rep"), "copies", "block", "blocks",
                        shingle_set("text").alias("shingles")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("label", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                         "rep", "copies", "block", "shingles")
    compared = stored(pairs.groupBy("label", "one", "two").applyInArrow(_compare, "rep long, links long, root long"),
                      "near-compared")
    joined = connected_components(compared.select(F.col("rep").alias("node")), compared.select(
        F.col("rep").alias("src"), F.col("root").alias("dst")))
    linked = compared.groupBy("rep").agg(F.sum("links").alias("more")).join(
        joined.withColumnRenamed("node", "rep"), "rep")
    verdicts = stored(classes.select("shape", "rep", "copies").join(linked, "rep", "left").select(
        "shape", F.coalesce("label", "rep").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("links")), "near-verdicts")
    return join_small(signed.select("doc_id", "shape"), verdicts, ["shape"]).select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
