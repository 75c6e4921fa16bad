"""Groups of near-duplicate documents, from minima of universal hashes.

Texts with equal sets of shingles form one class and are handled once.  Each class gets
the minima of many universal hash functions over its set.  Classes that agree in a whole
band of minima share a bucket.  First each class is compared with the one class, among the
least of its buckets, whose signature agrees best; this joins most copies of one text at
little cost.  Buckets that still hold several groups are then searched for links between
those, in blocks of bounded size.  Only full sets confirm a link, and no more links are
kept than it takes to hold a group together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.components import component_centres
from ledgerline.llm.storage import stored
from ledgerline.llm.text import byte_words, mix, owners, parts, string_hashes

WORD_BYTES = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
PERCENT = 80  # of the union of two sets that their intersection must reach
BANDS, ROWS = 36, 7  # a pair at the threshold misses all bands once in 5,000 cases
# Share of equal minima from which full sets are compared. At the threshold it is 0.8 on
# average with a deviation of 0.025, so less than one pair in 10,000 falls short.
ALIKE = 0.7
BLOCK = 2_000_000  # shingles, on either side, of the classes that are searched together
SHARES = 32  # over which the comparisons with one class are dealt


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct two-word shingles of each text as sorted 64-bit hashes, and how many each has.

    A single word is a shingle of its own; a text without words has none.
    """
    words, counts = byte_words(texts, WORD_BYTES)
    if not len(words):
        return np.zeros(0, np.uint64), counts
    coded = words.dictionary_encode()
    hashes = string_hashes(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
    row = owners(counts)
    pair = np.flatnonzero(row[1:] == row[:-1])
    lone = np.flatnonzero(counts[row] == 1)
    values = np.append(mix(mix(hashes[pair]) + hashes[pair + 1]), hashes[lone])
    row = np.append(row[pair], row[lone])
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    return values[new], np.bincount(row[new], minlength=len(texts))


def _set_names(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sixteen bytes that tell sets apart: two sums over differently scrambled shingles."""
    sums = [np.add.reduceat(mix(values + np.uint64(salt)), starts) + sizes.astype(np.uint64) for salt in (1, 2)]
    return np.stack(sums, 1)


def _texts_to_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For row ranges of the texts: shingles, sizes of the sets, and rows that have any."""
    for a, b in parts(texts, 1 << 20):
        values, sizes = shingle_sets(texts.slice(a, b - a))
        yield a, b, values, sizes, np.flatnonzero(sizes)


def _binary(rows: np.ndarray, some: np.ndarray, count: int) -> pa.Array:
    """Each row of numbers as one binary, at the places ``some`` of a column of ``count``."""
    out = np.full(count, None, object)
    out[some] = [row.tobytes() for row in rows]
    return pa.array(out, pa.binary())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors, shifts = (mix(np.arange(1, BANDS * ROWS + 1) + salt) for salt in (0, 1 << 20))
    for batch in batches:
        for a, b, values, sizes, some in _texts_to_sets(batch["text"]):
            starts = (np.cumsum(sizes) - sizes)[some]
            minima = np.zeros((len(some), BANDS, ROWS), np.uint32)
            names = np.zeros((0, 2), np.uint64)
            if len(some):
                names = _set_names(values, starts, sizes[some])
                short, hashed = values >> np.uint64(32), np.empty_like(values)
                for k, (factor, shift) in enumerate(zip(factors | np.uint64(1), shifts)):
                    np.multiply(short, factor, out=hashed)
                    hashed += shift
                    minima[:, k // ROWS, k % ROWS] = np.minimum.reduceat(hashed, starts) >> np.uint64(32)
            bands = np.zeros((len(some), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands + minima[:, :, k])
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(a, b - a), "n_shingles": pa.array(sizes, pa.int64()),
                "name": _binary(names, some, b - a),
                "signature": _binary(minima.reshape(len(some), -1).astype(np.uint8), some, b - a),
                "bands": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes > 0)) * BANDS, pa.int32()),
                                                  pa.array(bands.reshape(-1).view(np.int64)))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, values, sizes, some in _texts_to_sets(batch["text"]):
            ends = np.cumsum(sizes)[some]
            names = _set_names(values, ends - sizes[some], sizes[some]) if len(some) else np.zeros((0, 2), np.uint64)
            own = _binary(names, some, b - a)
            column = np.full(b - a, None, object)
            column[some] = [values[end - size:end].tobytes() for end, size in zip(ends, sizes[some])]
            rows = pa.record_batch({"node": batch["node"].slice(a, b - a), "shingles": pa.array(column, pa.binary())})
            # Rows can share an id; only the text of this very class counts.
            yield rows.filter(pa.array([x == y for x, y in zip(own.to_pylist(), batch["name"].slice(a, b - a).to_pylist())]))


def agreement(one: pa.Array, other: pa.Array) -> pa.Array:
    """Share of equal minima in two signatures."""
    one, other = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (one, other))
    return pa.array((one == other).mean(1) if len(one) else np.zeros(0))


def confirmed(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether the full sets overlap enough."""
    out = []
    for a, b in zip(one, other):
        a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        out.append(100 * shared >= PERCENT * (len(both) - shared))
    return pa.array(out, pa.bool_())


def _join_groups(table: pa.Table) -> pa.RecordBatch:
    """Links (a, b) that join groups of similar classes within one search, found on their full sets."""
    node, block = table["node"].to_numpy(), table["block"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].combine_chunks()]
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    group = np.unique(table["label"].to_numpy(), return_inverse=True)[1]
    _, which = np.unique(np.concatenate(sets), return_inverse=True)
    own, links = np.zeros(len(which), bool), []
    for row in range(len(node) - 1):
        if (group == group[0]).all():
            break
        mine, later = which[ends[row] - sizes[row]:ends[row]], slice(row + 1, None)
        own[mine] = True
        shared = np.add.reduceat(own[which[ends[row]:]], ends[row:-1] - ends[row], dtype=np.int64)
        own[mine] = False
        near = 100 * shared >= PERCENT * (sizes[later] + sizes[row] - shared)
        near &= group[later] != group[row]
        if table["crossing"][0].as_py():  # pairs within a block have a search of their own
            near &= block[later] != block[row]
        near = np.flatnonzero(near) + row + 1
        others, first = np.unique(group[near], return_index=True)
        links += [(node[row], other) for other in node[near[first]]]
        group[np.isin(group, others)] = group[row]
    return pa.record_batch({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def _search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between groups, from rows ordered by search."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        search = batch["search"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(search)) + 1).tolist(), len(search)]
        for start, end in zip(cuts, cuts[1:]):
            if waiting and end > start and waiting[-1]["search"][0].as_py() != search[start]:
                yield _join_groups(pa.Table.from_batches(waiting))
                waiting = []
            if end > start:
                waiting.append(batch.slice(start, end - start))
    if waiting:
        yield _join_groups(pa.Table.from_batches(waiting))


def _confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets confirm them. Hot classes ``b`` are copied to several shares."""
    dealt = pairs.withColumn("share", F.pmod(F.xxhash64("a"), F.lit(SHARES)))
    copies = dealt.select("b", "share").distinct().join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
    own = dealt.join(sets.select(F.col("node").alias("a"), "shingles"), "a")
    return own.join(copies, ["b", "share"]).where(
        F.arrow_udf(confirmed, "boolean")("shingles", "other")).select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents are linked if their sets of two-word shingles have a Jaccard similarity of 0.8
    or more; ``component_id`` is the least doc_id that chains of links reach. Null, empty
    and blank texts have no shingles and are linked with nothing. Rows with a null doc_id
    are left out. Repeated rows are linked with each other, and rows that share an id but
    not a text are judged each by its own text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, name binary, signature binary, bands array<long>"),
                    "minhash-signatures")
    classes = stored(signed.where("name IS NOT NULL").groupBy("name").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.any_value("signature").alias("signature"),
        F.any_value("bands").alias("bands"), F.any_value("n_shingles").alias("shingles")).withColumn("node", F.monotonically_increasing_id()), "minhash-classes")

    entries = classes.select("node", "shingles", F.posexplode("bands").alias("band", "value"))
    buckets = entries.groupBy("band", "value").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = stored(entries.join(buckets, ["band", "value"]), "minhash-buckets")
    signatures = lambda end: classes.select(F.col("node").alias(end), F.col("signature").alias(f"{end}_signature"))
    alike = members.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct().join(
        signatures("a"), "a").join(signatures("b"), "b").select(
        "a", "b", F.arrow_udf(agreement, "double")("a_signature", "b_signature").alias("equal")).where(F.col("equal") >= ALIKE)
    first = stored(alike.groupBy("a").agg(F.max_by("b", "equal").alias("b")), "minhash-first-pairs")

    # One plan at every size: texts are shuffled to the classes that need their full set.
    wanted = members.select("node").distinct().join(classes.select("node", "doc_id", "name"), "node")
    sets = stored(texts.join(wanted.hint("merge"), "doc_id").select("node", "name", "text")
                  .mapInArrow(_sets, "node long, shingles binary").dropDuplicates(["node"]), "minhash-sets")
    links = stored(_confirmed_links(first, sets), "minhash-first-links")
    centres = stored(component_centres(links), "minhash-first-groups")

    grouped = members.join(centres, "node", "left").select(
        "band", "value", "node", "shingles", F.coalesce("centre", "node").alias("label"))
    several = (grouped.groupBy("band", "value").agg(F.min("label").alias("one"), F.max("label").alias("two"),
                                                    F.ceil(F.sum("shingles") / BLOCK).cast("int").alias("blocks"))
               .where("one <> two").select("band", "value", "blocks"))
    opened = (grouped.join(several, ["band", "value"])
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "label", "block", (F.col("block") != F.col("with")).alias("crossing"), F.xxhash64(
                  "band", "value", F.least("block", "with"), F.greatest("block", "with")).alias("search")))
    more = (opened.join(sets, "node").repartition("search").sortWithinPartitions("search")
            .mapInArrow(_search_buckets, "a long, b long"))
    centres = component_centres(links.unionAll(more))

    groups = stored(classes.where("copies > 1").select("node").unionAll(centres.select("node")).distinct()
                    .join(centres, "node", "left").join(classes.select("node", "name", "doc_id"), "node")
                    .select("name", "doc_id", F.coalesce("centre", "node").alias("centre")), "minhash-groups")
    least = groups.groupBy("centre").agg(F.min("doc_id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "name").join(
        groups.select("name", "centre").join(least, "centre"), "name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
