"""Remove passages of 100 bytes or more that occur earlier in the corpus.

Every 100-byte string is filed under its *minimiser*, the 16 bytes in it with the least
hash.  Equal strings have equal minimisers at equal places, so neighbouring strings with the
same minimiser travel as one segment, and only segments whose minimiser recurs need a closer
look.  Equal segments are settled by their hash.  Different segments with one minimiser
overlap in part: their texts are aligned at the minimiser and sorted as a collection,
column by column from the right.  Each round puts one symbol before every suffix, which
updates their order and the lengths of common prefixes; suffixes that share 100 bytes are
the same string.  A phrase that recurs in very many surroundings would put too many segments
together, so there each 100-byte string is filed by its own hash and the earliest is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.storage import Steps, join_small, join_texts, stored
from ledgerline.llm.text import mix, parts, utf8_parts

LENGTH = 100  # bytes of the strings that are compared
SEED = 16  # bytes of a minimiser
REACH = LENGTH - SEED + 1  # places of a minimiser in a string
CHUNK = 20_000  # segments that are sorted together, at least
FREQUENT = 20_000  # different segments of one minimiser from which each string is filed by itself
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 100-byte strings with one minimiser: row, start in data, strings, minimiser's place, hashes."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    padded = np.append(data, np.zeros(16, np.uint8))
    eight = np.zeros(len(data) + 8, np.uint64)
    for shift in range(8):
        block = np.frombuffer(padded[shift:shift + (len(padded) - shift) // 8 * 8].tobytes(), "<u8")
        eight[shift::8] = block[:len(eight[shift::8])]
    seeds = mix(eight[:len(data) - SEED + 1] * FACTOR + eight[8:len(data) - SEED + 9])
    # The low bits hold the place, so that the leftmost of equal seeds is the least.
    low = np.uint64((1 << 28) - 1)
    least = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH - width
    place = ((np.minimum(least[:len(least) - rest], least[rest:]) if rest else least) & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    inside = np.arange(count) + LENGTH <= offsets[row + 1]
    change = np.ones(count, bool)
    change[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(change)
    strings = np.diff(np.append(start, count))
    keep = inside[start]
    start, strings = start[keep], strings[keep]
    place = place[start]
    powers = np.cumprod(np.full(len(data), FACTOR))
    sums = np.append(np.uint64(0), np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * powers))
    back = np.cumprod(np.full(len(data), INVERSE))
    whole = mix((sums[start + strings + LENGTH - 1] - sums[start]) * back[start] + strings.astype(np.uint64))
    return row[start], start, strings, place, seeds[place], whole


def _file_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in parts(batch["text"], 1 << 20):
            data, offsets = utf8_parts(batch["text"].slice(a, b - a))
            row, start, strings, place, seed, whole = segments(data, offsets)
            yield pa.record_batch({
                "seed": seed.view(np.int64), "whole": whole.view(np.int64),
                "doc_id": batch["doc_id"].slice(a, b - a).take(pa.array(row)),
                # Start in the document, number of strings, and the minimiser's place from the start.
                "at": ((start - offsets[row]) << 16) | (strings << 8) | (place - start)})


def repeated_columns(text: np.ndarray, first: np.ndarray, strings: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Which 100-byte strings of the aligned rows of ``text`` also begin in an older row.

    Row r holds strings that begin in columns ``first[r]`` to ``first[r] + strings[r] - 1``.
    """
    rows, columns = text.shape
    found = np.zeros((rows, columns), bool)
    order, common = np.arange(rows), np.zeros(rows, np.int64)  # common prefix with the suffix before
    for column in range(columns - 1, -1, -1):
        symbols = text[order, column]
        moved = np.argsort(symbols, kind="stable")
        # Least common prefix between neighbours that a round brings together, from a table of minima.
        a, b = moved[:-1] + 1, moved[1:]
        same = symbols[moved[1:]] == symbols[moved[:-1]]
        fresh = np.zeros(rows, np.int64)
        spans = np.where(same, b - a + 1, 1)
        low, level, at = common, 1, np.flatnonzero(same)
        while len(at):
            now = at[spans[at] < 2 * level]
            fresh[now + 1] = 1 + np.minimum(low[a[now]], low[b[now] - level + 1])
            at = at[spans[at] >= 2 * level]
            if len(at):
                low = np.minimum(low[:-level], low[level:])
                level *= 2
        order, common = order[moved], fresh
        begins = (first <= column) & (column < first + strings)
        if begins.any():
            ages = np.where(begins, age, rows)[order]
            groups = np.flatnonzero(common < LENGTH)
            oldest = np.repeat(np.minimum.reduceat(ages, groups), np.diff(np.append(groups, rows)))
            found[order, column] = begins[order] & (ages > oldest)
    return found


def _sort_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among segments that arrive ordered by minimiser."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= CHUNK:
            table = pa.Table.from_batches(waiting).combine_chunks()
            seeds = table["seed"].to_numpy()
            cut = int(np.searchsorted(seeds, seeds[-1]))  # the last minimiser may go on
            if cut:
                yield _settle(table.slice(0, cut))
            waiting = table.slice(cut).to_batches()
    if sum(map(len, waiting)):
        yield _settle(pa.Table.from_batches(waiting))


def _settle(table: pa.Table) -> pa.RecordBatch:
    at, doc_id = table["at"].to_numpy(), table["doc_id"].to_numpy()
    start, strings, place = at >> 16, at >> 8 & 255, at & 255
    first = REACH - 1 - place
    columns = REACH - 1 + LENGTH
    text = np.full((len(table), columns), 256, np.int16)
    for row, (piece, left) in enumerate(zip(table["piece"].to_pylist(), first.tolist())):
        text[row, left:left + len(piece)] = np.frombuffer(piece, np.uint8)
    age = np.empty(len(table), np.int64)
    age[np.lexsort((start - first, doc_id))] = np.arange(len(table))
    found = np.pad(repeated_columns(text, first, strings, age), ((0, 0), (1, 1)))
    edges = np.diff(found.astype(np.int8), axis=1)
    row, begin = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    return pa.record_batch({"doc_id": doc_id[row], "begin": start[row] - first[row] + begin,
                            "end": start[row] - first[row] + end + LENGTH - 1})


def string_hashes_of(data: np.ndarray) -> np.ndarray:
    """Hash of every 100-byte string of a piece of text."""
    powers = np.cumprod(np.full(len(data), FACTOR))
    sums = np.append(np.uint64(0), np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * powers))
    return mix((sums[LENGTH:] - sums[:-LENGTH]) * np.cumprod(np.full(len(sums) - LENGTH, INVERSE)))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted segment: seed, doc_id, at, piece."""
    for batch in batches:
        for doc_id, text, wanted in zip(*(batch[c] for c in ("doc_id", "text", "segments"))):
            data, wanted = text.as_py().encode(), wanted.values
            at = wanted.field("at")
            pieces = [data[x >> 16:(x >> 16) + (x >> 8 & 255) + LENGTH - 1] for x in at.to_pylist()]
            yield pa.record_batch({"seed": wanted.field("seed"), "doc_id": pa.array([doc_id.as_py()] * len(at), pa.int64()),
                                   "at": at, "piece": pa.array(pieces, pa.binary())})


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 100-byte string of the wanted segments: seed, string, doc_id, begin."""
    for batch in _pieces(batches):
        for seed, doc_id, at, piece in zip(*(batch[c].to_pylist() for c in ("seed", "doc_id", "at", "piece"))):
            hashes = string_hashes_of(np.frombuffer(piece, np.uint8))
            same = lambda value: pa.array(np.full(len(hashes), value, np.int64))
            yield pa.record_batch({"seed": same(seed), "string": hashes.view(np.int64), "doc_id": same(doc_id),
                                   "begin": (at >> 16) + np.arange(len(hashes))})


def repeated_passages(docs: DataFrame, steps: Steps) -> DataFrame:
    """Byte ranges (doc_id, begin, end) whose every 100-byte string occurs earlier; they may overlap.

    The result reads tables that ``steps`` keeps.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND length(text) > 0")
    filed = texts.mapInArrow(_file_segments, "seed long, whole long, doc_id long, at long")
    recurring = steps.store(filed.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "seeds")
    filed = steps.store(join_small(filed, recurring, ["seed"], "inner"), "segments")
    oldest = steps.store(filed.groupBy("seed", "whole").agg(F.min(F.struct("doc_id", "at")).alias("first")), "oldest")
    start, end = F.shiftright("at", 16), F.shiftright("at", 16) + F.shiftright("at", 8).bitwiseAND(255) + LENGTH - 1
    copies = join_small(filed, oldest, ["seed", "whole"], "inner").where(F.struct("doc_id", "at") != F.col("first"))
    several = steps.store(oldest.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"), "variants")

    def compared(seeds: DataFrame, name: str) -> DataFrame:
        """Texts that hold different segments of the seeds, with those segments."""
        wanted = steps.store(join_small(oldest, seeds.select("seed"), ["seed"], "inner").groupBy("first.doc_id").agg(
            F.collect_list(F.struct("seed", "first.at")).alias("segments")), name)
        return join_texts(texts, wanted, ["doc_id"]).select("doc_id", "text", "segments")

    found = copies.select("doc_id", start.alias("begin"), end.alias("end")).unionByName(
        compared(several.where(F.col("n") <= FREQUENT), "compared")
        .mapInArrow(_pieces, "seed long, doc_id long, at long, piece binary")
        .repartition("seed").sortWithinPartitions("seed")
        .mapInArrow(_sort_segments, "doc_id long, begin long, end long"))
    frequent = several.where(F.col("n") > FREQUENT)
    if frequent.isEmpty():
        return found
    strings = steps.store(compared(frequent, "frequent").mapInArrow(
        _strings, "seed long, string long, doc_id long, begin long"), "strings")
    first = strings.groupBy("seed", "string").agg(F.min(F.struct("doc_id", "begin")).alias("first"))
    again = strings.join(first, ["seed", "string"]).where(F.struct("doc_id", "begin") != F.col("first"))
    return found.unionByName(again.select("doc_id", "begin", (F.col("begin") + LENGTH).alias("end")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document: doc_id, n_bytes, kept (binary) and removed (ranges).

    Texts are judged as UTF-8 bytes in the order of doc_id. ``removed`` lists the maximal
    removed ranges as (begin, end). Null texts count as empty. Rows with a null doc_id keep
    all their text, and rows that repeat an id are taken for the same document.
    """
    steps = Steps(docs, "repeats")
    ranges = stored(repeated_passages(docs, steps).groupBy("doc_id").agg(
        F.collect_set(F.struct("begin", "end")).alias("ranges")), "repeats-ranges")
    steps.remove()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, removed = [], [], []
            for text, found in zip(batch["text"], batch["ranges"]):
                data, merged = (text.as_py() or "").encode(), []
                if found.is_valid:
                    begin, end = (found.values.field(c).to_numpy() for c in ("begin", "end"))
                    order = np.argsort(begin, kind="stable")
                    begin, reach = begin[order], np.maximum.accumulate(end[order])
                    new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
                    merged = list(zip(begin[new].tolist(), reach[np.append(new[1:], len(begin)) - 1].tolist()))
                edges = [0, *(x for pair in merged for x in pair), len(data)]
                sizes.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"begin": a, "end": b} for a, b in merged])
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()),
                                   "kept": pa.array(kept, pa.binary()), "removed": pa.array(removed, kind)})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return join_texts(texts, ranges, ["doc_id"], "left").select("doc_id", "text", "ranges").mapInArrow(
        remove, "doc_id long, n_bytes long, kept binary, removed array<struct<begin:long,end:long>>")
