"""Draw documents whose words resemble those of a target collection.

Every word and every pair of neighbouring words is a feature, filed in a bucket by the
CRC-32 of its bytes.  Buckets that the target uses more than the corpus does raise a
document's weight, and weighted random scores choose the sample.  A checksum can be
continued from the state after an earlier part, so executors get the states of frequent
words and the buckets of frequent pairs; only rare words and pairs are computed anew.
Either way a feature lands in the same bucket, so all totals are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text import byte_words, owners, parts

BUCKETS = 10_000
# Digits, lower-case letters and everything beyond ASCII make up words.
WORD_BYTES = np.array([chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(128)] + [True] * 128)
FREQUENT = 1 / 10_000  # share of a part's features from which one is counted as frequent there
HEAD_WORDS = 20_000
HEAD_PAIRS = 50_000
PART = 2 << 20


class Head(NamedTuple):
    """Frequent words with their checksums, and frequent pairs (codes in order) with their buckets."""

    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray
    buckets: np.ndarray


class Features(NamedTuple):
    """Coded words of several texts and, for each pair of neighbours, where its first word stands."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray


def _features(texts: pa.Array) -> Features:
    words, counts = byte_words(texts, WORD_BYTES)
    coded = words.dictionary_encode()
    row = owners(counts)
    return Features(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), counts,
                    np.flatnonzero(row[1:] == row[:-1]))


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, and pairs of words, that are frequent in a part of the texts, with their counts there."""
    for batch in batches:
        for a, b in parts(batch["text"], PART):
            found = _features(batch["text"].slice(a, b - a))
            if not len(found.codes):
                continue
            least, size = len(found.codes) * FREQUENT, len(found.vocabulary)
            seen = np.bincount(found.codes, minlength=size)
            pairs, together = np.unique(found.codes[found.pairs] * size + found.codes[found.pairs + 1], return_counts=True)
            words, often = np.flatnonzero(seen >= least), together >= least
            first, second = np.divmod(pairs[often], size)
            yield pa.record_batch({
                "first": found.vocabulary.take(pa.array(np.append(words, first))),
                "second": pa.concat_arrays([pa.nulls(len(words), pa.string()), found.vocabulary.take(pa.array(second))]),
                "n": pa.array(np.append(seen[words], together[often]), pa.int64())})


def frequent_features(texts: DataFrame) -> Head:
    """The head of the vocabulary of ``text``.

    What makes up a given share of all features makes up that share of at least one part,
    so no feature above ``FREQUENT`` is missed before the most frequent ones are taken.
    """
    counted = stored(texts.select("text").mapInArrow(_frequent, "first string, second string, n long")
                     .groupBy("first", "second").agg(F.sum("n").alias("n")), "resampling-head")
    most = lambda rows, size: rows.orderBy(F.desc("n"), "first", "second").limit(size).toArrow()
    words = most(counted.where("second IS NULL"), HEAD_WORDS)["first"].combine_chunks()
    pairs = most(counted.where("second IS NOT NULL"), HEAD_PAIRS)
    states = np.array([crc32(w.encode()) for w in words.to_pylist()], np.int64)
    first, second = (pc.index_in(pairs[c], words) for c in ("first", "second"))
    known = pc.and_(first.is_valid(), second.is_valid())
    first, second = (x.filter(known).to_numpy().astype(np.int64) for x in (first, second))
    buckets = np.array([crc32(b" " + w.encode(), state) % BUCKETS for w, state in zip(
        pairs["second"].filter(known).to_pylist(), states[first].tolist())], np.int64)
    order = np.argsort(first * len(words) + second)
    return Head(words, states, (first * len(words) + second)[order], buckets[order])


def feature_buckets(texts: pa.Array, head: Head) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every feature of several texts, the text that each belongs to, and words per text."""
    found = _features(texts)
    size = len(found.vocabulary)
    place = pc.fill_null(pc.index_in(found.vocabulary, head.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    states = np.zeros(size, np.int64)
    states[place >= 0] = head.states[place[place >= 0]]
    spelt = [w.encode() for w in found.vocabulary.to_pylist()]
    for code in np.flatnonzero(place < 0).tolist():
        states[code] = crc32(spelt[code])
    first, second = found.codes[found.pairs], found.codes[found.pairs + 1]
    pairs = np.full(len(first), -1, np.int64)
    if len(head.pairs):
        key = np.where((place[first] >= 0) & (place[second] >= 0), place[first] * len(head.words) + place[second], -1)
        at = np.minimum(np.searchsorted(head.pairs, key), len(head.pairs) - 1)
        pairs = np.where(head.pairs[at] == key, head.buckets[at], -1)
    rare = np.flatnonzero(pairs < 0)
    different, which = np.unique(first[rare] * size + second[rare], return_inverse=True)
    before, after = (x.tolist() for x in np.divmod(different, max(size, 1)))
    spaced, begun = [b" " + w for w in spelt], states.tolist()
    pairs[rare] = np.array([crc32(spaced[b], begun[a]) % BUCKETS for a, b in zip(before, after)], np.int64)[which]
    row = owners(found.counts)
    return np.append(states[found.codes] % BUCKETS, pairs), np.append(row, row[found.pairs]), found.counts


def with_buckets(texts: DataFrame, head: Head) -> DataFrame:
    """Buckets of all features of each text, as 16-bit integers in one binary: doc_id, n_words, buckets."""
    shared = texts.sparkSession.sparkContext.broadcast(head)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in parts(batch["text"], PART):
                buckets, row, counts = feature_buckets(batch["text"].slice(a, b - a), shared.value)
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=b - a)) * 2).astype(np.int32)
                ordered = buckets[np.argsort(row, kind="stable")].astype("<u2")
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(a, b - a), "n_words": pa.array(counts, pa.int64()),
                    "buckets": pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends), pa.py_buffer(ordered)])})

    return texts.select("doc_id", "text").mapInArrow(file, "doc_id long, n_words long, buckets binary")


def _values(buckets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 16-bit integers of a binary column, and how many each row has."""
    sizes = pc.binary_length(buckets).to_numpy(zero_copy_only=False) // 2
    return np.frombuffer(b"".join(buckets.to_pylist()), "<u2"), sizes


def bucket_totals(filed: DataFrame) -> np.ndarray:
    """Features in each bucket over all rows of :func:`with_buckets`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for a, b in parts(batch["buckets"]):
                total += np.bincount(_values(batch["buckets"].slice(a, b - a))[0], minlength=BUCKETS)
        yield pa.record_batch({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    sums = filed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target to that in the corpus."""
    above, below = (target + 1.0) * (corpus.sum() + BUCKETS), (corpus + 1.0) * (target.sum() + BUCKETS)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that resemble the texts of ``target``.

    Returns doc_id, n_features, weight, score and rank for every row of ``docs``. ``rank``
    counts the drawn documents from the highest score, ties by smaller id; it is null for
    others. Documents with fewer than ``least_words`` words are never drawn. Null and empty
    texts have no features and weight 0. A row without an id has no score and isn't drawn,
    though its text counts in the corpus. Repeated rows are scored alike and each can be
    drawn. With an empty target, documents of frequent features weigh less.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    head = frequent_features(texts)
    filed = stored(with_buckets(texts, head), "resampling-buckets")
    wanted = bucket_totals(with_buckets(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), head))
    gains = bucket_gains(bucket_totals(filed), wanted)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in parts(batch["buckets"]):
                values, sizes = _values(batch["buckets"].slice(a, b - a))
                total, some = np.zeros(b - a, np.int64), sizes > 0
                if some.any():
                    total[some] = np.add.reduceat(gains[values], (np.cumsum(sizes) - sizes)[some])
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(a, b - a), "n_words": batch["n_words"].slice(a, b - a),
                    "n_features": pa.array(sizes, pa.int64()), "weight": total // np.maximum(sizes, 1)})

    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
              .cast("double") + 0.5) / 4294967296
    scored = stored(filed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score"),
        ((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()).alias("able")), "resampling-scores")
    # Scores are integers within some ten thousand of each other, so this table stays small at any size.
    levels = (scored.where("able").groupBy("score").agg(F.count("*").alias("n"))
              .withColumn("above", F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n"))
              .withColumn("drawn", F.expr(f"{int(percent)} * sum(n) OVER () div 100")).drop("n"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "able").orderBy("doc_id"))
    return scored.join(F.broadcast(levels), "score", "left").select(
        "doc_id", "n_features", "weight", "score",
        F.when(F.col("able") & (place <= F.col("drawn")), place).cast("long").alias("rank"))
