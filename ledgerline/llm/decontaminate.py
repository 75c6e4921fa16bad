"""Find documents that repeat or paraphrase benchmark items.

Documents are cut into overlapping passages, weighted by TF-IDF over the words of the
benchmark, and projected onto the leading directions of a randomised singular value
decomposition of all documents.  There a reworded or rearranged passage stays close to its
item: passages with a high enough cosine are searched out, and the closest ones match.  The
others are compared word by word: the longest common subsequence must cover most of the item,
or a good part of it together with its answer, the last sentence.  So that no such match is
lost to the projection, passages with half of an item's words are compared whatever their cosine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text import WORD_GAP, parts, word_codes

ITEMS = 256  # benchmark items that are searched together; larger benchmarks take several turns
RANK = 128  # directions kept
SLICE = 256  # passages that are projected at once
NEAR = 0.8  # cosine from which a passage is compared with an item
SAME = 0.95  # cosine that is a match by itself
COMMON = 0.02  # share of the benchmark's texts beyond which a word says little about an answer
COVERED = 0.7  # share of an item's words, in order, that is a match by itself
COVERED_WITH_ANSWER, ANSWER_COVERED = 0.5, 0.7


class Items(NamedTuple):
    """Benchmark items as codes into the sorted words that occur in them."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: pa.Array

    @property
    def window(self) -> int:
        """Words in a passage; passages begin every third of that, so each item fits into one."""
        return 3 * -(-max(map(len, self.words)) // 2)


def prepare_items(rows: list[tuple]) -> Items | None:
    """Code the items with at least one word; null texts have none."""
    texts = [(i, t) for i, t in rows if t and re.search(r"\w", t)]
    # The answer is what follows the last sentence or line break before the item's end.
    answers = [re.split(r"(?<=[.!?])\s+|\n+", t.strip())[-1] for _, t in texts]
    coded = word_codes(pa.array([t for _, t in texts] + answers, pa.string()))
    if not len(coded.codes):
        return None
    lists = np.split(coded.codes, np.cumsum(coded.counts)[:-1])
    some = [k for k in range(len(texts)) if len(lists[k])]
    return Items([texts[k][0] for k in some], [lists[k] for k in some],
                 [lists[len(texts) + k] for k in some], coded.vocabulary)


def common_vocabulary(benchmark: DataFrame) -> pa.Array:
    """Words that more than one benchmark text, and more than a small share of them, have.

    The documents have no say in this, so neither their number nor copies of an item change it.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = word_codes(batch["text"])
            size = max(1, len(coded.vocabulary))
            each = np.unique(np.repeat(np.arange(len(batch)), coded.counts) * size + coded.codes) % size
            yield pa.record_batch({"word": coded.vocabulary.take(pa.array(each))})

    texts = benchmark.select("text").where("text IS NOT NULL").distinct()
    most = max(1, COMMON * texts.count())
    found = texts.mapInArrow(words, "word string").groupBy("word").count().where(F.col("count") > most)
    return found.select("word").toArrow()["word"].combine_chunks()


def _coded_documents(docs: DataFrame, items: Items) -> DataFrame:
    """Each text as the codes of its words, -1 for words that no item has."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in parts(batch["text"]):
                plain = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(
                    batch["text"].slice(a, b - a), "")), pattern=WORD_GAP, replacement=" "), " ")
                lists = pc.split_pattern(plain, " ")
                codes = pc.fill_null(pc.index_in(lists.flatten(), items.vocabulary), -1)
                starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(a, b - a), "codes": pa.ListArray.from_arrays(
                    pa.array(starts, pa.int32()), codes.cast(pa.int32()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, "doc_id long, codes array<int>")


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def word_weights(coded: DataFrame, words: int) -> np.ndarray:
    """Inverse document frequency of each benchmark word over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(words, np.int64), 0
        for batch in batches:
            codes, offsets = _lists(batch["codes"])
            row = np.repeat(np.arange(len(batch)), np.diff(offsets))[codes >= 0]
            seen += np.bincount(np.unique(row * words + codes[codes >= 0]) % words, minlength=words)
            total += len(batch)
        yield pa.record_batch({"word": np.arange(-1, words), "n": np.append(total, seen)})

    rows = coded.mapInArrow(count, "word long, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(words + 1)
    counts[rows["word"].to_numpy() + 1] = rows["n"].to_numpy()
    return np.log((counts[0] + 1) / (counts[1:] + 0.5)).clip(0.01)


def _word_copies(items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often an item has each word at most, where its copies begin in the table, and the table.

    The table has a row for the first, second and further copies of a word, which marks the
    items that have so many. Items are narrow integers, read as wide ones to add several at once.
    """
    size = max(map(len, items.words))
    lane = np.uint8 if size < 1 << 8 else np.uint16 if size < 1 << 16 else np.uint32
    counts = [np.unique(words, return_counts=True) for words in items.words]
    most = np.zeros(len(items.vocabulary), np.int64)
    for words, n in counts:
        most[words] = np.maximum(most[words], n)
    first = np.cumsum(most) - most
    table = np.zeros((most.sum(), -(-len(counts) // 8) * 8), lane)
    for item, (words, n) in enumerate(counts):
        table[np.repeat(first[words] - np.cumsum(n) + n, n) + np.arange(n.sum()), item] = 1
    return most, first, table


def _words_present(row: np.ndarray, word: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """A row for each text with 1 for every word that it has, however often."""
    present = np.zeros(shape, np.float32)
    present[row, word] = 1
    return present


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _passages(coded: DataFrame, items: Items, weights: np.ndarray, basis: np.ndarray) -> DataFrame:
    """Passages near some items, or with enough of their words, as the codes of all their benchmark words."""
    window, step, size = items.window, items.window // 3, len(items.vocabulary)
    most, first_copy, table = _word_copies(items)
    least = np.array([np.ceil(min(COVERED, COVERED_WITH_ANSWER) * len(w)) for w in items.words])
    directions = basis * weights[:, None].astype(np.float32)
    item = np.repeat(np.arange(len(items.words)), [len(w) for w in items.words])
    own = _unit(_words_present(item, np.concatenate(items.words), (len(items.words), size)) @ directions)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, offsets = _lists(batch["codes"])
            counts = np.maximum(1, -(-(np.diff(offsets) - window) // step) + 1)
            first = np.cumsum(counts) - counts
            row = np.repeat(np.arange(len(batch)), counts)
            start = offsets[row] + step * (np.arange(len(row)) - first[row])
            end = np.minimum(start + window, offsets[row + 1])
            keep, near, cosines = [], [], []
            for a in range(0, len(row), SLICE):
                lengths = (end - start)[a:a + SLICE]
                at = np.repeat(start[a:a + SLICE] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                words = np.sort((np.repeat(np.arange(len(lengths)), lengths) * size + codes[at])[codes[at] >= 0])
                new = np.flatnonzero(np.diff(words, prepend=-1))
                copy = np.arange(len(words)) - np.repeat(new, np.diff(np.append(new, len(words))))
                passage, word = np.divmod(words, size)
                if not len(passage):
                    continue
                cosine = _unit(_words_present(passage[new], word[new], (len(lengths), size)) @ directions) @ own.T
                some = copy < most[word]
                passage, entry = passage[some], (first_copy[word] + copy)[some]
                begins = np.flatnonzero(np.diff(passage, prepend=-1))
                shared = np.add.reduceat(table.view(np.uint64)[entry], begins).view(table.dtype)[:, :len(least)]
                cosine = cosine[passage[begins]]
                enough = (shared >= least) | (cosine >= NEAR)
                found = np.flatnonzero(enough.any(1))
                keep.extend((a + passage[begins[found]]).tolist())
                near.extend(np.flatnonzero(enough[k]) for k in found)
                cosines.extend(cosine[k, enough[k]] for k in found)
            found = [codes[s:e] for s, e in zip(start[keep].tolist(), end[keep].tolist())] if keep else []
            keep = np.array(keep, np.int64)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(row[keep])), "start": (start - offsets[row])[keep],
                "codes": pa.array([f[f >= 0] for f in found], pa.list_(pa.int32())),
                "items": pa.array(near, pa.list_(pa.int32())), "cosines": pa.array(cosines, pa.list_(pa.float32()))})

    return coded.mapInArrow(cut, "doc_id long, start long, codes array<int>, items array<int>, cosines array<float>")


def latent_basis(coded: DataFrame, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Orthonormal directions that span the leading right singular vectors of the documents.

    One pass multiplies a random matrix by A and then by its transpose; tasks add up their
    documents' parts word by word.
    """
    size = len(weights)
    start = np.random.default_rng(11).standard_normal((size, min(rank, size))).astype(np.float32)

    weighted_start = start * weights[:, None].astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(start.shape, np.float32)
        for batch in batches:
            for a in range(0, len(batch), SLICE):
                codes, offsets = _lists(batch["codes"].slice(a, SLICE))
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                present = _words_present(row[codes >= 0], codes[codes >= 0], (len(offsets) - 1, size))
                total += present.T @ (present @ weighted_start)
        total *= weights[:, None]
        used = np.flatnonzero(total.any(1))
        yield pa.record_batch({"word": pa.array(used, pa.int64()), "part": pa.array(list(total[used]), pa.list_(pa.float32()))})

    def add(group: pa.Table) -> pa.Table:
        return pa.table({"word": group["word"][:1], "part": pa.array(
            [np.stack(group["part"].to_numpy()).sum(0)], pa.list_(pa.float32()))})

    sums = coded.select("codes").mapInArrow(sketch, "word long, part array<float>").groupBy("word").applyInArrow(
        add, "word long, part array<float>").toArrow()
    image = np.zeros(start.shape)
    if len(sums):
        image[sums["word"].to_numpy()] = np.stack(sums["part"].to_numpy())
    return np.linalg.qr(image + 1e-6 * start)[0].astype(np.float32)


@lru_cache(maxsize=100_000)
def common_words(first: tuple[int, ...], second: tuple[int, ...]) -> int:
    """Length of the longest common subsequence, a row of the table held in the bits of one integer."""
    places: dict[int, int] = {}
    for at, word in enumerate(first):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << len(first)) - 1
    row = full
    for word in second:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(first) - row.bit_count()


def telling_words(words: np.ndarray, common: np.ndarray) -> tuple[int, ...]:
    """The words that are not common, or all of them if there are no others."""
    some = words[~common[words]]
    return tuple((some if len(some) else words).tolist())


def _matches(passages: DataFrame, items: Items, common: pa.Array) -> DataFrame:
    """Pairs of passage and item that mean the same or pass the comparison word by word."""
    ids = pa.array(items.ids, pa.int64())
    words = [tuple(w.tolist()) for w in items.words]
    common = pc.is_in(items.vocabulary, common).to_numpy(zero_copy_only=False)
    answers = [telling_words(w, common) for w in items.answers]
    # Common words of an answer turn up anywhere, so with them the item's other words must be there too.
    backing = [telling_words(w, common) if common[a].all() else () for w, a in zip(items.words, items.answers)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (codes, near, cosines) in enumerate(zip(batch["codes"], batch["items"], batch["cosines"])):
                passage = tuple(codes.values.to_numpy().tolist())
                for item, cosine in zip(near.values.to_numpy().tolist(), cosines.values.to_numpy().tolist()):
                    covered = common_words(words[item], passage) / len(words[item])
                    if covered < COVERED_WITH_ANSWER and cosine < SAME:
                        continue
                    answer = common_words(answers[item], passage) / max(1, len(answers[item]))
                    if covered >= COVERED or cosine >= SAME or (
                            covered >= COVERED_WITH_ANSWER and
                            answer >= ANSWER_COVERED and
                            common_words(backing[item], passage) >= COVERED_WITH_ANSWER * len(backing[item])):
                        rows.append(row)
                        found.append((item, cosine, covered, answer))
            if rows:
                item, cosine, covered, answer = zip(*found)
                some = batch.select(["doc_id", "start"]).take(pa.array(rows))
                yield pa.record_batch({
                    "doc_id": some["doc_id"], "item_id": ids.take(pa.array(item)), "start": some["start"],
                    "cosine": pa.array(cosine), "covered": pa.array(covered), "answer_covered": pa.array(answer)})
        common_words.cache_clear()  # workers live on, and their next task may need the memory

    return passages.mapInArrow(
        compare, "doc_id long, item_id long, start long, cosine double, covered double, answer_covered double")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of document and benchmark item that it repeats, with the best passage's measures.

    Columns: doc_id, item_id, covered (share of the item's words found in order),
    answer_covered (the same for its answer, without common words if it has others), cosine, and
    start (the passage's first word). Null and wordless texts on either side match nothing; without items or documents the result is empty. Documents
    that repeat an id are reported once for it.
    """
    spark = docs.sparkSession
    rows = benchmark.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").toLocalIterator()
    common = common_vocabulary(benchmark)
    found, turn = [], []
    for row in [*rows, None]:
        if row is not None:
            turn.append(tuple(row))
        if turn and (row is None or len(turn) == ITEMS):
            items = prepare_items(turn)
            turn = []
            if items is None:
                continue
            coded = stored(_coded_documents(docs, items), "benchmark-words")
            weights = word_weights(coded, len(items.vocabulary))
            found.append(_matches(_passages(coded, items, weights, latent_basis(coded, weights)), items, common))
    if not found:
        return spark.createDataFrame(
            [], "doc_id long, item_id long, covered double, answer_covered double, cosine double, start long")
    best = F.max(F.struct("covered", "answer_covered", "cosine", (-F.col("start")).alias("before"))).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.covered", "best.answer_covered", "best.cosine", (-F.col("best.before")).alias("start"))
