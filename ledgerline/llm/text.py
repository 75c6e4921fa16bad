"""Columnar text helpers shared by the operators; they run inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Anything but letters, marks and digits separates words.
WORD_GAP = r"[^\pL\pM\pN]+"


class Words(NamedTuple):
    """Words of several texts: codes into ``vocabulary``, text after text."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def parts(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each (one row at least).

    Workers live on between tasks, so memory that Arrow keeps for reuse is given back at the end.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    yield from ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)
    pa.default_memory_pool().release_unused()


def word_codes(texts: pa.Array) -> Words:
    """Lower-cased words of each text; null and wordless texts have none."""
    plain = pc.utf8_trim(pc.replace_substring_regex(
        pc.utf8_lower(pc.fill_null(texts, "")), pattern=WORD_GAP, replacement=" "), " ")
    lists = pc.split_pattern(plain, " ")
    counts = np.where(pc.equal(plain, "").to_numpy(zero_copy_only=False), 0,
                      pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    words = words.filter(pc.not_equal(words, "")).dictionary_encode()
    return Words(words.indices.to_numpy(zero_copy_only=False).astype(np.int64),
                 counts.astype(np.int64), words.dictionary)


def owners(counts: np.ndarray) -> np.ndarray:
    """Row number of every element when rows have ``counts`` elements each."""
    return np.repeat(np.arange(len(counts)), counts)


def utf8_parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all strings in one array, and where each string begins (plus the end)."""
    strings = pc.fill_null(strings, "")
    offsets = np.concatenate([[0], np.cumsum(
        pc.binary_length(strings).to_numpy(zero_copy_only=False), dtype=np.int64)])
    joined = b"".join(strings.cast(pa.binary()).to_pylist())
    return np.frombuffer(joined, np.uint8), offsets


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that nearby values spread evenly."""
    x = x.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit polynomial hash of each string's bytes, the same on every machine."""
    data, offsets = utf8_parts(strings)
    lengths = np.diff(offsets)
    out = lengths.astype(np.uint64)
    order = np.argsort(-lengths, kind="stable")
    live = lengths[order]
    for at in range(int(live[0]) if len(live) else 0):
        rows = order[:np.searchsorted(-live, -at, side="left")]
        out[rows] = (out[rows] + data[offsets[rows] + at] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out[rows] ^= out[rows] >> np.uint64(29)
    return mix(out)


def byte_words(texts: pa.Array, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words made of the bytes that ``inside`` marks (a table of 256), with A-Z in lower case.

    Returns the words of all texts in one array, and how many each text has.  Null texts have none.
    """
    data, offsets = utf8_parts(texts)
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += ord("a") - ord("A")
    data = lower[data]
    kept = inside[data]
    begins = kept.copy()
    begins[1:] &= ~kept[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = kept[edges]  # a word ends with its text
    begins = np.flatnonzero(begins)
    sizes = np.add.reduceat(kept, begins, dtype=np.int32) if len(begins) else np.zeros(0, np.int32)
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(data[kept])])
    return words, np.diff(np.searchsorted(begins, offsets))
