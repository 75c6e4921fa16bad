"""Byte-level byte-pair encoding and decoding with a given rank file.

A piece of text starts as single bytes.  The neighbouring pair whose joined bytes have
the lowest rank is merged first, the leftmost one on ties, until no pair has a rank.  A
segment tree over the byte positions keeps that minimum: each merge changes three
leaves and their ancestors, so even a piece of many thousand bytes takes n log n steps.
Many pieces of similar length advance side by side as the rows of one array.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.chunks import encode_column

# The split pattern that belongs to the rank files.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NONE = np.int64(1) << 62  # key of a position without a mergeable pair
ROW_CELLS = 1 << 21  # tree cells of pieces that advance together


class BytePairs:
    """Ranks of a vocabulary, with a table of which two tokens join into which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values(), default=0) + 1
        self.bytes_of = [b""] * self.size
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        joins = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    joins[left * self.size + right] = rank
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[p] for p in self.pairs.tolist()], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, or ``NONE``; a negative token joins with nothing."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        found = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(found, self.joined[at], NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        widths: dict[int, list[int]] = {}
        for row, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[row] = whole.to_bytes(4, "little")
            elif piece:
                widths.setdefault(1 << (len(piece) - 1).bit_length(), []).append(row)
        for width, rows in widths.items():
            step = max(1, ROW_CELLS // width)
            for a in range(0, len(rows), step):
                some = rows[a:a + step]
                for row, ids in zip(some, self._merge_rows([pieces[r] for r in some], width)):
                    out[row] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        count = len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
        lengths = np.array([len(p) for p in pieces])
        place = np.arange(width)
        # One spare column at the right end takes writes that would fall off either side.
        tokens = np.full((count, width + 1), -1, np.int64)
        tokens[:, :width] = np.where(place < lengths[:, None], self.single[raw].reshape(count, width), -1)
        after = np.minimum(np.tile(np.arange(1, width + 2), (count, 1)), width)
        before = np.tile(np.arange(-1, width), (count, 1))
        before[:, 0] = width
        tree = np.full((count, 2 * width), NONE, np.int64)
        first = self.pair_ranks(tokens[:, :-1], tokens[:, 1:])
        tree[:, width:] = np.where(first < NONE, first * width + place, NONE)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        # From here on, the arrays are flat; a row's cells begin at its multiple of their width.
        flat, links = tree.reshape(-1), width + 1
        token, next_of, last_of = tokens.reshape(-1), after.reshape(-1), before.reshape(-1)
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            base, root = rows * links, rows * 2 * width
            rank, at = np.divmod(flat[root + 1], width)
            gone = next_of[base + at]
            following, previous = next_of[base + gone], last_of[base + at]
            token[base + at], token[base + gone] = rank, -1
            next_of[base + at], last_of[base + following] = following, at
            right = self.pair_ranks(rank, token[base + following])
            left = self.pair_ranks(token[base + previous], rank)
            # Three leaves change; a missing left neighbour is written as the merged-away leaf.
            inner = previous < width
            leaf = np.concatenate([np.where(inner, previous, gone), gone, at])
            key = np.concatenate([np.where(inner & (left < NONE), left * width + previous, NONE),
                                  np.full(len(rows), NONE), np.where(right < NONE, right * width + at, NONE)])
            self._update(flat, np.tile(root, 3), leaf, key, width)
            rows = rows[flat[root + 1] < NONE]
        live = tokens[:, :width] >= 0
        ids = tokens[:, :width][live].astype("<u4").tobytes()
        ends = np.cumsum(live.sum(1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    @staticmethod
    def _update(tree: np.ndarray, root: np.ndarray, leaf: np.ndarray, key: np.ndarray, width: int) -> None:
        node = leaf + width
        tree[root + node] = key
        while width > 1:
            width //= 2
            node >>= 1
            child = root + 2 * node
            tree[root + node] = np.minimum(tree[child], tree[child + 1])

    def encode_new(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; every match of the split pattern is encoded on its own."""
        # A run of letters, with or without a space before it, is one match.
        matches = [None if t.removeprefix(" ").isalpha() else PATTERN.findall(t) for t in texts]
        distinct = list({m for found in matches if found for m in found}.union(
            t for t, found in zip(texts, matches) if found is None))
        ids = dict(zip(distinct, self.merge([m.encode() for m in distinct])))
        return [ids[t] if found is None else b"".join([ids[m] for m in found])
                for t, found in zip(texts, matches)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_ranks(path: str) -> BytePairs:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _encoder(path: str):
    return load_ranks(path).encode_new


def with_token_ids(docs: DataFrame, rank_file: str, column: str = "token_ids") -> DataFrame:
    """Add the ids of each whole text as little-endian 32-bit integers.

    Null and empty texts have no ids. ``rank_file`` must be readable on every executor.
    A column that already bears the name is replaced.
    """
    return encode_column(docs, column, _encoder, rank_file)


def decoded(token_ids: Column, rank_file: str) -> Column:
    """The bytes that ids stand for."""
    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        pairs = load_ranks(rank_file)
        return pa.array([None if x is None else pairs.decode(x) for x in ids.to_pylist()], pa.binary())

    return decode(token_ids)
