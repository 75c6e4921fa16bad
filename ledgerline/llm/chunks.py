"""Cut texts where a byte-level tokenizer always cuts, and encode each distinct piece once.

The tokenizers' split pattern begins a new match at every space before a visible
character, so the pieces between such spaces can be encoded on their own.  Words recur,
so most pieces are looked up rather than encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerline.llm.text import parts

_CUT = re.compile(r" (?=\S)")
MAX_REMEMBERED = 250_000  # pieces a worker keeps (about 50 MB); beyond that it starts afresh


# A space before another blank, or at the end, is no cut.
_NO_CUT = r" ([\pZ\pC]|$)"


def _strings(column: pa.Array) -> list[str]:
    """The column as a list; strings without spaces are cut from one long string, which is faster."""
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column), " ")[0].as_py().split(" ")
    return whole if len(whole) == len(column) else column.to_pylist()


class PieceEncoder:
    """Encode whole texts through ``encode_new``, which maps strings to little-endian uint32 ids."""

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]]):
        self.encode_new = encode_new
        self.known: dict[str, bytes] = {}  # piece without the space before it

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        plain = pc.invert(pc.match_substring_regex(texts, _NO_CUT))
        ids = pc.replace_with_mask(pa.nulls(len(texts), pa.binary()), plain, self._join(
            pc.split_pattern(texts.filter(plain), " ")))
        if ids.null_count:
            other = pc.invert(plain)
            pieces = pa.array([_CUT.split(t) for t in texts.filter(other).to_pylist()], pa.list_(pa.string()))
            ids = pc.replace_with_mask(ids, other, self._join(pieces))
        return ids

    def _join(self, pieces: pa.ListArray) -> pa.Array:
        """Ids of each text, given as its first piece and the pieces after a space each."""
        if not len(pieces):
            return pa.array([], pa.binary())
        flat, offsets = pieces.flatten(), pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        distinct = flat.dictionary_encode()
        words = _strings(distinct.dictionary)
        if len(self.known) > MAX_REMEMBERED:
            self.known = {}
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self.encode_new([" " + w for w in new])))
        heads = self.encode_new(flat.take(pa.array(offsets[:-1])).to_pylist())
        codes = distinct.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        codes[offsets[:-1]] = len(words) + np.arange(len(pieces))
        ids = pa.array([*map(self.known.__getitem__, words), *heads], pa.binary()).take(pa.array(codes))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids), b"")


@lru_cache(maxsize=2)
def worker_encoder(open_encoder: Callable[[str], Callable[[list[str]], list[bytes]]], path: str) -> PieceEncoder:
    """The encoder of a vocabulary file; workers keep it between tasks."""
    return PieceEncoder(open_encoder(path))


def encode_column(docs: DataFrame, column: str,
                  open_encoder: Callable[[str], Callable[[list[str]], list[bytes]]], path: str) -> DataFrame:
    """Add ``column``: the ids of ``text`` as little-endian 32-bit integers in one binary.

    ``open_encoder``, a function at the top of a module, gets ``path`` on every executor.
    """
    kept = [c for c in docs.columns if c != column]
    schema = StructType([*(docs.schema[c] for c in kept), StructField(column, BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(open_encoder, path)
        try:
            for batch in batches:
                for a, b in parts(batch["text"], 2 << 20):
                    rows = batch.slice(a, b - a)
                    yield pa.RecordBatch.from_arrays([*(rows[c] for c in kept), encoder(rows["text"])], [*kept, column])
        finally:
            encoder.known = {}  # workers live on, and their next task may need the memory

    return docs.select(*kept).mapInArrow(encode, schema)
