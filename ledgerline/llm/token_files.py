"""Token ids in compressed files from which single documents can be read.

A file holds one zstandard frame per document, then a skippable frame with the document
ids, then a seek table with each frame's sizes and checksum (the public seekable format).
Plain zstandard tools can decompress such a file as a whole; :func:`read_documents` seeks
to the frames it needs.  Files and the documents in them are in ascending id order.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.chunks import encode_column
from ledgerline.llm.storage import stored

IDS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_ID = -(1 << 63)  # stands for a null document id


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Append documents to an open binary file; :meth:`close` writes ids and seek table."""

    def __init__(self, out, level: int = 3):
        self.out, self.entries, self.ids = out, [], []
        self.compressor = zstandard.ZstdCompressor(level=level)

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        frame = self.compressor.compress(tokens)
        self.out.write(frame)
        self.entries.append((len(frame), len(tokens), _checksum(tokens)))
        self.ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", IDS_MAGIC, len(ids)) + ids)
        table = np.array([*self.entries, (len(ids) + 8, 0, _checksum(b""))], ENTRY).tobytes()
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.entries) + 1, 0x80, FOOTER_MAGIC))


def read_table(source) -> tuple[np.ndarray, np.ndarray]:
    """Document ids and seek-table entries of an open file."""
    end = source.size()
    source.seek(end - 9)
    frames, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != FOOTER_MAGIC:
        raise ValueError("not a token file: the seek table is missing")
    start = end - 9 - frames * ENTRY.itemsize
    source.seek(start)
    entries = np.frombuffer(source.read(frames * ENTRY.itemsize), ENTRY)
    size = int(entries["stored"][-1]) - 8
    source.seek(start - 8 - size)
    return np.frombuffer(source.read(size), "<i8"), entries[:-1]


def read_documents(source, rows: Iterable[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
    """Ids and tokens of the documents at ``rows`` (all by default), checked by checksum."""
    ids, entries = read_table(source)
    starts = np.cumsum(entries["stored"], dtype=np.int64) - entries["stored"]
    decompressor, at = zstandard.ZstdDecompressor(), -1
    for row in range(len(ids)) if rows is None else rows:
        start, stored_size = int(starts[row]), int(entries["stored"][row])
        if at != start:
            source.seek(start)
        frame = source.read(stored_size)
        at = start + stored_size
        tokens = decompressor.decompress(frame) if entries["size"][row] else b""
        if _checksum(tokens) != entries["checksum"][row]:
            raise ValueError(f"checksum of document {ids[row]} does not match")
        yield (None if ids[row] == NO_ID else int(ids[row])), tokens


JOINED = 500  # pieces that are encoded as one string


def _encoder(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    # In byte-level vocabularies this letter stands for a space.
    spaced = np.array([(tokenizer.id_to_token(k) or "").startswith("Ġ") for k in range(tokenizer.get_vocab_size())])

    def ids_of(texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(texts: list[str]) -> list[bytes]:
        """Ids of each text; pieces with one space each, at their start, are encoded many at a time."""
        if texts and all(t.startswith(" ") for t in texts):
            joined = b"".join(ids_of(["".join(texts[k:k + JOINED]) for k in range(0, len(texts), JOINED)]))
            begins = (4 * np.flatnonzero(spaced[np.frombuffer(joined, np.uint32)])).tolist()
            if len(begins) == len(texts):
                return [joined[a:b] for a, b in zip(begins, [*begins[1:], len(joined)])]
        return ids_of(texts)

    return encode


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write token files under ``folder``.

    Returns one row per file: path, first_token (tokens in all files before it), documents
    and tokens. ``folder`` is a path or URI that every executor can write to. Null and
    empty texts consist of the end id. Documents with the same id are ordered by text;
    null ids come first. A task that is run again writes a file of its own, and only
    the files of tasks that ended well are listed.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        context = TaskContext.get()
        name = f"tokens-{context.partitionId():06d}-{context.taskAttemptId()}.zst"
        writer, total, last = None, 0, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                if writer is None:
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    writer = TokenFileWriter(out)
                writer.add(doc_id, ids + last)
                total += len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            out.close()
            yield pa.record_batch({"part": [context.partitionId()], "path": [f"{folder}/{name}"],
                                   "documents": [len(writer.ids)], "tokens": [total]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    files = stored(encode_column(ordered, "ids", _encoder, tokenizer_file).select("doc_id", "ids").mapInArrow(
        write, "part long, path string, documents long, tokens long"), "token-files").orderBy("part").collect()
    before = accumulate((f.tokens for f in files), initial=0)
    return docs.sparkSession.createDataFrame(
        [(f.path, start, f.documents, f.tokens) for f, start in zip(files, before)],
        "path string, first_token long, documents long, tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: doc_id, start (tokens before it in all files), token_ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["first_token"].to_pylist()):
                system, inner = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_file(inner) as source:
                    for doc_id, tokens in read_documents(source):
                        rows.append((doc_id, start, tokens))
                        start, size = start + len(tokens) // 4, size + len(tokens)
                        if size > 8 << 20:
                            yield _documents(rows)
                            rows, size = [], 0
                yield _documents(rows)

    return (files.repartition(max(1, files.count()), "path").select("path", "first_token")
            .mapInArrow(read, "doc_id long, start long, token_ids binary"))


def _documents(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    ids, starts, tokens = zip(*rows) if rows else ((), (), ())
    return pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                            "token_ids": pa.array(tokens, pa.binary())})
