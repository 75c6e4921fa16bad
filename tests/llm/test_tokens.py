"""Byte-pair encoding and token files against the public libraries."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyarrow import fs
from tokenizers import Tokenizer

from ledgerline.llm import bpe, token_files
from ledgerline.llm.chunks import PieceEncoder
from ledgerline.session import new_work_area

RANKS, VOCABULARY = (os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{e}") for e in ("tiktoken", "json"))


@pytest.fixture(scope="module")
def texts():
    random.seed(3)
    signs = " \n\t\x1c　aAthe'sllé五²½0 9..!\U0001f600<|endoftext|>"
    mixed = ["".join(random.choices(signs, k=random.randrange(40))) for _ in range(3000)]
    return [None, "", "a" * 5000, "ab" * 900 + " " * 300 + "x", *mixed]


def test_ids_equal_the_library_and_decode_to_the_text(texts):
    pairs = bpe.load_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN.pattern, mergeable_ranks=pairs.ranks, special_tokens={})
    for text, ids in zip(texts, PieceEncoder(pairs.encode_new)(pa.array(texts)).to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert pairs.decode(ids) == (text or "").encode()


def test_encoding_keeps_columns_and_accepts_an_empty_table(documents):
    out = bpe.with_token_ids(documents([(1, "one two"), (2, None)]), RANKS, "score")
    assert out.columns == ["doc_id", "text", "section", "score"]
    assert {r.doc_id: len(r.score) for r in out.collect()} == {1: 8, 2: 0}
    assert bpe.with_token_ids(documents([]), RANKS).count() == 0


def test_token_files_return_every_document_in_order(spark, documents, texts):
    library = Tokenizer.from_file(VOCABULARY)
    library.encode_special_tokens = True
    some = texts[:200]
    files = token_files.write_token_files(documents(list(enumerate(some))), VOCABULARY, new_work_area(spark, "tokens"))
    start = 0
    for row, text in zip(token_files.read_token_files(files).orderBy("doc_id").collect(), some, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    empty = token_files.write_token_files(documents([]), VOCABULARY, new_work_area(spark, "tokens"))
    assert token_files.read_token_files(empty).count() == 0


def test_single_documents_are_read_and_damage_is_noticed(tmp_path):
    path = str(tmp_path / "some.zst")
    with open(path, "wb") as out:
        writer = token_files.TokenFileWriter(out)
        for k in range(5):
            writer.add(None if k == 1 else k, bytes([k]) * 40)
        writer.close()
    with fs.LocalFileSystem().open_input_file(path) as source:
        assert list(token_files.read_documents(source, [3, 1])) == [(3, b"\3" * 40), (None, b"\1" * 40)]
    damaged = bytearray(open(path, "rb").read())
    damaged[9] ^= 255
    with pytest.raises(Exception):
        list(token_files.read_documents(pa.BufferReader(bytes(damaged)), [0]))
