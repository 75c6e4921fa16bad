"""Near duplicates and repeated passages against brute force over small made-up texts."""

import numpy as np
import pytest

import corpus_pipeline
from ledgerline.llm import near_duplicates, repeats


def test_links_and_classes_equal_brute_force(documents, prose):
    base = prose(1, 200).split()
    rows = [(k, " ".join([*base[:k * 3], f"x{k}", *base[k * 3 + 1:]])) for k in range(1, 9)]
    rows += [(20, prose(2)), (21, prose(2)), (21, prose(2)), (22, "Two words"), (23, "two, words!"), (24, None), (25, "")]
    out = {r.doc_id: r for r in near_duplicates.similar_documents(documents(rows)).collect()}

    def grams(text):
        words = text.lower().replace(",", "").replace("!", "").split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [(i, grams(t or "")) for i, t in rows]
    for k, (i, own) in enumerate(sets):
        similar = [j for n, (j, other) in enumerate(sets) if n != k and own and len(own & other) >= 0.8 * len(own | other)]
        assert (out[i].links, out[i].class_id) == (len(similar), min([i, *similar])), i


def test_no_documents_have_no_classes(documents):
    assert near_duplicates.similar_documents(documents([])).count() == 0


def test_blocks_of_a_large_group_find_all_links(documents, prose, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = prose(5, 300)
    rows = [(k, f"{base} end{k}") for k in range(30)]
    assert {(r.class_id, r.links) for r in near_duplicates.similar_documents(documents(rows)).collect()} == {(0, 29)}


def _brute(rows):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                gone[at:at + 100] = True
            seen.add(piece)
        out[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return out


@pytest.mark.parametrize("frequent", [repeats.FREQUENT, 1])
def test_repeated_passages_equal_brute_force(documents, prose, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    a, b = prose(3, 80), prose(4, 80)
    rows = [(1, a), (2, b[:150] + a[50:260] + b[150:]), (3, a[:99]), (4, a[:100]), (5, "é" * 400), (6, b), (7, None),
            (8, ""), (9, a[:200] + "!" + a[201:]), (10, a[:200] + "?" + a[201:]), (11, a[:200] + "?" + a[201:])]
    out = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(documents(rows)).collect()}
    assert out == _brute(rows)
    assert repeats.without_repeats(documents([])).count() == 0


def test_rows_that_share_or_lack_an_id_are_told_apart(spark, documents, prose, tmp_path):
    a, b, c, d, e = (prose(k) for k in range(30, 35))
    docs = documents([(1, a), (1, a), (2, b), (3, b), (3, c), (None, d), (None, d), (None, a), (4, None), (4, None)])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(
        [(1, a), (2, b), (3, c), (None, d), (4, None), (4, None)], key=str)
    spark.createDataFrame([(1, b), (2, d)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents([(3, b), (3, c), (None, d), (None, e)])
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert {(r.doc_id, r.text) for r in left.collect()} == {(3, c), (None, e)}
