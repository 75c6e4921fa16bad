"""Quality, toxicity and benchmark matches over made-up documents with known answers."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, quality


@pytest.fixture(scope="module")
def words():
    random.seed(8)
    return ["".join(random.choices(("an", "the", "ro", "li", "ti", "on", "er"), k=3)) for _ in range(300)]


def test_shouting_is_rejected_and_site_record_counts(spark, words):
    text = lambda k: " ".join(random.choices(words, k=40))
    rows = [(k, text(k) if k % 3 else text(k).upper() + "!!!", "bad" if k % 3 == 0 else "good", "x") for k in range(600)]
    rows += [(900, None, None, None), (901, "", "good", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, log_odds string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 600, 2)], "doc_id long, quality int")
    out = quality.with_quality(docs, labels, F.col("host"), F.col("log_odds")).collect()
    assert len(out) == len(rows)
    assert all(r.quality_keep == (r.doc_id % 3 > 0) for r in out if r.doc_id < 600)
    assert quality.with_quality(docs.limit(0), labels, F.col("host"), F.col("host")).count() == 0


def test_benchmark_copies_and_paraphrases_are_found(spark, prose):
    items = [(k, f"{prose(k, 20)}. Answer {prose(100 + k, 6)}.") for k in range(30)]
    reworded = items[7][1].split()
    reworded[3] = reworded[9] = "another"
    docs = [(k, prose(500 + k, 300)) for k in range(300)]
    docs += [(1000 + k, f"{prose(900 + k, 90)} {t.upper()} {prose(950 + k, 70)}") for k, t in items]
    docs += [(2000, " ".join(reworded)), (2001, None), (2002, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(frame, benchmark).collect()}
    assert found == {(1000 + k, k) for k, _ in items} | {(2000, 7)}
    assert decontaminate.contaminated(frame, benchmark.limit(0)).count() == 0
    assert decontaminate.contaminated(frame.limit(0), benchmark).count() == 0


def test_paraphrases_that_change_only_rare_words_are_found(spark, prose):
    # Made-up item: fourteen words that every document has, and five that no other has.
    common = [f"common{k}" for k in range(14)]
    item = [*common[:5], "oslo", *common[5:9], "1905", "nansen", *common[9:], "fram", "pole"]
    reworded = ["other" if w in ("oslo", "1905", "nansen", "fram", "pole") else w for w in item]
    docs = [(k, f"{prose(k, 40)} {' '.join(reversed(common))}") for k in range(300)]
    docs += [(1000, f"{prose(400, 50)} {' '.join(reworded)} {prose(401, 50)}"), (1001, " ".join(item))]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: round(r.covered, 2) for r in found.collect()} == {1000: 0.74, 1001: 1.0}


def test_rearranged_items_are_found_by_their_meaning(spark, prose):
    items = [(k, prose(k, 24)) for k in range(30)]
    docs = [(k, prose(500 + k, 200)) for k in range(300)]
    docs += [(1000 + k, " ".join(reversed(text.split()))) for k, text in items[:5]]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1000 + k, k) for k in range(5)}
    assert all(r.covered < 0.5 and r.cosine > 0.95 for r in found)


def test_answers_count_in_small_and_in_widely_copied_tables(spark, prose):
    # Made-up items; the second one's answer has only words that most items have.
    items = [(1, f"{prose(1, 14)}. {prose(2, 6)}."), (2, f"{prose(3, 14)}. It is so.")]
    items += [(k, f"{prose(k, 20)}. It is so.") for k in range(10, 20)]
    half = lambda text: " ".join(f"new{k}" if k % 2 and k < 14 else w for k, w in enumerate(text.split()))
    docs = [(k, half(t)) for k, t in items[:2]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for others in ([], [(100 + k, items[0][1]) for k in range(40)], [(200 + k, prose(500 + k, 30)) for k in range(400)]):
        frame = spark.createDataFrame([*docs, *others], "doc_id long, text string")
        found = {(r.doc_id, r.item_id): r for r in decontaminate.contaminated(frame, benchmark).collect()}
        assert {(1, 1), (2, 2)} == {pair for pair in found if pair[0] < 100}
        assert all(0.5 <= found[k, k].covered < 0.7 and found[k, k].answer_covered == 1 for k in (1, 2))
