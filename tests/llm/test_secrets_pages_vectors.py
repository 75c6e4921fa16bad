"""Secret scans, page extraction and vector search on small made-up rows."""

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import pages, secrets, vector_search
from ledgerline.session import new_work_area

# Made up for the tests; none of these open anything.
KEY, HEX = "AKIA" + "Q7" * 8, "0a1b" * 7


def _spans(text):
    rules = ((r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24))
    return sorted((m.start(), k, m.end()) for k, (p, g, least) in enumerate(rules)
                  for m in re.finditer(p, text or "") if len(m[g]) >= least)


def test_secrets_equal_a_plain_search_and_are_scanned_once(spark, documents):
    rows = [(1, f"é password = '{HEX}' and {KEY}, token: abc secret=abcdef"), (2, None), (3, ""), (4, f"{KEY} {KEY}"),
            (5, f"{KEY} {KEY}"), (6, "secret:token: abcdefgh"), (None, f"API_KEY={KEY}")]
    ledger = new_work_area(spark, "ledger")
    out = secrets.with_secrets(documents(rows), ledger).select(
        "*", secrets.redacted(F.col("text"), F.col("secrets")).alias("clean")).collect()
    assert {r.doc_id: [(s.start, s.order, s.end) for s in r.secrets] for r in out} == {i: _spans(t) for i, t in rows}
    assert not any(KEY in (r.clean or "") or HEX in (r.clean or "") for r in out)
    scanned = spark.read.parquet(ledger).count()
    secrets.with_secrets(documents([*rows, (9, "")]), ledger).count()
    assert spark.read.parquet(ledger).count() == scanned
    assert secrets.with_secrets(documents([]), new_work_area(spark, "ledger")).count() == 0


def test_article_without_the_rest_of_the_page(spark):
    page = ("<html><head><title>no</title></head><body><nav><ul><li>menu<li>more</ul></nav><div class='side ad'>buy</div>"
            "{0}<div id=comments><p>first!</div><footer>&copy; us</footer><script>'</p>'</script>")
    body = "<p>One &amp;\n two<br>three <b>bold</b>{0}<p>Four<!-- x --> five</p><ul><li>a<li>b</ul>"
    rows = [(k, "https://a.example/x", page.format(f"<article><h1>T{k}</h1>{body.format(k)}</article>")) for k in range(3)]
    rows += [(9, "https://b.example/", page.format(f"<div class=post>{body.format(9)}</div>")), (10, None, None), (11, "x", "")]
    out = {r.page_id: r.text for r in pages.with_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = "One & two three bold{0}\n\nFour five\n\na\n\nb"
    assert out == {k: f"T{k}\n\n" + expected.format(k) for k in range(3)} | {9: expected.format(9), 10: "", 11: ""}


def _texts(*sources):
    """Main texts of made-up pages that share one template."""
    wrapper = None
    for source in sources:
        own = pages.page_wrapper(pages.parse(source))
        wrapper = own if wrapper is None else pages.merge(wrapper, own)
    return [pages.main_text(source, pages.article_path(wrapper)) for source in sources]


def test_numbered_articles_are_told_from_what_every_page_repeats():
    page = ("<body><div class=top><p>Our tagline</p></div><{0} id=post-{1} class='post post-{1}'><h2>T{1}</h2><div class=lead>L{1}"
            "</div><div class=body><p>B{1}</p><p>C{1}</p></div></{0}><div class=end><p>Copyright us</p><p>All rights</p></div>")
    for tag in ("article", "div"):
        assert _texts(*(page.format(tag, k) for k in range(3))) == [f"T{k}\n\nL{k}\n\nB{k}\n\nC{k}" for k in range(3)]


def test_all_articles_and_harmless_labels_are_kept():
    page = ("<article class=a><h1>One</h1><p class='market-share'>Two<p title=it's>Three <a title='a > b' href=x>four</a></article>"
            "<article class=b>Five<div class='share-buttons'>tweet</div><p class=ad>buy</p></article><div class=site-footer>us</div><p")
    assert _texts(page) == ["One\n\nTwo\n\nThree four\n\nFive"]
    assert _texts("<div id=post><h1>Title</h1><div class=lead>Lead</div><div class=body>Body</div></div>") == ["Title\n\nLead\n\nBody"]
    assert _texts("same <b>page</b>", "same <b>page</b>") == ["same page"] * 2


def test_deep_and_unfinished_markup_takes_no_longer_than_its_length():
    for source in ("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after", "<b><ul><li>" * 2000 + "deep<p>after"):
        assert _texts(source) == ["deep\n\nafter"]
    began = time.perf_counter()
    assert _texts("text" + "<a " * 100_000) == ["text"]
    page = "<div id=page-{0}><p class=x{0}>{0}</p></div>"
    assert _texts(*(page.format(k) for k in range(3000))) == list(map(str, range(3000)))
    assert time.perf_counter() - began < 10


def test_siblings_fold_into_groups_and_missing_ones_become_optional():
    one, two = (pages.page_wrapper(pages.parse(h)) for h in (
        "<div><p>a</p><p>b</p><table></table></div>", "<div><h2>t</h2><p>c</p></div>"))
    (_, _, _, _, nodes), = pages.merge(one, two)[4]
    assert [(n[0], n[1], n[2]) for n in nodes] == [("h2", False, True), ("p", True, False), ("table", False, True)]


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PAGE", 8)
    random.seed(4)
    rows = [(k, [random.randrange(-9, 9) for _ in range(4)]) for k in range(400)]
    rows += [(k, [3, 3, 3, 3]) for k in range(400, 500)] + [(500, None), (501, [1, None, 2, 3]), (502, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    out = {}
    for r in vector_search.top_inner_products(frame, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = rows[:500]
    for i, query in whole[::20]:
        scores = [(-sum(a * b for a, b in zip(query, v)), j) for j, v in whole if j != i]
        assert out[i] == [(j, -s) for s, j in sorted(scores)[:5]]


def test_a_block_of_queries_opens_each_page_at_most_twice():
    class Opened(list):
        count = 0

        def __getitem__(self, i):
            self.count += 1
            return super().__getitem__(i)

    random.seed(5)
    for size in (9, 10 ** 9):  # products of the larger numbers are not whole as floats
        vectors = np.array([[random.randrange(-size, size) for _ in range(4)] for _ in range(1000)])
        ids = np.arange(1000) // 2  # every id twice, with different vectors
        norms = (vectors.astype(float) ** 2).sum(1)
        tree = vector_search.build_tree(np.column_stack([vectors, np.sqrt(norms.max() - norms)]), ids)
        tree = tree._replace(pages=Opened(tree.pages))
        scores, found = vector_search.search(tree, vectors[:300], ids[:300], 5, float(norms.max()))
        assert tree.pages.count <= 2 * len(tree.pages)
        for i in range(300):
            best = sorted((-int(vectors[i] @ v), j) for j, v in zip(ids.tolist(), vectors) if j != ids[i])[:5]
            assert list(zip((-scores[i]).tolist(), found[i].tolist())) == best


def test_vectors_without_enough_others_give_fewer_neighbours(spark):
    rows = [(1, [2, 0]), (1, [2, 0]), (2, [1, 5]), (3, [0, 0]), (4, [7]), (None, [9, 9]), (5, []), (6, None)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    out = vector_search.top_inner_products(frame, "vec_id < 9").orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in out] == [(1, 1, 2, 2), (1, 2, 3, 0), (2, 1, 1, 2), (2, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)]
    assert vector_search.top_inner_products(frame.where("false"), "vec_id < 9").count() == 0
