"""Benchmark leaks and main-text extraction on rows with known answers (all texts made up)."""

from __future__ import annotations

import time

import numpy as np

from basketry.llm import decontaminate, pages

ITEM = [f"word{i}" for i in range(40)]
OTHER = " ".join(f"other{i}" for i in range(60))


def test_leaks_are_found_whole_reordered_and_in_capitals(spark):
    whole, swapped = " ".join(ITEM), " ".join(ITEM[20:] + ["between"] + ITEM[:20])
    half, scattered = " ".join(ITEM[:20]), " x ".join(" ".join(ITEM[i : i + 4]) for i in range(0, 40, 4))
    texts = [f"{OTHER} {whole} {OTHER}", f"{OTHER} {swapped}", f"{OTHER} {half}", scattered, whole.upper(), None, "", OTHER]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = [(7, whole, 5), (8, "too short", 5), (None, whole, 5), (9, None, 5)]
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id long")
    found = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in decontaminate.leaks(docs, benchmark).collect()}
    assert found == {(0, 7): (1.0, 1), (1, 7): (1.0, 2), (4, 7): (1.0, 1)}
    assert {r.doc_id for r in decontaminate.drop_leaked(docs, benchmark).collect()} == {2, 3, 5, 6, 7}
    assert decontaminate.leaks(docs.where("false"), benchmark).count() == 0
    assert decontaminate.leaks(docs, benchmark.where("false")).count() == 0


def test_a_leak_drops_only_its_own_row(spark):
    item = " ".join(ITEM)
    docs = spark.createDataFrame([(1, f"{OTHER} {item}"), (1, OTHER)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [r.text for r in decontaminate.drop_leaked(docs, benchmark).collect()] == [OTHER]


def test_rows_without_id_are_searched_for_items(spark):
    item, unnamed = " ".join(ITEM), " ".join(f"unnamed{i}" for i in range(20))
    docs = spark.createDataFrame([(None, f"{OTHER} {item}"), (None, OTHER), (3, unnamed)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (None, unnamed)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, benchmark).collect()] == [(None, 7)]
    assert [r.text for r in decontaminate.drop_leaked(docs, benchmark).collect()] == [OTHER]


def test_tiles_do_not_overlap_and_longest_go_first():
    item, text = np.array([1, 2, 3, 4, 5, 6, 7, 8], np.uint64), np.array([5, 6, 7, 8, 1, 2, 3, 4, 5, 6, 1, 2, 3], np.uint64)
    assert decontaminate.tile(item, text, 2) == [(6, 0, 4), (2, 6, 2)]
    assert decontaminate.tile(item, item, 3) == [(8, 0, 0)]


def _plain_tiles(item: list, text: list, least: int) -> list:
    """Greedy string tiling by trying every pair of places anew for each tile."""
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return tiles
        tiles.append(best)
        item[i : i + n] = text[j : j + n] = [None] * n


def test_leaks_equal_plain_tiling_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    phrase = [f"common{i}" for i in range(12)]

    def passage() -> list[str]:
        return [f"w{n}" for n in rng.integers(0, 400, rng.integers(5, 12))]

    items = [passage() + phrase + passage() for _ in range(8)] + [passage()[:n] for n in (1, 2, 3, 4)] + [phrase]
    texts = []
    for i in range(39):
        item = items[i % len(items)]
        cut = int(rng.integers(0, len(item)))
        texts.append(passage() + item[cut:] + (passage() if i % 3 else []) + item[: max(0, cut - i % 4)] + phrase * (i % 2))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    expected = {}
    for d, text in enumerate(texts):
        for b, item in enumerate(items):
            tiles = _plain_tiles(item, text, min(5, len(item)))
            if sum(n for n, _, _ in tiles) / len(item) >= 0.8:
                expected[d, b] = (sum(n for n, _, _ in tiles) / len(item), len(tiles))
    found = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in decontaminate.leaks(docs, benchmark).collect()}
    assert found == expected and len(expected) > 39


def test_a_phrase_that_all_share_is_left_out_of_the_join():
    runs = np.arange(36)  # of a 40-word item, whose first 25 words all documents have
    counts = {run: 1000 if run < 21 else 2 for run in range(36)}
    kept = decontaminate.telling_runs(runs, counts, size=40, width=5, least_coverage=0.8)
    assert kept and min(kept) >= 21
    # Documents that share nothing else cannot hold a leak, so no run is worth a join.
    assert decontaminate.telling_runs(runs, {run: 1000 for run in range(21)}, 40, 5, 0.8) == []


def test_short_items_leak_whole_and_long_texts_are_read_to_the_end(spark):
    texts = [f"{OTHER} one two three four {OTHER}", f"one two three {OTHER} four", "one two", f"{OTHER} " * 20_000 + "One, two three four."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three four"), (2, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.coverage) for r in decontaminate.leaks(docs, benchmark).collect()} == {(0, 1, 1.0), (3, 1, 1.0)}


PAGE = """<html><head><title>t</title></head><body><header><p>Site name</p></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class="sidebar"><p>Older posts are listed here</p></div>
<div class="post post-{n}"><h1>Head &amp; line</h1><p>First  <b>para</b>graph&nbsp;{n}<p>Second<br>one{more}
<div class="ad">Buy this</div></div><div class="comments"><p>{comment}</p></div><footer>End</footer><script>"</p>"</script>"""


def test_names_that_only_mention_furniture_hide_no_article():
    for name in ("page has-sidebar", "no-comments", "elementor-widget", "sidebar-right", "has-header"):
        page = pages.read_page(f'<body><div class="{name}"><p>{OTHER}</p><div class="comment-list">Nice</div></div><p>End</p>')
        assert OTHER in page.text(()) and "Nice" not in page.text(()), name
    long_comments = f'<body><div><p>Short article</p></div><div class="comments"><p>{OTHER}</p></div>'
    assert pages.read_page(long_comments).text(()) == "Short article"


def test_headline_and_introduction_around_the_body_are_kept():
    parts = f'<h1>Headline</h1><div class="intro">Introduction</div><div class="body"><p>{OTHER}</p></div>'
    for start, end in (("<article>", "</article>"), ('<div class="page">', "</div>"), ("<main><div>", "</div></main>")):
        page = pages.read_page(f"<body>{start}{parts}{end}<p>Imprint</p></body>")
        assert page.text([page.best()]) == f"Headline Introduction {OTHER}"
    beside = pages.read_page(f"<main><article><div><p>{OTHER}</p></div></article><div>Another story</div></main>")
    assert beside.text([beside.best()]) == OTHER


def test_main_text_follows_the_hosts_common_path(spark):
    rows = [(i, "http://host.example/a", PAGE.format(n=i, more=" with much more text" * 3, comment="Nice"), "x") for i in range(9)]
    # Here another container is longer than the article, but the host's other pages show where articles stand.
    stray = PAGE.format(n=9, more="", comment="").replace("</footer>", f"</footer><div><p>{OTHER}</p></div>")
    rows += [(9, "http://host.example/b", stray, "x"), (10, None, "<p>a<p>b", "x"), (11, "no url", None, None), (12, "http://h/", "", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in pages.main_text(table).collect()}
    assert found[3] == "Head & line First paragraph 3 Second one" + " with much more text" * 3
    assert found[9] == "Head & line First paragraph 9 Second one"
    assert (found[10], found[11], found[12], len(found)) == ("a b", "", "", 13)
    assert pages.main_text(table.where("false")).count() == 0


def test_text_around_a_quote_in_the_body_is_kept():
    quote = f'<h1>Title</h1><p>First {OTHER}</p><div class="quote">{OTHER} {OTHER}</div><p>Last {OTHER}</p>'
    page = pages.read_page(f"<html><body><nav>Menu</nav>{quote}<footer>End</footer></body></html>")
    assert page.text([page.best()]) == f"Title First {OTHER} {OTHER} {OTHER} Last {OTHER}"


def test_each_page_follows_its_own_template(spark):
    story = '<body><div class="story"><p>{text}</p></div><div class="box">Opening hours: nine to five.</div></body>'
    notes = '<body><div class="story">Opening hours: nine to five.</div><section><p>{text}</p></section></body>'
    texts = {i: f"{OTHER} number {i}" for i in range(20)}
    rows = [(i, "http://two.example/", (story if i < 12 else notes).format(text=t)) for i, t in texts.items()]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == texts


def test_malformed_and_deeply_nested_pages_take_time_in_proportion():
    def seconds(source: str) -> float:
        start = time.process_time()
        pages.read_page(source)
        return time.process_time() - start

    patterns = ["<a", "<a b=", "x<y and ", "<script", "<!", "</", '<a b="', "<a b='\"", "<a ' \"", "<div>", "<div><b>", "<aside>", "</section>"]
    for pattern in patterns:
        assert seconds(pattern * (1_000_000 // len(pattern))) < 20, pattern
    deep = pages.read_page("<div>" * 20_000 + OTHER + "</div>" * 20_000)
    assert deep.text([deep.best()]) == OTHER
    stray = pages.read_page(f"<body><p>if x<y and {OTHER} a<b</p></body>")
    assert stray.text([stray.best()]) == f"if x<y and {OTHER} a<b"
