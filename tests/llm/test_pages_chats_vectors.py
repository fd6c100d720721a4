"""Operators on pages, chats and vectors; all pages, urls and turns are made up for the test."""

import math

import numpy as np

from lineagekit.llm import chats, html, urls, vectors


def test_article_without_the_parts_around_it(spark):
    pages = [
        "<nav><a href=x>Home</a></nav><article><h1>A&amp;B</h1><p>one\n two<p>three<aside>more</aside><ul><li>x</ul></article><footer>f</footer>",
        '<div class="content"><p>A first text of many words, long enough.</p></div><div class="comments"><p>Nice!</p></div>',
        "<script>if (a < b) {}</script><!-- <p>no --><main><p>cut off he", "no markup", "", None]
    df = spark.createDataFrame([(k, h, "old") for k, h in enumerate(pages)], "page_id bigint, html string, text string")
    rows = html.extract_text(df).orderBy("page_id").collect()
    assert [r.text for r in rows] == ["A&B\none two\nthree\nx", "A first text of many words, long enough.", "cut off he", "no markup", "", ""]
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows]


def test_text_after_omitted_end_tags():
    pages = {"<p>one<select><option>A<option>B</select> two<p> three": "one two three",
             "<head><title>t</title><meta name=x><body><p>one": "one", "<head><title>t</title><p>one": "one",
             "<head><title>t</title>\n one": "one", "<head><style>x</style><template><p>no</template></head>one": "one",
             "<p>one <button>no<div>no</div></button>two": "one two"}
    for page, text in pages.items():
        assert "".join(t for _, _, t in html.read_page(page).texts).strip() == text, page


def test_articles_of_common_layouts(spark):
    """Whatever surrounds it, the article comes out whole."""
    text = "A first text of many words, long enough to be one."
    pages = [f'<body class="single post has-sidebar"><div class="entry"><p>{text}</p></div><div class="sidebar"><p>no</p></div></body>',
             f'<article class="post has-sidebar comments-open"><p>{text}</p></article>',
             f'<body><form action=x><div><p>{text}</p><input name=q><label>no</label></div></form></body>',
             f'<form><article><p>{text}</p></article><footer>{text * 9}</footer></form>',
             f'<article><p>{text}</p></article><form><p>Your name</p><input></form>',
             '<article><p>one <svg class=i /> two<svg><text>no</text></svg></p></article>',
             "<article><p>one<img alt=John's photo> two, it's</p></article>", '<article><p>one<a title="a > b" href=\'x>\'> two</a></p></article>']
    df = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string")
    assert [r.text for r in html.extract_text(df).orderBy("page_id").collect()] == [text] * 5 + ["one two", "one two, it's", "one two"]


def test_number_of_pages_does_not_change_templates(spark):
    for n in (2, 9, 10):
        df = spark.createDataFrame([(k, f"http://a.com/en/{k}") for k in range(n)], "page_id bigint, url string")
        assert {r.template for r in urls.judge_urls(df, {}).collect()} == {"/en/*"}


def test_a_single_long_path_ends_early(spark):
    df = spark.createDataFrame([(1, "http://a.com/x/1"), (2, "http://a.com/x/" + "/".join("abc" * 30))], "page_id bigint, url string")
    assert {r.page_id: r.template for r in urls.judge_urls(df, {}).collect()} == {1: "/x/*", 2: "/x/*/*"}


def test_rules_decide_first_and_templates_the_rest(spark):
    given = ["https://A.org/x?q", "http://sub.b.org/", "ftp://c.org", "nothing", None, "https://bad.net/ads/1", "http://x.com/ads/7"]
    given += [f"https://s{k}.bad.net/ads/{k}" for k in range(20)] + [f"https://s{k}.org/news/{k}" for k in range(20)]
    df = spark.createDataFrame(list(enumerate(given)), "page_id bigint, url string")
    rows = urls.judge_urls(df, {"org/": "allow", "bad.net/ads/": "block"}).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows[:6]] == [
        ("a.org", "/x", "org/"), ("sub.b.org", "/", "org/"), ("c.org", "", None), ("", "", None), ("", "", None),
        ("bad.net", "/ads/1", "bad.net/ads/")]
    assert [r.verdict for r in (rows[0], rows[5], rows[7])] == ["allow", "block", "block"]
    assert len(rows) == len(given)


def test_copies_and_small_hosts_do_not_change_templates(spark):
    given = [f"http://large.com/en/{k}" for k in range(30)] + ["http://small.com/en/77"] + ["http://large.com/en/1"] * 200
    df = spark.createDataFrame(list(enumerate(given)), "page_id bigint, url string")
    assert {r.template for r in urls.judge_urls(df, {}).collect()} == {"/en/*"}


def test_labels_differ_below_the_fourth_segment(spark):
    given = [f"http://a.com/w/x/y/z/{part}/{k}" for part in ("good", "bad") for k in range(40)]
    df = spark.createDataFrame(list(enumerate(given)), "page_id bigint, url string")
    # Some pages of each part have a label.
    rules = {f"a.com/w/x/y/z/{part}/{k}": verdict for part, verdict in (("good", "allow"), ("bad", "block")) for k in (1, 2, 3)}
    rows = urls.judge_urls(df, rules).filter("rule is null").collect()
    assert {(r.path.split("/")[5], r.verdict) for r in rows} == {("good", "allow"), ("bad", "block")}


def test_snapshots_of_a_growing_conversation_collapse(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    logged = {1: turns[:1], 2: turns[:2], 3: turns, 4: turns, 5: [("user", "bye")]}
    rows = [(c, k, *t) for c, ts in logged.items() for k, t in enumerate(ts)] + [(3, 0, "user", "hi"), (None, 0, "user", "lost")]
    found = chats.render_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert {(r.conv_id, r.turns) for r in found} == {(3, 3), (5, 1)}
    assert next(r.text for r in found if r.conv_id == 5) == "<|im_start|>user\nbye<|im_end|>\n"


def test_vector_links_match_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(5)
    base = random.normal(size=(40, 16))
    data = np.concatenate([base, base[:10] + 0.03 * random.normal(size=(10, 16)), np.repeat(base[:1], 30, axis=0) * 2])
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(90, None), (91, [0.0] * 16), (92, [math.nan] * 16), (93, [None] + [1.0] * 15)]
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    monkeypatch.setattr(vectors, "BLOCK", 8)
    found = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    assert [found[k].n_links for k in range(len(data))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k in range(len(data))] == np.argmax(linked, axis=1).tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in (90, 91, 92, 93))
