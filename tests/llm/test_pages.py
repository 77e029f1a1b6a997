"""Operators on web pages and links; pages and addresses are made up for the tests."""

from __future__ import annotations

import random

from viewscope.llm.html_wrappers import extract_articles, infer_wrappers
from viewscope.llm.shared import connected_components
from viewscope.llm.url_filters import judge_pages

SCHEMA = "page_id long, url string, html string, host string, text int, path string"


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_articles_of_marked_and_unmarked_templates(spark):
    marked = "<nav><a href=/>Home</a></nav><header>Top</header><article class=post><header><h1>Title {0}</h1></header><p>One &amp; <b>two</b>{0}<p>three\n  four" \
             "<aside>See also</aside><form>Sign up</form><script>x('</p>')</script><section id='comments'><p>Reader {0}</section></article><footer>&copy;</footer>"
    plain = "<div class='top-menu'>Menu</div><div id=wrap><div class=story><p>Story {0} begins.</p><p>It is {0} lines<br>long.</p>{1}</div>" \
            "<div class=sidebar><p>Latest {0}: a very long list of other things to read here</p></div></div><div class='cookie-notice'>We use {0}</div>"
    rows = [(i, "http://a.example/x", page(marked.format(i))) for i in range(4)]
    rows += [(10 + i, "http://b.example/y", page(plain.format(i, "<ul><li>extra</li></ul>" if i % 2 else ""))) for i in range(5)]
    rows += [(20, None, None), (21, "http://a.example/z", ""), (22, "nowhere", "plain text"), (23, "http://a.example/q", "<p>no article <b>here"),
             (0, "http://a.example/x", page(marked.format(0)))]
    found = extract_articles(spark.createDataFrame([r + ("h", 1, "p") for r in rows], SCHEMA)).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows)
    for i in range(4):
        assert texts[i] == f"Title {i}\nOne & two{i}\nthree four"
    for i in range(5):
        assert texts[10 + i] == f"Story {i} begins.\nIt is {i} lines long." + ("\nextra" if i % 2 else "")
    assert (texts[20], texts[21], texts[22], texts[23]) == ("", "", "plain text", "no article here")


def test_layout_named_after_its_sidebar_keeps_the_article(spark):
    story = "<article class='post has-comments'><p>Story {0} is told here.</p></article>"
    rest = "<div class=sidebar><article><p>Teaser {0}</p></article></div><div id=comments><article><p>Reader {0}</p></article></div>"
    layouts = ["<body class='single right-sidebar'>" + story + rest, "<body><div class='content-with-sidebar'>" + story + rest + "</div>",
               "<body><form id=search-form><main class='no-sidebar'>" + story + "</main>" + rest + "</form>"]
    rows = [(10 * k + i, f"http://host{k}/", f"<html><head><meta charset=utf-8></head>{layout.format(i)}</body></html>")
            for k, layout in enumerate(layouts) for i in range(4)]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {n: f"Story {n % 10} is told here." for n, _, _ in rows}


def test_layouts_that_only_mention_an_aside(spark):
    layouts = ["<div class='content-with-sidebar'><p>Story {0} begins.</p><p>It ends.</p></div><div class='post-comments'><p>Reader {0} has much more to say</p></div>",
               "<div id=content class=has-comments><p>Story {0} begins.</p><p>It ends.</p></div><div class='ad-slot'>Buy {0}</div>",
               "<article><p>Story {0} begins.</p><div class='social-policy'><p>It ends.</p></div><div class='share-buttons'>Share {0}</div></article>"]
    rows = [(10 * k + i, f"http://host{k}/", page(layout.format(i))) for k, layout in enumerate(layouts) for i in range(4)]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {n: f"Story {n % 10} begins.\nIt ends." for n, _, _ in rows}


def test_deep_truncated_and_very_long_pages(spark):
    attributes = " ".join(f'data-x{i}="a > b"' for i in range(500))
    pages = ["<article><p>Story</p></article><div " + attributes, "<article><p>Story</p></article><a href='", "<div>" * 100_000 + "Story", "<span>" * 100_000 + "Story" + "</p>" * 50_000,
             "<article>" + "<h2>Head</h2><p>Text</p>" * 20_000 + "</article>", "<" * 50_000 + "Story", "<a \"" * 50_000]
    rows = [(i, f"http://host{i % 5}/", source) for i, source in enumerate(pages)] + [(len(pages), "http://host2/", "<div>" * 60_000 + "<p>Story")]
    found = {r["page_id"]: r["text"] for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in (0, 1, 2, 3, 7)] == ["Story"] * 5 and found[4] == "\n".join(["Head", "Text"] * 20_000)
    assert found[5] == "<" * 49_999 and found[6] == ""


def test_wrapper_has_repeated_and_optional_parts(spark):
    rows = [(i, "http://a/", f"<div><p>{i}</p>{'<p>more</p>' * i}{'<hr>' if i == 2 else ''}</div>") for i in range(3)]
    wrapper = infer_wrappers(spark.createDataFrame(rows, "page_id long, url string, html string")).first()
    assert wrapper["n_pages"] == 3
    assert '["p", false, true, -1' in wrapper["wrapper"] and '["hr", true' in wrapper["wrapper"]


def test_wrapper_is_as_large_as_the_template(spark):
    body = "<article id='post-{0}' class='post-{0} post'><p>Story {0}</p></article><div id='comment-{0}'><p>Reader {0}</p></div>"
    pages = spark.createDataFrame([(i, "http://a/", page(body.format(i))) for i in range(60)], "page_id long, url string, html string")
    assert infer_wrappers(pages).first()["wrapper"].count('"article') == 1
    assert {r["text"] for r in extract_articles(pages).collect()} == {f"Story {i}" for i in range(60)}


def test_empty_pages(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert extract_articles(empty).count() == 0 and judge_pages(empty).count() == 0


def test_components_match_union_find(spark):
    pick = random.Random(5)
    edges = [(pick.randrange(400), pick.randrange(400)) for _ in range(230)] + [(500, i) for i in range(501, 560)]
    edges += [(i, i + 1) for i in range(600, 640)] + [(7, 7), (None, 3)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()}
    assert found == {x: find(x) for x in root}


def test_blocks_follow_redirects_and_canonical_links_unless_allowed(spark):
    link = '<link href="{}" rel="canonical">'.format
    pages = [
        (1, "http://x.example.com/de/1", ""), (2, "https://mirror.org/a#top", link("http://x.example.com/de/1")),
        (3, "http://third.org/b?q=1", '<META http-equiv=refresh content="0; url=https://mirror.org/a">'),
        (4, "http://c.org/fr/x", ""), (5, "http://d.org/y", link("http://c.org/fr/x")), (6, "http://e.org/z", link("http://d.org/y")),
        (7, "http://shop.net/q", link("http://d.org/y")), (8, "http://Example.NET/en/k?a", ""), (9, "http://badexample.com/de/", ""),
        (10, None, None), (11, "example.com/de/", ""), (12, "http://x.net", link("/home")), (13, "https://f.org/w", link("//x.example.com/de/1")), (1, "http://x.example.com/de/1", ""),
    ]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
             judge_pages(spark.createDataFrame([p + ("h", 1, "p") for p in pages], SCHEMA)).collect()}
    assert found == {
        1: ("x.example.com", "/de/1", "example.com/de/", "block"), 2: ("mirror.org", "/a", None, "block"), 3: ("third.org", "/b", None, "block"),
        4: ("c.org", "/fr/x", "org/fr/", "allow"), 5: ("d.org", "/y", None, "allow"), 6: ("e.org", "/z", None, "allow"),
        7: ("shop.net", "/q", "net/", "block"), 8: ("example.net", "/en/k", "example.net/en/", "allow"), 9: ("badexample.com", "/de/", None, "allow"),
        10: ("", "", None, "allow"), 11: ("", "", None, "allow"), 12: ("x.net", "", None, "block"), 13: ("f.org", "/w", None, "block")}
