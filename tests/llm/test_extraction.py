import random
from functools import lru_cache

import pytest

from ringwise.llm.dom import Node, parse, text_blocks
from ringwise.llm.extraction import extract_main_text, tree_matching


def random_tree(rng, depth=0):
    node = Node(rng.choice(["div", "p"]) if depth else "body")
    if depth < 3:
        node.children = [random_tree(rng, depth + 1) for _ in range(rng.randrange(4))]
    return node


def largest_mapping(a, b):
    """Plain recursion over forests, without keeping pairs."""

    @lru_cache(None)
    def trees(x, y):
        return 1 + forests(tuple(x.elements), tuple(y.elements)) if x.tag == y.tag else 0

    @lru_cache(None)
    def forests(xs, ys):
        if not xs or not ys:
            return 0
        own = trees(xs[0], ys[0])
        return max(forests(xs[1:], ys), forests(xs, ys[1:]), own + forests(xs[1:], ys[1:]) if own else 0)

    return trees(a, b)


def test_tree_matching_is_the_largest_ordered_mapping():
    rng = random.Random(3)
    for _ in range(300):
        a, b = random_tree(rng), random_tree(rng)
        size, pairs = tree_matching(a, b)
        assert size == largest_mapping(a, b) == len(pairs)
        assert all(x.tag == y.tag for x, y in pairs) and len({id(x) for x, _ in pairs}) == len(pairs)


@pytest.mark.parametrize("n", [5, 90, 3_000])
def test_long_rows_have_the_largest_matching_too(n):
    """The first child stands last in the other tree, where pairing it would leave out all others."""
    rows = [[f"<li><b>{i} {k}</b> reply</li>" for k in range(n)] for i in (0, 1)]
    rows[0].insert(0, "<li class=x>moved</li>")
    rows[1].append("<li class=x>moved</li>")
    trees = [parse(f"<ul>{''.join(row)}</ul>") for row in rows]
    size, pairs = tree_matching(*trees)
    assert len(pairs) == 2 + 2 * n and round(size) == 2 + 2 * n


def test_deeply_nested_pages_are_matched():
    page = "<div>" * 390 + "text" + "</div>" * 390
    assert len(tree_matching(parse(page), parse(page))[1]) == 391


def test_blocks_of_careless_markup():
    html = ("<p>one<br>two &amp; three<p><b>four</b> <i>fi<!-- x -->ve</i> a < b<script>var t = '</p>';</script>"
            "<ul><li>six<li>sev&nbsp;en</ul></div>eight<td title='>'>nine")
    assert text_blocks(parse(html), lambda n: n.tag == "script") == ["one two & three", "four five a < b", "six", "sev en", "eight", "nine"]


def page(i, body, lang="en"):
    return (f"<html lang={lang}><head><title>T{i}</title></head><body><header>Site {i}</header><div class='top menu'><a>Home {i}</a></div>"
            f"<div id=wrap><div class=story><p>Updated daily by our staff</p>{body}</div><div class=side><p>{i} hits</p></div></div>"
            f"<div class='cookie-notice'>We use {i} cookies</div><section id=comments><p>Nice article number {i}, thanks for writing</p></section>"
            f"<footer>(c) {i}</footer></body></html>")


@pytest.fixture(scope="module")
def stories():
    rng = random.Random(4)
    return [[" ".join(rng.choices(["river", "town", "bridge", "old", "new", "the", "was"], k=rng.randrange(10, 40))) for _ in range(rng.randrange(1, 6))]
            for _ in range(30)]


def test_articles_of_one_template(spark, stories):
    rows = [(i, f"https://news.example.org/{i}?x=1", page(i, "".join(f"<p>{p}</p>" for p in story))) for i, story in enumerate(stories)]
    odd = [(100, None, None), (101, "https://news.example.org/", ""), (102, "nonsense", "<p>only text"), (102, "nonsense", "<p>only text"),
           (103, "https://deep.example.org", "<div>" * 5_000 + "deep"), (104, "https://long.example.org", "<article>" + "<p>x y</p>" * 20_000)]
    df = spark.createDataFrame(rows + odd, "page_id long, url string, html string").selectExpr("*", "'x' AS text", "1 AS host", "2 AS mark")
    found = extract_main_text(df)
    assert found.columns == ["page_id", "url", "host", "mark", "text", "n_chars"]
    texts = {r.page_id: r for r in found.collect()}
    assert found.count() == len(rows + odd)
    for i, story in enumerate(stories):
        assert texts[i].text == "\n".join(story)
        assert texts[i].n_chars == len(texts[i].text)
    assert [texts[i].text for i in (100, 101, 102, 103)] == ["", "", "only text", "deep"]
    assert texts[104].text == "\n".join(["x y"] * 20_000)


def texts_of(spark, pages):
    rows = [(i, "https://many.example.org/x", html) for i, html in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_templates_of_one_host_and_articles_behind_many_elements(spark, stories):
    pages, expected = [], []
    for i, story in enumerate(stories):
        body, links = "".join(f"<p>{p}</p>" for p in story), "".join(f"<a>Topic {k}</a><br>" for k in range(90))
        pages.append([f"<body><div class=a><p>Our shop</p></div><div class=b>{body}</div>",
                      f"<body><div class=b><p>All offers of the week, and more of them</p></div><div class=c><div class=d>{body}</div></div>",
                      f"<body>{links}<div class=late>{body}</div>"][i % 3])
        expected.append("\n".join(story))
    assert texts_of(spark, pages) == expected


def test_articles_are_kept_whatever_their_label(spark):
    text = "The old bridge was closed for the winter."
    forms = ["<article class='post category-social'>{}</article>", "<div id='content' class='has-sidebar'>{}</div>", "<main class='no-comments'>{}</main>",
             "<article class='related'>{}</article>", "<div class='widget'>{}</div>"]
    pages = ["<body><div class='menu'>Home</div>" + form.format(f"<p>{text}</p>") for form in forms]
    assert texts_of(spark, pages) == [text] * len(forms)


@pytest.mark.parametrize("pages", [1, 6])
def test_title_and_lead_beside_the_body_are_kept(spark, pages):
    html = [f"<main><article><h1>Title {i}</h1><p>Lead {i}</p><div class=body><p>{f'long text {i} ' * 20}</p></div>"
            f"<div class=ad-slot>Buy {i}</div><ins class=adsbygoogle>Ad {i}</ins></article><div class=related-posts>More {i}</div>"
            f"<div class=user-comments><p>{f'I think {i} ' * 9}</p></div></main>" for i in range(pages)]
    df = spark.createDataFrame([(i, "http://a.example/", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    for row in extract_main_text(df).collect():
        assert row.text == f"Title {row.page_id}\nLead {row.page_id}\n{(f'long text {row.page_id} ' * 20).strip()}"


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
