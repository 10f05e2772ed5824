"""Main text of pages: markup, templates that hosts share, and odd pages."""

from __future__ import annotations

import itertools

import pytest

from linkrank.llm.markup import match_trees, read_page
from linkrank.llm.page_text import host_templates, main_text


def own_text(html: str) -> str:
    return " ".join("".join(text if inside else " " for _, text, inside in read_page(html).pieces).split())


@pytest.mark.parametrize(
    "html, text",
    [
        ("<nav>menu</nav><article><h1>A &amp; B</h1><p>one<b>two</b>\n three<br>four<p>five</article><footer>f", "A & B onetwo three four five"),
        ("<article><header><h1>T</h1></header><p>x</p><aside>y</aside><form><p>z</form><p>&lt;b&gt; 1 < 2</article>", "T x <b> 1 < 2"),
        ("<header>site</header><div class='with-sidebar'><main><p>x</main><div class='ad'>buy</div></div>", "x"),
        ("<article>x</article><section id=comments><article class=comment>nice</article></section>", "x"),
        ("<p title='a > b'>x<script>var t = '</p><p>no';</script><style>p{}</style><!-- <p>no --> y<p>z", "x y z"),
        ("<ul><li><a href=/a>one</a> <li><a href=/b>two</a></ul><p>read <a href=/c>this</a>", "read this"),
        ("<div>a</p>b</span>c</div></div>d<table><tr><td>e<td>f<tr><td>g</table>", "a bc d e f g"),
        ("plain text", "plain text"), ("", ""), ("<", "<"), ("<p", ""), ("<script>never closed", ""), ("&#120;&nosuch;&eacute", "x&nosuch;é"),
        ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
    ],
)
def test_text_of_one_page(html, text):
    assert own_text(html) == text


def pairs_by_brute_force(a: str, b: str) -> int:
    """Highest weight of a matching, trying all ordered choices of siblings."""

    def tree(shape):
        nodes = [("", [])]
        for line in filter(None, shape.split("\n")):
            parent, label = line.split(" ")
            nodes.append((label, []))
            nodes[int(parent)][1].append(len(nodes) - 1)
        return nodes

    left, right = tree(a), tree(b)

    def best(x, y):
        if left[x][0].split(".")[0] != right[y][0].split(".")[0]:
            return 0
        below = [0]
        for size in range(1, min(len(left[x][1]), len(right[y][1])) + 1):
            for mine, theirs in itertools.product(itertools.combinations(left[x][1], size), itertools.combinations(right[y][1], size)):
                weights = [best(i, j) for i, j in zip(mine, theirs)]
                below.append(sum(weights) if all(weights) else 0)
        return 1 + (left[x][0] == right[y][0]) + max(below)

    return best(0, 0)


def test_trees_match_in_the_most_pairs():
    shapes = [
        "0 div\n1 p\n1 ul\n3 li\n0 div.ad\n5 p", "0 div.ad\n0 div\n2 ul\n3 li\n2 p", "0 p", "", "0 div\n1 div\n2 div\n3 p\n0 p\n0 div\n6 p\n6 ul",
    ]
    for a, b in itertools.product(shapes, shapes):
        partner = match_trees(a, b)
        mine, theirs = (["", *(line.split(" ")[1] for line in s.split("\n") if line)] for s in (a, b))
        weight = sum(1 + (mine[i] == theirs[j]) for i, j in enumerate(partner) if j >= 0)
        assert weight == pairs_by_brute_force(a, b)
        assert all(mine[i].split(".")[0] == theirs[j].split(".")[0] for i, j in enumerate(partner) if j >= 0)


def design(i: int, extra: str = "") -> str:
    """A made-up page without an article mark; only its middle differs from others."""
    return (
        f"<title>Page {i}</title><div class=top>The Daily Example</div><div class=b{i}><h2>Story {i}</h2>{extra}<p>Text {i}.<p>More.</div>"
        "<div class=end><p>All rights reserved</div>"
    )


def test_what_pages_of_a_host_share_is_left_out(spark):
    rows = [(i, f"http://a.example/{i}", design(i), "clash") for i in range(8)]
    rows += [(20, "http://A.example/x", design(20, "<table><tr><td>The Daily Example</table>"), "clash")]
    # A host of copies has no template, nor has one of too few pages.
    rows += [(30 + i, f"https://copies.example/{i}", design(0), "clash") for i in range(6)]
    rows += [(40 + i, f"http://small.example/{i}", design(i), "clash") for i in range(2)]
    rows += [(50, None, design(50), None), (51, "no host", design(51), None), (52, "http://a.example/", None, None), (None, "http://a.example/", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = main_text(pages)
    assert found.columns == [*pages.columns, "text"]
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    whole = "The Daily Example Story {0} Text {0}. More. All rights reserved"
    assert len(texts) == len(rows)
    assert {i: texts[i] for i in range(8)} == {i: f"Story {i} Text {i}. More." for i in range(8)}
    assert texts[20] == "Story 20 The Daily Example Text 20. More."
    assert all(texts[30 + i] == whole.format(0) for i in range(6))
    assert [texts[i] for i in (40, 41, 50, 51)] == [whole.format(i) for i in (0, 1, 50, 51)]
    assert texts[52] == texts[None] == ""
    assert [r["host"] for r in host_templates(pages).where("size(template) > 0").collect()] == ["a.example"]


def test_large_hosts_are_spread(spark, monkeypatch):
    monkeypatch.setattr("linkrank.llm.page_text.PAGES_TOGETHER", 4)
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", design(i)) for i in range(40)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_text(pages).collect()} == {i: f"Story {i} Text {i}. More." for i in range(40)}


def test_no_pages_give_no_texts(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
