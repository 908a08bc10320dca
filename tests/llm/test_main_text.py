"""Main text of made-up pages, and the minimum cut against all labellings."""

from __future__ import annotations

import itertools
import random

import pytest

from runlens.llm.main_text import extract_main_text, main_side, main_text

LONG = "This sentence is part of an article and goes on for long enough to look like running text, with commas and all."

PAGES = {
    "marked up": (
        f"<html><head><title>T</title><style>p {{}}</style></head><body><header><h1>Site</h1><nav><a href=/>Home</a></nav></header>"
        f"<div class='cookie-notice'>{LONG}</div><main><article><header><h1>Title</h1></header><p>{LONG}<p>Short &amp; sweet.</p>"
        f"<aside>{LONG}</aside><form><label>Mail</label><input></form><ul><li>One<li><b>T</b>wo</ul></article>"
        f"<section class='comments'><article><p>{LONG}</p></article></section></main><script>if (a < b) '<p>no</p>'</script>"
        f"<footer>&copy; Site</footer></body></html>",
        ["Title", LONG, "Short & sweet.", "One", "Two"]),
    "plain elements": (
        f"<div><a href='/a'>Home</a> <a href='/b'>News</a></div><div><h2>Title</h2><div>{LONG}<br>Next  line</div><div>Short.</div></div>"
        f"<div>Copyright 2020 by Site</div>",
        ["Title", f"{LONG} Next line", "Short."]),
    "named after its sidebar": (f"<div id=\"page with-sidebar\"><p>{LONG}</p><div id=sidebar>{LONG}</div></div>", [LONG]),
    "whole page in a form": (f"<form><div><p>{LONG}</p><p>{LONG}</p></div><label>Name</label></form>", [LONG, LONG]),
    "advert between paragraphs": (f"<article><p>{LONG}<div class=ad><p>{LONG}</div><p>End.</article>", [LONG, "End."]),
    "link in the text": (f"<article><p>{LONG}</p><p><a href='x'>A linked line of its own</a></p><p>{LONG}</p></article>",
                         [LONG, "A linked line of its own", LONG]),
    "cut off": (f"<article><p>{LONG}</p><p>And th<b", [LONG, "And th"]),
    "quotes": ("<p title='a > b'>It's <i class=x'y>5 < 6</i> here</p>", ["It's 5 < 6 here"]),
    "no tags": ("Just text", ["Just text"]),
    "menu only": ("<nav><a href='/'>Home</a></nav>", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html).split("\n") == (expected or [""])


def test_cut_costs_no_more_than_any_labelling():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(1, 8)
        says = [rng.randint(-6, 6) for _ in range(n)]
        ties = [(a, b, rng.randint(1, 4)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.4]

        def cost(labels):
            return (sum(abs(s) for s, main in zip(says, labels) if s and (s > 0) != main)
                    + sum(c for a, b, c in ties if labels[a] != labels[b]))

        assert cost(main_side(says, ties)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_odd_pages(spark):
    long_page = f"<article>{f'<p>{LONG}</p>' * 20_000}</article>"
    rows = [(1, "u", LONG, "t"), (1, "u", LONG, "t"), (2, None, None, None), (None, "u", "", "t"), (3, "u", long_page, "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.select("page_id", "n_chars").collect()), key=str) == sorted(
        [(1, len(LONG)), (1, len(LONG)), (2, 0), (None, 0), (3, 20_000 * (len(LONG) + 1) - 1)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
