"""Names and forms around a whole page do not cost it its article; the pages are made up."""

from __future__ import annotations

import pytest

from weatherloom.llm.html import main_text

PROSE = [
    "The river rose for three days and then fell again, while the farmers moved their sheep to the hills.",
    "By the end of the week the road was open, and the first carts went down to the market in the valley.",
]
ARTICLE = "".join(f"<p>{line}</p>" for line in PROSE)
MENU = '<div class="menu"><a href="/a">Home</a> <a href="/b">News of the day</a></div>'
ASIDE = '<div class="sidebar"><p>Five more stories that other readers of this page have liked this week.</p></div>'
COMMENTS = '<div class="comments">' + "<p>I was there too, and it was far worse than anybody has written so far, believe me.</p>" * 9 + "</div>"


@pytest.mark.parametrize("body", [ARTICLE, f"<article>{ARTICLE}</article>", f"<main><div>{ARTICLE}</div></main>"])
@pytest.mark.parametrize(
    "wrapper",
    ['<div class="has-sidebar">', '<div class="no-sidebar with-comments">', '<div id="page" class="sidebar-right">', '<form id="aspnet"><div>'],
)
def test_a_wrapper_keeps_its_article(wrapper, body):
    closing = "</div></form>" if wrapper.startswith("<form") else "</div>"
    assert main_text(f"<html><body>{wrapper}{MENU}{body}{ASIDE}{COMMENTS}{closing}</body></html>") == "\n".join(PROSE)


def test_boilerplate_elements_still_go():
    search = "<form><p>Search all the stories of this site by word, by day or by the name of the writer.</p></form>"
    teasers = '<div class="sidebar"><article><p>A shorter story about the mill and its new owner from the town.</p></article></div>'
    assert main_text(f"<body>{MENU}{search}<article>{ARTICLE}</article>{teasers}{COMMENTS}</body>") == "\n".join(PROSE)


def test_inline_adverts_go_and_their_block_stays():
    advert = '<span class="ad">Buy <span>two</span> boats <img class="x"> now</span>'
    assert main_text(f"<p>{PROSE[0]} {advert}</p><p>{PROSE[1]}</p>") == "\n".join(PROSE)
    assert main_text(f'<p>{PROSE[0]} <b class="sponsored">never closed</p><p>{PROSE[1]}</p>') == "\n".join(PROSE)
    assert main_text(f'<p class="lead">{PROSE[0]}</p><p><span class="shadow">{PROSE[1]}</span></p>') == "\n".join(PROSE)
