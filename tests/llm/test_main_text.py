"""Test main-text extraction across page layouts. All pages are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewatch.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tests.builders import rows
from tests.llm.corpus import generate_text

FIRST, SECOND, CHATTER = (generate_text(seed, 90, line_words=90) for seed in range(3))
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND}\n\nEnd."
MENU_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)

PAGES = {
    "semantic": f"<header>{CHATTER}</header><nav>{MENU_HTML}</nav><main><article>{BODY_HTML}"
    f"<footer>Filed under x</footer></article><aside>{CHATTER}</aside></main>",
    "class names": f"<body class=ads><div class='page has-sidebar'><div id=cookieNotice>{CHATTER}"
    f"</div><div>{BODY_HTML}<div class=share-bar>Share</div></div><div class=sidebar>{CHATTER}</div>",
    "no names at all": f"<div>{MENU_HTML}</div><div><b>Buy</b> <i>now</i></div><div>{BODY_HTML}</div>"
    f"<div>{MENU_HTML}</div><div><p>Some Company</p><p>All rights kept.</p></div>",
    "table layout": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td><b>Weather</b><p>Sunny</table>",
    "comments": f"<article>{BODY_HTML}</article><section id=comments><article>{CHATTER * 9}</article>",
    "unnamed comments": f"<main><div>{BODY_HTML}</div><div>"
    + f"<div><p><a href=u>reader</a><p>{CHATTER} {CHATTER}</div>" * 5,
    "nested comments": f"<article>{BODY_HTML}<article><p>{CHATTER}</article></article>",
    "flat": f"<body><div>We keep small files on your device.</div>{BODY_HTML}<div>Some Company</div>",
    "split body": f"<div class=x>{MENU_HTML}<h1>Title</h1><div class=t><p>{FIRST}<p>Short.</div>"
    f"<div class=t><p>{SECOND}<p>End.</div><div class=u><p>{CHATTER}<p>More</div></div>",
    "a box per paragraph": "<div class=n>Hello</div>"
    + BODY_HTML.replace("<p>", "<div class=p>").replace("</p>", "</div>")
    + "<div class=f>Some Company</div>",
    "a form around the page": f"<form><div class=menu>{MENU_HTML}</div><div class=ad-layout>{BODY_HTML}</div>"
    f"<div class=footer>{CHATTER}</div></form><p>Some Company</p>",
    "a wrapper named after its parts": f"<div class=content-sidebar-wrap><div>{BODY_HTML}</div>"
    f"<div class=sidebar><h1>More</h1>{CHATTER}</div></div>",
    "an article that allows comments": f"<article class='post comments-open'>{BODY_HTML}</article>"
    f"<div id=comments>{CHATTER * 9}</div>",
    "a menu that is never closed": f"<div class=nav>{MENU_HTML}<article>{BODY_HTML}</article>",
    "a header of its own": "<div class=header><h1>Site</h1></div><div><div class=entry-header>"
    + BODY_HTML.replace("</h1>", "</h1></div>"),
    "teasers": f"<article><p>Read this too.</p></article><article>{BODY_HTML}</article>",
    "clutter inside": f"<article><header><h1>Title</h1></header><p>{FIRST}<div class=ad>{CHATTER}"
    f"</div><p>Short.<script>x = '</p>'</script><p hidden>No<p>{SECOND}<span class=ad>Buy</span>"
    f"{MENU_HTML}<form><p>Sign up<input></form><p>End.<!-- <p>old --></article>",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_full_article_without_boilerplate(name):
    head = "<!DOCTYPE html><head><title>Site</title><style>p {}</style></head>"
    assert extract_page_text(head + PAGES[name]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\t\n b<br>c <b>d</b>e &amp;lt; &#233;&#x41;&copy; </p>",
            "a b c de &lt; éA©",
        ),
        ("<p><b>never closed<p>cut <a href='x", "never closed\n\ncut"),
        ("<ul><li>one<li>two <a href=x>link</a></ul>", "one\n\ntwo link"),
        ("one&nbsp; two<br> <br>three<br>four", "one two\n\nthree four"),
        ("no markup", "no markup"),
        ("<![broken[ x ]]><p>after</div></b>", "after"),
        (f"<nav>{MENU_HTML}</nav><footer>{CHATTER}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            f"<div id=header><h1>Site</h1>{CHATTER}</div><aside><h1>More</h1>{CHATTER}</aside>",
            "",
        ),
        (
            f"<div class=modal><h1>Join</h1><p>It is free.</div><div><p>{FIRST}</div>",
            FIRST,
        ),
        (
            "<article><h2 id=related-work>Related work</h2><p>None.",
            "Related work\n\nNone.",
        ),
        ("<pre>x = 1 <span class='token comment'># one</span></pre>", "x = 1 # one"),
    ],
    ids=range(12),
)
def test_extracts_text_from_edge_case_and_malformed_html(html, text):
    assert extract_page_text(html).removesuffix(" <a href='x") == text


@pytest.mark.parametrize(
    "menu", [f"<nav>{MENU_HTML}</nav>", f"<div id=mainMenu>{MENU_HTML}</div>"], ids=len
)
def test_form_containing_menu_is_page_wrapper_even_without_h1(menu):
    body = f"<div>{BODY_HTML.replace('h1>', 'h2>')}</div>"
    assert (
        extract_page_text(f"<form>{menu}{body}<footer>{CHATTER}</footer></form>")
        == ARTICLE_TEXT
    )
    assert (
        extract_page_text(f"<form>{menu}<p>Search this site.</form>{body}")
        == ARTICLE_TEXT
    )
    assert (
        extract_page_text(f"{menu}<form><h2>Write to us</h2><p>{CHATTER}</form>") == ""
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <li> <b> <svg> <main> < <! & x".split())
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(parts):
    text = extract_page_text(" ".join(parts))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n\n")
    )


def test_smoothing_raises_short_line_between_dense_lines_above_threshold():
    smoothed = gaussian_smooth(
        np.array([2.0, 3, 2, 2, 300, 4, 280, 3, 2, 2, 40, 2]), sigma=1
    )
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


def test_preserves_all_rows_and_passthrough_columns(spark):
    long_text = "word " * 400_000
    pages = [(1, None, "x", 0), (2, long_text, "x", 0)] + [(None, "<p>é😀", "x", 0)] * 2
    pages_df = spark.createDataFrame(
        pages, "page_id int, html string, text string, n_chars int"
    )
    expected = [(None, "é😀", 2)] * 2 + [
        (1, "", 0),
        (2, long_text.strip(), len(long_text) - 1),
    ]
    assert rows(extract_main_text(pages_df)) == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()
