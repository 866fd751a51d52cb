"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm import html_text, queries
from shelfscope.llm.html_text import extract_main_text, main_text, two_means_threshold
from tests.llm.corpus import (
    collect_column_by_id,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, sample_dir

ONE = prose(1, 60)
TWO = prose(2, 45)
CHATTER = prose(3, 150)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6)) + "</ul>"
)
STORY = f"<h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}<p>End."
EXPECTED = f"Title {ONE} Yes. {TWO} End."
LAYOUTS = {
    "unmarked": f"<div>{LINKS}</div><div>{STORY}</div><div>{LINKS}<p>Imprint of the site</div>",
    "table": f"<table><tr><td>{LINKS}<td><div>{STORY}</div><td>{LINKS}Weather today</table>",
    "flat": f"<p>Welcome</p>{LINKS}{STORY}{LINKS}<p>Imprint</p>",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice">{CHATTER}</div>
        <div class="post with-comments">{STORY}</div><div class="comments"><p>{CHATTER}</div>""",
    "semantic": f"""<header>Site</header><main><article>{STORY}<aside>{CHATTER}</aside>
        <form>Write to us</form><div class="ad-slot">Buy</div><p hidden>Secret</p></article>
        <section><p>{CHATTER}</section></main><footer>{CHATTER}</footer>""",
    "chunked": f"""{LINKS}<div class="body"><h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}</div>
        <div class="promo">Buy</div><div class="body"><p>End.</div>""",
    "article header": f"""<article><header><h1><a href="/">Title</a></h1>By us</header>
        <div><p>{ONE}<p>Yes.<p>{TWO}<p>End.</div>{LINKS}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


LEAD, LONG = prose(4, 40), prose(5, 200)
OPENING = f"<h1>Title</h1><p>{LEAD}</p>"
BODY = f"<div class=body>{LONG}</div>"
SPLIT_LAYOUTS = {
    "post": f"<div class=post>{OPENING}{BODY}</div>",
    "no wrapper": OPENING + BODY,
    "nested": f"<div><h1>Title</h1><div><div class=lead>{LEAD}</div><div>{BODY}</div></div></div>",
    "advert": f"<div><h1>Title</h1><div class=ad>Buy</div><p>{LEAD}<aside>See</aside>{BODY}</div>",
    "contents": f"<div><div class=intro>{OPENING}</div>{LINKS}{BODY}</div>",
    "main": f"<p>{ONE}</p><main>{OPENING}{BODY}</main><p>{TWO}</p>",
    "short neighbours": f"<div>Welcome</div><div>{OPENING}{BODY}</div><div>Imprint</div>",
}


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
@pytest.mark.parametrize(
    "site",
    ["{}", f"<div><h1>Site</h1>{LINKS}{{}}{LINKS}<p>Imprint</div>"],
    ids=["bare", "menus"],
)
def test_keeps_title_and_lead_outside_body_without_article_element(layout, site):
    assert main_text(site.format(SPLIT_LAYOUTS[layout])) == f"Title {LEAD} {LONG}"


def test_keeps_trailing_paragraphs_but_drops_comments_and_site_name():
    post = f"<div>{BODY}<h2>More</h2><p>{TWO}<p>End.<div class=comments>{CHATTER}</div></div>"
    assert (
        main_text(f"<div><h1>Site</h1>{LINKS}{post}</div>") == f"{LONG} More {TWO} End."
    )


COMMENT_THREAD = f"<div id=disqus_thread><p>{CHATTER}</p><p>{prose(6, 30)}</p></div>"
MISLEADING_LAYOUTS = {
    "category": f'<article class="post category-social">{STORY}</article>',
    "tag": f'<article class="post tag-cookies">{STORY}</article>',
    "wrapper": f'<div class="content-sidebar-wrap"><article>{STORY}</article></div>',
    "wrapper without article": f"""<div class="content-sidebar-wrap"><div>{STORY}</div>
        <div class="sidebar">{CHATTER}</div></div>""",
    "form": f"<form><article>{STORY}</article><label>Search</label></form>",
    "form without article": f"<form>{STORY}<button>Send</button></form>",
    "unclosed menu": f"<nav>{LINKS}<article>{STORY}</article><footer>{CHATTER}</footer>",
    "unclosed menu without article": f"<nav>{LINKS}<div>{STORY}</div>",
    "thread beside": f"<div class=post>{STORY}</div>{COMMENT_THREAD}",
    "thread inside": f"<div class=post>{STORY}{COMMENT_THREAD}</div>",
    "thread below": STORY + COMMENT_THREAD,
    "comments as articles": f"""<article>{STORY}</article><div id=comments>
        {f"<article><p>{CHATTER}<p>{CHATTER}</article>" * 30}</div>""",
    "lead in header": f"""<article><header><h1>Title</h1><p>{ONE}</header>
        Yes.<p>{TWO}<p>End.</article>""",
    "topic": f"""<article><h1>Title</h1><p>{ONE}<section id="related-work"><h2>Yes.</h2><p>{TWO}
        </section><p>End.<section id="related-posts"><h2>More</h2>{LINKS}</section></article>""",
    "code": f"""<article><h1>Title</h1><p>{ONE}<pre><code><span class="hljs-comment">Yes.</span>
        </code></pre><p>{TWO} <span class="notice">End.</span><p><b class=ad>Buy</b></article>""",
    "chapters": f"""<div class=intro><h1>Title</h1><p>{ONE}</div>
        <div class=chapter><h2>Yes.</h2><p>{TWO}<p>End.</div>""",
}


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
@pytest.mark.parametrize(
    "site", ["{}", f"{LINKS}{{}}{LINKS}<p>Imprint"], ids=["bare", "menus"]
)
def test_extracts_article_despite_misleading_markup(layout, site):
    assert main_text(site.format(MISLEADING_LAYOUTS[layout])) == EXPECTED


def test_empty_article_returns_empty_text():
    page = f"<div class=ad>{ONE}</div><article><p></article><div id=comments><p>{ONE}<p>{TWO}</div>"
    assert main_text(page) == ""


def strip_layout_hints(page: str) -> str:
    page = re.sub(r'\s(class|id|role)="[^"]*"', "", page)
    return re.sub("<(/?)(article|aside|footer|header|main|nav)>", r"<\1div>", page)


def extract_article_text(page: str) -> str:
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


@pytest.mark.parametrize(
    "heading", ["h1>", "p>"], ids=["with titles", "without titles"]
)
def test_sample_pages_have_high_precision_and_recall_without_layout_hints(heading):
    n_correct = n_extracted = n_expected = 0
    for (page,) in read_sample_rows("pages", "html"):
        extracted = Counter(
            main_text(strip_layout_hints(page).replace("h1>", heading)).split()
        )
        expected = Counter(extract_article_text(page).split())
        n_correct += (extracted & expected).total()
        n_extracted = n_extracted + extracted.total()
        n_expected = n_expected + expected.total()
    assert n_correct > 0.98 * max(n_extracted, n_expected)


def test_text_to_tag_ratios_separate_content_from_longer_tag_heavy_boilerplate(
    monkeypatch,
):
    boilerplate = "".join(f"<span><i></i>{word}</span> " for word in CHATTER.split())
    page = f"<div><p>{boilerplate}<p>{boilerplate}</div><div><p>{ONE}<p>{TWO}</div>{LINKS}Imprint"
    assert main_text(page) == f"{ONE} {TWO}"
    monkeypatch.setattr(
        html_text, "gaussian_smoothed", lambda values, _: np.zeros_like(values)
    )
    assert CHATTER in main_text(page) and "Imprint" in main_text(page)


def test_handles_inline_markup_entities_and_whitespace():
    page = "<title>T</title><p>un<b>bro</b>ken &amp;amp; <a href=x>a\n\t link</a> &#233;<br>next"
    assert (
        main_text(page + "<script>s='<p>'</script><!-- c -->")
        == "unbroken &amp; a link é next"
    )


def test_two_means_threshold_splits_at_widest_gap():
    assert two_means_threshold(np.array([5.0, 0.1, 0.0, 4.0, 0.3])) == 4.0


@given(
    st.lists(
        st.sampled_from([*'<>/![]-&#;x "', "div", "a href", "script", "CDATA", "main"])
    )
)
def test_malformed_markup_never_raises(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_page_texts_query_returns_article_text_for_sample_pages(spark):
    def make_expected_row(page_id, url, page):
        return page_id, url, extract_article_text(page), len(extract_article_text(page))

    rows = read_sample_rows("pages", "page_id", "url", "html")
    assert_rows(
        queries.page_texts(spark, sample_dir("sf0.01")),
        (make_expected_row(*row) for row in rows),
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>Imprint", ""),
        ("plain", "plain"),
    ]
    cases += [("plain", "plain"), ("<div>" * 20_000 + ONE, ONE)]
    cases += [("<p>a b" * 30_000, "a b " * 30_000)]
    pages = frame(
        spark, "page_id long, html string", enumerate(page for page, _ in cases)
    )
    texts = collect_column_by_id(
        extract_main_text(with_conflicting_columns(pages, "text")),
        "text",
        key="page_id",
    )
    assert texts == [text.strip() for _, text in cases]
