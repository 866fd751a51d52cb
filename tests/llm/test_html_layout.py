"""Tests on synthetic examples of common page layouts. {A}, {B}, etc. are paragraph placeholders."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm.html_text import main_text
from tests.llm.corpus import prose

PART_WORD_COUNTS = {"A": 60, "B": 45, "C": 80, "L": 20, "X": 70, "Y": 40, "Z": 25}
PARTS = {
    name: prose(seed, n_words)
    for seed, (name, n_words) in enumerate(PART_WORD_COUNTS.items())
}
PARTS["menu"] = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6)) + "</ul>"
)
SITE_TEMPLATE = (
    "<header><a href=/>Site</a><nav>{menu}</nav></header>%s<footer><p>{Z}</footer>"
)
TEASERS = (
    "<div>" + "<article><h3><a href=x>Next</a></h3><p>{Z}</article>" * 2 + "</div>"
)

LAYOUTS = {
    "a post's header": (
        "<div><header><h1>Title</h1><p>{L}</header><p>{A}<p>{B}</div>",
        "Title {L} {A} {B}",
    ),
    "a header with a long lead": (
        "<div><div class=entry-header><h1>Title</h1><p>{C}</div><div><p>{A}<p>{B}</div></div>",
        "Title {C} {A} {B}",
    ),
    "a second-level title": (
        "<div><div class=post-header><h2>Title</h2></div><div><p>{A}<p>{B}</div></div>",
        "Title {A} {B}",
    ),
    "a title above the article": (
        "<div><h1>Title</h1><p>{L}</div><article><p>{A}<p>{B}</article>",
        "Title {L} {A} {B}",
    ),
    "contents under the title": (
        "<div><h1>Title</h1>{menu}<p>{A}<p>{B}</div>",
        "Title {A} {B}",
    ),
    "first-level sections": (
        "<div><div><h1>One</h1><p>{L}</div><div><h1>Two</h1><p>{A}<p>{C}</div></div>",
        "One {L} Two {A} {C}",
    ),
    "a section's header": (
        "<article><h1>Title</h1><p>{A}<section><header><h2>Part</h2></header><p>{B}</article>",
        "Title {A} Part {B}",
    ),
    "a table's header": (
        "<div><p>{A}<table><tr class=header><th>a<th>b</tr><tr><td>1<td>2</table><p>{B}</div>",
        "{A} a b 1 2 {B}",
    ),
    "an id made from a heading": (
        """<main><h1>Title</h1><p>{A}<section id=cookies><h2>Cookies</h2><p>{B}</section>
        <section id=end><h2>End</h2><p>{C}</section>
        <section id=comments><h2>Comments</h2><p>{X}</section>
        <section id=newsletter><h2>Newsletter</h2><p>{Y}</section></main>""",
        "Title {A} Cookies {B} End {C}",
    ),
    "a list with links": (
        "<article><p>{A}<ul>"
        + "<li><a href=x>Plain flour</a>, 9 g" * 3
        + "</ul><p>{B}</article>",
        "{A} " + "Plain flour, 9 g " * 3 + "{B}",
    ),
    "an unclosed link": (
        "<div><a href=/>Home<div><h1>Title</h1><p>{A}<p>{B}</div></div>",
        "Title {A} {B}",
    ),
    "teasers": ("<div><h1>Title</h1><p>{A}<p>{B}</div>" + TEASERS, "Title {A} {B}"),
    "teasers and no title": ("<div><p>{A}<p>{B}<p>{C}</div>" + TEASERS, "{A} {B} {C}"),
    "replies as articles": (
        "<article><p>{A}<p>{B}<article><p>{X}<p>{C}</article><article><p>{Y}</article></article>",
        "{A} {B}",
    ),
    "replies as a list": (
        "<div><h1>Title</h1><p>{A}<p>{B}</div><ol><li><p>{X}<li><p>{Y}</ol>",
        "Title {A} {B}",
    ),
    "columns of a table": (
        "<table><tr><td>{menu}<p>{Z}</td><td><h1>Title</h1><p>{A}<p>{B}</td><td><p>{L}</table>",
        "Title {A} {B}",
    ),
    "a site's header in a box of its own": (
        "<div><header><h1>Site</h1><p>{Z}</header></div><div><h2>Title</h2><p>{A}<p>{B}</div>",
        "Title {A} {B}",
    ),
    "text around lists": (
        "<div><p>Steps:<ol><li>{A}<li>{C}</ol><p>Tips:<ul><li>{L}</ul></div>",
        "Steps: {A} {C} Tips: {L}",
    ),
    "a table of text": (
        "<div><h2>Title</h2><table><tr><td>a<td>{A} {C}</tr><tr><td>b<td>{L}</table></div>",
        "Title a {A} {C} b {L}",
    ),
    "a teaser and a long thread": (
        "<article><p>{B}<p>{L}</article><article><p>{Z}</article><div><p>{X}<p>{Y}<p>{C}</div>",
        "{B} {L}",
    ),
    "a short last section": (
        "<article><p>{A}<section><header><h2>Thanks</h2></header><p>To all.</section></article>",
        "{A} Thanks To all.",
    ),
    "an unmarked side column": (
        "<div><div><h1>Title</h1><p>{A}<p>{C}</div><div><h3>About</h3><p>{Z}{menu}</div></div>",
        "Title {A} {C}",
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("site", ["%s", SITE_TEMPLATE], ids=["bare", "in a site"])
def test_layout_resolves_ambiguous_markup(layout, site):
    page, expected = LAYOUTS[layout]
    assert main_text((site % page).format(**PARTS)) == expected.format(**PARTS)


def test_keeps_title_above_menu_unless_menu_is_site_navigation():
    post = "<div><h1>Name</h1>{menu}<div><p>{A}<p>{B}</div></div>"
    assert main_text((SITE_TEMPLATE % post).format(**PARTS)) == "Name {A} {B}".format(
        **PARTS
    )
    assert main_text(post.format(**PARTS)) == "{A} {B}".format(**PARTS)


ELEMENTS = [
    "article",
    "header",
    "div",
    "div id=menu",
    "h1",
    "h2",
    "p",
    "td",
    "a href=x",
    "aside",
]
TAGS = [
    tag for element in ELEMENTS for tag in (f"<{element}>", f"</{element.split()[0]}>")
]


@given(st.lists(st.sampled_from([*TAGS, " Menu ", " {A} ", "{menu}"]), max_size=40))
def test_arbitrary_nesting_returns_only_words_from_page(fragments):
    words = main_text("".join(fragments).format(**PARTS)).split()
    assert set(words) <= {*PARTS["A"].split(), "Menu", "Section", *"012345"}


@pytest.mark.parametrize(
    "piece",
    [
        "<article><h1>T</h1><p>{L}",
        "<header><a href=x>{L}",
        "<div id=menu><h2>Menu</h2>{L}",
    ],
)
def test_deeply_nested_pages_take_linear_time(piece):
    def measure_cpu_seconds(n_repeats: int) -> float:
        start = time.thread_time()
        main_text(piece.format(**PARTS) * n_repeats)
        return time.thread_time() - start

    assert measure_cpu_seconds(16_000) < 100 * measure_cpu_seconds(1_000)
