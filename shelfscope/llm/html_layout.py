"""Layout heuristics that locate a page's main content from the nesting and order of its lines.

Names in the markup are only hints, which the layout disambiguates: a `<header>` may contain the
site name or the article title, and the same id may refer to a sidebar or a content section.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import pairwise
from operator import add, or_
from typing import NamedTuple

import numpy as np

from shelfscope.llm.arrays import run_offsets
from shelfscope.llm.html_lines import (
    LANDMARK_TAGS,
    LISTS,
    ROOT_BOX,
    TABLE_PARTS,
    Box,
    Line,
    Mark,
)

# Minimum share of weighted dense text in the content region, and maximum share of text in a lead.
REGION_SHARE, LEAD_SHARE = 2 / 3, 1 / 4
# Minimum number of non-link characters for a line to count as a paragraph.
MIN_PARAGRAPH_CHARS = 80
# Minimum number of consecutive link lines that count as a menu.
MIN_MENU_LINES = 3

_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")


class Title(NamedTuple):
    """The title's line index, and the box that contains both the title and the text below it."""

    line: int
    scope: int


class Page:
    """Columnar view of a page's lines. A box's index is always greater than its parent's.

    `frame` holds the site template boxes: the root and the boxes enclosing the first menu.
    """

    def __init__(self, boxes: Sequence[Box], lines: Sequence[Line]):
        self.texts, *numeric_fields = zip(*lines)
        n_link_chars, n_tags, self.box, self.heading, self.has_words = map(
            np.array, numeric_fields
        )
        self.boxes = boxes
        self.places = np.arange(len(lines))
        self.n_tags = np.maximum(n_tags, 1)
        self.n_chars = np.maximum(
            np.fromiter(map(len, self.texts), int) - n_link_chars, 0
        )
        self.prose = self.n_chars > n_link_chars
        self.paragraph = (
            self.prose & (self.n_chars >= MIN_PARAGRAPH_CHARS) & (self.heading == 0)
        )
        run_lengths = np.diff(run_offsets(self.prose))
        self.menu = ~self.prose & np.repeat(run_lengths >= MIN_MENU_LINES, run_lengths)
        self.frame = set(
            self.ancestry(self.box[self.menu][0] if self.menu.any() else ROOT_BOX)
        )

    def ancestry(self, box_idx: int) -> list[int]:
        """Return the path from a box up to the root, inclusive."""
        path = [box_idx]
        while path[-1] != ROOT_BOX:
            path.append(self.boxes[path[-1]].parent)
        return path

    def common_box(self, line_a: int, line_b: int) -> int:
        return max(
            set(self.ancestry(self.box[line_a])).intersection(
                self.ancestry(self.box[line_b])
            )
        )

    def handed_down(self, values: Sequence, combine: Callable) -> np.ndarray:
        """Accumulate per-box `values` with `combine` from the root down to each box."""
        values = list(values)
        for idx, box in enumerate(self.boxes[1:], 1):
            values[idx] = combine(values[box.parent], values[idx])
        return np.array(values)

    def inherited(self, values: Sequence, combine: Callable) -> np.ndarray:
        """Return the `handed_down` value of each line's box."""
        return self.handed_down(values, combine)[self.box]

    def inside(self, box_idx: int) -> np.ndarray:
        return self.inherited([idx == box_idx for idx in range(len(self.boxes))], or_)

    def own(self, line_values: np.ndarray) -> np.ndarray:
        """Sum `line_values` per box, excluding lines in nested boxes."""
        return np.bincount(self.box, line_values, len(self.boxes))

    def totals(self, line_values: np.ndarray) -> list[float]:
        """Sum `line_values` per box, including lines in nested boxes."""
        totals = self.own(line_values).tolist()
        for idx in range(len(totals) - 1, ROOT_BOX, -1):
            totals[self.boxes[idx].parent] += totals[idx]
        return totals


def _find_site_headers(page: Page) -> list[int]:
    """Return the headers of site template boxes, excluding those inside <article> or <main>."""
    headers = [idx for idx, box in enumerate(page.boxes) if box.mark is Mark.HEADER]
    if not headers:
        return []
    n_lines = page.totals(np.ones(len(page.places)))
    larger_parents = [
        box.parent * (n_lines[box.parent] > count)
        for box, count in zip(page.boxes, n_lines)
    ]
    larger_ancestors = page.handed_down(larger_parents, max)
    in_landmark = page.handed_down(
        [box.tag in LANDMARK_TAGS for box in page.boxes], or_
    )
    return [
        idx
        for idx in headers
        if larger_ancestors[idx] in page.frame and not in_landmark[idx]
    ]


def _find_comment_articles(page: Page) -> list[int]:
    """Return articles nested in an article with its own paragraphs, HTML's markup for comments."""
    articles = [idx * (box.tag == "article") for idx, box in enumerate(page.boxes)]
    if np.count_nonzero(articles) < 2:
        return []
    nearest_article = page.handed_down(articles, max)
    n_paragraphs, n_titles = (
        np.bincount(nearest_article[page.box], mask, len(articles))
        for mask in (page.paragraph, page.heading == 1)
    )
    parents = {
        idx: nearest_article[page.boxes[idx].parent] for idx in filter(None, articles)
    }
    return [
        idx
        for idx, parent in parents.items()
        if parent and n_paragraphs[parent] > 1 > n_titles[idx]
    ]


def _find_heading_sections(page: Page) -> list[int]:
    """Return boxes whose id is a slug of their heading and that precede a same-level heading."""
    sections = []
    for level in np.unique(page.heading[page.heading > 1]):
        for line, next_line in pairwise(np.flatnonzero(page.heading == level)):
            box, next_box = (page.boxes[page.box[idx]] for idx in (line, next_line))
            if (
                box.mark is not Mark.NAMED
                or next_box is box
                or next_box.mark is Mark.FURNITURE
            ):
                continue
            id_slug, heading_slug = (
                _NON_LETTER_PATTERN.sub("", text).lower()
                for text in (box.id, page.texts[line])
            )
            if id_slug == heading_slug and box.parent in (
                next_box.parent,
                page.box[next_line],
            ):
                sections.append(page.box[line])
    return sections


def resolve_marks(page: Page) -> list[Mark]:
    """Return each box's mark after applying layout-based overrides."""
    marks = [box.mark for box in page.boxes]
    for idx in (*_find_site_headers(page), *_find_comment_articles(page)):
        marks[idx] = Mark.FURNITURE
    if Mark.NAMED in marks:
        is_boilerplate = page.inherited(
            [mark in (Mark.NAMED, Mark.FURNITURE) for mark in marks], or_
        )
        line_precedes_content = (
            np.cumsum((page.paragraph & ~is_boilerplate)[::-1])[::-1] > 0
        )
        box_precedes_content = page.own(line_precedes_content)
        for idx in filter(
            box_precedes_content.__getitem__, _find_heading_sections(page)
        ):
            marks[idx] = Mark.NONE
    return marks


def _is_site_title(
    page: Page, title_line: int, lead_line: int, is_marked: bool
) -> bool:
    """Check if a site template <h1> is marked, or separated by a menu from a lead in another box."""
    shares_lead_box = page.box[title_line] == page.box[lead_line] != ROOT_BOX
    is_separated = page.menu[title_line:lead_line].any() and not shares_lead_box
    return (is_marked or is_separated) and page.common_box(
        title_line, lead_line
    ) in page.frame


def find_title(page: Page, scores: np.ndarray, weights: np.ndarray) -> Title | None:
    """Find the <h1> above the highest-scoring text, or the first <h1> if several divide it."""
    key_lines = np.flatnonzero(page.paragraph | (page.heading == 1))
    is_candidate = (page.heading[key_lines[:-1]] == 1) & page.paragraph[key_lines[1:]]
    if not is_candidate.any():
        return None
    titles = key_lines[:-1][is_candidate]
    leads = key_lines[1:][is_candidate]
    best = np.argmax(page.own(scores)[page.box[leads]])
    lead_line = leads[best]
    n_menu_lines = np.cumsum(page.menu)[titles]
    n_marks = page.inherited(
        [int(box.mark is not Mark.NONE) for box in page.boxes], add
    )
    if _is_site_title(
        page, titles[best], lead_line, n_marks[titles[best]] > n_marks[lead_line]
    ):
        return None

    is_peer = (weights[titles] == weights[titles[best]]) & (
        n_menu_lines == n_menu_lines[best]
    )
    while best and is_peer[best - 1]:
        best -= 1
    scope = page.common_box(titles[best], lead_line)
    n_paragraphs = page.totals(page.paragraph)
    for idx in page.ancestry(scope):
        box = page.boxes[idx]
        if (
            box.mark is Mark.HEADER
            and n_paragraphs[idx] <= 2
            and box.parent not in page.frame
        ):
            scope = box.parent
    return Title(titles[best], scope)


def _find_sidebar_lines(page: Page, path: list[int]) -> np.ndarray:
    """Return a line mask of boxes off `path` that are articles or have a menu and little text."""
    path_boxes = set(path)
    n_menu_lines = page.totals(page.menu)
    n_chars = page.totals(page.n_chars * page.paragraph)

    def is_sidebar(idx: int, box: Box) -> bool:
        is_navigation = (
            n_menu_lines[idx] > 0 and n_chars[idx] < LEAD_SHARE * n_chars[box.parent]
        )
        return idx not in path_boxes and (is_navigation or box.tag == "article")

    return page.inherited(
        [is_sidebar(*indexed_box) for indexed_box in enumerate(page.boxes)], or_
    )


def expand_content_region(
    page: Page, path: list[int], scores: np.ndarray, is_unmarked: np.ndarray
) -> int:
    """Return the first box on `path` with most of the score and no content continuing outside it.

    Content continues if the parent has its own paragraphs or further headed sections, or if the box
    is only a lead. It also continues around a list, and around a table that has no menu and is
    therefore not a layout table.
    """
    is_paragraph = page.paragraph & is_unmarked
    box_scores = page.totals(scores)
    n_paragraphs = page.totals(is_paragraph)
    n_direct = page.own(is_paragraph)
    n_chars = page.totals(page.n_chars * is_paragraph)
    n_menu_lines = page.totals(page.menu)
    is_subheading = is_unmarked & (page.heading > 1) & ~_find_sidebar_lines(page, path)
    n_sections = page.totals(is_subheading & np.append(is_paragraph[1:], False))
    region = path[0]
    for box, parent in pairwise(path):
        if (tag := page.boxes[box].tag) in LANDMARK_TAGS:
            break
        is_embedded = tag in LISTS or tag in TABLE_PARTS and not n_menu_lines[parent]
        is_lead = n_paragraphs[box] < 2 and n_chars[box] < LEAD_SHARE * n_chars[parent]
        content_continues = (
            is_embedded
            or is_lead
            or n_direct[parent]
            or n_sections[parent] > n_sections[box]
        )
        if content_continues or box_scores[box] < REGION_SHARE * box_scores[ROOT_BOX]:
            region = parent
        elif n_paragraphs[parent] > n_paragraphs[box]:
            break
    return region


def find_intro_lines(
    page: Page, region: int, is_eligible: np.ndarray, title: Title | None
) -> np.ndarray:
    """Return a mask of the heading and at most one lead above a region with no opening heading.

    Unless it is the `title`, the heading must share a box with the region that is not part of the
    site template.
    """
    intro_mask = np.zeros(len(page.places), bool)
    region_lines = np.flatnonzero(page.inside(region) & is_eligible)
    key_lines = region_lines[
        page.paragraph[region_lines] | (page.heading[region_lines] > 0)
    ]
    if not len(key_lines) or page.heading[key_lines[0]]:
        return intro_mask
    for heading in np.flatnonzero(
        ((page.heading > 0) & is_eligible)[: region_lines[0]]
    )[-1:]:
        intro = slice(heading, region_lines[0])
        common_ancestor = page.common_box(heading, region_lines[0])
        is_content_heading = (
            title is not None and heading == title.line
        ) or common_ancestor not in page.frame
        intro_mask[intro] = (
            is_content_heading and (page.paragraph & is_eligible)[intro].sum() < 2
        )
    return intro_mask


def find_trailing_component(
    page: Page, region: int, is_content: np.ndarray
) -> np.ndarray:
    """Return a line mask of a component that follows the content, such as a comment thread.

    This is a final <div> with its own id and no heading, unless only a lead precedes it.
    """
    children = [idx * (box.parent == region) for idx, box in enumerate(page.boxes)]
    child_by_line = page.inherited(children, max)
    paragraphs = np.flatnonzero(is_content & page.paragraph)
    for last_child in child_by_line[paragraphs[-1:]]:
        box, mask, lengths = (
            page.boxes[last_child],
            child_by_line == last_child,
            page.n_chars[paragraphs],
        )
        preceding_lengths = lengths[~mask[paragraphs]]
        follows_lead = (
            len(preceding_lengths) < 2
            or preceding_lengths.sum() < LEAD_SHARE * lengths.sum()
        )
        if (
            box.tag == "div"
            and box.id
            and not follows_lead
            and not page.heading[mask].any()
        ):
            return mask
    return np.zeros_like(is_content)


def content_overrides_marks(
    page: Page, path: list[int], marks: list[Mark], has_title: bool
) -> bool:
    """Check whether the content of the first box on `path` overrides the marks along that path."""
    for idx in path:
        if page.boxes[idx].tag in LANDMARK_TAGS or has_title:
            break
        if marks[idx] in (Mark.NAMED, Mark.FURNITURE):
            has_article = any(box.tag == "article" for box in page.boxes)
            contains_all_prose = page.inside(path[0])[page.prose].all()
            return (
                not has_article
                and page.own(page.paragraph)[path[0]] + contains_all_prose > 1
            )
    return True
