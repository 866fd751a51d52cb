"""Extract the main content of web pages using text-to-tag ratios.

The method follows Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Each
line's ratio is smoothed with its neighbours', and two-means clustering finds the threshold between
dense and sparse lines. This runs in two passes, both of which use markup only to weight the lines.

1. The dense lines locate the content *region*: the box with the most weighted dense text, expanded
   to include its title and any continuing text. A box that looks like boilerplate but contains the
   region is just a wrapper, so its mark is cleared.
2. With the region at full weight, the page is split into *segments* at menus and marked boxes.
   Segments containing a dense line are kept, which preserves headings and short paragraphs.

The layout heuristics used by the first pass are in `html_layout`.
"""

from __future__ import annotations

from collections import Counter
from operator import mul
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfscope.llm import html_layout as layout
from shelfscope.llm.html_layout import Page
from shelfscope.llm.html_lines import HtmlLineParser, Mark
from shelfscope.llm.workers import with_computed_columns

# Weight multipliers for lines in a marked box, in a landmark element or below a title.
MARK_WEIGHTS = {
    Mark.NONE: 1.0,
    Mark.HEADER: 0.75,
    Mark.DOUBTFUL: 0.75,
    Mark.NAMED: 0.02,
    Mark.FURNITURE: 0.02,
}
LANDMARK_WEIGHTS = {"article": 50.0, "main": 10.0}
TITLE_WEIGHT = 50.0
# Lines shorter than a paragraph are weak evidence of where the content is.
SHORT_LINE_WEIGHT = 0.1


def gaussian_smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster for the split with the least squared error.

    The lower centroid is fixed at zero, so a page containing only text is not split.
    """
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1))
    ]


def _cluster_dense_lines(
    ratios: np.ndarray, sigma: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the dense lines and of the subset that is not dense only due to smoothing."""
    smoothed = gaussian_smoothed(ratios, sigma)
    is_dense = smoothed >= two_means_threshold(smoothed)
    return is_dense, is_dense & (2 * ratios >= smoothed[is_dense].mean())


def _prior_weights(page: Page, marks: list[Mark]) -> np.ndarray:
    """Weight each line by markup alone. Short sibling articles are teasers and get no boost."""
    sibling_counts = Counter((box.parent, box.tag) for box in page.boxes)
    landmark_weights = [
        (
            1
            if sibling_counts[box.parent, box.tag] > 1 >= n_paragraphs
            else LANDMARK_WEIGHTS.get(box.tag, 1)
        )
        for box, n_paragraphs in zip(page.boxes, page.totals(page.paragraph))
    ]
    mark_weights = page.inherited([MARK_WEIGHTS[mark] for mark in marks], mul)
    return np.maximum(mark_weights, np.finfo(np.float32).tiny) * page.inherited(
        landmark_weights, max
    )


class _ContentRegion(NamedTuple):
    """The region's line mask, line weights ignoring wrapper marks, and menu-delimited run ids."""

    lines: np.ndarray
    weights: np.ndarray
    runs: np.ndarray


def _find_content_region(
    page: Page, marks: list[Mark], sigma: float
) -> _ContentRegion | None:
    """Locate the content region (first pass), clearing the `marks` of its wrappers in place."""
    weights = _prior_weights(page, marks)
    base_scores = page.n_chars * np.where(page.paragraph, 1, SHORT_LINE_WEIGHT)
    if title := layout.find_title(page, base_scores * weights, weights):
        weights[page.inside(title.scope) & (page.places >= title.line)] *= TITLE_WEIGHT
    weights /= weights[page.n_chars > 0].max()
    _, is_dense = _cluster_dense_lines(
        np.log1p(weights * page.n_chars / page.n_tags), sigma
    )
    scores = base_scores * weights * is_dense

    path = page.ancestry(int(np.argmax(page.own(scores))))
    has_title = title is not None and title.scope in path
    if not layout.content_overrides_marks(page, path, marks, has_title):
        return None
    for wrapper in path:
        marks[wrapper] = Mark.NONE
    weights = page.inherited([MARK_WEIGHTS[mark] for mark in marks], mul)
    expansion_path = path[path.index(title.scope) :] if has_title else path
    articles = [
        idx for idx in (*expansion_path, *path) if page.boxes[idx].tag == "article"
    ]
    if articles:
        region = articles[0]
        run_ids = np.zeros_like(page.box)
        in_region = page.inside(region)
    else:
        from_title = page.places >= (title.line if has_title else 0)
        region = layout.expand_content_region(
            page, expansion_path, scores, from_title & (weights == 1)
        )
        in_region = page.inside(region) & from_title
        run_ids = np.cumsum(page.menu)
        in_region &= ~layout.find_trailing_component(
            page, region, in_region & (weights == 1)
        )
    if has_title:
        lead_line = title.line + np.argmax(page.paragraph[title.line :])
        weights[title.line], run_ids[title.line] = 1, run_ids[lead_line]
    in_region |= layout.find_intro_lines(
        page, region, weights > MARK_WEIGHTS[Mark.FURNITURE], title
    )
    return _ContentRegion(in_region, weights, run_ids)


def _content_mask(page: Page, sigma: float) -> np.ndarray:
    marks = layout.resolve_marks(page)
    if not page.n_chars.any() or not (
        region := _find_content_region(page, marks, sigma)
    ):
        return np.zeros_like(page.prose)
    in_region, weights, run_ids = region
    is_eligible = in_region & (weights > MARK_WEIGHTS[Mark.FURNITURE])
    # Ambiguous marks do not penalise headings that introduce the body, or lines within the body.
    is_body = in_region & (weights == 1) & page.prose
    precedes_body = (np.cumsum(is_eligible & page.paragraph) == 0) | np.append(
        is_body[1:], False
    )
    is_intro_heading = is_eligible & (page.heading > 0) & precedes_body
    n_above = np.cumsum(is_body & page.paragraph)
    within_body = is_eligible & (n_above > 0) & (n_above < n_above[-1])
    weights[is_intro_heading | within_body] = 1
    is_prose = page.prose | within_body & page.has_words
    is_menu = page.menu & ~is_prose
    weights[~in_region | is_menu] *= MARK_WEIGHTS[Mark.FURNITURE]

    nearest_marked_box = page.inherited(
        [idx * (mark is not Mark.NONE) for idx, mark in enumerate(marks)], max
    )
    segment_ids = np.where(
        weights == 1, -1 - run_ids, np.where(in_region, nearest_marked_box, page.box)
    )
    is_dense, is_seed = _cluster_dense_lines(
        weights * np.log1p(page.n_chars / page.n_tags), sigma
    )
    is_selected = np.isin(segment_ids, segment_ids[is_seed & (weights > 0)])
    return is_selected & (is_prose | is_dense & ~is_menu)


def main_text(html: str | None, sigma: float = 1.0, separator: str = " ") -> str:
    """Return the content lines of a single page, joined by `separator`."""
    parser = HtmlLineParser()
    # Browsers treat marked sections as comments, whereas the parser raises on unknown ones.
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    mask = (
        _content_mask(Page(parser.boxes, parser.lines), sigma) if parser.lines else []
    )
    return separator.join(line.text for line, keep in zip(parser.lines, mask) if keep)


def extract_main_text(
    pages: DataFrame, sigma: float = 1.0, separator: str = " "
) -> DataFrame:
    """Add `text`: the main content of `html`, without menus, ads, comments, scripts or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by `separator`. `sigma` is the smoothing width in lines. Null pages and pages with no article
    yield an empty string, and malformed HTML is parsed on a best-effort basis. Pages of any length
    are processed in full, in linear time. All rows are preserved, including duplicates, and an
    existing `text` column is replaced. Empty input yields empty output. No shuffle is required.
    """
    return with_computed_columns(
        pages,
        ["html"],
        lambda batch: [
            [main_text(html, sigma, separator) for html in batch.to_pylist()]
        ],
        "text string",
    )
