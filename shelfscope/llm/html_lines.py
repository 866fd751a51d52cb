"""Parse a page into lines of text using the standard library's event-based HTML parser.

Each block tag ends a line. No DOM is built; the parser tracks only the stack of open elements and
the nesting of the *boxes* (containers) that hold lines. All visible text is extracted: markup that
suggests boilerplate is only recorded on the box.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARK_TAGS = frozenset("article main".split())
LISTS = frozenset("ol ul".split())
TABLE_PARTS = frozenset("table td".split())
CONTAINER_TAGS = LANDMARK_TAGS | LISTS | TABLE_PARTS | {"div"}
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CODE_TAGS = frozenset("code pre".split())
NAME_CHECK_EXEMPT_TAGS = HEADING_TAGS | CODE_TAGS | frozenset("body html main".split())
NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
BLOCK_TAGS = frozenset(
    """address blockquote body br caption center dd details dl dt fieldset figcaption figure hr li
    ol p pre section summary td th tr ul""".split()
).union(HEADING_TAGS, CONTAINER_TAGS, BOILERPLATE_TAGS)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:
    ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|
    dialog|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|
    popup|promo\w*|related|replies|reply|share|sidebar|social|sponsor\w*|subscribe|toolbar
    )(?![a-z])""",
    re.VERBOSE,
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

ROOT_BOX = 0


class Mark(Enum):
    """Boilerplate classification of a box, based on its markup."""

    NONE = auto()
    # A site, article, section or table header.
    HEADER = auto()
    # An ambiguous section id such as "related-work", which may simply name a topic.
    DOUBTFUL = auto()
    # Boilerplate based only on its id, which may have been generated from a heading.
    NAMED = auto()
    FURNITURE = auto()


class Line(NamedTuple):
    """A line of text. `n_tags` counts tags since the previous line; `heading` is the level, or 0.

    `has_words` is true if the line contains a letter outside its links.
    """

    text: str
    n_link_chars: int
    n_tags: int
    box: int
    heading: int
    has_words: bool


class Box(NamedTuple):
    """A container or marked element under `ROOT_BOX`. Siblings with the same class share a box."""

    parent: int = ROOT_BOX
    tag: str = ""
    mark: Mark = Mark.NONE
    id: str = ""


class _Element(NamedTuple):
    tag: str = ""
    box: int = ROOT_BOX
    heading: int = 0
    is_unread: bool = False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class HtmlLineParser(HTMLParser):
    """Parse a page into `lines` and `boxes`. Call `feed` and then `close` before reading them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.boxes = [Box()]
        self._classed_boxes: dict[tuple[Box, str, bool], int] = {}
        self._open = [_Element()]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._holder: _Element | None = None
        self._n_link_chars = self._n_tags = 0
        self._has_words = False
        self._link_line: int | None = None

    def _end_line(self) -> None:
        if element := self._holder:
            text = " ".join("".join(self._parts).split())
            element_fields = (element.box, element.heading)
            line = Line(
                text, self._n_link_chars, self._n_tags, *element_fields, self._has_words
            )
            self.lines.append(line)
            self._holder, self._n_link_chars, self._n_tags, self._has_words = (
                None,
                0,
                0,
                False,
            )
        self._parts.clear()

    def _give_up_link(self) -> None:
        """End an unclosed link, counting only its first line as link text."""
        if self._link_line is not None and self._link_line < len(self.lines):
            following = slice(self._link_line + 1, None)
            self.lines[following] = [
                line._replace(n_link_chars=0) for line in self.lines[following]
            ]
            self._n_link_chars = 0
        self._link_line = None

    def _is_within(self, tags: Iterable[str]) -> bool:
        return any(map(self._n_open.get, tags))

    def _mark(self, tag: str, attributes: dict[str, str | None]) -> Mark:
        keywords = {tag} & BOILERPLATE_TAGS
        id_keywords = set()
        is_ambiguous = False
        if (
            attributes
            and tag not in NAME_CHECK_EXEMPT_TAGS
            and not self._is_within(CODE_TAGS)
        ):
            for attribute in attributes.keys() & {"class", "id", "role"}:
                value = _CAMEL_CASE_BOUNDARY.sub(
                    "-", attributes[attribute] or ""
                ).lower()
                matches = _BOILERPLATE_NAME_PATTERN.findall(value)
                remainder = _BOILERPLATE_NAME_PATTERN.sub("", value)
                if (tag, attribute) == ("section", "id") and any(
                    map(str.isalpha, remainder)
                ):
                    is_ambiguous = bool(matches)
                else:
                    (id_keywords if attribute == "id" else keywords).update(matches)
        if keywords | id_keywords == {"header"}:
            return Mark.HEADER
        if keywords or id_keywords:
            return Mark.FURNITURE if keywords else Mark.NAMED
        return Mark.DOUBTFUL if is_ambiguous else Mark.NONE

    def _box(self, box: Box, css_class: str | None) -> int:
        box_idx = len(self.boxes)
        if css_class and box.tag != "article":
            box_key = box if box.mark is Mark.NAMED else box._replace(id="")
            box_idx = self._classed_boxes.setdefault(
                (box_key, css_class, bool(box.id)), box_idx
            )
        if box_idx == len(self.boxes):
            self.boxes.append(box)
        return box_idx

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        self._n_tags += 1
        if tag in VOID_TAGS:
            return
        open_tag = self._open[-1].tag
        if (open_tag == tag and tag in IMPLICITLY_CLOSED_TAGS) or (
            open_tag == "p" and tag in BLOCK_TAGS
        ):
            self._close(open_tag)

        parent, attributes = self._open[-1], dict(attrs)
        box_idx = parent.box
        mark = self._mark(tag, attributes)
        if tag in CONTAINER_TAGS or mark is not Mark.NONE:
            new_box = Box(box_idx, tag, mark, attributes.get("id") or "")
            box_idx = self._box(new_box, attributes.get("class"))
        if tag == "a" and "href" in attributes:
            self._give_up_link()
            self._link_line = len(self.lines)
        is_hidden = tag not in ("html", "body", "main") and _is_hidden(attributes)
        element = _Element(
            tag,
            box_idx,
            heading=int(tag[1]) if tag in HEADING_TAGS else parent.heading,
            is_unread=parent.is_unread or tag in NON_TEXT_TAGS or is_hidden,
        )
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if tag == "a":
            self._link_line = None
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        """Append text to the current line, which belongs to the outermost box it has text in."""
        element = self._open[-1]
        if element.is_unread:
            return
        if (self._holder is None or element.box < self._holder.box) and data.strip():
            self._holder = element
        self._parts.append(data)
        if self._link_line is not None and not element.heading:
            self._n_link_chars += len(data.strip())
        elif not self._has_words:
            self._has_words = any(map(str.isalpha, data))

    def close(self) -> None:
        super().close()
        self._end_line()
        self._give_up_link()
