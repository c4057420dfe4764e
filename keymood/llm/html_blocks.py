"""Parse HTML into blocks of visible text, each with its tag path."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Standard HTML elements by category: prose structure, page layout, void elements (no end tag), and elements whose
# content is not rendered as page text.
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote address hgroup ul ol li dl dt dd figure figcaption details summary "
    "table caption thead tbody tfoot tr td th".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main nav aside header footer menu form fieldset center dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video select textarea button".split()
)

# Maps a start tag to the open elements it implicitly closes, in addition to paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+\b")


@dataclass(eq=False, repr=False)
class TagPath:
    """A path of block-level tags from the root.

    Elements with the same tag, `names` (id, class and role) and parent path share an instance. Unnamed `div` and `td`
    elements are keyed by position instead, because on a page without classes nothing else separates the columns.
    """

    tag: str
    names: str
    parent: TagPath | None
    elements: int = 0
    children: dict[tuple[str, str | int], TagPath] = field(default_factory=dict)


@dataclass
class Block:
    """The text between two block boundaries. `linked` is the number of characters inside links."""

    path: TagPath
    text: str
    linked: int


@dataclass
class _Element:
    tag: str
    path: TagPath
    is_hidden: bool = False
    is_link: bool = False


def parse_page(html: str) -> tuple[str, list[Block], list[TagPath]]:
    """Return the page title, text blocks in document order, and tag paths (parents first). Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return " ".join("".join(parser.title).split()), parser.blocks, parser.paths


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title: list[str] = []
        self.blocks: list[Block] = []
        self.paths = [TagPath("body", "", None, elements=1)]
        self._open = [_Element("body", self.paths[0])]
        self._open_tags = Counter()
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        path = (
            self._start_block(tag, attributes)
            if tag in PROSE_TAGS or tag in _LAYOUT_TAGS
            else self._open[-1].path
        )
        parent = self._open[-1]
        is_hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self._open.append(
            _Element(
                tag,
                path,
                parent.is_hidden or is_hidden,
                parent.is_link or "href" in attributes,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].path is not self._open[-2].path:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title" and not self._open[-2].is_hidden:
            self.title.append(data)
        elif not element.is_hidden:
            self._parts.append(data)
            self._linked += len(data.strip()) if element.is_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may reject it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._parts and not self._open[-1].is_hidden:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._open[-1].path, text, min(self._linked, len(text)))
                )
            self._parts, self._linked = [], 0

    def _start_block(self, tag: str, attributes: dict[str, str]) -> TagPath:
        """Flush the buffered text, close elements implicitly closed by `tag`, and return the new element's path."""
        if self._open[-1].is_hidden and self._open[-1].tag not in PROSE_TAGS:
            return self._open[-1].path
        self.end_block()
        while (
            (open_tag := self._open[-1].path.tag) == "p"
            or open_tag in HEADINGS
            or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self.handle_endtag(open_tag)
        parent = self._open[-1].path
        names = _NUMERIC_SUFFIX_PATTERN.sub(
            "",
            " ".join(
                attributes[name]
                for name in ("id", "class", "role")
                if name in attributes
            ),
        )
        child_key = tag, (
            len(parent.children) if tag in ("div", "td") and not names else names
        )
        if child_key not in parent.children:
            self.paths.append(
                parent.children.setdefault(child_key, TagPath(tag, names, parent))
            )
        path = parent.children[child_key]
        path.elements += 1
        return path
