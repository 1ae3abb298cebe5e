"""Parse HTML pages into trees of block elements, with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

TEXT_TAG = "#text"

# HTML block elements, grouped by semantic role.
TAG_GROUPS = (
    TEXT_TAG,
    "#page",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "blockquote pre figure figcaption caption details summary",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th",
    "div section center hgroup",
    "article",
    "main",
    "header",
    "nav menu footer aside address dialog",
    "form fieldset legend",
)
TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(TAG_GROUPS) for tag in tags.split()
}

# Keywords in a class, id or role attribute that suggest boilerplate, a header, or main content.
HINTS = (
    "ad ads adsbygoogle advert adverts advertisement banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright discussion foot footer gdpr legal login masthead menu modal"
    " nav navbar navigation newsletter notice pager pagination popup promo recommended related"
    " replies reply responses search share sharing side sidebar signup social sponsor sponsored"
    " subscribe tags toolbar topbar widget complementary contentinfo alert",
    "head header top",
    "article body content entry main post story text",
)
_WORD_TO_HINT = {
    word: hint for hint, words in enumerate(HINTS) for word in words.split()
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = {"input", "button", "select", "textarea"}
_NON_TEXT_TAGS = {
    "button",
    "select",
    "template",
    "svg",
    "object",
    "video",
    "audio",
    "canvas",
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Open elements implicitly closed by each start tag. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Forest(NamedTuple):
    """The nodes of multiple pages in document order, stored as one array per property.

    Attributes:
        parent: Index of the parent node, or -1 for a page root.
        hints: Bitmask of the ``HINTS`` categories found in the node's class, id and role.
        style: An id shared by the nodes of a page that have the same tag and class.
        texts: The text of each leaf, or an empty string for an element.
    """

    parent: np.ndarray
    depth: np.ndarray
    group: np.ndarray
    hints: np.ndarray
    style: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray
    texts: list[str]

    def pages(self) -> np.ndarray:
        return np.cumsum(self.parent < 0) - 1

    def levels(self) -> list[np.ndarray]:
        """Return the node indices at each depth, starting from the page roots."""
        by_depth = np.argsort(self.depth, kind="stable")
        return np.split(by_depth, np.cumsum(np.bincount(self.depth))[:-1])

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.int64)
        for nodes in self.levels()[:0:-1]:
            np.add.at(sums, self.parent[nodes], sums[nodes])
        return sums

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(np.int64)
        for nodes in self.levels()[1:]:
            sums[nodes] += sums[self.parent[nodes]]
        return sums


def parse_pages(pages: Iterable[str | None]) -> Forest:
    """Parse possibly malformed HTML, skipping script, style, form control and hidden text."""
    parser = _OutlineParser()
    for html in pages:
        parser.read_page(html or "")
    *numeric_fields, texts = zip(*parser.nodes, strict=True)
    controls = np.bincount(np.array(parser.controls, int), minlength=len(texts))
    return Forest(*map(np.array, numeric_fields), controls, list(texts))


class _OutlineParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = (
        "script",
        "style",
        "title",
        "textarea",
        "iframe",
        "noscript",
    )

    def __init__(self) -> None:
        super().__init__()
        self.nodes: list[tuple] = []
        self.controls: list[int] = []

    def read_page(self, html: str) -> None:
        self.reset()
        # Stack of open elements. Each entry holds the tag, the nearest block's node index, in-link
        # and hidden flags, and the hints of the inline elements within that block.
        self._open = [("#page", len(self.nodes), False, False, 0)]
        self._open_tags, self._styles = Counter(), {}
        self._parts, self._link_chars, self._hints, self._after_break = [], 0, -1, False
        self.nodes.append((-1, 0, TAG_TO_GROUP["#page"], 0, 0, 0, ""))
        # HTMLParser rejects overlong character references and marked sections (comments to browsers).
        self.feed(_OVERLONG_CHAR_REF.sub("&#0", html).replace("<![", "<! ["))
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in TAG_TO_GROUP or tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        if tag in TAG_TO_GROUP:
            self.handle_endtag("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1][0])
        elif tag == self._open[-1][0] == "a":
            self.handle_endtag("a")
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

        _, node, in_link, is_hidden, inline_hints = self._open[-1]
        if tag in _CONTROL_TAGS:
            self.controls.append(node)
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        attributes, hints = dict(attrs), 0
        if attributes:
            names = f"{attributes.get('class')} {attributes.get('id')} {attributes.get('role')}"
            categories = {
                _WORD_TO_HINT.get(part.lower()) for part in _NAME_PART.findall(names)
            }
            hints = sum(1 << category for category in categories - {None})
            in_link |= tag == "a" and "href" in attributes
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        is_hidden |= tag in _NON_TEXT_TAGS or tag in self.CDATA_CONTENT_ELEMENTS
        if tag in TAG_TO_GROUP:
            style = self._styles.setdefault(
                (tag, attributes.get("class")), len(self._styles) + 1
            )
            self.nodes.append(
                (node, self.nodes[node][1] + 1, TAG_TO_GROUP[tag], hints, style, 0, "")
            )
            self._open.append((tag, len(self.nodes) - 1, in_link, is_hidden, 0))
        else:
            self._open.append((tag, node, in_link, is_hidden, inline_hints | hints))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags.get(tag):
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][0] in TAG_TO_GROUP:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        _, _, in_link, is_hidden, inline_hints = self._open[-1]
        if is_hidden:
            return
        self._parts.append(data)
        if not data.isspace():
            self._link_chars += in_link * len(data.strip())
            self._hints &= inline_hints
            self._after_break = False

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            parent = self._open[-1][1]
            link_chars = min(self._link_chars, len(text))
            depth = self.nodes[parent][1] + 1
            self.nodes.append(
                (
                    parent,
                    depth,
                    TAG_TO_GROUP[TEXT_TAG],
                    self._hints,
                    0,
                    link_chars,
                    text,
                )
            )
        self._parts, self._link_chars, self._hints = [], 0, -1
