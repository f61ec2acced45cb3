"""Split a web page into lines of text with tag counts, using a streaming HTML parser.

Pages are often minified, so a line here means a rendered block rather than a source line.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Container tags divide a page into regions; block tags divide text into blocks.
_CONTAINER_TAGS = set(
    "html body main article section div center td nav aside header footer form".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        """p pre blockquote ul ol li dl dt dd menu table caption thead tbody tfoot tr th figure
    figcaption address details summary dialog fieldset legend hgroup hr""".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
_IGNORED_TAGS = set(
    """title script style noscript template svg canvas iframe object audio video button select
    textarea""".split()
)
# Maps a start tag to (tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# Boilerplate elements are identified by tag, or by a keyword in their role, class or id.
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
_BOILERPLATE_KEYWORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar toolbar
    footer contentinfo copyright sidebar aside complementary widget related recommended teaser
    notice notification cookie cookies consent gdpr alert alertdialog dialog modal popup banner
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    newsletter subscribe subscription signup login search share sharing social byline
    comment comments reply replies respond responses discussion""".split()
)
_ARTICLE_KEYWORDS = {"article", "content", "entry", "post", "story"}
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# HTMLParser raises on character references with thousands of digits, and on some marked sections.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{20})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the line range [`first`, `end`).

    `area` is the nearest enclosing container, and `article` is the nearest enclosing `<article>`.
    Either may be the element itself.
    """

    tag: str
    parent: "Element | None"
    first: int = 0
    end: int = 0
    classes: str = ""
    is_silent: bool = False
    area: "Element | None" = None
    article: "Element | None" = None


@dataclass(slots=True)
class Line:
    """A block of `text` in an `element`. `n_tags` counts all tags since the previous line ended."""

    text: str
    element: Element
    n_tags: int
    n_link_chars: int


class Page(HTMLParser):
    """Parse possibly malformed HTML into `lines` and classify its elements.

    `furniture` lists elements marked as boilerplate, such as menus and ads. `landmarks` lists
    headlines and main content containers.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.furniture: list[Element] = []
        self.landmarks: list[Element] = []
        self._open = self._root = Element("", None)
        self._root.area = self._root
        self._blocks = [self._root]
        self._n_open = Counter()
        self._pieces = []
        self._n_tags = 0
        self._n_link_chars = 0
        self._after_break = False
        self.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<! ["))
        self.close()
        self._end_line()
        while self._open is not self._root:
            self._pop()
        self._root.end = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_implied(tag)
        if not self._open.is_silent and (
            tag in _BLOCK_TAGS or tag == "br" and self._after_break
        ):
            self._end_line()
        self._n_tags += 1
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        attributes = dict(attrs)
        # Skip anchors without an href: they are not links and are often left unclosed.
        if tag not in _VOID_TAGS and (tag != "a" or "href" in attributes):
            self._push(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += tag not in _VOID_TAGS
        while self._n_open[tag]:
            # A misnested inline end tag, such as </em> or </a>, must not close the enclosing block.
            if (
                self._open.tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _IGNORED_TAGS
            ):
                break
            if self._pop().tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open.is_silent:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._n_open["a"]:
                self._n_link_chars += len(data.strip())

    def _close_implied(self, tag: str) -> None:
        block = self._blocks[-1]
        if (
            tag in _BLOCK_TAGS
            and block.tag == "p"
            and block.is_silent == self._open.is_silent
        ):
            self._close(block)
        tags_to_close, boundary_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        element = (
            self._open if any(self._n_open[name] for name in tags_to_close) else None
        )
        while element and element.tag not in boundary_tags:
            if element.tag in tags_to_close:
                return self._close(element)
            element = element.parent

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open
        element = Element(
            tag, parent, len(self.lines), classes=attributes.get("class") or ""
        )
        element.area = element if tag in _CONTAINER_TAGS else parent.area
        element.article = element if tag == "article" else parent.article
        element.is_silent = (
            parent.is_silent or tag in _IGNORED_TAGS or _is_hidden(attributes)
        )
        self._open = element
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append(element)
            if tag in ("h1", "main") or attributes.get("role") == "main":
                self.landmarks.append(element)
            elif self._is_furniture(tag, attributes):
                self.furniture.append(element)

    def _is_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        keywords = {tag} if tag == "header" else set()
        if attributes and tag not in HEADING_TAGS and tag not in ("html", "body"):
            attr_text = " ".join(
                attributes.get(name) or "" for name in ("role", "class", "id")
            )
            keywords.update(word.lower() for word in _WORD_PATTERN.findall(attr_text))
        in_article = (
            self._n_open["article"]
            or self._n_open["main"]
            or keywords & _ARTICLE_KEYWORDS
        )
        is_page_header = "header" in keywords and not in_article
        return (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
        )

    def _close(self, element: Element) -> None:
        while self._pop() is not element:
            continue

    def _pop(self) -> Element:
        element = self._open
        if element.tag in _BLOCK_TAGS:
            if not element.parent.is_silent:
                self._end_line()
            self._blocks.pop()
        element.end, self._open = len(self.lines), element.parent
        self._n_open[element.tag] -= 1
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            n_link_chars = min(self._n_link_chars, len(text))
            self.lines.append(Line(text, self._blocks[-1], self._n_tags, n_link_chars))
            self._n_tags = 0
        self._pieces, self._n_link_chars, self._after_break = [], 0, False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
