"""Parse an HTML page into text lines annotated with markup metadata."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# How strongly the markup indicates that a line is main content, from weakest to strongest.
UNMARKED, NAMED, MAIN, ARTICLE = range(4)

# Void elements (no end tag), elements with no visible text, form controls and boilerplate.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "script style title noscript template svg iframe object canvas audio video".split()
)
_CONTROL_TAGS = set("button select textarea label".split())
_BOILERPLATE_TAGS = set("nav aside footer form menu dialog".split())
# Block elements start a new line; prose elements are the subset that contains body text.
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre caption figcaption".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "html body main article section header hgroup div center address figure details summary "
        "fieldset ul ol dl table thead tbody tfoot tr br hr".split()
    )
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tokens in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_NAMES = set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "masthead banner footer contentinfo copyright sidebar aside complementary widget related "
    "recommended share sharing social newsletter subscribe signup login search cookie cookies "
    "consent gdpr notice alert dialog modal popup ad ads advert adverts advertisement advertising "
    "adsbygoogle sponsor sponsored promo comment comments replies disqus".split()
)
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,}")
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """A block's text, ``marking`` and tag, with its ``article`` and ``container`` element IDs."""

    text: str
    marking: int
    article: int
    tag: str
    container: int

    @property
    def is_prose(self) -> bool:
        return self.tag in _PROSE_TAGS


def extract_page_lines(html: str) -> list[Line]:
    """Extract a page's visible lines, excluding those its markup identifies as boilerplate.

    If boilerplate appears to enclose the article, e.g. an unclosed menu or a form wrapping the
    whole page, the page is parsed again with the article taking precedence.
    """
    parser = _LineParser(html, article_wins=False)
    if parser.buried_article and not parser.free_article and not parser.lines:
        parser = _LineParser(html, article_wins=True)
    return parser.lines


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    is_furniture: bool = False
    in_link: bool = False
    marking: int = UNMARKED
    article: int = 0
    container: int = 0
    owns_headers: bool = False


class _LineParser(HTMLParser):
    def __init__(self, html: str, article_wins: bool):
        super().__init__()
        self.lines = []
        self.buried_article = False
        self.free_article = False
        self._article_wins = article_wins
        self._elements = 0
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces, self._unlinked_words = [], False
        self.feed(_OVERSIZED_CHARREF_PATTERN.sub("&#0", html))
        # On close, HTMLParser would emit a truncated tag or comment as text, and do so very slowly.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        self._end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
                self.handle_endtag(self._open[-1].block)
        if tag not in _VOID_TAGS:
            self._open.append(self._child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_furniture:
            self._pieces.append(data)
            self._unlinked_words |= not element.in_link and any(map(str.isalnum, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # HTMLParser raises on unknown marked sections; treat them as comments, as browsers do.
        return self.parse_bogus_comment(i, report)

    def _child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        tokens = (
            _tokenize_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        marking = _classify_element(tag, attributes, tokens)
        owns_headers = (
            parent.owns_headers or marking >= MAIN or bool(tokens & _ARTICLE_NAMES)
        )
        is_page_header = (tag == "header" or "header" in tokens) and not owns_headers
        is_boilerplate = (
            tag in _INVISIBLE_TAGS
            or tag in _CONTROL_TAGS
            or tag in _BOILERPLATE_TAGS
            or is_page_header
            or marking != MAIN
            and not tokens.isdisjoint(_BOILERPLATE_NAMES)
            or _is_hidden(attributes)
        )
        if marking >= MAIN and not is_boilerplate:
            self.buried_article |= parent.is_furniture
            self.free_article |= not parent.is_furniture
        is_boilerplate |= parent.is_furniture and not (
            marking >= MAIN and self._article_wins
        )
        self._elements += 1
        return _Element(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            is_boilerplate,
            tag == "a" and "href" in attributes or parent.in_link,
            max(marking, parent.marking),
            parent.article or (self._elements if marking == ARTICLE else 0),
            (
                self._elements
                if tag in _BLOCK_TAGS and tag not in _PROSE_TAGS
                else parent.container
            ),
            owns_headers,
        )

    def _end_line(self) -> None:
        if not self._pieces:
            return
        element = self._open[-1]
        text = " ".join("".join(self._pieces).split())
        is_article_prose = element.marking == ARTICLE and element.block in _PROSE_TAGS
        is_menu = not (self._unlinked_words or is_article_prose) and any(
            map(str.isalnum, text)
        )
        if text and not is_menu:
            line = Line(
                text, element.marking, element.article, element.block, element.container
            )
            self.lines.append(line)
        self._pieces, self._unlinked_words = [], False


def _tokenize_attributes(attributes: dict[str, str | None]) -> set[str]:
    attr_text = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", attr_text))
    }


def _classify_element(
    tag: str, attributes: dict[str, str | None], tokens: set[str]
) -> int:
    if tag == "article":
        return ARTICLE
    if tag == "main" or attributes.get("role") == "main":
        return MAIN
    is_content = attributes.get("itemprop") == "articleBody" or not tokens.isdisjoint(
        _CONTENT_NAMES
    )
    return NAMED if is_content and tag in _BLOCK_TAGS else UNMARKED


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
