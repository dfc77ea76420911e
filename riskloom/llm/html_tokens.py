"""Tokenize HTML into a sequence of tags and text nodes, each annotated with its structural context."""

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from typing import NamedTuple

# Elements grouped by how browsers render them.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark picture q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)

# Boilerplate markers: tags, ARIA roles, and keywords in class names and ids.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select textarea".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Boilerplate markers that some sites wrap all their content in. The fallback parse ignores them in this order.
_WRAPPER_MARKERS = ("form", "widget", "sidebar")
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_START_TAGS = _ARTICLE_TAGS | {"h1"}
_MIN_ARTICLE_FRACTION = 0.1
_ROOT_TAGS = frozenset(("html", "body", "main"))
# A class such as "has-sidebar" describes the layout around the content, not the element itself.
_LAYOUT_NAME = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S+")
# On an article element, a class such as "tag-cookies" is a topic label, not a boilerplate marker.
_TOPIC_NAME = re.compile(r"(?<!\S)(?:tag|category)-\S+")
_NAME_WORD = re.compile(r"[a-z]+")
_UNFINISHED_MARKUP = re.compile(r"<[a-zA-Z/!?]")

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}


class TokenContext(NamedTuple):
    """A token's structural context. ``zone`` is ``page`` (default), ``furniture`` (boilerplate), ``inset`` (boilerplate
    inside an article) or ``outlying`` (other content outside the article, on pages with article markup). ``block`` is
    the tag of the innermost non-inline element."""

    zone: str = "page"
    block: str = "body"
    in_link: bool = False
    in_article: bool = False
    unseen: bool = False


class Token(NamedTuple):
    """Either a start or end ``tag``, or ``text`` with character references decoded."""

    tag: str
    text: str
    context: TokenContext


def tokenize(html: str) -> list[Token]:
    """Return a page's visible tokens in document order, tolerating unclosed and unmatched tags as a browser does.

    If the whole page is classified as boilerplate, reparse it ignoring wrapper markers and use that result if it
    contains an article.
    """
    tokens = _parse_tokens(html)
    if not any(map(_is_content, tokens)):
        fallback_parses = (
            _parse_tokens(html, _WRAPPER_MARKERS[: i + 1])
            for i in range(len(_WRAPPER_MARKERS))
        )
        tokens = next(filter(_has_article, fallback_parses), tokens)
    return _mark_outlying_tokens(tokens)


def _parse_tokens(html: str, ignored_markers: Collection[str] = ()) -> list[Token]:
    parser = _TokenParser(ignored_markers)
    parser.feed(html)
    if not _UNFINISHED_MARKUP.match(parser.rawdata):
        parser.close()
    return parser.tokens


def _is_content(token: Token) -> bool:
    has_non_link_text = bool(token.text.strip()) and not token.context.in_link
    return token.context.zone == "page" and (
        has_non_link_text or token.tag in _ARTICLE_START_TAGS
    )


def _has_article(tokens: list[Token]) -> bool:
    tags = {token.tag for token in tokens if token.context.zone == "page"}
    return "p" in tags and not tags.isdisjoint(_ARTICLE_START_TAGS)


def _mark_outlying_tokens(tokens: list[Token]) -> list[Token]:
    """Mark content outside article elements as ``outlying``.

    Skipped unless articles contain more than ``_MIN_ARTICLE_FRACTION`` of the text, since teasers use that element too.
    """
    char_counts = Counter()
    for token in tokens:
        char_counts[token.context.zone, token.context.in_article] += len(
            token.text.strip()
        )
    if char_counts["page", True] <= _MIN_ARTICLE_FRACTION * (
        char_counts["page", True] + char_counts["page", False]
    ):
        return tokens
    outlying_context = TokenContext(zone="outlying")
    return [
        Token(
            tag,
            text,
            (
                outlying_context
                if context.zone == "page" and not context.in_article
                else context
            ),
        )
        for tag, text, context in tokens
    ]


class _TokenParser(HTMLParser):
    def __init__(self, ignored_markers: Collection[str]):
        super().__init__()
        self.tokens: list[Token] = []
        self._ignored_marks = ignored_markers
        self._open = [("", TokenContext())]
        self._open_counts = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and self._open[-1][1].block == "p"
        ):
            self._close_through("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_through(self._open[-1][0])
        context = _build_child_context(
            self._open[-1][1], tag, dict(attrs), self._ignored_marks
        )
        if tag not in _VOID_TAGS:
            self._open.append((tag, context))
            self._open_counts[tag] += 1
        self._add(tag, "", context)

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag]:
            self._close_through(tag)
        elif tag == "p":
            self._add(tag, "", self._open[-1][1])

    def handle_data(self, data: str) -> None:
        self._add("", data, self._open[-1][1])

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises an error for unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, context = self._open.pop()
            self._open_counts[closed_tag] -= 1
        self._add(tag, "", context)

    def _add(self, tag: str, text: str, context: TokenContext) -> None:
        if not context.unseen:
            self.tokens.append(Token(tag, text, context))


def _build_child_context(
    parent: TokenContext,
    tag: str,
    attributes: dict[str, str | None],
    ignored_markers: Collection[str],
) -> TokenContext:
    zone = parent.zone
    # A header inside an article contains its title, so it is not boilerplate.
    allowed_markers = {"header"} if parent.in_article else ignored_markers
    if zone == "page" and _get_boilerplate_markers(tag, attributes).difference(
        allowed_markers
    ):
        zone = "inset" if parent.in_article else "furniture"
    elif tag == "main":
        zone = "page"
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    return TokenContext(
        zone,
        parent.block if tag in INLINE_TAGS else tag,
        parent.in_link or tag == "a",
        parent.in_article or tag in _ARTICLE_TAGS,
        parent.unseen or is_hidden or tag in _HIDDEN_TAGS,
    )


def _get_boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in _ROOT_TAGS:
        class_and_id = _LAYOUT_NAME.sub(
            "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
        )
        class_and_id = (
            _TOPIC_NAME.sub("", class_and_id) if tag == "article" else class_and_id
        )
        markers |= _BOILERPLATE_NAMES.intersection(
            _NAME_WORD.findall(class_and_id)
        ) | _BOILERPLATE_ROLES & {attributes.get("role")}
    return markers
