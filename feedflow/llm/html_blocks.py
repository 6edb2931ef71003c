"""Parse an HTML page into a flat list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements grouped by how they render: inline, void (no content), or not displayed as text.
_INLINE_ELEMENTS = _name_set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr"""
)
_VOID_ELEMENTS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_ELEMENTS = _name_set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video"""
)

# Maps each start tag to the open elements it implicitly closes.
_IMPLICIT_END_TAGS = {
    "li": _name_set("li p"),
    "dt": _name_set("dd dt p"),
    "dd": _name_set("dd dt p"),
    "td": _name_set("p td th"),
    "th": _name_set("p td th"),
    "tr": _name_set("p td th tr"),
}
_PARAGRAPH = _name_set("p")
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")

# Elements and class, id or role keywords that indicate article content or boilerplate.
_ARTICLE_ELEMENTS = _name_set("article main")
_ARTICLE_KEYWORDS = _name_set("article entry post story")
_BOILERPLATE_ELEMENTS = _name_set("aside dialog footer form header menu nav")
_BOILERPLATE_KEYWORDS = _name_set(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog foot footer
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply respond share side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget"""
)
# Keywords that indicate article content only when the name has no other tokens, e.g. `main-content`.
_CONTENT_KEYWORDS = _name_set("content main")
# Keywords showing that a class describes the page's layout or topic, e.g. `has-sidebar`.
_QUALIFIERS = _name_set("category has layout no tag with without")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """Text that a browser renders as one paragraph, with features from the surrounding markup."""

    text: str
    words: int
    link_density: float
    is_heading: bool
    in_article: bool
    in_margin: bool


class _Element(NamedTuple):
    """An open element and the state it applies to its text, including state inherited from ancestors."""

    tag: str = ""
    unseen: bool = False
    in_link: bool = False
    is_heading: bool = False
    in_article: bool = False
    margins: frozenset[str] = frozenset()


def extract_text_blocks(html: str) -> list[Block]:
    """Return the text blocks of a page in document order, tolerating malformed HTML.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    A single `<br>` counts as whitespace; two in a row end the block.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self.handle_data(" ")
            self._after_break = True
        elif self._is_block(tag):
            self._end_block()
            if tag not in _VOID_ELEMENTS:
                self._close_implied(_IMPLICIT_END_TAGS.get(tag, _PARAGRAPH))
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_ELEMENTS:
            self._open.append(_create_child_element(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (self._open_tags[tag] or tag == "p") and self._is_block(tag):
            self._end_block()
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class would raise an error."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Discard a truncated tag or comment at the end of the page so it is not emitted as text.
        if re.match("<[!/?A-Za-z]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _is_block(self, tag: str) -> bool:
        return not (
            tag in _INLINE_ELEMENTS or tag in _HIDDEN_ELEMENTS or self._open[-1].unseen
        )

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _close_implied(self, tags_to_close: frozenset[str]) -> None:
        """Close the innermost elements that a new block implicitly ends, and any inline elements in them."""
        while any(self._open_tags[tag] for tag in tags_to_close):
            innermost = next(
                element.tag
                for element in reversed(self._open)
                if element.tag not in _INLINE_ELEMENTS
            )
            if innermost not in tags_to_close:
                return
            self.handle_endtag(innermost)

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        words = "".join(text for text, _ in parts).split()
        if words:
            part_sizes = [
                (size, element)
                for text, element in parts
                if (size := len(text.strip()))
            ]
            link_chars = sum(size for size, element in part_sizes if element.in_link)
            link_density = link_chars / sum(size for size, _ in part_sizes)
            _, dominant_element = max(part_sizes, key=lambda part: part[0])
            markup_flags = (
                dominant_element.is_heading,
                dominant_element.in_article,
                bool(dominant_element.margins),
            )
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, *markup_flags)
            )


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    token_sets = (
        _tokenize_attribute_names(attributes)
        if attributes and tag not in ("html", "body")
        else []
    )
    all_tokens = set().union(*token_sets)
    in_article = (
        parent.in_article
        or tag in _ARTICLE_ELEMENTS
        or any(
            tokens & _ARTICLE_KEYWORDS or tokens <= _CONTENT_KEYWORDS
            for tokens in token_sets
        )
    )
    boilerplate_hints = parent.margins
    if "main" in (tag, attributes.get("role")):
        boilerplate_hints = frozenset()
    elif tag == "article":
        # Some frameworks wrap the whole page in a single form.
        boilerplate_hints -= {"form"}
    own_hints = (all_tokens & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_ELEMENTS)
    # A header inside an article contains the headline, so it is not boilerplate.
    boilerplate_hints |= own_hints - {"header"} if in_article else own_hints

    hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style") or ""
    )
    return _Element(
        tag,
        unseen=parent.unseen or tag in _HIDDEN_ELEMENTS or bool(hidden),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        is_heading=tag in _HEADINGS or (parent.is_heading and tag in _INLINE_ELEMENTS),
        in_article=in_article,
        margins=boilerplate_hints,
    )


def _tokenize_attribute_names(attributes: dict[str, str | None]) -> list[set[str]]:
    """Return the lowercase tokens of each class, id and role, skipping names that contain a qualifier."""
    names = " ".join(
        attributes.get(attr) or "" for attr in ("class", "id", "role")
    ).split()
    token_sets = (
        {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)} for name in names
    )
    return [
        tokens for tokens in token_sets if tokens and tokens.isdisjoint(_QUALIFIERS)
    ]
