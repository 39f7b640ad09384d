"""A lenient HTML parser. Like a browser, it accepts any input and implicitly closes unclosed tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Tag categories from the HTML standard: block-level elements, void elements and implied end tags.
PROSE_TAGS = set(
    "blockquote caption dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside body br center details dialog div fieldset figcaption figure footer form header hgroup hr"
    " html legend main menu nav option search section summary".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_TOKEN_PATTERN = re.compile(
    r"([^<]+)|<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
    rf"|<(iframe|noscript|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\2(?=[\s/>])[^>]*>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?|(<)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose text is ``page.pieces[first:end]``. Blocks with text have a ``digest`` of their subtree."""

    tag: str
    attributes: str
    parent: "Element | None"
    first: int
    end: int = 0
    digest: int | None = None
    content: list[str] = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        return self.first <= other.first and other.end <= self.end


class Page:
    """A parsed page, with its ``elements`` in document order (root first) and its decoded text in ``pieces``.

    A space is inserted at each block boundary. Scripts, styles, comments and the title are dropped. Digests
    cover tags and text but ignore attributes and whitespace, which vary between pages with the same menu.
    """

    def __init__(self, html: str | None):
        self.pieces: list[str] = []
        self.elements = [Element("", "", None, 0)]
        self._open, self._blocks, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        for text, _, is_end_tag, tag, attributes, literal_lt in _TOKEN_PATTERN.findall(
            (html or "").removeprefix("\ufeff")
        ):
            if tag:
                (
                    self._end(tag.lower())
                    if is_end_tag
                    else self._start(tag.lower(), attributes)
                )
            elif text or literal_lt:
                self.pieces.append(_decode_entities(text or literal_lt))
                self._blocks[-1].content.append(self.pieces[-1])
        while len(self._open) > 1:
            self._close()
        self.elements[0].end = len(self.pieces)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if tag != "br" and self._open_tags["p"]:
                self._end("p")
            while self._blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self.pieces.append(" ")
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            return
        element = Element(tag, attributes, self._open[-1], len(self.pieces))
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append(element)

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.pieces.append(" ")

    def _close(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self.pieces)
        if element is self._blocks[-1]:
            self._blocks.pop()
            self.pieces.append(" ")
            if words := "".join(element.content).split():
                element.digest = (
                    xxhash.xxh3_64_intdigest(" ".join([element.tag, *words]).encode())
                    >> 1
                )
                self._blocks[-1].content.append(f" {element.digest} ")
        return element


def _decode_entities(text: str) -> str:
    """Decode HTML character references, first truncating numbers too long for a code point or for ``int``."""
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )
