"""Parse an HTML page into a tree of hashed blocks in linear time, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from html import unescape

import xxhash

# Elements that start a new block of text. All others are inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup
    main menu nav ol search section summary table tbody tfoot thead tr ul""".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICIT_CLOSE_RULES = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form header menu nav object search select
    svg template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner comment complementary contentinfo dialog form menu menubar
    navigation search toolbar""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)

# Unterminated markup matches to the end of the page, so the regex never backtracks.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | [!?][^>]*+>?
            | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>
              .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
          )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as "has-sidebar" or "category-social" describe an element's content, not its role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Role(Enum):
    """An element's role, inferred from its tag and attributes. ``FURNITURE`` is boilerplate."""

    PLAIN = auto()
    FURNITURE = auto()
    ARTICLE = auto()
    MAIN = auto()


@dataclass(eq=False)
class Element:
    """A block element or inline boilerplate element. Its text is the page's ``runs[start:end]``."""

    tag: str
    attributes: str
    role: Role
    parent: "Element | None"
    start: int
    end: int = 0
    subtree_hash: int | None = None
    own_chars: int = 0
    own_link_chars: int = 0
    own_links: int = 0
    content: list[str] = field(default_factory=list)


class Page:
    """A parsed page, with text ``runs`` in document order and ``elements`` in pre-order.

    Subtree hashes cover tags and text but ignore attributes and whitespace, so a menu has the same
    hash regardless of which entry is highlighted. Subtrees without text have no hash.
    """

    def __init__(self, html: str) -> None:
        self.runs: list[str] = []
        self.elements = [Element("", "", Role.PLAIN, None, 0)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._in_link = False

        parts = _MARKUP.split(html)
        self._add_text(parts[0].removeprefix("\ufeff"))
        for tag, attributes, text in zip(
            parts[2::4], parts[3::4], parts[4::4], strict=True
        ):
            if tag and tag[0] == "/":
                self._end_tag(tag[1:].lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._current:
            self._close()

    def subtree_hashes(self) -> list[int]:
        """Return the hash of every subtree that contains text, starting with the root."""
        return [
            elem.subtree_hash for elem in self.elements if elem.subtree_hash is not None
        ]

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate long numeric entities to stay within Python's digit limit for parsing ints.
            text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        self.runs.append(text)
        if non_whitespace := "".join(text.split()):
            self._current.content.append(non_whitespace)
            self._current.own_chars += len(non_whitespace)
            if self._in_link:
                self._current.own_link_chars += len(non_whitespace)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if self._open["p"]:
                self._end_tag("p")
            while self._current.tag in _IMPLICIT_CLOSE_RULES.get(tag, ()):
                self._close()
            self.runs.append(" ")
            self._begin(tag, attributes, _infer_role(tag, attributes))
        elif tag in ("br", "hr"):
            self.runs.append(" ")
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            if tag == "a" and "href" in attributes.lower():
                self._in_link = True
                self._current.own_links += 1
            # Ignore roles inside <pre>, where syntax highlighting uses classes such as "comment".
            role = Role.PLAIN if self._open["pre"] else _infer_role(tag, attributes)
            if (role is not Role.PLAIN or self._open[tag]) and not attributes.endswith(
                "/"
            ):
                self._begin(tag, attributes, role)

    def _end_tag(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._open[tag]:
            while self._close() != tag:
                continue
        elif tag in ("p", "br"):
            self.runs.append(" ")

    def _begin(self, tag: str, attributes: str, role: Role) -> None:
        self._current = Element(tag, attributes, role, self._current, len(self.runs))
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self) -> str:
        element, self._current = self._current, self._current.parent
        element.end = len(self.runs)
        self._open[element.tag] -= 1
        if element.content:
            serialized = f"<{element.tag}>{''.join(element.content)}".encode()
            element.subtree_hash = xxhash.xxh3_64_intdigest(serialized) >> 1
            if element.parent:
                element.parent.content.append(f"<{element.subtree_hash}>")
        if element.tag in _BLOCK_TAGS:
            self.runs.append(" ")
        return element.tag


def _infer_role(tag: str, attributes: str) -> Role:
    if tag in _BOILERPLATE_TAGS:
        return Role.FURNITURE
    if attributes:
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        aria_role = attrs.get("role", "").lower()
        class_and_id = _DESCRIPTIVE_NAME.sub(
            "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
        )
        words = _NAME_WORD.findall(class_and_id)
        if "main" in (tag, aria_role):
            return Role.MAIN
        if (
            aria_role in _BOILERPLATE_ROLES
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _INVISIBLE.search(attrs.get("style", ""))
            or (
                tag not in HEADINGS
                and not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
            )
        ):
            return Role.FURNITURE
        if aria_role == "article":
            return Role.ARTICLE
    if tag == "article":
        return Role.ARTICLE
    return Role.MAIN if tag == "main" else Role.PLAIN
