"""Lenient HTML parser that extracts a page's element tree and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape
from itertools import batched

from xxhash import xxh3_64_intdigest

# Tags that contain prose, all tags that start a new text block, and tags treated as void (no content).
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup
    main menu nav ol section summary table tbody tfoot thead ul""".split()
)
VOID_TAGS = frozenset(
    "html head body area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and role, class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select noscript template svg canvas audio video object".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination footer contentinfo sidebar
    complementary widget related share social notice alert cookie cookies consent newsletter subscribe
    popup modal dialog ad ads advert adverts advertisement banner promo sponsor sponsored comment comments
    """.split()
)
HEADER_WORDS = frozenset(["header", "masthead"])
ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])

# Class names that indicate main content. Alongside one, a class like "sidebar-right" only describes the layout.
CONTENT_NAMES = ARTICLE_WORDS | {"content", "main", "body", "text"}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
         | (script|style|title|textarea|iframe)(?=[\s/>]) (.*?) (?:</\1(?=[\s/>])[^>]*+>?|\Z)
         | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
         | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes describe a layout or topic rather than the element's role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
# Used to truncate numeric character references: eight digits already exceed the Unicode range,
# and ``unescape`` raises on references with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate, based on its own markup."""

    NONE = 0
    HINT = 1
    NAMED = 2
    CERTAIN = 3


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``key`` is a hash of its subtree's tags and text, or None if the subtree has no text."""

    tag: str
    parent: Element | None
    in_main: bool = False
    in_article: bool = False
    in_link: bool = False
    in_headline: bool = False
    suspicion: BoilerplateLevel = BoilerplateLevel.NONE
    wraps_main: bool = False
    key: int | None = None
    content: list[str] = field(default_factory=list)


def _attribute_tokens(value: str) -> set[str]:
    return set(_MODIFIER_CLASS.sub("", value.strip("\"'")).split())


def _boilerplate_level(
    tag: str, attrs: dict[str, str], parent: Element
) -> BoilerplateLevel:
    """Classify an element by its tag and attributes. Exact keyword matches rank higher than partial matches."""
    if (
        tag in BOILERPLATE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        return BoilerplateLevel.CERTAIN
    names = _attribute_tokens(attrs.get("role", "")) | _attribute_tokens(
        attrs.get("class", "")
    )
    ids = _attribute_tokens(attrs.get("id", ""))
    # Heading and section ids are usually slugs of the title, so they describe the topic rather than the role.
    if tag not in PROSE_TAGS:
        names |= (
            ids & BOILERPLATE_WORDS if tag == "section" or parent.in_article else ids
        )
    words = set(re.findall("[a-z0-9]+", " ".join(names)))
    is_header = (tag == "header" or words & HEADER_WORDS) and not words & ARTICLE_WORDS
    if names & BOILERPLATE_WORDS or (
        is_header and not parent.in_main and not parent.in_article
    ):
        return BoilerplateLevel.NAMED
    return BoilerplateLevel(
        tag == "form" or bool(words & BOILERPLATE_WORDS and not names & CONTENT_NAMES)
    )


class Outline:
    """A parsed page: its ``title``, ``elements`` in document order, and ``blocks`` of (element, text) runs."""

    def __init__(self, html: str | None):
        self.title = ""
        self.elements = [Element("", None)]
        self.blocks: list[list[tuple[Element, str]]] = [[]]
        self._current = self.elements[0]
        self._open = Counter()
        self._has_headline = False

        leading_text, *tokens = _MARKUP.split((html or "").removeprefix("\N{BOM}"))
        self._text(leading_text)
        for raw_tag, raw_content, tag, attributes, text in batched(tokens, 5):
            if tag:
                self._tag(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or raw_content
            if text:
                self._text(text)
        while self._current.parent:
            self._close_current()

    def _text(self, text: str) -> None:
        text = unescape(
            _LONG_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
        )
        self.blocks[-1].append((self._current, text))
        if trimmed := text.strip():
            self._current.content.append(trimmed)

    def _tag(self, tag: str, attributes: str) -> None:
        name = tag.removeprefix("/")
        if self.blocks[-1] and (name in BLOCK_TAGS or name in ("br", "hr")):
            self.blocks.append([])
        if tag != name:
            self._close(name)
        elif name in BLOCK_TAGS:
            self._close("p")
            while self._current.tag in IMPLIED_END_TAGS.get(name, ()):
                self._close_current()
            self._start(name, attributes)
        elif name == "a" or not (name in VOID_TAGS or attributes.endswith("/")):
            self._start(name, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        parent = self._current
        attrs = dict(_ATTRIBUTE.findall(attributes.lower()))
        is_main = tag == "main" or "main" in attrs.get("role", "")
        boilerplate_level = (
            BoilerplateLevel.NONE if is_main else _boilerplate_level(tag, attrs, parent)
        )
        # Omit inline formatting elements so that their often misnested end tags cannot corrupt the tree.
        if not (
            tag in BLOCK_TAGS or tag == "a" or boilerplate_level or self._open[tag]
        ):
            return

        # Ancestors of the main content are not boilerplate, regardless of their class or id.
        if is_main or (tag == "h1" and parent.in_article and not self._has_headline):
            self._has_headline = tag == "h1"
            ancestor = parent
            while ancestor and not ancestor.wraps_main:
                ancestor.wraps_main = True
                if ancestor.tag not in ("nav", "aside", "footer"):
                    ancestor.suspicion = BoilerplateLevel.NONE
                ancestor = ancestor.parent
        self._current = Element(
            tag,
            parent,
            in_main=parent.in_main or is_main,
            in_article=parent.in_article or tag == "article",
            in_link=parent.in_link or tag == "a",
            in_headline=parent.in_headline or tag == "h1",
            suspicion=boilerplate_level,
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            self._close_current()

    def _close_current(self) -> None:
        element = self._current
        if element.content:
            subtree = "\n".join(
                [element.tag, str(element.in_article), *element.content]
            )
            element.key = xxh3_64_intdigest(subtree) >> 1
            element.parent.content.append(str(element.key))
        self._open[element.tag] -= 1
        self._current = element.parent
