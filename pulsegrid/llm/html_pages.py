"""Parse a web page into elements and text blocks, the tokens used for template inference."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum

import xxhash

# HTML tags grouped by their function in a page.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q"
    " rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param picture source track wbr".split()
)
BREAK_TAGS = frozenset("br hr".split())
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe label menu nav noscript object select"
    " svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
# Keywords in CSS classes and ids, grouped by the kind of element they indicate.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies share sharing sidebar signup social sponsor subscribe widget".split()
)
ARTICLE_WORDS = frozenset("article articles entry post posts stories story".split())
LAYOUT_WORDS = ARTICLE_WORDS | frozenset(
    "area bar block body bottom box button buttons container content form icons inline inner item"
    " left link links list main media page panel primary right secondary section site text thread"
    " tools top wrap wrapper".split()
)
# Names with these prefixes describe an element's contents or topic rather than its type.
MODIFIER_WORDS = frozenset("category has is no tag with without".split())
# Open elements that each start tag implicitly closes. Other start tags only close <p>.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LETTERS_PATTERN = re.compile(r"[a-z]+")
# Truncate long numeric character references: eight digits already exceed the Unicode range, and
# Python rejects integer strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BoilerplateSignal(IntEnum):
    """How strongly an element's own tag and attributes indicate boilerplate rather than content."""

    NONE = 0
    HINTED = 1
    NAMED = 2
    DECLARED = 3


# Per-signal multiplier for the confidence that an element contains the article.
CONTENT_WEIGHTS = {
    BoilerplateSignal.NONE: 1,
    BoilerplateSignal.HINTED: 0.5,
    BoilerplateSignal.NAMED: 0.02,
    BoilerplateSignal.DECLARED: 0,
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``token`` is a hash of its DOM path and identifies its role.

    ``trust`` is the product of the `CONTENT_WEIGHTS` for its own boilerplate signal (``mark``) and
    those of its ancestors.
    """

    tag: str
    label: str
    parent: "Element | None"
    token: int
    mark: BoilerplateSignal
    trust: float
    article: "Element | None"
    first_block: int
    end_block: int = 0
    has_children: bool = False
    slot: "Element | None" = None


@dataclass(slots=True)
class Block:
    """The text between block-level tags. ``token`` is a hash of its DOM path and text."""

    element: Element
    text: str
    link_chars: int
    token: int


class Page:
    """A page's ``elements`` and ``blocks`` in document order. Malformed HTML is parsed leniently.

    An element's ``slot`` is the container its text is assigned to: the element itself or, for a
    paragraph, its parent's slot.
    """

    def __init__(self, markup: str):
        root = Element("", "", None, 0, BoilerplateSignal.NONE, 1, None, 0)
        self.elements, self.blocks = [root], []
        self._open, self._n_open = root, Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._muted_by = None
        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if position < match.start():
                self._add_text(markup[position : match.start()])
            position = match.end()
            if match[3]:
                self._add_tag(match[3].lower(), bool(match[2]), match[4])
        self._add_text(markup[position:])
        self._end_block()
        while self._open:
            self._close()
        self._settle_slots()

    def _add_text(self, text: str) -> None:
        if not self._muted_by:
            self._pieces.append(
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            )
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in IGNORED_TAGS:
            return
        if tag in INLINE_TAGS:
            if tag == "a":
                self._in_link = not is_end_tag and "href" in attributes.lower()
            if is_end_tag and tag == self._muted_by:
                self._muted_by = None
            elif (
                not (is_end_tag or self._muted_by)
                and _classify_tag(tag, attributes)[1] is BoilerplateSignal.DECLARED
            ):
                self._muted_by = tag
            return
        self._end_block()
        if is_end_tag and self._n_open[tag]:
            while self._close() != tag:
                pass
        elif not is_end_tag and tag not in BREAK_TAGS and not attributes.endswith("/"):
            while self._open.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
            self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        parent = self._open
        label, signal = _classify_tag(tag, attributes, parent.article is not None)
        token = _hash(parent.token, f"<{tag} {label}>")
        weight = parent.trust * CONTENT_WEIGHTS[signal]
        element = Element(
            tag, label, parent, token, signal, weight, parent.article, len(self.blocks)
        )
        if tag in ("article", "main"):
            element.article = element
        parent.has_children, self._open = True, element
        self._n_open[tag] += 1
        self.elements.append(element)

    def _close(self) -> str:
        element, self._open = self._open, self._open.parent
        element.end_block, self._in_link = len(self.blocks), False
        self._n_open[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(self._open, text, link_chars, _hash(self._open.token, text))
            )
        self._pieces, self._link_chars, self._muted_by = [], 0, None

    def _settle_slots(self) -> None:
        self.elements[0].slot = self.elements[0]
        for element in self.elements[1:]:
            is_plain_div = (
                element.tag == "div" and not element.label and not element.has_children
            )
            is_paragraph = is_plain_div or element.tag in PARAGRAPH_TAGS
            element.slot = element.parent.slot if is_paragraph else element


def _classify_tag(
    tag: str, attributes: str, in_article: bool = False
) -> tuple[str, BoilerplateSignal]:
    """Return a tag's label (its first class, id or role, without digits) and boilerplate signal."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Ignore heading and paragraph ids, which are usually anchors generated from their text.
    name_attrs = ("class", "role") if tag in PARAGRAPH_TAGS else ("class", "id", "role")
    names = [
        _LETTERS_PATTERN.findall(name)
        for key in name_attrs
        for name in values.get(key, "").split()
    ]
    label = "-".join(names[0]) if names else ""
    # Inside an article, <header> contains the headline rather than the site header.
    is_boilerplate = tag in BOILERPLATE_TAGS and not (tag == "header" and in_article)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if is_boilerplate or is_hidden or values.get("role") in BOILERPLATE_ROLES:
        return label, BoilerplateSignal.DECLARED
    # Some sites wrap the entire page in a <form>, so the tag alone is not conclusive.
    if tag == "form":
        return label, BoilerplateSignal.NAMED
    return label, max(
        (_classify_name(words, tag, in_article) for words in names),
        default=BoilerplateSignal.NONE,
    )


def _classify_name(words: list[str], tag: str, in_article: bool) -> BoilerplateSignal:
    """Classify a class, id or role, e.g. ``related-posts`` as NAMED, ``related-work`` as HINTED."""
    keywords = BOILERPLATE_WORDS.intersection(words)
    if in_article or ARTICLE_WORDS.intersection(words):
        keywords -= {"header"}
    if not keywords or words[0] in MODIFIER_WORDS:
        return BoilerplateSignal.NONE
    is_advert = tag == "div" and not ADVERT_WORDS.isdisjoint(words)
    return (
        BoilerplateSignal.NAMED
        if is_advert or (keywords | LAYOUT_WORDS).issuperset(words)
        else BoilerplateSignal.HINTED
    )


def _hash(seed: int, text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
