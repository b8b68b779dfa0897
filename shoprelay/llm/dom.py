"""Parse HTML, including malformed HTML, into a tree of block elements and visible text nodes."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Each rule maps a node flag to the tags, and the class, id or role keywords, that set it.
_STRUCTURE_RULES = {
    "article": ("article", "articlebody"),
    "main": ("main", "main"),
    "page": ("body", ""),
    "section": ("section", ""),
    "prose": ("", "article blog body content entry post story text"),
    "title": ("h1", "headline title"),
    "heading": ("h1 h2 h3 h4 h5 h6", ""),
    "paragraph": ("p", ""),
    "list": ("dd dl dt li ol ul", ""),
    "table": ("caption table tbody td tfoot th thead tr", ""),
    "display": ("blockquote figcaption figure pre", ""),
}
BOILERPLATE_RULES = {
    "menu": (
        "nav",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar topnav",
    ),
    "header": ("header", "header logo masthead topbar"),
    "footer": ("footer", "colophon contentinfo copyright foot footer legal"),
    "sidebar": (
        "aside",
        "aside complementary popular recommended related share side sidebar social trending widget",
    ),
    "notice": (
        "dialog",
        "alert banner consent cookie cookies dialog gdpr modal notice popup",
    ),
    "advert": (
        "",
        "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored",
    ),
    "form": ("form", "form login newsletter search signup subscribe"),
    "comments": (
        "",
        "comment comments discussion disqus feedback replies reply respond responses",
    ),
}
# `classed`: the node has a class. `outright`: its tag or an entire name matches a boilerplate rule.
# `first_word`, `later_word` and `in_id` record where in a class or id a boilerplate keyword occurs.
_FORM_FLAGS = (
    "inline",
    "text",
    "classed",
    "outright",
    "first_word",
    "later_word",
    "in_id",
)
NODE_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate([*_STRUCTURE_RULES, *BOILERPLATE_RULES, *_FORM_FLAGS])
}
BOILERPLATE_MASK = sum(NODE_FLAGS[name] for name in BOILERPLATE_RULES)
# Training pages store ground-truth labels in this attribute. The two flags are never model features.
KNOWN_ATTRIBUTE = "data-known"
KNOWN = {"content": 1 << len(NODE_FLAGS), "furniture": 2 << len(NODE_FLAGS)}
# Feature hashing: each word of a name also sets one of these, so crawl-specific names can be learnt.
TOKEN_FLAGS = [4 << len(NODE_FLAGS) + bit for bit in range(16)]

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas noscript object option select svg template video".split()
)
# End-tag patterns for raw text elements, whose content is neither parsed as markup nor displayed.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("iframe", "script", "style", "textarea", "title")
}
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |<[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integers with thousands of digits; ten digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,10})[0-9]*")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _build_flag_lookup(rule_index: int) -> dict[str, int]:
    lookup: dict[str, int] = {}
    for name, rule in (_STRUCTURE_RULES | BOILERPLATE_RULES).items():
        for keyword in rule[rule_index].split():
            lookup[keyword] = lookup.get(keyword, 0) | NODE_FLAGS[name]
    return lookup


_TAG_MARKS, _WORD_MARKS = _build_flag_lookup(0), _build_flag_lookup(1)
_TAG_MARKS |= {
    tag: _TAG_MARKS[tag] | NODE_FLAGS["outright"]
    for tag, _ in BOILERPLATE_RULES.values()
    if tag
}


@dataclass
class DomForest:
    """The nodes of multiple pages in document order. Node `i`'s subtree spans `[i, end[i])`.

    Text is stored in leaf nodes, including whitespace. Inline elements become nodes only if they
    are flagged as boilerplate.
    """

    parent: list[int] = field(default_factory=list)  # -1 for the root of a page.
    end: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)
    inherited: list[int] = field(
        default_factory=list
    )  # The flags of the node and its ancestors.
    text: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    @classmethod
    def parse(cls, pages: Iterable[str]) -> DomForest:
        """Parse HTML pages into a forest with one root per page."""
        forest = cls()
        for html in pages:
            _DomBuilder(forest).read(html)
        return forest

    def add(self, parent: int, marks: int, text: str = "", link_chars: int = 0) -> int:
        """Append a node with no children yet and return its index."""
        self.parent.append(parent)
        self.end.append(len(self.parent))
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.marks.append(marks)
        self.inherited.append(marks | self.inherited[parent] if parent >= 0 else marks)
        self.text.append(text)
        self.link_chars.append(link_chars)
        return len(self.parent) - 1


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block: int  # Stack index of the innermost block element.
    in_link: bool
    is_unseen: bool


class _DomBuilder:
    """Parses one page into a forest in linear time."""

    def __init__(self, forest: DomForest):
        self._forest = forest
        self._stack = [_OpenElement("", forest.add(-1, 0), 0, False, False)]
        self._places: defaultdict[str, list[int]] = defaultdict(list, {"": [0]})
        self._run: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> None:
        pos = int(html.startswith("\N{BYTE ORDER MARK}"))
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["slash"]:
                self._end(tag)
            elif (
                tag
                and markup["rest"].endswith("/")
                and (tag in _NON_CONTENT_TAGS or tag in _RAW_TEXT_END_PATTERNS)
            ):
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            elif tag:
                self._start(tag, markup["rest"])
        self._add_text(html[pos:])
        self._end_run()
        self._close_from(0)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head"):
            if tag in ("br", "hr") and not self._stack[-1].is_unseen:
                self._run.append(" ")
            return
        flags, is_hidden = _parse_attributes(attributes)
        flags |= _TAG_MARKS.get(tag, 0)
        if tag in _BLOCK_TAGS:
            self._end_run(" ")
            while self._stack[self._stack[-1].block].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(self._stack[-1].block)
        _, node, block_index, in_link, is_invisible = self._stack[-1]
        if tag in _BLOCK_TAGS:
            node = self._forest.add(node, flags)
            block_index = len(self._stack)
        elif flags & BOILERPLATE_MASK:
            self._end_run()
            node = self._forest.add(node, flags | NODE_FLAGS["inline"])
        self._places[tag].append(len(self._stack))
        is_invisible = is_invisible or is_hidden or tag in _NON_CONTENT_TAGS
        self._stack.append(
            _OpenElement(tag, node, block_index, in_link or tag == "a", is_invisible)
        )

    def _end(self, tag: str) -> None:
        open_indices = self._places[tag]
        innermost = self._stack[-1]
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_run(" ")
        elif (
            not open_indices
            or open_indices[-1] < innermost.block
            and tag not in _NON_CONTENT_TAGS
        ):
            return
        elif innermost.node != self._stack[open_indices[-1] - 1].node:
            self._end_run()
        if open_indices:
            self._close_from(open_indices[-1])

    def _add_text(self, raw: str) -> None:
        if raw and not self._stack[-1].is_unseen:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._run.append(text)
            if self._stack[-1].in_link:
                self._link_chars += len(text.strip())

    def _end_run(self, separator: str = "") -> None:
        """Flush buffered text to a leaf node. Whitespace-only text carries over to the next leaf."""
        text = "".join(self._run) + separator
        if text and not text.isspace():
            self._forest.add(
                self._stack[-1].node, NODE_FLAGS["text"], text, self._link_chars
            )
        self._run, self._link_chars = [" "] if text[-1:].isspace() else [], 0

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            closed = self._stack.pop()
            self._places[closed.tag].pop()
            self._forest.end[closed.node] = len(self._forest.end)


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the flags set by an element's attributes, and whether the element is hidden."""
    flags, is_hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), value.strip("'\"")
        if name in _NAMING_ATTRIBUTES:
            for token in value.split():
                flags |= _get_name_flags(token, name)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
        elif name == KNOWN_ATTRIBUTE:
            flags |= KNOWN.get(value, 0)
    return flags, is_hidden


def _get_name_flags(name: str, attribute: str) -> int:
    """Return the flags for a single class, id or role name."""
    flags = _WORD_MARKS.get(name.lower(), 0)
    is_full_match = True
    for i, word in enumerate(map(str.lower, _NAME_WORD_PATTERN.findall(name))):
        word_flags = _WORD_MARKS.get(word, 0)
        flags |= word_flags | TOKEN_FLAGS[zlib.crc32(word.encode()) % len(TOKEN_FLAGS)]
        if word_flags & BOILERPLATE_MASK:
            position = "later_word" if i else "first_word"
            flags |= NODE_FLAGS["in_id" if attribute == "id" else position]
        else:
            is_full_match = False
    flags |= NODE_FLAGS["outright"] if is_full_match and flags & BOILERPLATE_MASK else 0
    return flags | (NODE_FLAGS["classed"] if attribute == "class" else 0)
