"""Training data augmentation: synthetic pages that place crawled text in random, labelled layouts.

A crawl sample may cover only a few templates, and provides labels only where they use semantic
tags. Synthetic pages add templates that use semantic tags, class names or neither. They mix known,
random and misleading names so that the model does not overfit to any of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from random import Random
from string import ascii_lowercase

from shoprelay.llm.dom import BOILERPLATE_RULES, KNOWN_ATTRIBUTE

_FILLER_WORDS = "Lorem ipsum dolor sit amet, sed do eiusmod tempor ut labore et dolore aliqua.".split()

_BOILERPLATE_BEFORE = ("header", "menu", "notice", "advert", "form", "sidebar")
_BOILERPLATE_WITHIN = ("advert", "sidebar", "form", "notice", "menu")
_BOILERPLATE_AFTER = (
    "comments",
    "sidebar",
    "advert",
    "form",
    "menu",
    "footer",
    "notice",
)
_BOILERPLATE_WORDS = [
    word for _, words in BOILERPLATE_RULES.values() for word in words.split()
]

# Start tag templates for article containers and page column wrappers.
_CONTAINER_TAGS = (
    "article",
    "article",
    'article class="post {misleading}"',
    'div class="{misleading} entry"',
    "main",
    'div role="main"',
    'div id="content"',
    'section class="story"',
    'td class="text"',
    'div class="{strange}"',
    "div",
)
_WRAPPER_TAGS = (
    "div",
    'div class="{strange}"',
    "section",
    "form",
    "main",
    'div id="content"',
    'div class="{misleading}"',
)
_BODY_TAGS = (
    "body",
    "body",
    'body class="{strange}"',
    'body class="{strange} {misleading}"',
)
# Start tag templates for sections within an article.
_SECTION_TAGS = (
    "section",
    "div",
    'section id="{misleading}"',
    'section id="{misleading}"',
    'div id="{misleading}"',
    'section class="{strange}"',
    'div class="{strange}"',
    'div class="body"',
)


class LayoutGenerator:
    """Generates synthetic HTML pages from a sequence of words."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._words = [escape(word) for word in words] or _FILLER_WORDS
        self._random = Random(seed)

    def page(self) -> str:
        """Generate a page with an article and boilerplate, or occasionally just one of the two."""
        container = self._random.choice(_CONTAINER_TAGS)
        article = self._article()
        if self._chance(0.08):
            return _render_element(self._start(_BODY_TAGS), article, "content")
        html = (
            ""
            if self._chance(0.05)
            else _render_element(self._start([container]), article, "content")
        )
        has_semantic_container = bool(html) and container not in _CONTAINER_TAGS[-2:]
        boilerplate_rate = self._random.uniform(0.05, 0.4)
        for tag_templates in [
            *[_WRAPPER_TAGS] * self._random.randint(0, 2),
            _BODY_TAGS,
        ]:
            before, after = (
                "".join(
                    self._furniture(kind, has_semantic_container)
                    for kind in kinds
                    if self._chance(boilerplate_rate)
                )
                for kinds in (_BOILERPLATE_BEFORE, _BOILERPLATE_AFTER)
            )
            html = _render_element(self._start(tag_templates), before + html + after)
        return html

    def _start(self, tag_templates: Sequence[str]) -> str:
        """Pick a start tag template and fill its placeholders with generated names."""
        words = [self._strange(), self._random.choice(_BOILERPLATE_WORDS)]
        misleading_name = "-".join(self._random.sample(words, 2))
        return self._random.choice(tag_templates).format(
            strange=self._strange(), misleading=misleading_name
        )

    def _strange(self) -> str:
        return "".join(self._random.choices(ascii_lowercase, k=6))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, max_count: int, make_fragment: Callable[[], str]) -> str:
        return "".join(
            make_fragment() for _ in range(self._random.randint(1, max_count))
        )

    def _text(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words))
        return " ".join(
            self._words[(start + i) % len(self._words)] for i in range(count)
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="#">{self._text(1, max_words)}</a> '

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._link(max_words) + self._some(
                6, lambda: f"| {self._link(max_words)}"
            )
        return _render_element(
            "ul", self._some(6, lambda: _render_element("li", self._link(max_words)))
        )

    def _article(self) -> str:
        title = _render_element(
            "h1", self._link(14) if self._chance(0.25) else self._text(1, 14)
        )
        title = self._random.choices(
            [title, _render_element("header", title), ""], [7, 1, 2]
        )[0]
        max_words = self._random.choice([10, 60, 150, 400])
        body = self._some(
            self._random.choice([1, 4, 8, 14]), lambda: self._block(max_words)
        )
        if self._chance(0.25):
            body = _render_element(self._start(_SECTION_TAGS), body)
        trailing_boilerplate = (
            self._furniture(kind)
            for kind in ("footer", "comments")
            if self._chance(0.12)
        )
        return (
            title
            + _render_element("p", self._text(3, max_words))
            + body
            + "".join(trailing_boilerplate)
        )

    def _block(self, max_words: int) -> str:
        def make_table_row() -> str:
            return _render_element(
                "tr", self._some(3, lambda: _render_element("td", self._text(1, 4)))
            )

        text = self._text(max(max_words // 30, 1), max_words)
        short_text = self._text(1, 8)
        block_weights = {
            _render_element("p", text): 12,
            _render_element("p", short_text): 2,
            _render_element("p", f"{text} {self._link(6)}{short_text}"): 3,
            _render_element(
                self._start(["h2", "h2", 'h2 id="{misleading}"']), short_text
            ): 2,
            _render_element(
                "ul", self._some(4, lambda: _render_element("li", self._link(8)))
            ): 1,
            _render_element("div", text): 1,
            f"{text}<br>": 1,
            _render_element(
                "ul", self._some(4, lambda: _render_element("li", self._text(1, 20)))
            ): 1.5,
            _render_element(
                "blockquote", self._random.choice([text, _render_element("p", text)])
            ): 1,
            _render_element(
                "pre", f'{short_text} <span class="comment">{short_text}</span>'
            ): 0.5,
            _render_element("figure", _render_element("figcaption", short_text)): 0.5,
            _render_element("table", self._some(3, make_table_row)): 0.7,
            _render_element(
                self._start(_SECTION_TAGS),
                _render_element("h3", short_text) + _render_element("p", text),
            ): 2,
            _render_element(
                "p", text + _render_element('span class="ad"', short_text, "furniture")
            ): 0.3,
            self._furniture(self._random.choice(_BOILERPLATE_WITHIN)): 2,
        }
        return self._random.choices(list(block_weights), list(block_weights.values()))[
            0
        ]

    def _furniture(self, kind: str, allow_generic_tag: bool = False) -> str:
        semantic_tag, keywords = BOILERPLATE_RULES[kind]
        keyword = self._random.choice(keywords.split())
        random_name = self._strange()
        compound_name = self._random.choice(
            [f"{keyword}-{random_name}", f"{random_name}-{keyword}", f"{keyword}-text"]
        )
        class_name = self._random.choice([keyword, compound_name])
        attribute = f'id="{keyword}"' if self._chance(0.2) else f'class="{class_name}"'
        named_tag = f"{self._random.choice(['div', 'section'])} {attribute}"
        has_distinctive_content = kind in ("menu", "header")
        generic_tag = self._start(
            ["div", 'div class="{strange}"', f'div id="{random_name}-{keyword}"']
        )
        least_specific_tag = (
            generic_tag if allow_generic_tag or has_distinctive_content else named_tag
        )
        start_tag = self._random.choice(
            [semantic_tag or named_tag, named_tag, least_specific_tag]
        )
        if (
            kind in ("notice", "advert")
            and start_tag == named_tag
            and self._chance(0.25)
        ):
            return _render_element(
                f'p class="{class_name}"', self._text(2, 60), "furniture"
            )
        return _render_element(start_tag, self._filling(kind), "furniture")

    def _filling(self, kind: str) -> str:
        def make_comment() -> str:
            author = _render_element(
                self._random.choice(["b", "div", "h4"]), self._text(1, 3)
            )
            comment_body = self._random.choice([author, ""]) + _render_element(
                "p", self._text(4, 150)
            )
            start_tag = self._random.choice(
                ['div class="comment"', "article", "div", "li", "span"]
            )
            return _render_element(
                start_tag, comment_body + self._random.choice([self._link(1), ""])
            )

        snippet = self._text(2, 40 if self._chance(0.8) else 150)
        snippet = self._random.choice(
            [snippet, _render_element("p", snippet), f"{snippet} {self._link()}"]
        )
        heading = self._random.choice([_render_element("h3", self._text(1, 4)), ""])
        match kind:
            case "menu":
                return self._links(2)
            case "header":
                site_name = self._random.choice([self._link(), self._text(1, 5)])
                site_name = _render_element(
                    self._random.choice(["h1", "div", "p"]), site_name
                )
                return site_name + self._random.choice(
                    [self._links(2), self._links(2), ""]
                )
            case "sidebar":
                teaser = _render_element(
                    "article", _render_element("h4", self._link(8)) + snippet
                )
                return heading + self._random.choice([self._links(10), snippet, teaser])
            case "comments":
                return heading + self._some(4, make_comment)
            case "form":
                return f"{heading}<label>{self._text(1, 20)}</label><input>"
            case _:
                return snippet + (self._links(2) if self._chance(0.25) else "")


def _render_element(start_tag: str, inner_html: str, label: str = "") -> str:
    label_attribute = f' {KNOWN_ATTRIBUTE}="{label}"' if label else ""
    return f"<{start_tag}{label_attribute}>{inner_html}</{start_tag.partition(' ')[0]}>"
