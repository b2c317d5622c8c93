"""Training examples for the block labeller, generated without manual annotation.

Blocks in real pages are labelled where the markup is unambiguous. Their texts are also placed in
random synthetic layouts, where every block's label is known. These cover cases the real pages may
lack: other markup conventions, misleading class names, and pages with no semantic markup.
"""

import random
from collections.abc import Sequence
from dataclasses import replace
from html import escape

from millrace.llm.html_leaves import Leaf, leaves

MAIN, BOILERPLATE, UNKNOWN = 1, 0, -1

# Tags and class names that sites commonly use for each kind of boilerplate.
_BOILERPLATE = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tags",
    ),
    "header": ("header", "header masthead banner logo branding topbar"),
    "footer": ("footer", "footer foot copyright legal colophon contentinfo imprint"),
    "sidebar": (
        "aside",
        "sidebar side aside widget related recommended popular trending complementary share social",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal overlay disclaimer",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement advertising sponsor sponsored promo",
    ),
    "form": ("form search", "form newsletter subscribe signup login search"),
    "comments": (
        "",
        "comment comments reply replies respond responses discussion feedback",
    ),
}
_ARTICLE_TAGS = ["article", "main"]
_ARTICLE_NAMES = ["article", "content", "entry", "main", "post", "story"]
_NEUTRAL_NAMES = (
    "block body box col container grid inner item page row site text wrapper".split()
)
_MISLEADING_NAMES = ["has-sidebar", "content-sidebar-wrap", "with-ads", "menu-closed"]
# Layouts with no semantic markup. In the "loose" style the article has no wrapper element either.
_UNMARKED_STYLES = ["bare", "bare", "loose"]
_BOILERPLATE_PHRASES = [
    "© 2020 All rights reserved",
    "Copyright © Privacy policy | Terms of use",
    "We use cookies to improve your experience. Accept",
    "Subscribe to our newsletter",
    "Advertisement",
    "Sign in or register",
    "Share this page",
]
_TEMPLATES_BY_KIND = {
    "header": ["<h1>{short}</h1>", "<h1>{short}</h1><p>{text}</p>"],
    "comments": [
        "<h2>{short}</h2><article><p>{text}</p></article><article>{other}</article>",
        "<div><b>{short}</b><div class=content><p>{text}</p><p>{other}</p></div></div>",
        "<div><b>{short}</b><p>{text}</p></div><div><b>{short}</b><p>{other}</p></div>",
    ],
}

# Maps each boilerplate tag and class name, as written in a tag path, to the kind it suggests.
BOILERPLATE_KIND_BY_SELECTOR = {
    selector: kind
    for kind, (tags, class_names) in _BOILERPLATE.items()
    for selector in [*tags.split(), *(f".{name}" for name in class_names.split())]
}
# A Unicode private-use character that marks main content so it can be identified after parsing.
_MAIN_CONTENT_MARKER = "\ue000"


def label_from_landmarks(page: Sequence[Leaf]) -> list[int]:
    """Label leaves with unambiguous markup, and mark the rest ``UNKNOWN``."""
    has_article = any(leaf.path.intersection(_ARTICLE_TAGS) for leaf in page)

    def label_leaf(leaf: Leaf) -> int:
        has_boilerplate_hint = not leaf.path.isdisjoint(BOILERPLATE_KIND_BY_SELECTOR)
        if leaf.path.intersection(_ARTICLE_TAGS):
            return UNKNOWN if has_boilerplate_hint or leaf.link_share > 0.5 else MAIN
        return BOILERPLATE if has_boilerplate_hint and has_article else UNKNOWN

    return list(map(label_leaf, page))


def generate_synthetic_page(
    texts: Sequence[str], seed: int
) -> tuple[list[Leaf], list[int]]:
    """Place sampled texts in a random layout, and return its leaves and ground-truth labels."""
    page = leaves(_LayoutGenerator(texts or _BOILERPLATE_PHRASES, seed).page())
    labels = [
        MAIN if _MAIN_CONTENT_MARKER in leaf.text else BOILERPLATE for leaf in page
    ]
    return [
        replace(leaf, text=leaf.text.replace(_MAIN_CONTENT_MARKER, "")) for leaf in page
    ], labels


class _LayoutGenerator:
    """Generates a page whose sections are identified by tags, class names, a mix or neither."""

    def __init__(self, texts: Sequence[str], seed: int) -> None:
        self._texts = texts
        self._random = random.Random(seed)
        self._style = self._pick(
            ["tags", "names", "names", "either", "either", *_UNMARKED_STYLES]
        )
        paragraph_variants = [
            "<p>{}",
            "<div>{}</div>",
            "<div><p>{}</p></div>",
            "{}<br>",
        ]
        self._paragraph = self._pick(["<p>{}</p>"] * 4 + paragraph_variants)

    def page(self) -> str:
        before = self._parts(
            ["header", "menu", "menu", "notice", "advert", "sidebar", "form"], 4
        )
        after = self._parts(
            ["comments", "comments", "sidebar", "advert", "form", "menu"], 2
        )
        middle = self._parts(["menu", "advert", "notice"], 1) + self._article() + after
        if self._chance(0.4):
            middle = self._element(
                middle, ["main"], ["main", "content", *_NEUTRAL_NAMES]
            )
        page = (
            before + middle + self._parts(["sidebar", "footer", "footer", "notice"], 2)
        )
        if self._chance(0.1):
            return self._element(page, ["form"], _MISLEADING_NAMES)
        return self._element(page, [], _NEUTRAL_NAMES) if self._chance(0.4) else page

    def _article(self) -> str:
        blocks = [
            self._article_block() for _ in range(self._pick([1, 1, 2, 3, 5, 8, 12, 16]))
        ]
        if self._style not in _UNMARKED_STYLES:
            for _ in range(self._pick([0, 0, 1, 2, 3])):
                kind = self._pick([kind for kind in _BOILERPLATE if kind != "header"])
                blocks.insert(
                    self._random.randint(0, len(blocks)), self._boilerplate(kind, True)
                )
        body = "".join(blocks)
        if self._chance(0.3):
            body = self._element(body, ["section"], _ARTICLE_NAMES + _NEUTRAL_NAMES)
        title = self._pick(["<h1>{}</h1>"] * 5 + ["<h2>{}</h2>", ""]).format(
            self._main(10)
        )
        if self._style in ("tags", "either") and self._chance(0.25):
            title = self._element(title, ["header"], ["entry-header", "title"])
        if self._style == "loose":
            return title + body
        return self._element(
            title + body, _ARTICLE_TAGS, _ARTICLE_NAMES + _NEUTRAL_NAMES[:3]
        )

    def _article_block(self) -> str:
        if self._style != "loose" and self._chance(0.04):
            return self._paragraph.format(
                _MAIN_CONTENT_MARKER + self._pick(_BOILERPLATE_PHRASES)
            )
        if self._chance(0.75):
            emphasis = self._pick(
                ["{}"] * 5 + ["<b>{}</b>", "<em>{}</em>", "<span>{}</span>"]
            )
            link = (
                f" <a href=x>{self._text(3)}</a> {self._text()}"
                if self._chance(0.2)
                else ""
            )
            return self._paragraph.format(emphasis.format(self._main()) + link)
        templates = [
            "<h2>{0}</h2>",
            "<h3>{0}</h3>",
            "<h2><a href=x>{0}</a></h2>",
            "<blockquote>{1}</blockquote>",
            "<blockquote><p>{1}</p></blockquote>",
            "<pre><code>{1}</code></pre>",
            "<ul><li>{0}<li>{1}</ul>",
            "<ol><li>{1}<li>{0}</ol>",
            "<dl><dt>{0}<dd>{1}</dl>",
            "<table><tr><th>{0}<tr><td>{0}<td>{1}</table>",
            "<figure><figcaption>{0}</figcaption></figure>",
        ]
        return self._pick(templates).format(self._main(6), self._main())

    def _parts(self, kinds: Sequence[str], max_count: int) -> str:
        count = self._random.randint(0, max_count)
        parts = (
            self._boilerplate(self._pick(kinds), self._chance(0.8))
            for _ in range(count)
        )
        return "".join(parts)

    def _boilerplate(self, kind: str, use_semantic_markup: bool) -> str:
        templates = [
            "{links}",
            "<ul><li>{listed}</ul>",
            "<h3>{short}</h3><ul><li>{listed}</ul>",
        ]
        if kind != "menu":
            templates += ["{stock}", "<p>{stock}</p>"]
        if self._style != "loose":
            templates += [
                "{text}",
                "{text}",
                "<p>{text}</p>",
                "<ul><li>{text}<li>{other}</ul>",
            ]
            templates += ["<h3>{short}</h3><p>{text}</p><p>{other}</p>"]
            templates += ["<h3>{links}</h3><p>{text}</p>"] + _TEMPLATES_BY_KIND.get(
                kind, []
            ) * 2
        links = [
            f"<a href=x>{self._text(5)}</a> " for _ in range(self._random.randint(2, 5))
        ]
        content = self._pick(templates).format(
            links="".join(links),
            listed="<li>".join(links),
            stock=self._pick(_BOILERPLATE_PHRASES),
            short=self._text(4),
            text=self._text(),
            other=self._text(),
        )
        if kind == "comments":
            content *= self._pick([1, 1, 2, 5])
        tags, class_names = (
            map(str.split, _BOILERPLATE[kind])
            if use_semantic_markup
            else ([], _NEUTRAL_NAMES)
        )
        return self._element(content, tags, class_names)

    def _element(
        self, content: str, tags: Sequence[str], class_names: Sequence[str]
    ) -> str:
        style = (
            self._pick(["tags", "names", "both"])
            if self._style == "either"
            else self._style
        )
        if style in _UNMARKED_STYLES:
            return self._pick(
                ["<div>{}</div>"] * 3 + ["<table><tr><td>{}</table>"]
            ).format(content)
        has_tag = bool(tags) and style != "names"
        tag = self._pick(tags if has_tag else ["div", "div", "div", "section"])
        class_name = "" if has_tag and style == "tags" else self._pick(class_names)
        if self._chance(0.3):
            class_name += f" {self._pick(_NEUTRAL_NAMES + _ARTICLE_NAMES)}"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _main(self, max_words: int | None = None) -> str:
        return _MAIN_CONTENT_MARKER + self._text(max_words)

    def _text(self, max_words: int | None = None) -> str:
        text = self._pick(self._texts).replace(_MAIN_CONTENT_MARKER, "?")
        if max_words:
            text = " ".join(
                text.split(maxsplit=max_words)[: self._random.randint(1, max_words)]
            )
        return escape(text, quote=False)

    def _pick(self, choices: Sequence):
        return self._random.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
