"""Parse a web page into a sequence of leaves: visible text blocks, each with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Standard HTML elements: those that break the line, void elements, and those whose content is not
# readable text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_PAGE_LEVEL_TAGS = frozenset(["html", "head", "body"])

# Matches raw text elements, then tags, comments and declarations. Any of them may be truncated.
_MARKUP = re.compile(
    r"""<(?:(script|style|textarea|title)(?=[\s>])(?![^>]*/>).*?(?:</\1\b[^>]*+>?|\Z)
        |(/?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        |!(?=--).*?(?:-->|\Z)
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Leaf:
    """A text block with whitespace collapsed to single spaces, and its position in the DOM.

    ``path`` holds the enclosing tags, plus a ``.word`` selector for each word in their classes, IDs
    and roles. ``tag`` is the tag of the leaf's own block, and ``container`` is the index of that
    block's parent. ``depth`` is the number of enclosing blocks, of which ``common_depth`` are
    shared with the previous leaf.
    """

    text: str
    path: frozenset[str]
    tag: str
    container: int
    depth: int
    common_depth: int
    link_share: float


@dataclass(slots=True)
class _Element:
    tag: str
    path: frozenset[str]
    is_unread: bool
    block_tag: str
    block: int
    container: int
    depth: int


class _Tag(NamedTuple):
    name: str
    opens: bool
    closes: bool
    marks: frozenset[str]
    is_unread: bool


def leaves(html: str) -> list[Leaf]:
    """Parse a page into leaves, tolerating malformed markup and decoding character references."""
    return _LeafParser().read(html.removeprefix("\ufeff"))


class _LeafParser:
    """Tracks the stack of open elements and groups text runs into leaves."""

    def __init__(self) -> None:
        self._leaves: list[Leaf] = []
        self._open = [_Element("body", frozenset(), False, "body", 0, 0, 0)]
        self._open_tags = Counter()
        self._blocks = 0
        self._common_depth = 0
        self._runs: list[tuple[str, _Element]] = []

    def read(self, html: str) -> list[Leaf]:
        parts = _MARKUP.split(html)
        for text, raw_tag in zip(parts[::3], [*parts[2::3], None]):
            if text and not self._open[-1].is_unread:
                self._runs.append((unescape(text), self._open[-1]))
            if raw_tag:
                tag = _parse_tag(raw_tag)
                if tag.name in _BLOCK_TAGS:
                    self._break_line()
                if tag.opens:
                    self._start(tag)
                if tag.closes and self._open_tags[tag.name]:
                    self._close(tag.name)
        self._end_leaf()
        return self._leaves

    def _start(self, tag: _Tag) -> None:
        name = tag.name
        if name in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(name, ())
            while (
                innermost_tag := self._open[-1].block_tag
            ) == "p" or innermost_tag in tags_to_close:
                self._close(innermost_tag)
        if name in _VOID_TAGS or name in _PAGE_LEVEL_TAGS:
            return
        parent = self._open[-1]
        if name in _BLOCK_TAGS:
            self._blocks += 1
            position = name, self._blocks, parent.block, parent.depth + 1
        else:
            # A block inside a skipped element must not close a paragraph enclosing that element.
            block_tag = name if name in _SKIPPED_TAGS else parent.block_tag
            position = block_tag, parent.block, parent.container, parent.depth
        path = _extend_path(parent.path, tag.marks)
        self._open.append(
            _Element(name, path, parent.is_unread or tag.is_unread, *position)
        )
        self._open_tags[name] += 1

    def _break_line(self) -> None:
        if self._runs and not self._open[-1].is_unread:
            self._end_leaf()

    def _end_leaf(self) -> None:
        """Flush text since the last block boundary into a leaf, positioned at its longest run."""
        runs, self._runs = self._runs, []
        if text := " ".join("".join([run for run, _ in runs]).split()):
            run_lengths = [len(run.strip()) for run, _ in runs]
            link_chars = sum(
                [
                    length
                    for length, (_, element) in zip(run_lengths, runs)
                    if "a" in element.path
                ]
            )
            _, element = runs[run_lengths.index(max(run_lengths))]
            position = (
                element.block_tag,
                element.container,
                element.depth,
                self._common_depth,
            )
            self._leaves.append(
                Leaf(text, element.path, *position, link_chars / sum(run_lengths))
            )
            self._common_depth = element.depth

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self._break_line()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
        self._common_depth = min(self._common_depth, self._open[-1].depth)


@lru_cache(maxsize=4096)
def _parse_tag(source: str) -> _Tag:
    """Parse the text between a tag's angle brackets."""
    (name, _), *attributes = _ATTRIBUTE.findall(source)
    name = name.lower()
    attr_values = {key.lower(): value for key, value in attributes}
    identifiers = " ".join(
        [attr_values[key] for key in _NAMING_ATTRIBUTES if key in attr_values]
    )
    selectors = frozenset(
        [name, *[f".{part.lower()}" for part in _NAME_PART.findall(identifiers)]]
    )
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    # A trailing slash makes the tag self-closing, unless it is part of an unquoted attribute value.
    is_self_closing = source.endswith("/") and not (
        attributes and attributes[-1][1].endswith("/")
    )
    is_end_tag = source.startswith("/")
    return _Tag(
        name,
        not is_end_tag,
        is_end_tag or is_self_closing,
        selectors,
        is_hidden or name in _SKIPPED_TAGS,
    )


@lru_cache(maxsize=4096)
def _extend_path(path: frozenset[str], marks: frozenset[str]) -> frozenset[str]:
    return path | marks
