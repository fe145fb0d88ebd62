"""Parse HTML, including malformed markup, into trees of block elements with text runs as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import numpy as np

# HTML block elements, grouped by node kind.
BLOCK_TAGS = {
    "page": "",
    "text": "",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "quote": "blockquote pre",
    "figure": "figure figcaption",
    "table": "table caption thead tbody tfoot tr",
    "cell": "td th",
    "division": "div center details summary hgroup",
    "section": "section",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form fieldset",
    "margin": "nav menu aside footer dialog address",
}
KIND = {name: index for index, name in enumerate(BLOCK_TAGS)}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset("button input select textarea".split())
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)

# For each start tag, the elements it implicitly closes when they are at the top of the open-element stack.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in class names, ids and roles that usually indicate article content or boilerplate.
CONTENT_NAMES = "article articlebody body content entry main post prose story text"
BOILERPLATE_NAMES = (
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr legal login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popular popup promo rail recommended "
    "related replies reply respond responses search share sharing side sidebar signup social sponsor sponsored "
    "subscribe tags teaser toolbar topbar trending widget"
)

NAMED_CONTENT, NAMED_BOILERPLATE, NAMED_HEADER, HAS_CONTROL, IS_TITLE, HIDDEN = (
    1 << bit for bit in range(6)
)

_KIND_OF_TAG = {
    tag: KIND[name] for name, tags in BLOCK_TAGS.items() for tag in tags.split()
}
_FLAG_OF_NAME = {
    **dict.fromkeys(CONTENT_NAMES.split(), NAMED_CONTENT),
    **dict.fromkeys(BOILERPLATE_NAMES.split(), NAMED_BOILERPLATE),
    "header": NAMED_HEADER,
}
# Every alternative can also terminate at end of input, so no input is scanned more than a few times.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"([^<]++)|<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<({'|'.join(sorted(RAW_TAGS))})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>?(.*?)(?:</\2\b[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|<[!?/][^>]*+>?|(<)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class DomTrees:
    """The nodes of a batch of pages in document order. The subtree of node ``i`` is the index range ``[i, end[i])``.

    Attributes:
        parent: Index of the parent node, or -1 for the root of a page.
        style: ID shared by elements with the same tag and first class.
        label: 1 if the nearest enclosing ``data-label`` is ``"content"``. Only used in training.
    """

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    style: np.ndarray
    label: np.ndarray
    flags: np.ndarray
    end: np.ndarray
    n_chars: np.ndarray
    n_link_chars: np.ndarray
    texts: list[str]


_PARENT, _DEPTH, _KIND, _STYLE, _LABEL, _FLAGS, _END = range(7)


def parse_pages(pages: Iterable[str]) -> DomTrees:
    """Parse each page into a tree, omitting elements without text and anything a browser would not render as text."""
    builder = _TreeBuilder()
    for html in pages:
        builder.add_page(html)
    return DomTrees(*np.array(builder.nodes, np.int64).reshape(-1, 9).T, builder.texts)


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self.open: list[tuple[str, int]] = []
        self.n_open: Counter[str] = Counter()
        self.run: list[str] = []
        self.n_link_chars, self.title = 0, ""
        self.known_tags: dict[tuple[str, str], tuple[int, int, int | None]] = {}
        self.styles: dict[tuple[str, ...], int] = {}

    def add_page(self, html: str) -> None:
        self.title, in_link, skipped_tag, skip_depths = "", False, "", Counter()
        self._start("", KIND["page"], 0, 0, 0)
        for (
            text,
            raw_tag,
            raw_text,
            closing,
            tag,
            attributes,
            bare_lt,
        ) in _TOKEN.findall(html.removeprefix("﻿")):
            if text or bare_lt:
                if not skipped_tag:
                    self.run.append(
                        _decode_entities(text) if "&" in text else text or bare_lt
                    )
                    self.n_link_chars += in_link and len(text.strip())
                continue
            tag = (tag or raw_tag).lower()
            if skipped_tag:
                # A skipped element ends at its own end tag or at the end tag of an enclosing block.
                skip_depths[tag] += -1 if closing else 1
                if not (closing and skip_depths[tag] < 0 and self.n_open[tag]):
                    skipped_tag = skipped_tag if skip_depths[skipped_tag] else ""
                    continue
                skipped_tag = ""
            if closing:
                in_link &= tag != "a" and tag not in _KIND_OF_TAG
                self._end(tag)
            elif tag:
                flags, style, label = self.known_tags.get(
                    (tag, attributes)
                ) or self._read_tag(tag, attributes)
                if tag in CONTROL_TAGS:
                    self.nodes[self.open[-1][1]][_FLAGS] |= HAS_CONTROL
                if raw_tag or tag in VOID_TAGS:
                    self._empty_element(tag, raw_text)
                elif tag in SKIPPED_TAGS or flags & HIDDEN:
                    skipped_tag = "" if attributes.endswith("/") else tag
                    skip_depths = Counter([tag])
                elif tag in _KIND_OF_TAG:
                    self._end_implied(tag)
                    self._start(tag, _KIND_OF_TAG[tag], flags, style, label)
                elif tag == "a":
                    in_link = "href" in attributes.lower()
                elif tag == "body" and label:
                    self.nodes[self.open[0][1]][_LABEL] = label
        self._end("")

    def _read_tag(self, tag: str, attributes: str) -> tuple[int, int, int | None]:
        values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            values.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        flags = 0
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names):
            flags |= _FLAG_OF_NAME.get(word.lower(), 0)
        if "hidden" in values or re.search(
            r"(?i)display\s*:\s*none|visibility\s*:\s*hidden", values.get("style", "")
        ):
            flags |= 0 if tag in ("html", "body") else HIDDEN
        style = self.styles.setdefault(
            (tag, *values.get("class", "").split()[:1]), len(self.styles) + 1
        )
        label = (
            int(values["data-label"] == "content") if "data-label" in values else None
        )
        self.known_tags[tag, attributes] = flags, style, label
        return flags, style, label

    def _empty_element(self, tag: str, raw_text: str) -> None:
        if tag == "br":
            self.run.append(" ")
        elif tag == "hr":
            self._end_run()
        elif tag == "title":
            self.title = self.title or " ".join(_decode_entities(raw_text).split())

    def _start(
        self, tag: str, kind: int, flags: int, style: int, label: int | None
    ) -> None:
        parent = self.open[-1][1] if self.open else -1
        label = self.nodes[parent][_LABEL] if label is None else label
        self.nodes.append([parent, len(self.open), kind, style, label, flags, 0, 0, 0])
        self.texts.append("")
        self.open.append((tag, len(self.nodes) - 1))
        self.n_open[tag] += 1

    def _end_implied(self, tag: str) -> None:
        self._end_run()
        while (
            self.open[-1][0] == "p"
            or self.open[-1][0] in IMPLIED_END_TAGS.get(tag, "").split()
        ):
            self._end(self.open[-1][0])

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its open descendants."""
        if tag in _KIND_OF_TAG or not tag:
            self._end_run()
        n_open = self.n_open[tag]
        while n_open and self.n_open[tag] == n_open:
            closed_tag, node = self.open.pop()
            self.n_open[closed_tag] -= 1
            self.nodes[node][_END] = len(self.nodes)
            if self.open and node == len(self.nodes) - 1:
                self.texts.pop()
                self.nodes[self.open[-1][1]][_FLAGS] |= (
                    self.nodes.pop()[_FLAGS] & HAS_CONTROL
                )

    def _end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            parent, n_chars = self.open[-1][1], len(text)
            flags = (
                IS_TITLE if 2 * n_chars >= len(self.title) and text in self.title else 0
            )
            fields = [
                parent,
                len(self.open),
                KIND["text"],
                0,
                self.nodes[parent][_LABEL],
                flags,
                len(self.nodes) + 1,
            ]
            self.nodes.append([*fields, n_chars, min(self.n_link_chars, n_chars)])
            self.texts.append(text)
        self.run, self.n_link_chars = [], 0


def _decode_entities(text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
