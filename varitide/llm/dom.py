"""Parse HTML pages into trees of block elements and text blocks, and compute node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

from varitide.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

# Attribute for manually labelling the main text of a training page. Never used as a feature.
LABEL_ATTRIBUTE = "data-main-text"

# Block-level tags grouped by layout role. All other tags are treated as inline.
_TAGS_BY_KIND = {
    "text": "",
    "box": "body center details dialog div fieldset hgroup section",
    "paragraph": "address blockquote p pre summary",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dl menu ol ul",
    "item": "dd dt li",
    "table": "caption table tbody td tfoot th thead tr",
    "figure": "figcaption figure",
    "landmark": "article aside footer form header main nav",
}
_KIND_BY_TAG = {
    tag: kind
    for kind, tags in enumerate(_TAGS_BY_KIND.values())
    for tag in tags.split()
}
# Elements whose content is skipped (controls, fallbacks, non-text), followed by void elements.
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tokens found in tag names, classes, ids and roles, grouped by cue category.
CUES = {
    "landmark": "article main",
    "content": "content entry post prose story text",
    "navigation": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toolbar",
    "header": "header masthead topbar",
    "footer": "colophon contentinfo copyright footer legal",
    "sidebar": "aside complementary popular rail recommended related sidebar trending widget",
    "advert": "ad ads adsbygoogle advert advertisement banner promo sponsor sponsored",
    "comments": "comment comments discussion replies reply respond responses",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "form": "form login newsletter search share sharing signup social subscribe",
    "hidden": "hidden",
}
_CUE_BIT = {
    token: 1 << bit
    for bit, tokens in enumerate(CUES.values())
    for token in tokens.split()
}
_LABEL_BIT = 1 << len(CUES)
BOILERPLATE_CUES = tuple(cue for cue in CUES if cue not in ("landmark", "content"))
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names with one of these tokens describe a state or topic, such as "has-comments" or "tag-legal".
_QUALIFIERS = set("category disabled enabled has no tag topic with without".split())
# A cue token may be concatenated with a position prefix or a container suffix.
_COMPOUND = re.compile(
    rf"(?:bottom|left|main|page|right|site|sub|top|user)?({'|'.join(_CUE_BIT)})"
    r"(?:area|bar|block|box|container|links|list|section|slot|wrap|wrapper)?"
)
# Nine digits already exceed the Unicode range, and int() rejects inputs with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{10})0*([0-9]{1,9})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def _cues_to_bitmask(*cues: str) -> int:
    return sum(1 << list(CUES).index(cue) for cue in cues)


_FURNITURE_BITS = _cues_to_bitmask(*BOILERPLATE_CUES)
_ADVERT_BIT = _cues_to_bitmask("advert")


def _parse_name_cues(names: str) -> int:
    bits = 0
    for name in names.split():
        tokens = [token.lower() for token in _TOKEN.findall(name)]
        if _QUALIFIERS.isdisjoint(tokens):
            for match in filter(None, map(_COMPOUND.fullmatch, tokens)):
                bits |= _CUE_BIT[match[1]]
    return bits


def _cue_bits(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    bits = _parse_name_cues(tag) if "-" in tag else _CUE_BIT.get(tag, 0)
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            bits |= _parse_name_cues(value or "")
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or ""):
            bits |= _CUE_BIT["hidden"]
        elif name == LABEL_ATTRIBUTE:
            bits |= _LABEL_BIT
    # Classes on <html> and <body> describe the whole page layout, so keep only the label bit.
    return bits & _LABEL_BIT if tag in ("html", "body") else bits


class _TreeBuilder(HTMLParser):
    """Parse one page into nodes in document order, tolerating badly nested tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        # Each node is [parent, subtree end, depth, kind, cue bits, link character count].
        self.nodes = [[0, 0, 0, _KIND_BY_TAG["body"], 0, 0]]
        self.texts = [""]
        self._open, self._open_tags = [("", 0)], Counter()
        self._pieces = []
        self._linked = 0
        self._link_depth = 0
        # Open tag counts inside a skipped element. The first key is that element's own tag.
        self._unseen = Counter()
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
        self.close()
        self._close_through("")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen or tag in _IGNORED_TAGS:
            self._unseen[tag] += 1
        elif tag in _KIND_BY_TAG:
            self._open_block(tag, _KIND_BY_TAG[tag], _cue_bits(tag, attrs))
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _VOID_TAGS:
            self._open_inline(tag, _cue_bits(tag, attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._unseen[tag]:
            self._unseen[tag] -= 1
            if not next(iter(self._unseen.values())):
                self._unseen.clear()
        elif self._open_tags[tag]:
            self._unseen.clear()
            self._close_through(tag)
        elif tag == "a":
            self._link_depth = 0

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat ``<![...`` as a comment; the stdlib parser fails on most marked sections.
        return self.parse_bogus_comment(i, report)

    def _open_block(self, tag: str, kind: int, cue_bits: int) -> None:
        self._end_block()
        while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, "").split()):
            self._close_through(self._open[-1][0])
        self._add(kind, cue_bits, "")
        self._open.append((tag, len(self.nodes) - 1))
        self._open_tags[tag] += 1

    def _open_inline(self, tag: str, cue_bits: int) -> None:
        """Promote inline boilerplate between blocks to a node, without splitting running text."""
        if cue_bits & _FURNITURE_BITS:
            in_container = self.nodes[self._open[-1][1]][3] in (
                _KIND_BY_TAG["div"],
                _KIND_BY_TAG["main"],
            )
            if in_container and not any(map(str.strip, reversed(self._pieces))):
                self._open_block(tag, _KIND_BY_TAG["div"], cue_bits)
            elif cue_bits & _CUE_BIT["hidden"] or cue_bits & _ADVERT_BIT and tag != "a":
                self._unseen[tag] += 1
                return
        elif self._open_tags[tag]:
            # Open a node so that the end tag doesn't close an ancestor with the same tag name.
            self._open_block(tag, _KIND_BY_TAG["div"], cue_bits)
        if tag == "a":
            self._link_depth = len(self._open)

    def _add(self, kind: int, cue_bits: int, text: str) -> None:
        link_chars = min(self._linked, len(text))
        parent = self._open[-1][1]
        stop = len(self.nodes) + 1
        self.nodes.append([parent, stop, len(self._open), kind, cue_bits, link_chars])
        self.texts.append(text)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._add(0, 0, text)
        self._pieces, self._linked = [], 0

    def _close_through(self, tag: str) -> None:
        self._end_block()
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self.nodes[node][1] = len(self.nodes)
        if len(self._open) < self._link_depth:
            self._link_depth = 0


class Forest:
    """DOM nodes of one or more pages, stored as flat arrays in document order.

    The subtree of node ``i`` spans ``[i, stop[i])``. Text blocks are leaves, and each page's root
    is its own parent.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        trees = [_TreeBuilder(html) for html in pages]
        node_counts = [len(tree.nodes) for tree in trees]
        self.texts = [text for tree in trees for text in tree.texts]
        self.bounds = lengths_to_offsets(node_counts)
        self.root = self.bounds[lengths_to_segment_ids(node_counts)]
        node_fields = np.array([node for tree in trees for node in tree.nodes]).T
        self.parent, self.stop = node_fields[:2] + self.root
        self.depth, self.kind, self._cues, self._linked = node_fields[2:]
        self.chars = np.array([len(text) for text in self.texts])
        self._cues[self._wrappers()] &= ~_FURNITURE_BITS

    def _wrappers(self) -> np.ndarray:
        """Return a mask of article wrappers, which may be named after boilerplate they contain.

        A wrapper contains most of the text, all landmarks, and a headline if the page has one.
        """
        chars = self.below(self.chars)
        headlines = self.below(self.kind == _KIND_BY_TAG["h1"])
        landmarks = self.below(
            self.hints_at("landmark") & ~self.hints_at(*BOILERPLATE_CUES)
        )
        # Reader comments are often marked up as articles.
        landmark_fallback = (
            (headlines[self.root] == 0) & (landmarks > 0) & ~self.hints_at("comments")
        )
        has_most_content = (2 * chars > chars[self.root]) & (
            landmarks == landmarks[self.root]
        )
        return has_most_content & ((headlines > 0) | landmark_fallback)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.stop] - prefix_sums[:-1]

    def within(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of nodes that are flagged or have a flagged ancestor."""
        end_counts = np.bincount(self.stop[flags], minlength=len(flags) + 1)[:-1]
        return np.cumsum(flags - end_counts) > 0

    def hints_at(self, *cues: str) -> np.ndarray:
        return self._cues & _cues_to_bitmask(*cues) > 0

    def labelled(self) -> np.ndarray:
        return self._cues & _LABEL_BIT > 0

    def features(self) -> np.ndarray:
        """Return one row per feature: subtree densities, position, depth, siblings and cues."""
        n_nodes, is_text = len(self.texts), self.kind == 0
        chars = self.below(self.chars)
        blocks = self.below(is_text)
        page_chars = np.maximum(chars[self.root], 1)
        char_offsets = lengths_to_offsets(self.chars)[:-1]
        punctuation = np.array(
            [text.count(".") + text.count(",") for text in self.texts]
        )
        in_paragraph = self.kind[self.parent] == _KIND_BY_TAG["p"]

        def density(values: np.ndarray) -> np.ndarray:
            return self.below(values) / np.maximum(chars, 1)

        def sum_over_siblings(values: np.ndarray) -> np.ndarray:
            return np.bincount(self.parent, values * (self.depth > 0), n_nodes)[
                self.parent
            ]

        link_density = density(self._linked)
        text_share = chars / page_chars
        paragraph_density = density(self.chars * in_paragraph)
        n_siblings = sum_over_siblings(np.ones(n_nodes))
        rows = [
            chars,
            blocks,
            chars / np.maximum(blocks, 1),
            density(punctuation),
            paragraph_density,
            link_density,
            text_share,
        ]
        rows += [chars / (self.stop - np.arange(n_nodes)), self.depth, self.kind]
        rows += [
            (char_offsets - char_offsets[self.root]) / page_chars,
            n_siblings,
            n_siblings[self.parent],
        ]
        rows += [
            sum_over_siblings(values) / np.maximum(n_siblings, 1)
            for values in (chars, link_density)
        ]
        for ancestor in (self.parent, self.parent[self.parent]):
            rows += [
                self.kind[ancestor],
                link_density[ancestor],
                text_share[ancestor],
                paragraph_density[ancestor],
            ]
        rows += [self.within(self.hints_at(cue)) for cue in CUES]
        in_boilerplate = self.within(self.hints_at(*BOILERPLATE_CUES))
        in_content = self.within(self.hints_at("landmark", "content")) & ~in_boilerplate
        rows += [density(self.chars * in_boilerplate), density(self.chars * in_content)]
        rows += [rows[-1][self.root], self.within(self.hints_at(*BOILERPLATE_CUES[2:]))]
        # Find the innermost elements containing a headline and a significant share of the text.
        is_article_candidate = (
            (self.below(self.kind == _KIND_BY_TAG["h1"]) > 0)
            & (blocks > 2)
            & (text_share > 0.1)
        )
        rows += [
            self.within(is_article_candidate & (self.below(is_article_candidate) == 1)),
            is_article_candidate,
        ]
        return np.array(rows, np.float32)
