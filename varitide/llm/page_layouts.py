"""Training data augmentation: render an article in a random layout with its main text labelled.

Only well-structured pages can be labelled from their HTML landmarks. Re-rendering their articles
with typical boilerplate and progressively fewer markup cues helps the model generalise to the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from itertools import groupby
from random import Random

from varitide.llm.dom import CUES, LABEL_ATTRIBUTE

_TAG_BY_CUE = {
    "landmark": "article",
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_SHORT_BLOCK_MAX_WORDS = 5
# (container tag, item template) pairs for rendering consecutive short blocks.
_LIST_TEMPLATES = [
    ("ul", "<li>{}</li>"),
    ("ol", "<li><p>{}</li>"),
    ("table", "<tr><td>{}</tr>"),
]


def insert_short_blocks(blocks: Sequence[str], seed: int) -> list[str]:
    """Insert short blocks of words sampled from the article to simulate lists and tables."""
    rng = Random(seed)
    words = " ".join(blocks).split()
    augmented = []
    for block in blocks:
        num_short_blocks = rng.randint(1, 4) if rng.random() < 0.2 else 0
        lengths = [
            rng.randint(1, _SHORT_BLOCK_MAX_WORDS) for _ in range(num_short_blocks)
        ]
        augmented += [
            block,
            *[" ".join(rng.choices(words, k=length)) for length in lengths],
        ]
    return augmented


def generate_random_page(blocks: Sequence[str], seed: int) -> str:
    """Generate an HTML page with `blocks` as its main text and the first block as its headline."""
    return _Layout(blocks, Random(seed)).page()


class _Layout:
    def __init__(self, blocks: Sequence[str], rng: Random) -> None:
        self.random = rng
        self.blocks = [escape(block) for block in blocks]
        self.words = " ".join(self.blocks).split()
        self.style = rng.choice(["semantic", "semantic", "classes", "classes", "bare"])

    def page(self) -> str:
        header = self.box("header", f"<div>{self.link()}</div>{self.maybe(self.menu)}")
        main_column = (
            self.article() + self.maybe(self.teasers) + self.maybe(self.comments)
        )
        parts = [
            self.wrap(main_column),
            self.maybe(self.sidebar),
            self.maybe(self.advert),
        ]
        self.random.shuffle(parts)
        if self.style != "semantic" and self.random.random() < 0.2:
            parts = [
                "<table><tr>",
                *[f"<td>{part}</td>" for part in parts],
                "</tr></table>",
            ]
        preamble = (
            self.maybe(self.notice)
            + header
            + self.maybe(self.menu)
            + self.maybe(self.advert)
        )
        footer = self.box("footer", self.prose(4, 20) + self.maybe(self.links))
        body = preamble + self.wrap("".join(parts)) + self.maybe(self.form) + footer
        return (
            f"<body>{self.maybe(lambda: '<div>')}{body}{self.maybe(self.notice)}</body>"
        )

    def maybe(self, render, probability: float = 0.5) -> str:
        return render() if self.random.random() < probability else ""

    def several(self, render, max_count: int) -> str:
        return "".join(render() for _ in range(self.random.randint(1, max_count)))

    def box(self, cue: str, inner_html: str, force_cue: bool = False) -> str:
        if self.style == "semantic" and cue in _TAG_BY_CUE:
            return f"<{_TAG_BY_CUE[cue]}>{inner_html}</{_TAG_BY_CUE[cue]}>"
        include_cue = force_cue or self.style != "bare"
        class_name = self.random.choice(CUES[cue].split()) if include_cue else ""
        return f'<div class="{class_name}">{inner_html}</div>'

    def wrap(self, inner_html: str) -> str:
        class_name = (
            ""
            if self.style == "bare"
            else self.random.choice(["", "", "content", "main"])
        )
        return self.random.choice(
            [inner_html, f'<div class="{class_name}">{inner_html}</div>']
        )

    def text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(self.words, k=self.random.randint(min_words, max_words))
        )

    def prose(self, min_words: int, max_words: int) -> str:
        return self.random.choice(["<p>{}</p>", "{}"]).format(
            self.text(min_words, max_words)
        )

    def link(self, max_words: int = 2) -> str:
        return f"<a>{self.text(1, max_words)}</a> "

    def links(self, max_words: int = 2) -> str:
        tag, template = self.random.choice(
            [("ul", "<li>{}</li>"), ("div", "{}"), ("div", "<p>{}")]
        )
        return f"<{tag}>{self.several(lambda: template.format(self.link(max_words)), 6)}</{tag}>"

    def heading(self) -> str:
        return f"<h3>{self.text(1, 3)}</h3>"

    def menu(self) -> str:
        return self.box("navigation", self.links())

    def teasers(self) -> str:
        return self.box("sidebar", self.maybe(self.heading) + self.links(9))

    def sidebar(self) -> str:
        return self.box("sidebar", self.heading() + self.prose(5, 50) + self.links(5))

    def advert(self, force_cue: bool = False) -> str:
        return self.box("advert", self.prose(3, 25) + self.maybe(self.link), force_cue)

    def notice(self, force_cue: bool = False) -> str:
        cue = self.random.choice(["notice", "notice", "hidden"])
        return self.box(cue, self.prose(8, 40) + self.maybe(self.link), force_cue)

    def form(self, force_cue: bool = False) -> str:
        return self.box("form", self.maybe(self.heading) + self.prose(2, 15), force_cue)

    def comments(self, force_cue: bool = False) -> str:
        tag = self.random.choice(
            ["div", "li", "article" if self.style == "semantic" else "div"]
        )

        def render_comment() -> str:
            return f"<{tag}><div>{self.link()}</div><p>{self.text(3, 70)}</p></{tag}>"

        thread = self.maybe(self.heading) + self.several(render_comment, 5)
        return self.box("comments", thread, force_cue)

    def listing(self, blocks: Sequence[str]) -> str:
        tag, template = self.random.choices(_LIST_TEMPLATES, [3, 1, 2])[0]
        return (
            f"<{tag} {LABEL_ATTRIBUTE}>{''.join(map(template.format, blocks))}</{tag}>"
        )

    def paragraph(self, block: str) -> str:
        """Render one article block, occasionally followed by boilerplate."""
        first_word, _, rest = block.partition(" ")
        if len(rest) > 80 and self.random.random() < 0.2:
            block = f"<a>{first_word}</a> {rest}"
        tags = ["p", "h2", "div", "pre", "blockquote p", "ul li", "table tr td"]
        weights = [24, 1 if len(rest) > 80 else 12, 1, 1, 3, 1, 1]
        for tag in reversed(self.random.choices(tags, weights)[0].split()):
            block = f"<{tag} {LABEL_ATTRIBUTE}>{block}</{tag}>"
        render_boilerplate = self.random.choice(
            [self.advert, self.advert, self.notice, self.form]
        )
        return (
            block
            + self.maybe(lambda: render_boilerplate(True), 0.08)
            + self.maybe(self.teasers, 0.02)
        )

    def section(self, parts: Sequence[str]) -> str:
        depth = self.random.choice([0, 0, 0, 1, 2, 3])
        return "<div>" * depth + "".join(parts) + "</div>" * depth

    def article(self) -> str:
        parts = []
        for is_short, group in groupby(
            self.blocks[1:], lambda text: text.count(" ") < _SHORT_BLOCK_MAX_WORDS
        ):
            as_list = is_short and self.random.random() < 0.6
            parts += (
                [self.listing(list(group))] if as_list else map(self.paragraph, group)
            )
        headline = f"<h1 {LABEL_ATTRIBUTE}>{self.blocks[0]}</h1>"
        split_index = self.random.randint(0, len(parts))
        body = self.section(parts[:split_index]) + self.section(parts[split_index:])
        headline = self.random.choice(
            [headline, headline, self.box("header", headline)]
        )
        body = self.random.choice([body, body, self.box("content", body)])
        footer = self.maybe(lambda: self.box("footer", self.links()), 0.2)
        footer += self.maybe(lambda: self.comments(True), 0.1)
        cue = self.random.choice(["landmark", "landmark", "content"])
        return self.box(cue, self.maybe(self.menu, 0.1) + headline + body + footer)
