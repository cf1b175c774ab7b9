"""Tests for main text extraction. The pages defined here are synthetic and deliberately malformed."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm import layouts
from tests.llm.corpus import documents, prose, supplied
from varitide.llm import queries
from varitide.llm.boosted_trees import fit_trees
from varitide.llm.dom import Forest
from varitide.llm.main_text import decode, extract_main_text, fit_extractor
from varitide.llm.page_layouts import generate_random_page

SCHEMA = "page_id long, url string, html string"
ARTICLE = [
    "Tides & currents",
    prose(1, 60),
    prose(2, 35),
    "Slack water",
    prose(3, 48),
    "Yes.",
]
BODY = (
    f"<h1>Tides &amp; currents</h1><p>{ARTICLE[1]}</p><p>\n  {ARTICLE[2]}"
    '<div class="adSlot">Buy two boats and get a third one free, this week only.</div>'
    f"<h2>Slack <em>water</em></h2><p>{ARTICLE[4]}<script>show('<p>no</p>')</script><p>Yes.</p>"
)
TAGS = "a article div h1 li my-box p span td tr".split()
TAG_TEMPLATES = ["<{}>", "</{}>", "<{}/>", "<{} class=share>"]
MENU = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
PAGES = [
    f"<title>Tides</title><header>{MENU}</header><main><article>{BODY}</article>"
    f"<section id=comments><h3>2 replies</h3><article><p>{prose(4, 70)}</article></section></main>"
    f"<aside><p>{prose(5, 40)}</aside><footer>&copy; The harbour office</footer>",
    f"<body class=has-sidebar><div class=cookie-bar><p>{prose(6, 25)}</p><button>OK</button></div>"
    f'<div id=menu>{MENU}</div><div><div class="post">{BODY}</div>'
    f'<div class="comment-list"><div><a>Ann</a><p>{prose(7, 50)}</p></div></div>'
    f"<div class=sidebar><h3>More</h3>{MENU}</div></div>"
    "<form><p>Sign up for our letter.<input></form><div class=footer>All rights reserved.</div>",
]


@pytest.fixture(scope="module")
def model(spark, data_root):
    return fit_extractor(queries.read_corpus(spark, f"{data_root}/sf0.01", "pages"))


def extract_texts(spark, model, pages: list[str | None]) -> list[str]:
    pages_df = documents(
        spark, [(page_id, None, page) for page_id, page in enumerate(pages)], SCHEMA
    )
    return [
        text for _, _, text in sorted(collect_rows(extract_main_text(pages_df, model)))
    ]


def test_parses_text_blocks_from_malformed_html():
    page = (
        "<style>p{}</style>a<![odd]><p>b&nbsp;\tc<br>d<b>e<p>&lt;f&#x21;</i></div><!-- <p>no -->"
        "<table><tr><td>g<td>h<tr><td>i</table>j &am<svg><title>no</title></svg>"
        f"<div><button><div>no</div>no</div>&#{'0' * 5000}107;&#{'9' * 5000};"
    )
    blocks = list(filter(None, Forest([page]).texts))
    assert blocks == ["a", "b c de", "<f!", "g", "h", "i", "j &am", "k\ufffd"]


def test_inline_boilerplate_does_not_split_text_block():
    page = (
        "<p>a <span hidden>no <span>no</span></span>b<img class=ad> <ins class=ad>no</ins>c "
        "<a class=sponsored>d</a> <span class=legal>e</span><p>f<span hidden>never closed</p>g"
    )
    assert list(filter(None, Forest([page]).texts)) == ["a b c d e", "f", "g"]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(TAG_TEMPLATES), st.sampled_from(TAGS)), max_size=30
    )
)
def test_arbitrary_nesting_builds_valid_tree_and_preserves_word_order(tag_specs):
    page = "".join(
        f"{template.format(tag)} {position} "
        for position, (template, tag) in enumerate(tag_specs)
    )
    forest = Forest([page])
    assert " ".join(forest.texts).split() == list(map(str, range(len(tag_specs))))
    assert (forest.stop <= forest.stop[forest.parent]).all()
    assert np.isfinite(forest.features()).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 4000))
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = fit_trees(features[:, :3000], labels[:3000])
    assert np.mean((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]) > 0.95


def test_decode_selects_highest_scoring_rooted_subtree():
    rng = random.Random(5)
    for _ in range(100):
        parents = [0, *[rng.randrange(node) for node in range(1, 8)]]
        log_odds = [rng.uniform(-3, 3) for _ in parents]
        valid_masks = [
            list(mask)
            for mask in product([False, True], repeat=8)
            if mask[0]
            and all(
                mask[parent] >= is_selected
                for parent, is_selected in zip(parents, mask)
            )
        ]
        assert decode(parents, log_odds) == max(
            valid_masks, key=lambda mask: np.dot(mask, log_odds)
        )


def test_removes_boilerplate_absent_from_training_corpus(spark, model):
    assert extract_texts(spark, model, PAGES) == ["\n".join(ARTICLE)] * 2


def test_extracts_exact_article_from_common_layouts(spark, model):
    texts = dict(
        zip(
            layouts.LAYOUTS, extract_texts(spark, model, list(layouts.LAYOUTS.values()))
        )
    )
    assert texts == dict.fromkeys(layouts.LAYOUTS, layouts.ARTICLE)


def test_accuracy_on_unseen_layouts(spark, model):
    articles = [
        [prose(20 * n + i, 4 + 9 * i) for i in range(2 + n % 9)] for n in range(200)
    ]
    texts = extract_texts(
        spark,
        model,
        [generate_random_page(blocks, n) for n, blocks in enumerate(articles)],
    )
    extracted = {block for text in texts for block in text.split("\n")}
    expected = {block for blocks in articles for block in blocks}
    assert len(extracted & expected) > 0.97 * max(len(extracted), len(expected))


def test_handles_edge_case_pages(spark, model):
    paragraphs = [prose(n, 20) for n in range(5000)]
    long_page = f"<nav>{MENU}</nav><article><p>" + "<p>".join(paragraphs)
    pages = [None, "", " ", "<script>never closed", long_page, long_page]
    assert extract_texts(spark, model, pages) == [
        "",
        "",
        "",
        "",
        *["\n".join(paragraphs)] * 2,
    ]
    assert len(extract_texts(spark, model, ["<div>" * 20_000 + "deep"])) == 1


def test_empty_input_trains_on_synthetic_text_and_returns_no_rows(spark):
    empty_df = documents(spark, [], SCHEMA)
    model = fit_extractor(empty_df)
    assert extract_main_text(empty_df, model).count() == 0
    assert extract_texts(spark, model, PAGES[:1]) == ["\n".join(ARTICLE)]


def test_page_main_text_query_extracts_article_text(spark, data_root):
    expected = []
    for page_id, url, page in supplied(data_root, "pages", "page_id", "url", "html"):
        parts = re.split(
            r"<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        text = "\n".join(
            filter(None, [" ".join(html.unescape(part).split()) for part in parts])
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_text(spark, f"{data_root}/sf0.01"), expected)
