"""Extract the main text of web pages by scoring DOM nodes with boosted trees and decoding jointly.

A node is positive if it contains main text. Thresholding scores independently could keep a
paragraph inside a dropped sidebar, so decoding selects the highest-scoring set of nodes that also
includes the parent of every selected node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from varitide.llm.arrays import iter_chunks
from varitide.llm.boosted_trees import BoostedTrees, fit_trees
from varitide.llm.documents import valid_utf8_text
from varitide.llm.dom import BOILERPLATE_CUES, Forest
from varitide.llm.page_layouts import generate_random_page, insert_short_blocks

NODES_PER_TRAINING_PAGE = 400
_LAYOUTS_PER_PAGE = 2
_BLOCKS_PER_LAYOUT = 16
_MIN_TRAINING_PAGES = 100
# Headers are not excluded, because an article's own header contains its headline.
_EXCLUDED_CUES = [cue for cue in BOILERPLATE_CUES if cue != "header"]
_PLACEHOLDER_TEXT = "Lorem ipsum dolor sit amet, consectetur adipiscing elit."


def fit_extractor(pages: DataFrame, sample_size: int = 200) -> BoostedTrees:
    """Train an extractor on a sample of the ``html`` column. No manual labels are required.

    Labels come from `dom.LABEL_ATTRIBUTE` if a page has it, and otherwise from its ``article`` or
    ``main`` landmark, excluding nested boilerplate. Each article is also rendered in random layouts
    for data augmentation. Placeholder text is used when a page has neither source of labels or
    there are too few pages.

    Args:
        sample_size: Maximum number of pages to sample by hash. Each page contributes at most
            `NODES_PER_TRAINING_PAGE` nodes.
    """
    hashed_pages = pages.select(
        xxhash64("html").alias("lot"), valid_utf8_text("html").alias("html")
    )
    sample_hashes = (
        hashed_pages.select("lot").distinct().orderBy("lot").limit(sample_size)
    )
    sampled_pages = hashed_pages.join(broadcast(sample_hashes), "lot").dropDuplicates(
        ["lot"]
    )
    schema = "lot long, features array<float>, labels array<boolean>"
    examples = sampled_pages.mapInArrow(_label_pages, schema).toArrow().sort_by("lot")
    n_missing = max(_MIN_TRAINING_PAGES - len(examples), 0)
    empty_pages = pa.record_batch(
        {"lot": np.arange(n_missing), "html": pa.repeat("", n_missing)}
    )
    examples = pa.Table.from_batches(
        [*examples.to_batches(), *_label_pages([empty_pages])]
    )
    labels = pc.list_flatten(examples["labels"]).to_numpy()
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(len(labels), -1).T
    )
    return fit_trees(np.ascontiguousarray(features), labels)


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, in one pass without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null or empty HTML and pages without main text produce an empty
    string. Malformed markup is parsed on a best-effort basis, with no limit on page length or
    depth. Rows are processed independently, so null or duplicate ids and URLs pass through. Extra
    columns are ignored, and empty input returns no rows.
    """
    metadata = pages.select("page_id", "url")
    html_pages = pages.select(*metadata.columns, valid_utf8_text("html").alias("html"))
    return html_pages.mapInArrow(
        partial(_extract_text_batches, model), f"{metadata.schema.toDDL()}, text string"
    )


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return a mask of the nodes that maximise total log odds, where each requires its parent.

    Parents must precede their children. A root is its own parent and is always selected.
    """
    subtree_scores = list(log_odds)
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    selected = []
    for node, parent in enumerate(parents):
        selected.append(parent == node or selected[parent] and subtree_scores[node] > 0)
    return selected


def _extract_text_batches(
    model: BoostedTrees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        forest = Forest(chunk["html"].to_pylist())
        selected = decode(
            forest.parent.tolist(), model.log_odds(forest.features()).tolist()
        )
        texts = [
            "\n".join(
                filter(None, compress(forest.texts[start:stop], selected[start:stop]))
            )
            for start, stop in pairwise(forest.bounds)
        ]
        yield chunk.drop_columns("html").append_column("text", texts)


def _label_main_blocks(forest: Forest) -> np.ndarray:
    manual_labels = forest.within(forest.labelled())
    landmark_labels = forest.within(forest.hints_at("landmark"))
    landmark_labels &= ~forest.within(forest.hints_at(*_EXCLUDED_CUES))
    return (forest.chars > 0) & np.where(
        forest.below(manual_labels)[forest.root], manual_labels, landmark_labels
    )


def _make_placeholder_article(rng: np.random.Generator) -> list[str]:
    """Generate placeholder text blocks ranging from one word to a long paragraph."""
    lengths = 100 ** rng.random(rng.integers(1, _BLOCKS_PER_LAYOUT))
    return [
        " ".join(rng.choice(_PLACEHOLDER_TEXT.split(), round(length)))
        for length in [5, *lengths]
    ]


def _label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        for page in chunk.to_pylist():
            rng = np.random.default_rng(abs(page["lot"]))
            page_tree = Forest([page["html"]])
            blocks = list(compress(page_tree.texts, _label_main_blocks(page_tree)))[
                :_BLOCKS_PER_LAYOUT
            ]
            pages = [page["html"]] if blocks else []
            blocks = blocks or _make_placeholder_article(rng)
            seeds = rng.integers(2**62, size=_LAYOUTS_PER_PAGE).tolist()
            pages += [
                generate_random_page(insert_short_blocks(blocks, seed + 1), seed)
                for seed in seeds
            ]
            forest = Forest(pages)
            sampled_nodes = rng.permutation(len(forest.texts))[:NODES_PER_TRAINING_PAGE]
            yield pa.record_batch(
                {
                    "lot": [page["lot"]],
                    "features": [forest.features().T[sampled_nodes].ravel()],
                    "labels": [
                        forest.below(_label_main_blocks(forest))[sampled_nodes] > 0
                    ],
                }
            )
