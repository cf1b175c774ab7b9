from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    sort_by_doc_id,
    make_edge_case_rows,
    prose,
    supplied,
    replace_words,
)
from varitide.llm import queries
from varitide.llm.documents import DOC_KEY
from varitide.llm.minhash import OnePermutationHasher, SimilarityConfig
from varitide.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def brute_force(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Compute expected groups from the pairwise Jaccard similarity of all shingle sets."""
    rows, shingle_sets = sort_by_doc_id(rows), []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {b" ".join(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            if labels[i] != labels[j] and 100 * len(a & b) >= threshold_pct * len(
                a | b
            ):
                min_label, max_label = sorted([labels[i], labels[j]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [
        (row[0], len(shingle_sets[i]), rows[labels[i]][0], labels[i] == i)
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    hasher = OnePermutationHasher(32, 8)
    rng = np.random.default_rng(1)
    estimates = []
    for _ in range(200):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        left = np.sort(hashes[size // 4 :])
        right = np.sort(hashes[: -size // 4])
        assert set(hasher.signature(left)) <= set(left)
        estimates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert abs(np.mean(estimates) - 0.5) < 0.01 and np.std(estimates) < 0.05


def test_similarity_threshold_is_inclusive():
    similarity = SimilarityConfig(1, 0.85)
    words = prose(1, 20).split()
    full_set, *subsets = similarity.shingle_sets(
        pa.array([" ".join(words[:n]) for n in (20, 17, 16)])
    )
    assert [similarity.links(full_set, subset) for subset in subsets] == [True, False]


def test_handles_edge_cases_short_texts_and_transitive_duplicates(spark):
    words = prose(1, 400).split()
    rows = make_edge_case_rows() + [
        (n, " ".join(words[8 * n : 8 * n + 100])) for n in range(30)
    ]
    rows += [
        (40, "Two words"),
        (41, " two\tWORDS "),
        (42, "words two"),
        (43, "é"),
        (44, "É"),
    ]
    docs_df = documents(spark, rows)
    expected = brute_force(rows, 5, 80)
    assert_same_rows(group_near_duplicates(docs_df).drop(*DOC_KEY), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # Both all-null rows are marked as kept, but they count as a single document.
    assert deduplicated_df.count() == sum(row[3] for row in expected) - 1


def test_dense_cluster_near_threshold_matches_brute_force(spark, as_if_large):
    rng, base_text = random.Random(2), prose(2, 150)
    rows = [(n, base_text) for n in range(1000, 1200)]
    for n in range(0, 160, 2):
        edited_text = replace_words(
            base_text, rng.sample(range(150), rng.randint(1, 7)), n
        )
        rows += [
            (n, edited_text),
            (n + 1, replace_words(edited_text, rng.sample(range(150), 4), -n)),
        ]
    result_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(3, 0.85), block_size=1
    )
    assert_same_rows(result_df.drop(*DOC_KEY), brute_force(rows, 3, 85))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(group_near_duplicates(documents(spark, []))) == []


def test_near_duplicate_groups_query_matches_brute_force(spark, data_root):
    expected = brute_force(supplied(data_root, "documents", "doc_id", "text"), 3, 85)
    assert_same_rows(
        queries.near_duplicate_groups(spark, f"{data_root}/sf0.01"), expected
    )
