from __future__ import annotations

import hashlib
import random
import re
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    sort_by_doc_id,
    make_edge_case_rows,
    prose,
    supplied,
)
from varitide.llm import queries, repeated_strings
from varitide.llm.repeated_strings import remove_repeated_strings
from varitide.llm.suffix_sort import sort_suffixes


def brute_force(rows: list[tuple], min_length: int = 100) -> list[tuple]:
    """Compute expected output by removing every previously seen window of `min_length` bytes."""
    seen, results = set(), {}
    for doc_id, text in sort_by_doc_id(set(rows)):
        content = (text or "").encode()
        keep_mask = bytearray(b"\1" * len(content))
        for start in range(len(content) - min_length + 1):
            if (window := content[start : start + min_length]) in seen:
                keep_mask[start : start + min_length] = bytes(min_length)
            seen.add(window)
        removed_spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\0+", keep_mask)
        ]
        results[doc_id, text] = (
            doc_id,
            len(content),
            bytes(compress(content, keep_mask)),
            removed_spans,
        )
    return [results[row] for row in rows]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 9, b"a" * 30]), max_size=40
    ),
    st.integers(8, 70),
    st.integers(1, 3),
)
def test_sorts_suffixes_lexicographically_within_buckets(parts, depth, n_buckets):
    content = b"".join(parts) + b"a" * depth
    starts = np.arange(len(content) - depth + 1)
    keys = [(start % n_buckets, content[start : start + depth]) for start in starts]
    order, is_group_start = sort_suffixes(
        np.frombuffer(content, np.uint8), starts, starts % n_buckets, depth
    )
    assert list(order) == sorted(starts, key=keys.__getitem__)
    assert list(is_group_start) == [
        True,
        *[keys[a] != keys[b] for a, b in zip(order, order[1:])],
    ]


def test_handles_min_length_overlaps_and_document_boundaries(spark):
    text = prose(1, 60).replace("é", "e")
    rows = [
        (1, text[:100]),
        (2, text[100:199]),
        (3, text[:199]),
        (4, "z" * 101),
        (5, "y" * 100),
    ]
    expected = [
        (1, text[:100].encode(), []),
        (2, text[100:199].encode(), []),
        (3, text[100:199].encode(), [{"start": 0, "stop": 100}]),
        (4, b"z", [{"start": 1, "stop": 101}]),
        (5, b"y" * 100, []),
    ]
    assert_same_rows(
        remove_repeated_strings(documents(spark, rows)).drop("n_bytes"), expected
    )


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows() * 2, (1, "ab" * 9000)]
    assert_same_rows(remove_repeated_strings(documents(spark, rows)), brute_force(rows))


def test_skewed_anchors_match_brute_force(spark, as_if_large):
    rng = random.Random(7)
    parts = ["a line that is everywhere", "x", "é", "yz", "q" * 15]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(14)))) for n in range(300)]
    result_df = remove_repeated_strings(
        documents(spark, rows), min_length=37, bucket_size=8
    )
    assert_same_rows(result_df, brute_force(rows, 37))


def track_input_size(spark, monkeypatch, func_name: str):
    """Patch a helper and return an accumulator of its second argument's length across all tasks."""
    accumulator = spark.sparkContext.accumulator(0)
    original_func = getattr(repeated_strings, func_name)

    def wrapper(*args):
        accumulator.add(len(args[1]))
        return original_func(*args)

    monkeypatch.setattr(repeated_strings, func_name, wrapper)
    return accumulator


@pytest.mark.parametrize(
    "texts",
    [
        [f"{n} {prose(3, 1500)}" for n in range(100)],
        [
            "la " * 100_000 + "!" + "la " * 70,
            "la " * 70,
            "oh " + "la " * 70,
            "z" * 70_000,
        ]
        * 2,
    ],
    ids=["near copies", "periodic text"],
)
def test_shuffle_and_sort_volume_stay_low_on_repetitive_text(spark, monkeypatch, texts):
    record_count, suffix_count = (
        track_input_size(spark, monkeypatch, name) for name in ("pack", "sort_suffixes")
    )
    rows = list(enumerate(texts))
    total_chars = sum(map(len, texts))
    result_df = remove_repeated_strings(documents(spark, rows).coalesce(2))
    assert_same_rows(result_df, brute_force(rows))
    assert (
        0 < record_count.value < total_chars / 50
        and 0 < suffix_count.value < total_chars / 20
    )


def test_duplicate_rows_are_treated_as_one_document(spark):
    rng = random.Random(2)
    parts = [
        prose(5, 400),
        prose(6, 30),
        "ab" * 400,
        "\0" * 150,
        "abc" * 9000,
        "x",
        "é",
    ]
    rows = [(-n or None, "".join(rng.choices(parts, k=1 + n % 7))) for n in range(30)]
    rows += rng.choices(rows, k=30)
    result_df = remove_repeated_strings(documents(spark, rows).coalesce(3))
    assert_same_rows(result_df, brute_force(rows))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).count() == 0


def test_repeated_string_removal_query_matches_brute_force(spark, data_root):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, retained_bytes, removed_spans in brute_force(
            supplied(data_root, "documents", "doc_id", "text")
        )
    ]
    assert_same_rows(
        queries.repeated_string_removal(spark, f"{data_root}/sf0.01"), expected
    )
