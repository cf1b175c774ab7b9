from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import documents, sort_by_doc_id, make_edge_case_rows
from varitide.llm import queries
from varitide.llm.documents import DOC_KEY
from varitide.llm.exact_duplicates import drop_exact_duplicates, group_exact_duplicates
from varitide.llm.quotient_filter import QuotientFilter

ROWS = [
    *make_edge_case_rows(),
    *enumerate(
        ["a b", "a \t\r\n b", "a\vb", " a b", "\na  b", "a b ", "A b", "a\xa0b", "ab"]
    ),
    *[(n, "the same") for n in range(100, 500)],
    *[(n, f"unique {n}") for n in range(500, 800)],
]


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sort_by_doc_id(rows):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()].append(doc_id)
    return [
        (
            doc_id,
            doc_ids[0],
            len(doc_ids),
            position == 0,
            hashlib.sha256(text).hexdigest(),
        )
        for text, doc_ids in groups.items()
        for position, doc_id in enumerate(doc_ids)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 4, 11, 20, 40, 63]))
def test_quotient_filter_merge_is_lossless(data, bits):
    counts = st.integers(1, 3) | st.integers(1, 2**40)
    multiset = st.dictionaries(
        st.integers(0, 2**bits - 1), counts, min_size=1, max_size=60
    )
    partitions = data.draw(st.lists(multiset, min_size=1, max_size=4))
    filters = [
        QuotientFilter.build(*np.array(sorted(partition.items())).T, bits)
        for partition in partitions
    ]
    merged = list(zip(*QuotientFilter.merge(filters).entries()))
    assert merged == sorted(sum(map(Counter, partitions), Counter()).items())


@pytest.mark.parametrize("spare_bits", [10, -10], ids=["few collisions", "all collide"])
def test_groups_do_not_depend_on_fingerprint_collisions(spark, as_if_large, spare_bits):
    result_df = group_exact_duplicates(documents(spark, ROWS), spare_bits)
    assert_same_rows(result_df.drop(*DOC_KEY), brute_force(ROWS))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in brute_force(ROWS) if row[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(documents(spark, [])).count() == 0


def test_exact_duplicate_groups_query_matches_duckdb(spark, data_root):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(
        queries.exact_duplicate_groups(spark, f"{data_root}/sf0.01"), expected
    )
