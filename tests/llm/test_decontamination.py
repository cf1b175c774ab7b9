from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    supplied,
    replace_words,
)
from varitide.llm import queries
from varitide.llm.decontamination import (
    SeedRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)


def benchmark(spark, items):
    return (
        documents(spark, items)
        .withColumnRenamed("item_id", "x")
        .withColumnRenamed("doc_id", "item_id")
    )


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Compute expected contamination by aligning each document with each item at every offset."""
    inverted_index = defaultdict(list)
    min_matches = {}
    short_items = []
    for item_id, text in items:
        words = re.findall(r"[^\W_]+", (text or "").casefold())
        if 0 < len(words) < 8:
            short_items.append((item_id, f" {' '.join(words)} "))
        for item_pos, word in enumerate(words if len(words) >= 8 else []):
            inverted_index[word].append((item_id, item_pos))
            min_matches[item_id] = min(len(words) - 1, 10)
    results = []
    for doc_id, text in rows:
        match_positions = defaultdict(list)
        words = re.findall(r"[^\W_]+", (text or "").casefold())
        for doc_pos, word in enumerate(words):
            for item_id, item_pos in inverted_index.get(word, ()):
                match_positions[item_id, doc_pos - item_pos].append(doc_pos)
        matched_ids = {
            item_id
            for (item_id, _), positions in match_positions.items()
            if any(
                last - first < 13
                for first, last in zip(positions, positions[min_matches[item_id] - 1 :])
            )
        }
        matched_short_ids = {
            item_id
            for item_id, phrase in short_items
            if phrase in f" {' '.join(words)} "
        }
        results.append(
            (doc_id, bool(matched_ids), len(matched_ids), len(matched_short_ids))
        )
    return results


def test_finds_overlaps_despite_word_case_and_punctuation_changes(spark):
    item = prose(1, 40)
    rows = [
        (1, f"{prose(2, 5)} {item} {prose(3, 5)}"),
        (2, item.upper().replace(" ", " — ").replace(".", "")),
        (3, replace_words(item, range(3, 40, 4))),
        (4, replace_words(item, range(0, 40, 3))),
        (5, " ".join(item.split()[10:19])),
    ]
    overlaps_df = find_overlaps(documents(spark, rows), benchmark(spark, [(9, item)]))
    expected = [(1, 9, 13), (2, 9, 13), (3, 9, 10)]
    assert_same_rows(overlaps_df.select("doc_id", "item_id", "equal_words"), expected)
    assert collect_rows(
        overlaps_df.filter("doc_id = 1").select("first_word", "last_word")
    ) == [(5, 44)]


def test_detects_eight_to_ten_word_items_with_one_substitution(spark):
    items = [(length, prose(length, length)) for length in (8, 9, 10)]
    one_edit_texts = [
        replace_words(text, [position])
        for length, text in items
        for position in range(length)
    ]
    two_edit_texts = [replace_words(text, [0, length - 1]) for length, text in items]
    rows = [
        (n, f"{prose(-n - 99, n % 3)} {text}")
        for n, text in enumerate(two_edit_texts + one_edit_texts)
    ]
    clean_df = drop_contaminated(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(clean_df.select("doc_id"), [(0,), (1,), (2,)])


def test_counts_short_item_matches_separately_without_dropping_documents(spark):
    items = {length: prose(length, length) for length in range(1, 9)}
    rows = [
        (1, f"{prose(20, 5)} {items[7].upper()} {prose(21, 5)}"),
        (2, f"{items[1]} {items[3]} " * 50),
        (3, replace_words(items[7], [4])),
        (4, " ".join(items[6].split()[:3])),
        (5, " ".join(items[6].split()[3:])),
        (6, " ".join(items.values())),
    ]
    docs_df = documents(spark, rows).coalesce(1)
    benchmark_df = benchmark(spark, list(items.items()))
    clean_rows = [
        (doc_id, False, 0, n_matches)
        for doc_id, n_matches in enumerate([1, 2, 0, 0, 0], 1)
    ]
    assert_same_rows(
        flag_contaminated(docs_df, benchmark_df), [*clean_rows, (6, True, 1, 7)]
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id"),
        [row[:1] for row in clean_rows],
    )


def test_random_substitutions_and_edge_cases_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    items = [(length, prose(length, length)) for length in range(5, 25)]
    items += [(None, prose(901, 80)), (1, None), (2, ""), (3, "la " * 30)]
    rows = [*make_edge_case_rows(), (800, "la " * 3000)]
    for doc_id in range(400):
        length, text = rng.choice(items[:20])
        edited_text = replace_words(text, rng.sample(range(length), rng.randrange(6)))
        rows.append((doc_id, f"{prose(-doc_id - 99, doc_id % 3)} {edited_text}"))
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, items + items[:3])
    expected = brute_force(rows, items)
    assert_same_rows(flag_contaminated(docs_df, benchmark_df), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_same_rows(
        clean_df.select("doc_id"), [row[:1] for row in expected if not row[1]]
    )


def test_empty_inputs_have_no_overlaps(spark):
    rows, empty_rows = [(1, prose(1, 30))], []
    assert (
        flag_contaminated(documents(spark, empty_rows), benchmark(spark, rows)).count()
        == 0
    )
    flagged_df = flag_contaminated(documents(spark, rows), benchmark(spark, empty_rows))
    assert collect_rows(flagged_df) == [(1, False, 0, 0)]


def test_seed_rule_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SeedRule(masks=SeedRule().masks[:-1])
    with pytest.raises(ValueError, match="no mask finds 13 words"):
        SeedRule(masks=SeedRule().masks[:-2])


def test_benchmark_contamination_query_matches_brute_force(spark, data_root):
    expected = brute_force(
        supplied(data_root, "documents", "doc_id", "text"),
        supplied(data_root, "benchmark", "item_id", "text"),
    )
    assert any(row[1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, f"{data_root}/sf0.01"), expected
    )
