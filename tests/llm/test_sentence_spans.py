from __future__ import annotations

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    sort_by_doc_id,
    make_edge_case_rows,
    prose,
    supplied,
)
from varitide.llm import queries
from varitide.llm.sentence_spans import SpanRule, _hash_spans, remove_repeated_spans
from varitide.llm.sentences import Sentences, split_sentences


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Return the expected (doc_id, sentence count, removed sentence count) for each row."""
    seen, results = set(), {}
    for doc_id, text in sort_by_doc_id(set(rows)):
        sentences = [
            tuple(part.casefold().split()) for part in split_sentences(text or "")
        ]
        count, spans, removed = len(sentences), set(), set()

        def count_words(span: tuple[int, int]) -> int:
            return sum(map(len, sentences[slice(*span)]))

        for i in range(count):
            forward_spans = ((i, stop) for stop in range(i + 3, count + 1))
            backward_spans = ((start, i + 1) for start in range(i - 2, -1, -1))
            for candidates in (forward_spans, backward_spans):
                spans.add(
                    next((span for span in candidates if count_words(span) >= 20), None)
                )
            spans |= {
                s
                for s in [(i, i + 1), (i, i + 2)]
                if s[1] <= count and count_words(s) >= 40
            }
        for start, stop in sorted(spans - {None}):
            if (span := tuple(sentences[start:stop])) in seen:
                removed |= set(range(start, stop))
            seen.add(span)
        results[doc_id, text] = (doc_id, count, len(removed))
    return [results[row] for row in rows]


def make_unpunctuated_text(seed: int, num_words: int) -> str:
    return prose(seed, num_words).replace(".", "")


def test_split_sentences_preserves_all_text():
    parts = [
        "\n",
        "Version 1.5 works. ",
        'He said "stop!"  ',
        "No stop\n\n",
        "终于。",
        "So... ",
        "x",
    ]
    assert split_sentences("".join(parts)) == parts


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("aß_İ\u0345Ⓐ.!。) \t\n\xa0\0", max_size=20), max_size=4))
def test_batch_splitting_matches_per_text_regex_and_ignores_case(texts):
    end_regex = re.compile(r"(?=([。\n]\s*|[.!][.!。)\0]{0,8}\s+))")
    batch = Sentences(texts)
    for text, (first, last) in zip(texts, pairwise(batch.firsts)):
        expected = sorted(
            {0, len(text), *[match.end(1) for match in end_regex.finditer(text)]}
        )
        assert list(batch.bounds[first : last + 1] - batch.bounds[first]) == expected
    casefolded = Sentences([text.casefold() for text in texts])
    assert list(casefolded.words_before) == list(batch.words_before)


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    passage = prose(1, 54)
    prefix = prose(2, 30)
    suffix = prose(3, 30)
    rows = [
        (7, f"{prefix} {passage.upper().replace(' ', '  ')}\n{suffix}"),
        (3, f"{prose(4, 20)} {passage}"),
        (8, passage),
    ]
    result_df = remove_repeated_spans(documents(spark, rows)).drop("n_sentences")
    assert_same_rows(
        result_df, [(7, f"{prefix}\n{suffix}", 6), (*rows[1], 0), (8, "", 6)]
    )


def test_deduplicates_long_sentence_but_not_short_phrases(spark):
    phrases = "Yes. No. Maybe so. Thanks."
    sentence = prose(1, 55, sentence_words=99)
    rows = [
        (i, f"{phrases} {prose(10 + i, 30)} {sentence} {prose(20 + i, 30)}")
        for i in (1, 2)
    ]
    texts = dict(
        collect_rows(
            remove_repeated_spans(documents(spark, rows)).select("doc_id", "text")
        )
    )
    assert texts == {1: rows[0][1], 2: rows[1][1].replace(f"{sentence} ", "")}


def test_unpunctuated_text_splitting_is_position_independent():
    passage = make_unpunctuated_text(1, 60)
    for text in (
        passage,
        f" {make_unpunctuated_text(2, 33)}\t{passage.upper()}  {make_unpunctuated_text(3, 7)} ",
    ):
        clauses = split_sentences(text)
        assert "".join(clauses) == text
        assert set(split_sentences(passage)[1:-1]) < {
            clause.lower() for clause in clauses
        }


def test_deduplicates_unpunctuated_passages_and_preserves_context(spark):
    passages = [make_unpunctuated_text(n, 51) for n in range(100)]
    contexts = [
        (
            make_unpunctuated_text(1000 + n, 5 + n % 40),
            make_unpunctuated_text(2000 + n, 30),
        )
        for n in range(200)
    ]
    rows = [
        (n, f"{prefix} {passages[n % 100]} {suffix}")
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    for doc_id, text, _, n_removed in collect_rows(
        remove_repeated_spans(documents(spark, rows))
    ):
        assert (n_removed > 0) == (doc_id >= 100) == (text != rows[doc_id][1])
        assert text.startswith(contexts[doc_id][0]) and text.endswith(
            contexts[doc_id][1]
        )


def test_deduplicates_unigram_and_bigram_runs_and_preserves_context(spark):
    runs = ["again " * 60, "again " * 60, "tick tock " * 30, "tick tock " * 30]
    contexts = [
        (make_unpunctuated_text(10 + n, 12), make_unpunctuated_text(20 + n, 12))
        for n in range(len(runs))
    ]
    rows = [
        (n, f"{prefix} {runs[n]}{suffix}")
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    result_df = remove_repeated_spans(documents(spark, rows))
    texts = dict(collect_rows(result_df.select("doc_id", "text")))
    for doc_id, (prefix, suffix) in enumerate(contexts):
        assert texts[doc_id].startswith(prefix) and texts[doc_id].endswith(suffix)
    for duplicate_id in (1, 3):
        # Up to three words at either end of a run share a clause with the surrounding text.
        assert (
            sum(
                word in runs[duplicate_id].split()
                for word in texts[duplicate_id].split()
            )
            <= 6
        )
    assert_same_rows(result_df.drop("text"), brute_force(rows))


def test_longer_repeated_word_run_does_not_increase_shuffle_rows():
    def count_span_rows(num_words: int) -> int:
        batch = pa.record_batch(
            {"doc_rank": [1], "doc_hash": [1], "text": ["again " * num_words]}
        )
        return sum(map(len, _hash_spans(SpanRule(), [batch])))

    assert 1 < count_span_rows(100) == count_span_rows(10_000)


def test_edge_cases_and_skewed_passage_match_brute_force(spark, as_if_large):
    rows = make_edge_case_rows() + [
        (i, f"{prose(i, 18)} {prose(-1000, 27)}") for i in range(300)
    ]
    rows += [
        (700, "again " * 3000),
        (701, "to and fro " * 500),
        (702, "\n" + prose(702, 44, 22)),
    ]
    result_df = remove_repeated_spans(documents(spark, rows)).drop("text")
    assert_same_rows(result_df, brute_force(rows))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_supplied_documents(spark, data_root):
    result_df = queries.sentence_span_dedup(spark, f"{data_root}/sf0.01").drop("text")
    assert_same_rows(
        result_df, brute_force(supplied(data_root, "documents", "doc_id", "text"))
    )
