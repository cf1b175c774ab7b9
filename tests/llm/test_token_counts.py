from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, supplied
from varitide.llm import queries
from varitide.llm.token_counts import TokenizerFile, count_tokens


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def pieces(folder):
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(folder / queries.TOKENIZER_FILE)
    )
    return lambda text: len(model.encode(text or ""))


@pytest.fixture(scope="module")
def tokenizer(folder) -> TokenizerFile:
    return TokenizerFile.read(folder / queries.TOKENIZER_FILE)


def test_per_word_token_count_matches_full_text_count(tokenizer, pieces):
    counter = tokenizer.counter()
    edge_cases = st.sampled_from(
        [" ", "  ", "▁", "\n", "\t", "\xa0", "the", "a", ".", "<s>", "é", "1"]
    )

    @settings(max_examples=2000, deadline=None, database=None)
    @given(st.lists(edge_cases | st.text(max_size=3) | st.just("ab" * 50)).map("".join))
    def assert_counts_match(text):
        assert counter(text) == pieces(text)

    assert_counts_match()


def test_edge_case_counts_match_sentencepiece(spark, tmp_path, tokenizer, pieces):
    rows = make_edge_case_rows()
    expected = [
        (i, len((text or "").encode()), pieces(text), False) for i, text in rows
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), tokenizer, str(tmp_path)), expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, tokenizer, pieces
):
    def run_count_tokens(*texts: str):
        return count_tokens(
            documents(spark, list(enumerate(texts))), tokenizer, str(tmp_path)
        )

    run_count_tokens(*["one text"] * 400, "another")
    assert len(pq.read_table(tmp_path)) == 2
    rerun_df = run_count_tokens("another", "a third", "a third").select(
        "n_tokens", "cached"
    )
    assert_same_rows(
        rerun_df, [(pieces("another"), True), *[(pieces("a third"), False)] * 2]
    )
    assert len(pq.read_table(tmp_path)) == 3


def test_shared_cache_is_keyed_by_tokenizer(spark, tmp_path, folder, tokenizer):
    text = "Special <|endoftext|> strings count as the library does."
    path = "byte_bpe_50k.json"
    docs_df = documents(spark, [(1, text)])
    count_tokens(docs_df, tokenizer, str(tmp_path))
    row = count_tokens(
        docs_df, TokenizerFile.read(folder / path), str(tmp_path)
    ).first()
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(folder / path))
    assert row.n_tokens == len(
        reference_tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert not row.cached


def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer, str(tmp_path)).count() == 0


def test_rejects_unsupported_tokenizer_file_format():
    with pytest.raises(ValueError, match=".json or .model"):
        TokenizerFile.read("ranks.txt")


def test_query_matches_sentencepiece_on_supplied_documents(spark, data_root, pieces):
    rows = supplied(data_root, "documents", "doc_id", "text")
    expected = [
        (i, len(text.encode()), n := pieces(text), n > 4096) for i, text in rows
    ]
    assert_same_rows(queries.token_counts(spark, f"{data_root}/sf0.01"), expected)
