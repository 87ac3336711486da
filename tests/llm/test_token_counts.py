"""Test token counts summed over pre-tokens against full-text SentencePiece encoding."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kinfold.llm import queries
from kinfold.llm.inputs import tokenizer_path
from kinfold.llm.token_counts import PieceCounter, count_tokens
from tests.llm.support import documents, random_text
from tests.support import to_multiset

FRAGMENTS = [
    *" \n\t\r▁\xa0\0;)1é中😀ﬁ",
    " " * 17,
    "<s>",
    "</s>",
    "<0x41>",
    "the",
    "ing",
]


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def counter(model_path):
    return PieceCounter(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def sizes_of(model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    return lambda text: (len((text or "").encode()), len(processor.encode(text or "")))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join))
def test_counts_per_pre_token_sum_to_full_text_count(counter, sizes_of, text):
    pre_tokens, _ = counter.split(pa.array([text]))
    assert sum(counter.count(pre_tokens)) == sizes_of(text)[1]


@pytest.mark.parametrize("frequent", [0, 30])
def test_edge_case_counts_are_independent_of_broadcast_size(
    spark, model_path, sizes_of, frequent
):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "no id"),
        (None, "none either"),
        (4, "same id"),
    ]
    rows += [
        *[(4, "a repeated  row")] * 3,
        (5, random_text(1, 60_000, "abcd")),
        (6, "x" * 50_000),
    ]
    result = count_tokens(documents(spark, rows), model_path, frequent)
    assert to_multiset(result.collect()) == to_multiset(
        (doc_id, *sizes_of(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, model_path):
    assert count_tokens(documents(spark, []), model_path).collect() == []


def test_corpus_token_counts_match_sentencepiece(spark, corpus_dir, corpus, sizes_of):
    expected = [(doc_id, *sizes_of(text)) for doc_id, text in corpus.items()]
    result = queries.token_counts(spark, corpus_dir).collect()
    assert to_multiset(result) == to_multiset((*row, row[2] > 4096) for row in expected)
    assert any(row.over_limit for row in result)
