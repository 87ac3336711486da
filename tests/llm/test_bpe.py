"""Test the BPE codec against ``tokenizers``, and the transducer for correctness and minimality."""

import hashlib
import struct
from collections import defaultdict
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm import queries
from kinfold.llm.bpe.codec import Codec
from kinfold.llm.bpe.merging import UnsupportedTokenizerError
from kinfold.llm.bpe.transducer import Lexicon, compile_lexicon
from kinfold.llm.frequent import collect_most_frequent
from kinfold.llm.inputs import tokenizer_path
from tests.llm.support import documents, random_text
from tests.support import to_multiset, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\xa0　\x85\x1c\0'st1².!é́中😀",
    "'ll",
    "re",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, "ab" * 40, " " * 70]) | st.text()).map(
    "".join
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "no id"),
    *[(3, "It's repeated.")] * 2,
    (4, "one<|endoftext|> two  <|endoftext|>'s"),
    (5, random_text(1, 60_000)),
    (6, random_text(2, 5_000).replace(" ", "")),
]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.none() | TEXTS, max_size=5))
def test_batch_encoding_matches_reference_and_round_trips(codec, library_ids, texts):
    ids = codec.ids_of(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert codec.texts_of(ids) == [text or "" for text in texts]


@pytest.mark.parametrize("lexicon_words", [0, 20, 5_000])
def test_edge_case_encoding_is_independent_of_lexicon_size(
    spark, codec, library_ids, lexicon_words
):
    docs = documents(spark, EDGE_CASE_ROWS)
    compiled_codec = codec.with_lexicon(docs, lexicon_words)
    result = compiled_codec.decode(compiled_codec.encode(docs))
    expected = [
        (doc_id, library_ids(text), text or "", "mine")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(result, "doc_id", "ids", "decoded", "row") == sorted(
        expected, key=repr
    )


def test_collect_most_frequent_respects_limit_with_ties(spark):
    counts = spark.range(100).selectExpr(
        "if(id < 3, 1000 * (id + 1), 2) AS occurrences"
    )
    assert [len(collect_most_frequent(counts, limit)) for limit in (0, 2, 99, 100)] == [
        0,
        2,
        3,
        100,
    ]


def test_empty_input_returns_no_rows(spark, codec):
    docs = documents(spark, [])
    assert codec.decode(codec.with_lexicon(docs).encode(docs)).collect() == []


def test_decoding_tolerates_invalid_token_ids(codec, library_ids):
    partial_emoji_ids = library_ids("😀")[:1]
    letter_ids = library_ids("a")
    id_lists = pa.array(
        [None, [], [None, -1, 10**6, *letter_ids], partial_emoji_ids],
        pa.list_(pa.int32()),
    )
    assert codec.texts_of(id_lists) == ["", "", "a", "�"]


def test_transducer_is_minimal_and_accepts_exactly_the_lexicon_words(
    tmp_path, library_ids
):
    ids_by_word = {
        word.encode(): library_ids(word) for word in random_text(3, 400, "aest").split()
    }
    (tmp_path / "lexicon").write_bytes(compile_lexicon(ids_by_word.items()))
    lexicon = Lexicon(str(tmp_path / "lexicon"))

    lookup_words = sorted(
        {
            *ids_by_word,
            *(word[:-1] for word in ids_by_word),
            *(word + b"s" for word in ids_by_word),
            b"z",
        }
    )
    is_known, ids = lexicon.look_up(pa.array(lookup_words))
    assert is_known.tolist() == [word in ids_by_word for word in lookup_words]
    assert ids.to_pylist() == [ids_by_word[word] for word in sorted(ids_by_word)]

    # A minimal transducer has one state per distinct residual function, plus start and end states.
    suffixes_by_prefix = defaultdict(dict)
    for word, word_ids in ids_by_word.items():
        for prefix_length in range(1, len(word) + 1):
            suffixes_by_prefix[word[:prefix_length]][word[prefix_length:]] = tuple(
                word_ids
            )
    residuals = {
        frozenset(
            (suffix, ids[len(commonprefix(list(ids_by_suffix.values()))) :])
            for suffix, ids in ids_by_suffix.items()
        )
        for ids_by_suffix in suffixes_by_prefix.values()
    }
    assert lexicon.state_count == len(residuals) + 2 < len(suffixes_by_prefix) / 2


def test_rejects_unsupported_tokenizer():
    with pytest.raises(UnsupportedTokenizerError):
        Codec.read(tokenizer_path("word_bpe_49k.json"))


def test_corpus_digests_match_reference_tokenizer(
    spark, corpus_dir, corpus, library_ids
):
    def build_expected_row(doc_id, text):
        ids = library_ids(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result = queries.bpe_round_trip(spark, corpus_dir)
    assert to_multiset(result.collect()) == to_multiset(
        build_expected_row(*doc) for doc in corpus.items()
    )
