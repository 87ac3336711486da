"""Fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from kinfold.llm.bpe.codec import Codec
from kinfold.llm.inputs import tokenizer_path
from kinfold.llm.queries import BYTE_TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    """Return the path to a generated corpus of 1,000 documents."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the corpus as a mapping from document ID to text."""
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {doc["doc_id"]: doc["text"] for doc in docs}


@pytest.fixture(scope="session")
def codec():
    return Codec.read(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder backed by the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
