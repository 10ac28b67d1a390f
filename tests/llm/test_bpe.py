import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from hustings.llm.bpe import decode_ids, encode_texts
from hustings.llm.lexicon import Lexicon
from hustings.llm.merges import SPLIT_PATTERN, Vocabulary
from hustings.llm.queries import bpe_round_trip
from tests.comparison import tuples
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, read_sample_rows

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x1c\x85   　'.,!_stvel1٣éß×д漢😀", max_size=30
) | st.text(max_size=30)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.load(str(tokenizer_dir / "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken_encoder(vocabulary.ranks)


def tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_cached_word_encoding_matches_tiktoken(vocabulary, expected_ids, texts):
    lexicon = Lexicon(capacity=5)
    for _ in range(2):
        ids = lexicon.encode(pa.array(texts), vocabulary.encode, learn=True)
        assert ids.to_pylist() == [expected_ids(text) for text in texts]


@settings(max_examples=100, deadline=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=25)),
)
def test_merge_order_matches_tiktoken_when_token_ranks_before_its_parts(tokens, words):
    token_bytes = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(token_bytes)}
    assert Vocabulary(ranks).encode(words) == list(map(tiktoken_encoder(ranks), words))


def test_encodes_very_long_word(vocabulary, expected_ids):
    word = "a" * 10_001 + "ha" * 5_000
    assert vocabulary.encode([word]) == [expected_ids(word)]


@pytest.mark.parametrize("lexicon_words", [0, 100, 500_000])
def test_edge_case_rows_round_trip_for_any_lexicon_size(
    spark, vocabulary, expected_ids, lexicon_words
):
    encoded = encode_texts(
        documents(spark, make_edge_case_rows()), vocabulary, lexicon_words=lexicon_words
    )
    texts = [(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()]
    expected = [
        (doc_id, len(expected_ids(text)), expected_ids(text), text.encode())
        for doc_id, text in texts
    ]
    assert tuples(decode_ids(encoded, vocabulary)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        tuples(decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary))
        == []
    )


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark, vocabulary):
    assert tuples(
        decode_ids(spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids"), vocabulary)
    ) == [(None, b"")]
    with pytest.raises(PythonException):
        decode_ids(spark.sql("SELECT array(999999) AS ids"), vocabulary).collect()


def test_query_matches_tiktoken(spark, sample_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*row)
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert tuples(bpe_round_trip(spark, sample_dir)) == sort_rows(expected)
