import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hustings.llm.queries import token_file_index
from hustings.llm.range_coder import MAX_VOCABULARY, decode_ids, encode_ids
from hustings.llm.token_files import (
    CorruptBlockError,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from hustings.session import session_settings
from tests.comparison import records, tuples
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def bits_per_id(ids, vocabulary_size):
    encoded = encode_ids(ids, vocabulary_size)
    assert np.array_equal(decode_ids(encoded, len(ids), vocabulary_size), ids)
    return 8 * len(encoded) / len(ids)


def whole_text_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 50_256]) | st.integers(0, 50_256), min_size=1),
    st.integers(1, 40),
)
def test_arbitrary_token_ids_round_trip(ids, repeats):
    bits_per_id(np.array(ids * repeats), 50_257)


@pytest.mark.parametrize("vocabulary_size", [1, 2, MAX_VOCABULARY])
def test_random_token_ids_round_trip_at_vocabulary_size_limits(vocabulary_size):
    bits_per_id(
        np.random.default_rng(0).integers(0, vocabulary_size, 200_001), vocabulary_size
    )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    skewed_ids = rng.choice(256, 200_000, p=[0.9, *[0.1 / 255] * 255])
    cyclic_ids = np.tile(rng.permutation(251), 800)
    # Bigrams are uniformly distributed, so predicting the next ID requires an order-2 context.
    second_order_ids = list(rng.integers(0, 17, (2, 200)))
    while len(second_order_ids) < 1000:
        second_order_ids.append((second_order_ids[-1] + 14 * second_order_ids[-2]) % 17)
    assert bits_per_id(skewed_ids, 256) < 2
    assert bits_per_id(cyclic_ids, 256) < 0.6
    assert bits_per_id(np.array(second_order_ids).T.ravel(), 256) < 0.6


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        encode_ids(np.array([5]), 5)


def test_detects_block_corruption_at_any_offset():
    block = pack_block(pa.array([7, None]), np.array([2, 1]), np.array([5, 0, 0]))
    assert unpack_block(block)[0].to_pylist() == [7, None]
    # Simulate corruption with a single bit flip or a truncated block.
    for offset in range(len(block)):
        for corrupted_block in (
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupted_block)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order_across_files_and_blocks(
    spark, tmp_path, tokenizer_dir, name
):
    rows = make_edge_case_rows() + [
        (doc_id, f"{generate_text(doc_id, 50)}. <|endoftext|>", "a")
        for doc_id in range(100, 200)
    ]
    rng = random.Random(0)
    edge_case_chars = " \n\t\r\x1c\x85\u00a0\u3000'.,!_stvel1²٣éß×д漢😀"
    rows += [
        (doc_id, "".join(rng.choices(edge_case_chars, k=80)), "a")
        for doc_id in range(200, 500)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs_df = documents(spark, rows)
        write_token_files(
            docs_df,
            str(tmp_path / "ids"),
            str(tokenizer_dir / name),
            block_text_bytes=2000,
        )
    actual = sorted(
        records(read_token_files(spark, str(tmp_path / "ids"))),
        key=lambda row: row["start"],
    )
    encode = whole_text_encoder(tokenizer_dir / name)

    assert len(list(tmp_path.glob("ids/*.parquet"))) > 1
    assert sort_rows((row["doc_id"], row["ids"]) for row in actual) == sort_rows(
        (row[0], encode(row[1])) for row in rows
    )
    assert [row["doc_id"] for row in actual] == sorted(
        (row[0] for row in rows), key=lambda i: (i is not None, i)
    )
    assert [row["start"] for row in actual] == [
        0,
        *np.cumsum([row["n_tokens"] for row in actual[:-1]]),
    ]


def test_handles_empty_input(spark, tmp_path, tokenizer_dir):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "ids"),
        str(tokenizer_dir / "byte_bpe_50k.json"),
    )
    assert tuples(read_token_files(spark, str(tmp_path / "ids"))) == []


def test_token_file_index_matches_whole_text_tokenization(
    spark, sample_dir, tokenizer_dir
):
    encode = whole_text_encoder(tokenizer_dir / "byte_bpe_50k.json")
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert tuples(token_file_index(spark, sample_dir)) == expected
