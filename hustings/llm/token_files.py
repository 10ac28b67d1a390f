"""Read and write compressed files of token ids, sorted by ascending ``doc_id``.

A directory has one file per ``doc_id`` range. A file is a sequence of blocks, which hold whole documents and can be
decoded independently. Each block is a row of an uncompressed Parquet file, so Spark can commit the files on any file
system and split them for reading. The block layout is as follows, with all numbers little-endian:

    "HTK1" | vocabulary size u32 | document count u32 | CRC-32 of the token ids as u32 values
    for each document: doc_id i64 | null flag u8 | token count u32
    range-coded token ids
    CRC-32 of all preceding bytes
"""

import json
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from tokenizers import Tokenizer

from hustings.llm.arrays import (
    flatten_list_column,
    list_column,
    lengths_to_offsets,
    text_chunk_slices,
)
from hustings.llm.columns import select_id_and_text
from hustings.llm.lexicon import IDS, Lexicon, encode_words
from hustings.llm.range_coder import decode_ids, encode_ids
from hustings.llm.shipping import ship_library

_MAGIC = b"HTK1"
_HEADER = struct.Struct("<4sIII")
_CHECKSUM = struct.Struct("<I")
_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_BLOCKS_SCHEMA = "shard int, start_in_shard long, n_tokens long, block binary"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_CALL = 64
# The representations of a space and a newline in byte-level vocabularies.
_SPELT_SPACE, _SPELT_LINE_BREAK = "Ġ", "Ċ"


class CorruptBlockError(ValueError):
    """Raised when a block fails its integrity checks."""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int = 0,
    block_text_bytes: int = 4 << 20,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids to the new directory ``path``.

    Null or empty text yields only ``eos_id``, and special tokens in the input are encoded as ordinary text. A document
    longer than ``block_text_bytes`` produces an oversized block. Null ids sort first; rows with the same id are all
    written, ordered by text hash. Other columns are ignored, and an empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        shard = pa.array([TaskContext.get().partitionId()], pa.int32())
        tokens_written = 0
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], block_text_bytes):
                ids, offsets = flatten_list_column(
                    tokenizer.encode(batch["text"][chunk])
                )
                ids = np.insert(ids, offsets[1:], eos_id)
                block = pack_block(batch["doc_id"][chunk], np.diff(offsets) + 1, ids)
                yield pa.record_batch(
                    {
                        "shard": shard,
                        "start_in_shard": [tokens_written],
                        "n_tokens": [len(ids)],
                        "block": [block],
                    }
                )
                tokens_written += len(ids)

    sort_keys = ["doc_id", "tie"]
    keyed_docs = select_id_and_text(docs).withColumn("tie", xxhash64("text"))
    blocks = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_blocks, _BLOCKS_SCHEMA)
    )
    # By default, Parquet would buffer 100 of these large rows before its first page size check.
    parquet_options = {
        "parquet.page.size.row.check.min": "1",
        "parquet.block.size": str(8 << 20),
    }
    blocks.write.options(**parquet_options).parquet(path, compression="none")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    Every block is decoded and its checksums verified, even if ``with_ids`` is false. A corrupt block fails the job.
    """
    ship_library(spark)

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                doc_ids, offsets, ids = unpack_block(block.as_py())
                columns = {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        _checksum(ids[doc_start:doc_end])
                        for doc_start, doc_end in pairwise(offsets.tolist())
                    ],
                }
                yield pa.record_batch(
                    columns | {"ids": list_column(ids, offsets)}
                    if with_ids
                    else columns
                )

    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    # There is only one row per file, which keeps both the unpartitioned window and the broadcast small.
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("before"),
    )
    blocks_with_offsets = blocks.join(broadcast(shard_offsets), "shard").withColumn(
        "start", col("before") + col("start_in_shard")
    )
    return blocks_with_offsets.select("start", "block").mapInArrow(
        decode_blocks, _DOCUMENTS_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def pack_block(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize documents into a block, given their ``lengths`` in tokens and their concatenated token ``ids``."""
    entries = np.empty(len(doc_ids), _ENTRY)
    entries["doc_id"], entries["is_null"], entries["n_tokens"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        lengths,
    )
    vocabulary_size = int(ids.max()) + 1
    header = _HEADER.pack(_MAGIC, vocabulary_size, len(entries), _checksum(ids))
    body = header + entries.tobytes() + encode_ids(ids, vocabulary_size)
    return body + _CHECKSUM.pack(zlib.crc32(body))


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Verify and deserialize a block into document ids, token offsets and token ids."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlockError("The block's bytes do not match their checksum")
    _, vocabulary_size, doc_count, ids_checksum = _HEADER.unpack_from(body)
    entries = np.frombuffer(body, _ENTRY, doc_count, _HEADER.size)
    offsets = lengths_to_offsets(entries["n_tokens"])
    ids = decode_ids(
        body[_HEADER.size + entries.nbytes :], int(offsets[-1]), vocabulary_size
    )
    if _checksum(ids) != ids_checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return (
        pa.array(entries["doc_id"].copy(), mask=entries["is_null"].copy()),
        offsets,
        ids,
    )


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


class _TextTokenizer:
    """A tokenizer wrapper that caches token ids per word for plain byte-level tokenizers."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lexicon = (
            Lexicon(_WORD_CACHE_SIZE)
            if _encodes_word_by_word(json.loads(definition))
            else None
        )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        first_chars = np.array([(token or "")[:1] for token in tokens])
        self._opens_with_space = first_chars == _SPELT_SPACE
        self._is_line_break = first_chars == _SPELT_LINE_BREAK

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._lexicon is None:
            return encode_words(texts.cast(pa.binary()), self._encode_each)
        return self._lexicon.encode(texts, self._encode_words, learn=True)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ],
            IDS,
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words, batching alphanumeric ones (delimited by a leading space or newline) to cut call overhead."""
        is_alnum = np.array([word.removeprefix(" ").isalnum() for word in words], bool)
        delimited = [
            word if word[0] == " " else f"\n{word}"
            for word in compress(words, is_alnum)
        ]
        batches = [
            "".join(delimited[i : i + _WORDS_PER_CALL])
            for i in range(0, len(delimited), _WORDS_PER_CALL)
        ]
        ids, _ = flatten_list_column(self._encode_each(batches))
        is_newline = self._is_line_break[ids]
        starts = np.flatnonzero(
            np.append(is_newline | self._opens_with_space[ids], True)
        )
        alnum_ids = list_column(
            ids[~is_newline], lengths_to_offsets(~is_newline)[starts]
        )
        all_ids = pa.concat_arrays(
            [alnum_ids, self._encode_each(list(compress(words, ~is_alnum)))]
        )
        return all_ids.take(
            np.where(
                is_alnum, np.cumsum(is_alnum), len(alnum_ids) + np.cumsum(~is_alnum)
            )
            - 1
        )


def _encodes_word_by_word(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and all(token["special"] for token in definition["added_tokens"])
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> _TextTokenizer:
    """Return one tokenizer per Python worker, so its word cache is reused across tasks."""
    return _TextTokenizer(definition)
