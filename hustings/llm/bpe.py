"""Byte-level BPE for a whole corpus, applying merges per distinct word rather than per occurrence.

Spark counts words across all documents and encodes the most frequent ones in parallel. The result is broadcast as a
lexicon of bounded size. Tasks that encode the documents fall back to applying the merges for words missing from the
lexicon, so its size affects performance but never the token ids. The texts themselves are not shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, floor, length, lit, log2

from hustings.llm.arrays import (
    binary_column,
    flatten_binary_column,
    flatten_list_column,
    chunk_slices,
    split_batches,
)
from hustings.llm.columns import select_id_and_text
from hustings.llm.lexicon import MAX_WORD_BYTES, Lexicon, split_words, encode_words
from hustings.llm.merges import Vocabulary
from hustings.llm.shipping import ship_library
from hustings.sources.scratch import materialized

LEXICON_WORDS = 500_000
_CHUNK_BYTES = 2 << 20
_CHUNK_IDS = 1 << 18


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Tokenise each row's text without special tokens, returning ``doc_id``, ``n_tokens`` and ``ids``.

    Null or empty text yields no tokens, and long text is never truncated. Null ids and duplicate rows are preserved.
    Other columns are ignored, and empty input returns no rows. At most ``lexicon_words`` words are broadcast.
    """
    return _encode(
        docs, vocabulary, lexicon_words, lambda ids: {"ids": ids}, "ids array<int>"
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` array into the binary column ``decoded``, preserving other columns.

    A null or empty array decodes to empty bytes. An out-of-vocabulary id raises an error.
    """
    ship_library(encoded.sparkSession)
    token_bytes = _broadcast_token_bytes(encoded, vocabulary)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _ids_to_bytes(ids, token_bytes.value)

    return encoded.withColumn("decoded", decode("ids"))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Encode and decode in one pass, so token ids can be stored with proof that they round-trip to the original text.

    Here ``ids`` is packed in the training format: a binary string of little-endian unsigned 32-bit integers.
    """
    token_bytes = _broadcast_token_bytes(docs, vocabulary)

    def build_columns(ids: pa.ListArray) -> dict[str, pa.Array]:
        values, offsets = flatten_list_column(ids)
        packed = binary_column(values.astype("<u4").view(np.uint8), 4 * offsets)
        return {"ids": packed, "decoded": _ids_to_bytes(ids, token_bytes.value)}

    return _encode(
        docs, vocabulary, lexicon_words, build_columns, "ids binary, decoded binary"
    )


def _encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon_words: int,
    build_columns: Callable[[pa.ListArray], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    spark = docs.sparkSession
    ship_library(spark)
    texts = select_id_and_text(docs)
    merges = spark.sparkContext.broadcast(Vocabulary(vocabulary.ranks))
    lexicon = spark.sparkContext.broadcast(
        _build_corpus_lexicon(texts, merges, lexicon_words)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_BYTES):
            ids = lexicon.value.encode(batch["text"], merges.value.encode)
            base_columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
            }
            yield pa.record_batch(base_columns | build_columns(ids))

    return texts.mapInArrow(encode_batches, f"doc_id long, n_tokens long, {schema}")


def _build_corpus_lexicon(docs: DataFrame, merges: Broadcast, capacity: int) -> Lexicon:
    """Precompute token ids for the most frequent words, using the lowest frequency cutoff that fits ``capacity``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 3 * _CHUNK_BYTES):
            words, _ = split_words(batch["text"])
            yield pa.record_batch(
                words.value_counts().flatten(), names=["word", "uses"]
            )

    def apply_merges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "ids", encode_words(batch["word"], merges.value.encode)
            )

    partial_counts = (
        docs.select("text")
        .mapInArrow(count_words, "word binary, uses long")
        .filter(length("word") <= MAX_WORD_BYTES)
    )
    with materialized(
        partial_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(col("uses") > 1)
    ) as word_counts:
        # Bin counts on a log scale (eight bins per doubling) to limit the unpartitioned window to a few hundred rows.
        frequency_bin = floor(8 * log2("uses")).alias("grade")
        histogram = word_counts.groupBy(frequency_bin).agg(
            count("*").alias("words"), F.min("uses").alias("uses")
        )
        cumulative_counts = histogram.select(
            "uses", F.sum("words").over(Window.orderBy(desc("grade"))).alias("room")
        )
        (min_count,) = (
            cumulative_counts.filter(col("room") <= capacity).agg(F.min("uses")).first()
        )
        frequent_words = word_counts.filter(col("uses") >= lit(min_count))
        entries = frequent_words.mapInArrow(
            apply_merges, "word binary, uses long, ids array<int>"
        ).toArrow()
    entries, lexicon = entries.sort_by([("uses", "descending")]), Lexicon(len(entries))
    lexicon.add(
        entries["word"].combine_chunks().cast(pa.binary()),
        entries["ids"].combine_chunks(),
    )
    return lexicon


def _broadcast_token_bytes(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary.spellings(), pa.binary())
    )


def _ids_to_bytes(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    decoded_chunks = []
    for chunk in chunk_slices(flatten_list_column(ids)[1], _CHUNK_IDS):
        values, offsets = flatten_list_column(ids[chunk])
        tokens = token_bytes.take(values)
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary")
        data, token_offsets = flatten_binary_column(tokens)
        decoded_chunks.append(binary_column(data, token_offsets[offsets]))
    return pa.concat_arrays(decoded_chunks)
