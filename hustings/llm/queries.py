"""Queries for the corpus operators. Each takes a SparkSession and a directory containing ``<table>.parquet``.

Each query applies one operator to a full table and returns per-row results, hashing long texts and token id sequences.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from hustings.llm.bpe import encode_and_decode
from hustings.llm.exact_dedup import mark_exact_duplicates
from hustings.llm.jaccard import near_duplicate_groups
from hustings.llm.merges import Vocabulary
from hustings.llm.mixing import SourceMix
from hustings.llm.neighbours import nearest_neighbours
from hustings.llm.quality import ACCEPT_THRESHOLD, QualityModel, train_quality_model
from hustings.llm.repeats import remove_repeats
from hustings.llm.secret_scan import PATTERNS, find_secrets
from hustings.llm.token_files import read_token_files, write_token_files
from hustings.sources.scratch import scratch_folder


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back the location and checksum of each document's token ids."""
    path = f"{scratch_folder(spark)}/tokens"
    tokenizer_file = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, tokenizer_file
    )
    return read_token_files(spark, path, with_ids=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality_model(docs, read_corpus_table(spark, data_dir, "labels")).score(
        docs.select("doc_id", "text")
    )
    predicted = (col("score") >= ACCEPT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on 75% of the labels, holding out the rest for evaluation."""
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    tokens = tokenise(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)
    return tokens.select(
        "doc_id", "n_tokens", sha2("ids", 256).alias("ids_sha256"), "decoded_sha256"
    )


def tokenise(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each row with the multilingual vocabulary, returning packed ``ids`` and a digest of the decoded bytes."""
    vocabulary = Vocabulary.load(
        _tokenizer_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    decoded = encode_and_decode(docs, vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts per known pattern, their span digest, and all spans as text."""
    kinds = [pattern.kind for pattern in PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours, among all vectors, of each vector whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % query_every == 0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document when a budget of 1.5x the corpus is split across sources by weight."""
    return (
        SourceMix(read_corpus_table(spark, data_dir, "documents"))
        .report()
        .drop("budget")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document, returning removal counts and a digest of the rest."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {filename}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, filename)
