"""Turn raw documents into training tokens: quality filtering, exact and near deduplication, source mixing, tokenisation.

Every stage takes a session, the previous stage's output, and the directory of input tables. All but the last return
rows with the ``documents`` schema. See each stage's operator for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from hustings.llm.exact_dedup import drop_copies
from hustings.llm.jaccard import drop_near_duplicates
from hustings.llm.mixing import SourceMix
from hustings.llm.queries import read_corpus_table, quality_model, tokenise
from hustings.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels``. Null and empty texts are scored by its bias alone."""
    return quality_model(docs, read_corpus_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id. Null text is treated as empty."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target by dropping, keeping or duplicating rows. Null is a separate source."""
    return SourceMix(docs).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and a digest of the decoded text for every row, including duplicates. Null text has no ids."""
    return tokenise(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
