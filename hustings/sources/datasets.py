"""Batch and streaming readers for dataset directories (one ``<table>.parquet`` per table) and landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hustings.schemas import DATASET_SCHEMAS


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def scan_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [scan_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a stream. The first micro-batch contains all files present at startup."""
    # The braces make the path a glob, which the file source accepts for both a single file and a directory.
    return spark.readStream.schema(DATASET_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )


def scan_folder(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Recursively read all files under ``path``."""
    return spark.read.load(
        path, format=file_format, schema=schema, recursiveFileLookup=True
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream existing and new files under ``path``. Each micro-batch includes all unprocessed files."""
    if {"maxfilespertrigger", "maxbytespertrigger"} & {key.lower() for key in options}:
        raise ValueError(
            "A limit on files would let their dates decide what came first; set spark.hustings.batch.rows"
        )
    # By default Spark silently skips a file that arrives with a modification time more than a week old.
    defaults = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    return spark.readStream.load(
        path, format=file_format, schema=schema, **(defaults | options)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as empty, so joins with it can be eliminated."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )
