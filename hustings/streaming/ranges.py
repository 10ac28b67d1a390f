"""Split a backlog into batches of bounded size while preserving arrival order.

Spark's file source would split a backlog by file, but rows are unordered both within and across files.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from hustings.operators.skew import range_bucket_index
from hustings.session import get_shuffle_partitions
from hustings.sources.scratch import create_temporary_folder

BATCH_ROWS_SETTING = "spark.hustings.batch.rows"
_DEFAULT_ROWS_PER_PARTITION = 250_000
_SAMPLES_PER_RANGE = 32


def get_batch_size(spark: SparkSession) -> int:
    """Return the target number of rows per batch. The default scales with the number of shuffle partitions."""
    return int(
        spark.conf.get(BATCH_ROWS_SETTING, None)
        or _DEFAULT_ROWS_PER_PARTITION * get_shuffle_partitions(spark)
    )


def split_by_seq_range(backlog: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield ``backlog`` in ascending ``seq`` ranges of about ``batch_size`` rows, deterministically across retries.

    A backlog with multiple ranges is first staged in shared storage, without a shuffle, so each range can be read
    independently.
    """
    spark = backlog.sparkSession
    stride = max(batch_size // _SAMPLES_PER_RANGE, 1)
    sampled = (
        backlog.filter(pmod(xxhash64("seq"), lit(stride)) == 0).select("seq").distinct()
    )
    boundaries = sorted(seq for (seq,) in sampled.collect())[
        batch_size // stride :: batch_size // stride
    ]
    if not boundaries:
        yield backlog
        return
    with create_temporary_folder(spark) as staging_dir:
        path = staging_dir.child("ranges").path
        backlog.withColumn(
            "_range", range_bucket_index(col("seq"), boundaries)
        ).write.parquet(path, partitionBy="_range")
        for range_index in range(len(boundaries) + 1):
            yield spark.read.schema(backlog.schema).parquet(
                f"{path}/_range={range_index}"
            )
