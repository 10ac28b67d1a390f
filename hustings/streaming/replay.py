"""Run a streaming job over stored input, for a recount, a test run or a backfill of a new store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hustings.operators.skew import range_bucket_index
from hustings.sources.datasets import scan_table, stream_folder, stream_table
from hustings.sources.folders import Folder
from hustings.sources.scratch import scratch_folder, create_temporary_folder
from hustings.sources.store import ElectionStore
from hustings.streaming.service import Job, run_job

INSTALMENTS_SETTING = "spark.hustings.replay.instalments"
_DEFAULT_INSTALMENTS = "2"


def run_backfill(
    spark: SparkSession, data_dir: str, job: Job, *tables: str
) -> ElectionStore:
    """Run ``job`` over the full tables, reading them in place, and return a new store containing its output."""
    store = ElectionStore.scratch(spark, data_dir)
    run_job(
        job,
        store,
        [stream_table(spark, data_dir, name) for name in tables],
        scratch_folder(spark),
    )
    return store


def replay(spark: SparkSession, data_dir: str, job: Job, *tables: str) -> ElectionStore:
    """Run ``job`` like ``run_backfill``, but deliver the tables in chunks ordered by ``seq``.

    The job stops after each chunk and resumes from its checkpoint. Stored rows are unordered, so this requires one copy
    of the input, without a shuffle. ``spark.hustings.replay.instalments`` sets the number of chunks, and therefore the
    batch size; a single chunk needs no copy.
    """
    num_chunks = int(spark.conf.get(INSTALMENTS_SETTING, _DEFAULT_INSTALMENTS))
    if num_chunks <= 1:
        return run_backfill(spark, data_dir, job, *tables)
    store = ElectionStore.scratch(spark, data_dir)
    checkpoint = scratch_folder(spark)
    with create_temporary_folder(spark) as staging_dir:
        sources = [
            _ReplaySource(
                scan_table(spark, data_dir, name), num_chunks, staging_dir.child(name)
            )
            for name in tables
        ]
        for chunk_index in range(num_chunks):
            for source in sources:
                source.release(chunk_index)
            run_job(job, store, [source.stream for source in sources], checkpoint)
    return store


class _ReplaySource:
    """A streaming source that splits stored rows into ``seq`` ranges and releases them one at a time."""

    def __init__(self, rows: DataFrame, num_chunks: int, staging_dir: Folder):
        self._held = staging_dir.child("held")
        self._released = staging_dir.child("released")
        self._released.create()
        self.stream = stream_folder(rows.sparkSession, self._released.path, rows.schema)

        probabilities = [
            chunk_index / num_chunks for chunk_index in range(1, num_chunks)
        ]
        boundaries = rows.approxQuantile(
            "seq", probabilities, relativeError=0.1 / num_chunks
        )
        chunked = rows.withColumn(
            "instalment", range_bucket_index(col("seq"), boundaries)
        )
        # Payloads and IDs have high cardinality, so dictionary encoding would only slow down the write.
        chunked.write.option("parquet.enable.dictionary", False).parquet(
            self._held.path, partitionBy="instalment"
        )

    def release(self, number: int) -> None:
        chunk_dir = self._held.child(f"instalment={number}")
        if chunk_dir.exists():
            chunk_dir.rename(self._released.child(str(number)))
