"""Working space for intermediate results, in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hustings.session import is_local, session_settings
from hustings.sources.folders import TemporaryFolder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Shuffle files are not needed once the table is written, so delete them without waiting for garbage collection.
_STORE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_CACHE_SETTINGS = {
    # IDs and names compress poorly, and compression triples the time it takes to populate the cache.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Otherwise a small result stays spread over every shuffle partition and is written as many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {_SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty temporary directory accessible to all executors."""
    return TemporaryFolder(spark, _get_shared_folder(spark))


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared temporary directory that lasts until application exit, and return its path."""
    return create_temporary_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write it to a scratch table and return a scan of that table.

    The table survives executor loss, truncates the lineage, and gives the optimiser accurate size statistics for
    planning downstream joins.
    """
    return _checkpoint_to_parquet(rows, scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table when the ``with`` block exits."""
    with create_temporary_folder(rows.sparkSession) as folder:
        yield _checkpoint_to_parquet(rows, folder.path)


class IterationCheckpointer:
    """Checkpoint an iterative computation, deleting each scratch table as soon as the next is written."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration's result, which may depend on the previous checkpoint."""
        previous_folder, self._folder = self._folder, create_temporary_folder(
            rows.sparkSession
        )
        checkpointed_df = _checkpoint_to_parquet(rows, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df


def _checkpoint_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with session_settings(spark, _STORE_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors within a ``with`` block. Lost cache blocks are recomputed."""
    with session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


@contextmanager
def counted(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but populate the cache eagerly so downstream joins are planned with accurate size statistics."""
    with cached(rows):
        rows.count()
        yield rows
