"""Bucketed Parquet I/O. Spark keeps bucketing metadata only in its catalog, so each call registers a temporary table.

The tables are external, so dropping one does not affect its files or the DataFrames that read them.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hustings.sources.folders import Folder


def write_buckets(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to the new directory ``path``, bucketed by ``keys`` with one file per bucket."""
    location = Folder(df.sparkSession, path).full_path()
    with _temporary_table_name(df.sparkSession) as table_name:
        df.repartition(num_buckets, *keys).write.bucketBy(
            num_buckets, *keys
        ).saveAsTable(table_name, "parquet", path=location)


def scan_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read ``write_buckets`` output from the directories matching ``path``. A join on ``keys`` does not shuffle it."""
    table_ddl = f"({schema.toDDL()}) USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets:d} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} LOCATION :path",
            {"path": Folder(spark, path).full_path()},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"hustings_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
