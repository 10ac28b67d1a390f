"""Manage the election tables in the Spark catalog so they can be queried with SQL."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hustings.schemas import ELECTION_TABLE_SCHEMAS
from hustings.sources.folders import Folder

_OWNERSHIP_PROPERTY = "hustings.own"


class TableOwnershipError(RuntimeError):
    """An election table name is taken by a table this library did not create. Nothing was dropped or replaced."""


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at ``location`` if it does not already exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        {"name": name, "path": location},
    )


@contextmanager
def use_database(spark: SparkSession, name: str) -> Iterator[str]:
    """Set the current database within a ``with`` block, yielding the name of the previous one."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield previous
    finally:
        spark.catalog.setCurrentDatabase(previous)


def create_tables(spark: SparkSession, num_buckets: int | None = None) -> None:
    """Create any election tables missing from the current database.

    If ``num_buckets`` is set, voters and votes are both bucketed by ``voter_id``, avoiding a shuffle in the many
    reports that join them. The tables are external and each gets a new location, so dropping one deletes no files
    and a recreated table starts empty.
    """
    for name in ELECTION_TABLE_SCHEMAS:
        if not spark.catalog.tableExists(_qualify_table_name(spark, name)):
            _create_table(
                spark, name, name, _new_table_location(spark, name), num_buckets
            )


def drop_tables(spark: SparkSession) -> None:
    """Drop the election tables from the current database if they exist. See ``TableOwnershipError``."""
    _check_table_ownership(spark)
    for name in ELECTION_TABLE_SCHEMAS:
        _drop_table(spark, name)


def replace_tables(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    num_buckets: int | None = None,
) -> None:
    """Replace each table named in ``sources`` with its DataFrame. All data is staged before any table is swapped."""
    _check_table_ownership(spark)
    locations = {name: _new_table_location(spark, name) for name in sources}
    for name, df in sources.items():
        staging_table = f"{name}_{uuid.uuid4().hex}"
        _create_table(spark, staging_table, name, locations[name], num_buckets)
        try:
            # Use one task per bucket; otherwise every task would write a file to every bucket.
            output_df = (
                df.repartition(num_buckets, "voter_id")
                if num_buckets and "voter_id" in df.columns
                else df
            )
            append_table(output_df, staging_table)
        finally:
            _drop_table(spark, staging_table)
    for name, location in locations.items():
        _drop_table(spark, name)
        _create_table(spark, name, name, location, num_buckets)


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to a table in the current database, matching columns by name."""
    df.select(read_table(df.sparkSession, name).columns).write.insertInto(
        _qualify_table_name(df.sparkSession, name)
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read an election table from the current database."""
    return spark.table(_qualify_table_name(spark, name))


def _new_table_location(spark: SparkSession, name: str) -> str:
    database_folder = Folder(
        spark,
        unquote(spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri),
    )
    table_folder = database_folder.child(f"{name}-{uuid.uuid4().hex}")
    table_folder.create()
    return table_folder.path


def _create_table(
    spark: SparkSession,
    name: str,
    schema_key: str,
    location: str,
    num_buckets: int | None,
) -> None:
    schema = ELECTION_TABLE_SCHEMAS[schema_key]
    bucketing = (
        f"CLUSTERED BY (voter_id) INTO {num_buckets:d} BUCKETS"
        if num_buckets and "voter_id" in schema.names
        else ""
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet {bucketing} LOCATION :path "
        f"TBLPROPERTIES ('{_OWNERSHIP_PROPERTY}' = 'true')",
        {"name": _qualify_table_name(spark, name), "path": location},
    )


def _drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(
        "DROP TABLE IF EXISTS IDENTIFIER(:name)",
        {"name": _qualify_table_name(spark, name)},
    )


def _check_table_ownership(spark: SparkSession) -> None:
    for name in (_qualify_table_name(spark, name) for name in ELECTION_TABLE_SCHEMAS):
        if spark.catalog.tableExists(name):
            properties = dict(
                spark.sql(
                    "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}
                ).collect()
            )
            if _OWNERSHIP_PROPERTY not in properties:
                raise TableOwnershipError(
                    f"The table {name} was not made by this library; choose another database"
                )


def _qualify_table_name(spark: SparkSession, name: str) -> str:
    """Prefix ``name`` with the current database so a temporary view of the same name cannot shadow the table."""
    return f"{spark.catalog.currentDatabase()}.{name}"
