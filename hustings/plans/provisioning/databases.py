"""Loading election data into the Spark catalog or a relational database, and verifying the load."""

import uuid
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from hustings.functions.votes import sum_or_zero
from hustings.operators.integrity import accepted, check_lengths, filter_rejected
from hustings.operators.joins import flag_existing_keys
from hustings.schemas import ELECTION_TABLE_SCHEMAS
from hustings.session import is_local
from hustings.sources import catalog
from hustings.sources.database import Database
from hustings.sources.scratch import materialize, scratch_folder
from hustings.sources.store import ElectionStore
from hustings.sources.tables import new_label

DATABASE_URL_SETTING = "spark.hustings.database.url"


def describe_table(name: str, rows: DataFrame) -> DataFrame:
    """Profile a table in a single scan, returning each column's ordinal position, data type and non-null count."""
    column_stats = [
        struct(
            lit(name).alias("table_name"),
            lit(column.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(column.dataType.simpleString()).alias("data_type"),
            count("*").alias("table_rows"),
            count(column.name).alias("filled_rows"),
        )
        for ordinal, column in enumerate(rows.schema, start=1)
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def load_catalog(store: ElectionStore, buckets: int | None = None) -> None:
    """Load the store's three tables into the current catalog database, overwriting any previous load."""
    catalog.replace_tables(
        store.spark,
        {name: table.read() for name, table in store.tables.items()},
        buckets,
    )


def load_database(store: ElectionStore, database: Database) -> None:
    """Insert the store's new rows into the database. Rows over a length limit are quarantined in ``database_<table>``."""
    database.create_tables()
    for name, table in store.tables.items():
        validated = check_lengths(table.read())
        store.quarantine(f"database_{name}", ELECTION_TABLE_SCHEMAS[name]).replace(
            filter_rejected(validated), new_label()
        )
        database.append_new(accepted(validated), name)


def summarise_states(
    candidates: DataFrame, voters: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return each state's registered voters, turnout count, votes for roster candidates and latest voting time."""
    # Pre-aggregate by state and candidate: JDBC tables have no size statistics, so Spark will not broadcast the roster.
    state_candidate_totals = (
        voters.join(votes, "voter_id", "left")
        .groupBy("address_state", "candidate_id")
        .agg(
            count("*").alias("voters"),
            F.sum("vote").alias("vote"),
            F.max("voting_time").alias("last_time"),
        )
    )
    return (
        flag_existing_keys(
            state_candidate_totals, candidates, "candidate_id", "on_roster"
        )
        .groupBy("address_state")
        .agg(
            F.sum("voters").alias("registered"),
            sum_or_zero(when(col("candidate_id").isNotNull(), col("voters"))).alias(
                "voted"
            ),
            sum_or_zero(when(col("on_roster"), col("vote"))).alias("total_votes"),
            F.max("last_time").alias("last_voting_time"),
        )
    )


def provision_election_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the three tables in a temporary catalog database, profile them, then drop them."""
    database = f"election_{uuid.uuid4().hex}"
    catalog.create_database(spark, database, scratch_folder(spark))
    try:
        with catalog.use_database(spark, database):
            load_catalog(ElectionStore.scratch(spark, data_dir))
            # Jobs also call this on every startup; the profile confirms that it preserves existing rows.
            catalog.create_tables(spark)
            table_profiles = (
                describe_table(name, catalog.read_table(spark, name))
                for name in ELECTION_TABLE_SCHEMAS
            )
            combined_profile = materialize(
                reduce(DataFrame.unionByName, table_profiles)
            )
            catalog.drop_tables(spark)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return combined_profile


def database_load_and_read(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the three tables into a relational database, read them back and summarise them by state.

    If ``database`` is omitted, the JDBC URL comes from ``spark.hustings.database.url``. If that is also unset, a local
    session falls back to a new embedded Derby database, which is not accessible to other processes.
    """
    database = database or _default_database(spark)
    load_database(ElectionStore.scratch(spark, data_dir), database)
    return summarise_states(*(database.read(name) for name in ELECTION_TABLE_SCHEMAS))


def _default_database(spark: SparkSession) -> Database:
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url:
        return Database(spark, url)
    scratch_uri = urlsplit(scratch_folder(spark))
    if not is_local(spark) or scratch_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that every executor can reach"
        )
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{scratch_uri.path}/derby.log"
    )
    return Database(spark, f"jdbc:derby:{scratch_uri.path}/election;create=true")
