"""Export the voter roll for state offices and publish it to the voter topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    regexp_replace,
    sha2,
    substring,
)

from hustings.operators.edits import filter_rows
from hustings.operators.messages import decode_messages, decode_payload, encode_messages
from hustings.schemas import TEXT, VOTER_MESSAGE_SCHEMA, VOTERS_SCHEMA, struct
from hustings.sources.folders import Folder
from hustings.sources.store import VOTER_TOPIC, ElectionStore
from hustings.sources.tables import new_label

_EXPORT_NAME = "state_rolls"
_READABLE_CHARACTERS = 40


def state_folder(state: Column) -> Column:
    """Build a partition directory name that is unique per state and safe on any file system.

    The raw state name is unsafe: Spark writes nulls and empty strings to the same partition, and a file system may be
    case-insensitive or limit name length. Use a readable prefix followed by a hash of the exact name instead.
    """
    prefix = substring(
        regexp_replace(state, "[^A-Za-z0-9]+", "_"), 1, _READABLE_CHARACTERS
    )
    return coalesce(concat(prefix, lit("-"), sha2(state, 224)), lit("no_state"))


def state_rolls(store: ElectionStore) -> DataFrame:
    """Read the latest export from the store's ``state_rolls`` directory: plain Parquet, partitioned by state."""
    return store.spark.read.schema(struct(VOTERS_SCHEMA, state_folder=TEXT)).parquet(
        f"{store.root}/{_EXPORT_NAME}"
    )


def export_states(store: ElectionStore) -> None:
    """Replace the export with the current roll. Small states get one file; large ones are split across tasks.

    Partition paths are stable across exports. The new export is staged and swapped in only once it is complete, and
    the previous one is archived in the store's ``superseded`` directory.
    """
    root = Folder(store.spark, store.root)
    label = new_label()
    export_dir = root.child(_EXPORT_NAME)
    staging_dir = root.child(f"_writing-{label}")
    voters = store.roll.read().select(
        *VOTERS_SCHEMA.names, state_folder(col("address_state")).alias("state_folder")
    )
    voters.hint("rebalance", "state_folder").write.parquet(
        staging_dir.path, partitionBy="state_folder"
    )
    if export_dir.exists():
        root.child("superseded").create()
        export_dir.rename(root.child(f"superseded/{_EXPORT_NAME}-{label}"))
    staging_dir.rename(export_dir)


def read_state_roll(store: ElectionStore, state: str | None) -> DataFrame:
    """Read one state's exported voters. Partition pruning skips the files of all other states."""
    partition_filter = col("state_folder") == state_folder(lit(state).cast("string"))
    return filter_rows(
        state_rolls(store).filter(partition_filter), address_state=state
    ).select(VOTERS_SCHEMA.names)


def publish_roll(store: ElectionStore) -> None:
    """Publish every voter to the voter topic, to bootstrap a new consumer or restore a lost topic."""
    store.topic(VOTER_TOPIC).publish(
        encode_messages(store.roll.read(), "voter_id", VOTERS_SCHEMA.names), new_label()
    )


def export_state_rolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the roll and summarize each state's partition."""
    store = ElectionStore.scratch(spark, data_dir)
    export_states(store)
    return (
        state_rolls(store)
        .groupBy("address_state")
        .agg(
            count("*").alias("registered"),
            count_distinct("address_city").alias("cities"),
            F.min("voter_id").alias("first_voter_id"),
            F.max("voter_id").alias("last_voter_id"),
        )
    )


def publish_voter_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the voter topic from the roll and read it back, decoding the fields most prone to corruption."""
    store = ElectionStore.scratch(spark, data_dir)
    publish_roll(store)
    fields = [
        "voter_name",
        "date_of_birth",
        "address_street",
        "address_postcode",
        "registered_age",
    ]
    messages = decode_messages(
        store.topic(VOTER_TOPIC).read(), VOTER_MESSAGE_SCHEMA, *fields
    )
    typed_columns = {
        "payload": decode_payload(),
        "date_of_birth": col("date_of_birth").try_cast("date"),
    }
    return messages.withColumns(typed_columns).select("msg_key", "payload", *fields)
