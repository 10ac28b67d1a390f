"""Archive the vote topic as typed Parquet so downstream analysis does not have to parse the JSON again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from hustings.functions.times import utc_date, utc_hour
from hustings.schemas import VOTE_MESSAGE_SCHEMA
from hustings.sources.store import ElectionStore
from hustings.streaming.decoding import DecodedVotes
from hustings.streaming.replay import replay
from hustings.streaming.service import StreamingService


def vote_archive(store: ElectionStore) -> DecodedVotes:
    """Return the archive of all vote message fields. Filters on ``voting_date`` or ``voting_hour`` prune partitions."""
    partition_columns = {
        "voting_date": utc_date("voting_time"),
        "voting_hour": utc_hour("voting_time"),
    }
    return DecodedVotes(
        store, "vote_archive", VOTE_MESSAGE_SCHEMA.names, partition_columns
    )


def start_archive(
    service: StreamingService, store: ElectionStore, vote_messages: DataFrame
) -> None:
    """Archive parseable messages, however late, partitioned by voting date and hour, and quarantine the rest."""
    vote_archive(store).start(service, vote_messages)


def stream_archive_vote_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the entire vote topic and return summary statistics for each partition."""
    archive = vote_archive(
        replay(spark, data_dir, start_archive, "vote_messages")
    ).read()
    return archive.groupBy("voting_date", "voting_hour").agg(
        count("*").alias("messages"),
        count_distinct("voter_id").alias("voters"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
