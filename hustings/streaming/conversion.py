"""Join the voter and vote topics to measure the time from a voter message to that voter's vote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    lit,
    unix_date,
)

from hustings.functions.times import DAY, MICROS, micros_between, utc_date
from hustings.operators.joins import prefilter_for_join, tiled_join
from hustings.operators.messages import parse_messages, parse_votes
from hustings.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    TEXT,
    TIMESTAMP,
    VOTER_MESSAGE_SCHEMA,
    struct,
)
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table
from hustings.streaming.replay import replay
from hustings.streaming.service import StreamingService

_ARRIVALS_SCHEMA = struct(
    is_vote=BOOLEAN,
    seq=BIGINT,
    voter_id=TEXT,
    candidate_id=TEXT,
    published_at=TIMESTAMP,
    day=DATE,
)
_MATCHES_SCHEMA = struct(
    voter_seq=BIGINT,
    vote_seq=BIGINT,
    voter_id=TEXT,
    candidate_id=TEXT,
    wait_seconds=BIGINT,
)


def _arrivals_table(store: ElectionStore) -> Table:
    return store.table("conversion_arrivals", _ARRIVALS_SCHEMA, partition_by=["day"])


def _matches_table(store: ElectionStore) -> Table:
    return store.table("conversion_matches", _MATCHES_SCHEMA)


def start_conversion(
    service: StreamingService,
    store: ElectionStore,
    voter_messages: DataFrame,
    vote_messages: DataFrame,
) -> None:
    """Join each voter message to that voter's votes in the following 24 hours and append the matches.

    A stream-stream join would need watermarks, which drop late rows, and would keep all messages for a hot key in one
    state store. Instead, each batch is joined with the stored messages from the same and adjacent days.
    """
    voters = parse_messages(
        voter_messages, VOTER_MESSAGE_SCHEMA, "voter_id"
    ).withColumn("is_vote", lit(False))
    votes = parse_votes(vote_messages, "voter_id", "candidate_id").withColumn(
        "is_vote", lit(True)
    )
    events = voters.unionByName(votes, allowMissingColumns=True).dropna(
        subset=["voter_id"]
    )
    arrivals = _arrivals_table(store)
    matches = _matches_table(store)

    def match_events(batch: DataFrame, label: str) -> None:
        # Write matches first, so the stored arrivals never include this batch when the join runs.
        if not matches.has(label):
            min_day, max_day = batch.agg(
                F.min(unix_date("day")), F.max(unix_date("day"))
            ).first()
            in_date_range = col("day").between(
                *(date_from_unix_date(lit(day)) for day in (min_day - 1, max_day + 1))
            )
            history = prefilter_for_join(
                arrivals.read().filter(in_date_range), batch, ["voter_id"]
            )
            matches.append(
                _join_voters_to_votes(batch, batch.unionByName(history)).unionByName(
                    _join_voters_to_votes(history, batch)
                ),
                label,
            )
        arrivals.append(batch, label)
        arrivals.fold()

    service.each_batch(
        "conversion", events.withColumn("day", utc_date("published_at")), match_events
    )


def _join_voters_to_votes(voter_side: DataFrame, vote_side: DataFrame) -> DataFrame:
    voters = voter_side.filter(~col("is_vote")).select(
        "voter_id",
        col("seq").alias("voter_seq"),
        col("published_at").alias("announced_at"),
        explode(array("day", date_add("day", 1))).alias("day"),
    )
    votes = vote_side.filter("is_vote").withColumnRenamed("seq", "vote_seq")
    wait_micros = micros_between("announced_at", "published_at")
    return (
        tiled_join(votes, voters, ["voter_id", "day"], "vote_seq", "voter_seq")
        .filter(wait_micros.between(0, DAY * MICROS))
        .withColumn("wait_seconds", floor(wait_micros / MICROS))
        .select(_MATCHES_SCHEMA.names)
    )


def read_conversion(store: ElectionStore) -> DataFrame:
    """Return the matches so far, plus a row with null vote columns for each unmatched voter message."""
    matches = _matches_table(store).read()
    voters = (
        _arrivals_table(store)
        .read()
        .filter(~col("is_vote"))
        .select(col("seq").alias("voter_seq"), "voter_id")
    )
    unmatched = voters.join(
        matches.select("voter_seq").distinct(), "voter_seq", "left_anti"
    )
    return matches.unionByName(unmatched, allowMissingColumns=True)


def stream_registration_to_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every voter message, left-joined to that voter's votes in the following 24 hours."""
    return read_conversion(
        replay(spark, data_dir, start_conversion, "voter_messages", "vote_messages")
    )
