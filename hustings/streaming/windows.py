"""Streaming vote counts over tumbling and sliding event-time windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, timestamp_seconds, unix_seconds, window

from hustings.functions.times import DAY, MINUTE, floor_time
from hustings.functions.votes import sum_or_zero
from hustings.operators.messages import parse_votes
from hustings.operators.tallies import watermark_votes
from hustings.schemas import BIGINT, TEXT, TIMESTAMP, struct
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table
from hustings.streaming.changelogs import read_last_published, write_changelog
from hustings.streaming.replay import replay
from hustings.streaming.service import StreamingService, StateSize

SLIDING_TURNOUT_TOPIC = "sliding_turnout"

_MINUTE_TOTALS_SCHEMA = struct(
    minute_start=TIMESTAMP, candidate_id=TEXT, messages=BIGINT, total_votes=BIGINT
)
_CLOSED_MINUTES_SCHEMA = struct(minute_start=TIMESTAMP, messages=BIGINT)
_WINDOW_MESSAGE_SCHEMA = struct(
    start_epoch=BIGINT, end_epoch=BIGINT, state=TEXT, total_votes=BIGINT
)
# Spark's watermark starts at the Unix epoch, so earlier events are always late. This shifts year 1 past the epoch.
_WATERMARK_SHIFT = 720_000 * DAY


def _shift_timestamp(timestamp_col: str, seconds: int) -> Column:
    return timestamp_seconds(unix_seconds(timestamp_col) + seconds)


def _parse_timestamped_votes(vote_messages: DataFrame, *fields: str) -> DataFrame:
    return parse_votes(vote_messages, "voting_time", *fields).dropna(
        subset=["voting_time"]
    )


def minute_totals_table(store: ElectionStore) -> Table:
    """Return the table of message counts and vote totals per minute and candidate."""
    return store.table(
        "votes_per_minute", _MINUTE_TOTALS_SCHEMA, keys=["minute_start", "candidate_id"]
    )


def start_votes_per_minute(
    service: StreamingService, store: ElectionStore, vote_messages: DataFrame
) -> None:
    """Upsert the per-minute totals that each batch changes. There is no watermark, so late votes update their window."""
    totals = (
        _parse_timestamped_votes(vote_messages, "candidate_id", "vote")
        .groupBy(
            floor_time("voting_time", MINUTE).alias("minute_start"), "candidate_id"
        )
        .agg(count("*").alias("messages"), sum_or_zero("vote").alias("total_votes"))
    )
    service.each_batch(
        "votes_per_minute",
        totals,
        minute_totals_table(store).upsert,
        "update",
        StateSize.SMALL,
    )


def closed_minutes(store: ElectionStore) -> Table:
    """Return the table of final message counts for closed one-minute windows."""
    return store.table("closed_minutes", _CLOSED_MINUTES_SCHEMA)


def start_closed_minutes(
    service: StreamingService, store: ElectionStore, vote_messages: DataFrame
) -> None:
    """Append each one-minute window's count once the watermark passes it, then evict its state."""
    votes = _parse_timestamped_votes(vote_messages).withColumn(
        "voting_time", _shift_timestamp("voting_time", _WATERMARK_SHIFT)
    )
    counts = (
        watermark_votes(votes)
        .groupBy(window("voting_time", "1 minute"))
        .agg(count("*").alias("messages"))
        .select(
            _shift_timestamp("window.start", -_WATERMARK_SHIFT).alias("minute_start"),
            "messages",
        )
    )
    service.each_batch(
        "closed_minutes",
        counts,
        closed_minutes(store).append,
        "append",
        StateSize.SMALL,
    )


def start_sliding_turnout(
    service: StreamingService, store: ElectionStore, vote_messages: DataFrame
) -> None:
    """Publish each batch's updated vote counts per state, over one-hour windows that slide every 15 minutes."""
    counts = (
        _parse_timestamped_votes(vote_messages, "address_state")
        .groupBy(
            window("voting_time", "1 hour", "15 minutes"),
            col("address_state").alias("state"),
        )
        .agg(count("*").alias("total_votes"))
        .withColumns(
            {
                "start_epoch": unix_seconds("window.start"),
                "end_epoch": unix_seconds("window.end"),
            }
        )
        .select(_WINDOW_MESSAGE_SCHEMA.names)
    )
    write_changelog(
        service, "sliding_turnout", counts, store.topic(SLIDING_TURNOUT_TOPIC), "state"
    )


def stream_votes_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote totals per candidate and event-time minute, including late arrivals."""
    return minute_totals_table(
        replay(spark, data_dir, start_votes_per_minute, "vote_messages")
    ).read()


def stream_closed_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final message count emitted for each closed one-minute window."""
    return closed_minutes(
        replay(spark, data_dir, start_closed_minutes, "vote_messages")
    ).read()


def stream_sliding_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote counts per state over one-hour windows that slide every 15 minutes."""
    topic = replay(spark, data_dir, start_sliding_turnout, "vote_messages").topic(
        SLIDING_TURNOUT_TOPIC
    )
    windows = read_last_published(
        topic,
        _WINDOW_MESSAGE_SCHEMA,
        ["start_epoch", "end_epoch", "state"],
        "total_votes",
    )
    return windows.select(
        timestamp_seconds("start_epoch").alias("window_start"),
        "state",
        timestamp_seconds("end_epoch").alias("window_end"),
        "total_votes",
    )
