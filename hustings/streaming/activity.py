"""Detect bursts (many messages in quick succession) and silences (long periods of inactivity).

Both depend on the gaps between consecutive timestamps. Events are grouped into time buckets as wide as the gap
threshold. No gap within a bucket can exceed it, so only each bucket's first and last timestamps are kept. Unlike a
session window, this is a plain aggregation: it pre-aggregates hot keys before the shuffle and accepts out-of-order rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lag, lead, when

from hustings.functions.times import MICROS, MINUTE, floor_time, micros_between
from hustings.operators.messages import parse_votes
from hustings.schemas import BIGINT, TEXT, TIMESTAMP, struct
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table
from hustings.streaming.replay import replay
from hustings.streaming.service import StreamingService, StateSize
from hustings.streaming.state import deduplicate_stream

BURST_GAP = 5 * MINUTE
BURST_MIN_BALLOTS = 3
SILENCE_GAP = 30 * MINUTE

_BALLOT_BUCKETS_SCHEMA = struct(
    voter_id=TEXT,
    candidate_id=TEXT,
    cell=TIMESTAMP,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    rows=BIGINT,
)
_SILENCES_SCHEMA = struct(state=TEXT, silent_from=TIMESTAMP, silent_until=TIMESTAMP)


def _aggregate_time_buckets(
    df: DataFrame, time_col: str, bucket_seconds: int, *keys: str
) -> DataFrame:
    return df.groupBy(*keys, floor_time(time_col, bucket_seconds).alias("cell")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        count("*").alias("rows"),
    )


def _ballot_buckets_table(store: ElectionStore) -> Table:
    return store.table("ballot_cells", _BALLOT_BUCKETS_SCHEMA)


def start_ballot_bursts(
    service: StreamingService, store: ElectionStore, ballots: DataFrame
) -> None:
    """Track ballot times per voter ID for ``read_bursts``. Duplicate rows are dropped however late they arrive."""
    buckets_table = _ballot_buckets_table(store)

    def append_batch(batch: DataFrame, label: str) -> None:
        buckets_table.append(
            _aggregate_time_buckets(
                batch, "received_at", BURST_GAP, "voter_id", "candidate_id"
            ),
            label,
        )
        buckets_table.fold()

    keyed_ballots = ballots.select(
        "seq", "voter_id", "candidate_id", "received_at"
    ).dropna(subset=["voter_id"])
    service.each_batch(
        "ballot_bursts",
        deduplicate_stream(keyed_ballots, "seq"),
        append_batch,
        "update",
        StateSize.LARGE,
    )


def read_bursts(
    store: ElectionStore, min_ballots: int = BURST_MIN_BALLOTS
) -> DataFrame:
    """Return all bursts, including ongoing ones. Window partitions are bounded by 288 buckets per voter ID per day."""
    buckets = _ballot_buckets_table(store).read()
    voter_window = Window.partitionBy("voter_id").orderBy("cell")
    continues_burst = (
        micros_between(lag("end").over(voter_window), "start") <= BURST_GAP * MICROS
    )
    burst_buckets = (
        buckets.groupBy("voter_id", "cell")
        .agg(
            F.min("first_at").alias("start"),
            F.max("last_at").alias("end"),
            F.sum("rows").alias("ballots"),
        )
        .withColumn("opened", when(continues_burst, None).otherwise(col("start")))
        .withColumn("burst_start", F.max("opened").over(voter_window))
        .withColumn(
            "burst_size",
            F.sum("ballots").over(Window.partitionBy("voter_id", "burst_start")),
        )
        .filter(col("burst_size") >= min_ballots)
    )
    return (
        buckets.join(burst_buckets, ["voter_id", "cell"])
        .groupBy("voter_id", "burst_start")
        .agg(
            F.max("last_at").alias("burst_end"),
            F.sum("rows").alias("ballots_sent"),
            count_distinct("candidate_id").alias("candidates_named"),
        )
    )


def state_silences(store: ElectionStore) -> Table:
    """Return the table of silences as of the latest batch. ``silent_until`` is null for an ongoing silence."""
    return store.table("state_silences", _SILENCES_SCHEMA)


def start_state_silences(
    service: StreamingService, store: ElectionStore, vote_messages: DataFrame
) -> None:
    """Refresh the silences table after each batch, using the latest timestamp across all states as the current time."""
    votes = parse_votes(vote_messages, "address_state").withColumnRenamed(
        "address_state", "state"
    )
    buckets = _aggregate_time_buckets(
        votes.dropna(subset=["state"]), "published_at", SILENCE_GAP, "state"
    )
    silences_table = state_silences(store)

    def refresh_silences(all_buckets: DataFrame, label: str) -> None:
        next_vote_at = lead("first_at").over(
            Window.partitionBy("state").orderBy("cell")
        )
        gaps = all_buckets.select(
            "state",
            col("last_at").alias("silent_from"),
            next_vote_at.alias("silent_until"),
        )
        max_event_time = all_buckets.agg(F.max("last_at")).scalar()
        gap_micros = micros_between(
            "silent_from", coalesce("silent_until", max_event_time)
        )
        silences_table.replace(gaps.filter(gap_micros > SILENCE_GAP * MICROS), label)

    service.each_batch(
        "state_silences", buckets, refresh_silences, "complete", StateSize.SMALL
    )


def stream_ballot_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of three or more ballots with the same voter ID, each within five minutes of the previous one."""
    return read_bursts(replay(spark, data_dir, start_ballot_bursts, "ballots"))


def stream_state_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods longer than 30 minutes in which a state published no votes."""
    return state_silences(
        replay(spark, data_dir, start_state_silences, "vote_messages")
    ).read()
