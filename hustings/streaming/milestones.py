"""Record when a state's turnout reaches given percentages of its registered voters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit, zeroifnull

from hustings.operators.ballots import with_voters
from hustings.operators.joins import (
    broadcast_if_small,
    prefilter_for_join,
    null_safe_join,
)
from hustings.operators.messages import parse_votes
from hustings.operators.ordered import OrderedGroups
from hustings.schemas import BIGINT, INT, TEXT, TIMESTAMP, struct
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table
from hustings.streaming.replay import replay
from hustings.streaming.service import StreamingService, StateSize
from hustings.streaming.state import deduplicate_stream

MILESTONE_PERCENTS = (10, 25, 50, 75)

_PROGRESS_SCHEMA = struct(
    address_state=TEXT, registered=BIGINT, counted_before=BIGINT, counted=BIGINT
)
_MILESTONES_SCHEMA = struct(
    address_state=TEXT,
    milestone=INT,
    registered=BIGINT,
    needed=BIGINT,
    seq=BIGINT,
    published_at=TIMESTAMP,
)
_STATE_KEY = ["address_state"]


def turnout_milestones(store: ElectionStore) -> Table:
    """Return the table with one row per state and milestone reached, including the message that reached it."""
    return store.table("turnout_milestones", _MILESTONES_SCHEMA)


def start_turnout_milestones(
    service: StreamingService,
    store: ElectionStore,
    vote_messages: DataFrame,
    percents: Sequence[int] = MILESTONE_PERCENTS,
) -> None:
    """Append each milestone in the batch that reaches it.

    Each voter counts once, in the state listed on the voter roll. Registered voter counts are fixed at the first batch,
    so a threshold cannot shift and emit the same milestone twice.
    """
    voters = store.roll.read().select("voter_id", "address_state")
    initial_progress = voters.groupBy("address_state").agg(
        count("*").alias("registered"), lit(0).alias("counted")
    )
    progress = store.table(
        "turnout_progress", _PROGRESS_SCHEMA, opening=initial_progress
    )
    counted_votes = store.table(
        "turnout_counted",
        struct(address_state=TEXT, seq=BIGINT, published_at=TIMESTAMP),
    )
    milestones = turnout_milestones(store)

    def record_milestones(batch: DataFrame, label: str) -> None:
        counted_votes.append(
            with_voters(
                batch, prefilter_for_join(voters, batch, ["voter_id"]), *_STATE_KEY
            ),
            label,
        )
        votes = counted_votes.written(label)
        progress.replace(_update_progress(progress.read(), votes), label)
        reached = _find_reached_milestones(progress.written(label), percents)
        if not reached.isEmpty():
            milestones.append(_join_milestone_messages(reached, votes), label)

    first_votes = deduplicate_stream(
        parse_votes(vote_messages, "voter_id").dropna(subset=["voter_id"]), "voter_id"
    )
    service.each_batch(
        "turnout_milestones", first_votes, record_milestones, "update", StateSize.LARGE
    )


def _update_progress(progress: DataFrame, votes: DataFrame) -> DataFrame:
    increments = votes.groupBy("address_state").agg(count("*").alias("gain"))
    updated_counts = {
        "counted_before": col("counted"),
        "counted": col("counted") + zeroifnull("gain"),
    }
    return null_safe_join(progress, increments, _STATE_KEY, "left").withColumns(
        updated_counts
    )


def _find_reached_milestones(progress: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return the milestones reached in this batch.

    ``earlier`` is the zero-based position of the triggering vote among the state's votes in the batch.
    """
    return (
        progress.withColumn("milestone", explode(lit(list(percents))))
        .withColumn("needed", expr("(registered * milestone + 99) div 100"))
        .filter(col("needed").between(col("counted_before") + 1, col("counted")))
        .withColumn("earlier", col("needed") - col("counted_before") - 1)
    )


def _join_milestone_messages(milestones: DataFrame, votes: DataFrame) -> DataFrame:
    indexed_votes = (
        OrderedGroups(votes, _STATE_KEY, "seq").count_before("earlier").rows()
    )
    return null_safe_join(
        indexed_votes, broadcast_if_small(milestones), [*_STATE_KEY, "earlier"]
    )


def stream_turnout_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each state's live turnout reached 10, 25, 50 and 75 percent of its registered voters."""
    return turnout_milestones(
        replay(spark, data_dir, start_turnout_milestones, "vote_messages")
    ).read()
