"""Stateful jobs that track each voter's first vote on the topic for the whole election."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, min_by, zeroifnull

from hustings.operators.messages import parse_votes
from hustings.operators.ranking import top_per_group
from hustings.schemas import BIGINT, TEXT, struct
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table
from hustings.streaming.changelogs import read_last_published
from hustings.streaming.replay import replay
from hustings.streaming.service import StreamingService, StateSize
from hustings.streaming.state import track_first_seen
from hustings.streaming.totals import RunningTotals

FIRST_VOTE_TOPIC = "first_votes_per_candidate"

_CHOICES_SCHEMA = struct(seq=BIGINT, voter_id=TEXT, candidate_id=TEXT)
_TOTALS_SCHEMA = struct(candidate_id=TEXT, voters=BIGINT, total_votes=BIGINT)
_ALERTS_SCHEMA = struct(
    voter_id=TEXT,
    first_seq=BIGINT,
    first_candidate_id=TEXT,
    conflict_seq=BIGINT,
    conflict_candidate_id=TEXT,
)


def _parse_choices(vote_messages: DataFrame, *fields: str) -> DataFrame:
    id_columns = ["voter_id", "candidate_id"]
    return (
        parse_votes(vote_messages, *id_columns, *fields)
        .dropna(subset=id_columns)
        .drop("published_at")
    )


def late_first_votes(store: ElectionStore) -> Table:
    """Return the table of late messages that would have been a voter's first vote had they arrived in order."""
    return store.table("late_first_votes", _CHOICES_SCHEMA)


def start_first_vote_tally(
    service: StreamingService, store: ElectionStore, vote_messages: DataFrame
) -> None:
    """Publish totals that count each voter once, ignoring duplicate or changed votes.

    A counted vote is never retracted. An earlier vote that arrives out of order is written to ``late_first_votes``.
    """
    state_dir = service.state_folder("first_vote_tally")
    late_votes_table = late_first_votes(store)
    totals = RunningTotals(
        store.spark,
        state_dir,
        _TOTALS_SCHEMA,
        ["candidate_id"],
        store.topic(FIRST_VOTE_TOPIC),
    )

    def update_totals(votes: DataFrame, label: str) -> None:
        if not (late_votes := votes.filter("is_late")).isEmpty():
            late_votes_table.append(late_votes, label)
        increments = votes.filter("is_new").select(
            "candidate_id", lit(1), zeroifnull("vote")
        )
        totals.add(increments.toDF(*_TOTALS_SCHEMA.names), label)

    first_votes = track_first_seen(
        _parse_choices(vote_messages, "vote"), ["voter_id"]
    ).filter("is_new OR is_late")
    service.each_batch(
        "first_vote_tally", first_votes, update_totals, "update", StateSize.LARGE
    )


def conflict_alerts(store: ElectionStore) -> Table:
    """Return the alerts table, with one row per voter who voted for more than one candidate."""
    return store.table("conflict_alerts", _ALERTS_SCHEMA)


def start_conflict_alerts(
    service: StreamingService, store: ElectionStore, vote_messages: DataFrame
) -> None:
    """Append an alert in the first batch where a voter's candidate differs from that of their first vote.

    The state holds the first message per voter and per (voter, candidate) pair. A batch emits the per-voter row if it
    came from an earlier batch, plus any new per-pair rows; if a voter then has two or more rows, the second is the
    conflict. A voter's messages must arrive in order, as they do on a keyed topic.
    """
    alerts = conflict_alerts(store)
    scoped_votes = _parse_choices(vote_messages).withColumn(
        "scope", explode(array(lit(None), "candidate_id"))
    )
    first_seen = track_first_seen(scoped_votes, ["voter_id", "scope"]).filter(
        col("is_new") == col("scope").isNotNull()
    )

    def write_alerts(batch: DataFrame, label: str) -> None:
        conflicts = (
            top_per_group(batch, ["voter_id"], ["seq"], 2)
            .groupBy("voter_id")
            .agg(
                F.min("seq").alias("first_seq"),
                min_by("candidate_id", "seq").alias("first_candidate_id"),
                F.max("seq").alias("conflict_seq"),
                max_by("candidate_id", "seq").alias("conflict_candidate_id"),
            )
            .filter("first_candidate_id != conflict_candidate_id")
        )
        alerts.append(conflicts.join(alerts.read(), "voter_id", "left_anti"), label)

    service.each_batch(
        "conflict_alerts",
        first_seen.select(_CHOICES_SCHEMA.names),
        write_alerts,
        "update",
        StateSize.LARGE,
    )


def stream_tally_once_per_voter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's voter count and vote total, counting only each voter's first message."""
    topic = replay(spark, data_dir, start_first_vote_tally, "vote_messages").topic(
        FIRST_VOTE_TOPIC
    )
    return read_last_published(
        topic, _TOTALS_SCHEMA, ["candidate_id"], "voters", "total_votes"
    )


def stream_conflicting_vote_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voters with more than one candidate on the vote topic, along with the conflicting messages."""
    return conflict_alerts(
        replay(spark, data_dir, start_conflict_alerts, "vote_messages")
    ).read()
