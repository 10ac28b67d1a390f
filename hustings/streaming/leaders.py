"""Maintain a live candidate leaderboard for each state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hustings.functions.votes import sum_or_zero
from hustings.operators.ballots import with_candidates
from hustings.operators.messages import parse_votes
from hustings.operators.ranking import top_per_group
from hustings.operators.tallies import candidate_rank_order
from hustings.schemas import BIGINT, INT, TEXT, struct
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table
from hustings.streaming.replay import run_backfill
from hustings.streaming.service import StreamingService, StateSize

_LEADERBOARD_SCHEMA = struct(
    state=TEXT,
    place=INT,
    candidate_id=TEXT,
    candidate_name=TEXT,
    party_affiliation=TEXT,
    total_votes=BIGINT,
)


def leaderboard_table(store: ElectionStore) -> Table:
    """Return the table of top candidates per state, as of the latest batch."""
    return store.table("state_leaders", _LEADERBOARD_SCHEMA)


def start_state_leaders(
    service: StreamingService,
    store: ElectionStore,
    vote_messages: DataFrame,
    places: int = 3,
) -> None:
    """Overwrite the leaderboard after each batch, so candidates who drop out of it leave no stale rows.

    The state store holds one total per (state, roster candidate) pair, which is small enough to re-rank every batch.
    """
    candidates = store.roster.read()
    leaderboard = leaderboard_table(store)
    votes = with_candidates(
        parse_votes(vote_messages, "address_state", "candidate_id", "vote"), candidates
    )
    totals = votes.groupBy(col("address_state").alias("state"), "candidate_id").agg(
        sum_or_zero("vote").alias("total_votes")
    )

    def refresh_leaderboard(all_totals: DataFrame, label: str) -> None:
        leaders = top_per_group(all_totals, ["state"], candidate_rank_order(), places)
        enriched = with_candidates(
            leaders, candidates, "candidate_name", "party_affiliation"
        )
        leaderboard.replace(enriched, label)

    service.each_batch(
        "state_leaders", totals, refresh_leaderboard, "complete", StateSize.SMALL
    )


def stream_state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candidates per state after processing the entire vote topic."""
    return leaderboard_table(
        run_backfill(spark, data_dir, start_state_leaders, "vote_messages")
    ).read()
