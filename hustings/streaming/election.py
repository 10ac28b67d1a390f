"""Run the end-to-end election pipeline: registration, voting, tallying and reporting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from hustings.operators.tallies import row_count_subquery, candidate_rank_order
from hustings.sources.datasets import scan_table, stream_table
from hustings.sources.store import VOTE_TOPIC, ElectionStore
from hustings.streaming.casting import start_ballot_recording
from hustings.streaming.registration import start_registration
from hustings.streaming.service import StreamingService, run_job
from hustings.streaming.tallies import read_candidate_totals, start_tallies


def start_election(
    service: StreamingService,
    store: ElectionStore,
    responses: DataFrame,
    ballots: DataFrame,
) -> None:
    """Register voters from the profile ``responses``, record the ``ballots``, and tally the published votes.

    Whether the job runs once or continuously, a ballot is validated only after registration has processed every profile
    that arrived before it. A later run with the same checkpoint processes only new input.
    """
    start_registration(service, store, responses)
    service.next_stage()
    start_ballot_recording(service, store, ballots)
    service.next_stage()
    vote_topic = store.topic(VOTE_TOPIC)
    start_tallies(
        service, store, vote_topic.stream(), drop_copies=not vote_topic.exactly_once
    )


def read_standings(store: ElectionStore) -> DataFrame:
    """Return each candidate's latest published total, with a leader flag and the voter and candidate counts."""
    rank = row_number().over(Window.orderBy(*candidate_rank_order()))
    return read_candidate_totals(store).withColumns(
        {
            "is_leader": rank == 1,
            "total_voters": row_count_subquery(store.roll.read()),
            "total_candidates": row_count_subquery(store.roster.read()),
        }
    )


def election_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an election from the given candidates and voters and an empty ledger, and return the standings."""
    store = ElectionStore.scratch(spark)
    store.import_tables(
        {name: scan_table(spark, data_dir, name) for name in ("candidates", "voters")}
    )
    input_streams = [
        stream_table(spark, data_dir, name) for name in ("voter_profiles", "ballots")
    ]
    run_job(start_election, store, input_streams, f"{store.root}/checkpoints")
    return read_standings(store)
