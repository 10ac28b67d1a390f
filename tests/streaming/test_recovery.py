"""Tests that streaming jobs produce the same results when restarted after a crash between any two writes."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from hustings.queries import all_queries
from hustings.session import session_settings
from hustings.sources.tables import Table
from hustings.streaming import election, replay
from hustings.streaming.ranges import BATCH_ROWS_SETTING
from hustings.streaming.service import run_job
from tests.builders import read_rows
from tests.comparison import assert_matches_sql

JOBS = [
    "register_voters",
    "upsert_voters_from_topic",
    "cast_votes_from_voter_topic",
    "record_and_publish_ballots",
    "live_votes_per_candidate",
    "live_tallies_with_restart",
    "election_end_to_end",
    "stream_tally_once_per_voter",
    "stream_conflicting_vote_alerts",
    "stream_turnout_milestones",
    "stream_registration_to_vote",
    "stream_votes_per_minute",
    "stream_state_leaders",
    "stream_ballot_bursts",
]


@pytest.fixture
def crashes(monkeypatch):
    """Inject a failure after each new table write and restart the job until it succeeds."""
    counts, original_write = Counter(), Table._write

    def write_and_crash(table, df, mode, label, **write_options):
        already_written = table.has(label)
        original_write(table, df, mode, label, **write_options)
        if not already_written:
            raise RuntimeError("power cut")

    def run_with_restarts(*args):
        while True:
            try:
                with monkeypatch.context() as patch:
                    patch.setattr(Table, "_write", write_and_crash)
                    return run_job(*args)
            except StreamingQueryException as error:
                counts["restarts"] += 1
                assert "power cut" in str(error) and counts["restarts"] < 30

    for module in (replay, election):
        monkeypatch.setattr(module, "run_job", run_with_restarts)
    return counts


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crash_after_each_write(spark, unruly_dir, crashes, name):
    assert_matches_sql(all_queries()[name](spark, unruly_dir), unruly_dir, name)
    assert crashes["restarts"] > 0


def test_multi_range_backlog_recovers_from_crash_after_each_write(
    spark, unruly_dir, crashes
):
    name = "record_and_publish_ballots"
    ballot_count = len(read_rows(unruly_dir, "ballots"))
    with session_settings(spark, {BATCH_ROWS_SETTING: str(ballot_count // 2)}):
        assert_matches_sql(all_queries()[name](spark, unruly_dir), unruly_dir, name)
    assert crashes["restarts"] >= 6


@pytest.mark.parametrize("instalments", ["1", "5"])
def test_conflict_alerts_are_independent_of_batch_boundaries(
    spark, unruly_dir, instalments
):
    name = "stream_conflicting_vote_alerts"
    with session_settings(spark, {replay.INSTALMENTS_SETTING: instalments}):
        assert_matches_sql(all_queries()[name](spark, unruly_dir), unruly_dir, name)
