"""Results and processing cost must not depend on batch boundaries or on whether a job runs once or continuously."""

import random
import re
import time

import pytest

from hustings.schemas import (
    BALLOTS_SCHEMA,
    CANDIDATES_SCHEMA,
    MESSAGES_SCHEMA,
    RESPONSES_SCHEMA,
    VOTERS_SCHEMA,
)
from hustings.session import session_settings
from hustings.sources.datasets import scan_table, stream_folder, stream_table
from hustings.sources.tables import Table
from hustings.streaming.casting import start_ballot_recording, start_voter_casting
from hustings.streaming.conversion import start_conversion
from hustings.streaming.election import read_standings, start_election
from hustings.streaming.ranges import BATCH_ROWS_SETTING
from hustings.streaming.registration import start_registration
from hustings.streaming.replay import run_backfill
from hustings.streaming.service import StreamingService
from hustings.streaming.windows import closed_minutes, start_closed_minutes
from tests.builders import (
    at,
    ballot,
    candidate,
    make_dataframe,
    message,
    read_rows,
    response,
    vote,
    voter,
)
from tests.comparison import assert_matches_sql, physical_plan, tuples


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame appended to a table."""
    plans, original_append = [], Table.append

    def capture_plan_and_append(table, df, label, **kwargs):
        plans.append(
            df._jdf.queryExecution().executedPlan().toString() + physical_plan(df)
        )
        original_append(table, df, label, **kwargs)

    monkeypatch.setattr(Table, "append", capture_plan_and_append)
    return plans


@pytest.mark.parametrize("share", [0.3, 10])
def test_unordered_ballot_files_produce_same_ledger_for_any_batch_size(
    spark, sample_dir, store, inbox, run, share
):
    rows = read_rows(sample_dir, "ballots")
    ballots = inbox(BALLOTS_SCHEMA)
    random.Random(0).shuffle(rows)
    for i in range(3):
        ballots.land(*rows[i::3])
    store.opening_dir = sample_dir
    with session_settings(spark, {BATCH_ROWS_SETTING: str(int(share * len(rows)))}):
        run(start_ballot_recording, ballots)
    assert_matches_sql(store.ledger.read(), sample_dir, "record_and_publish_ballots")
    assert (store.ledger.write_count() > 2) == (share < 1)


def test_max_files_per_trigger_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match=BATCH_ROWS_SETTING):
        stream_folder(spark, str(tmp_path), BALLOTS_SCHEMA, maxFilesPerTrigger="1")


def test_out_of_order_vote_is_quarantined(spark, store, inbox, run):
    store.roster.append(
        make_dataframe(spark, CANDIDATES_SCHEMA, map(candidate, ["c0", "c1"])), "roster"
    )
    store.roll.append(make_dataframe(spark, VOTERS_SCHEMA, [voter("v1")]), "roll")
    ballots = inbox(BALLOTS_SCHEMA)
    voters = inbox(MESSAGES_SCHEMA)
    for batch_seqs in ([5], [4, 6]):
        ballots.land(*(ballot(seq, "v1", "c0") for seq in batch_seqs))
        voters.land(*(message(seq, voter("v2")) for seq in batch_seqs))
        run(start_ballot_recording, ballots)
        run(start_voter_casting, voters)
    for quarantine in (
        store.quarantine("ballots", BALLOTS_SCHEMA),
        store.quarantine("casting", MESSAGES_SCHEMA),
    ):
        assert tuples(quarantine.read(), "seq", "reason") == [
            (4, "out_of_order"),
            (6, "already_voted"),
        ]


def test_out_of_order_profile_is_quarantined(store, inbox, run):
    responses = inbox(RESPONSES_SCHEMA)
    responses.land(response(5, "v1", nat="XA"))
    run(start_registration, responses)
    store.roll.compact()
    responses.land(response(4, "v1", nat="XB"), response(6, "v1", nat="XC"))
    run(start_registration, responses)
    quarantined = store.quarantine("registration", RESPONSES_SCHEMA).read()
    assert tuples(quarantined, "seq", "reason") == [
        (4, "out_of_order"),
        (6, "already_registered"),
    ]
    assert tuples(store.roll.read(), "voter_id", "nationality") == [("v1", "XA")]


def test_long_running_election_matches_one_shot_results_on_backlog(
    spark, sample_dir, store, tmp_path, monkeypatch
):
    store.import_tables(
        {name: scan_table(spark, sample_dir, name) for name in ("candidates", "voters")}
    )
    input_streams = [
        stream_table(spark, sample_dir, name) for name in ("voter_profiles", "ballots")
    ]
    original_append = store.roll.append
    monkeypatch.setattr(
        store.roll,
        "append",
        lambda *args, **kwargs: (time.sleep(2), original_append(*args, **kwargs)),
    )
    with StreamingService(
        spark, str(tmp_path / "checkpoint"), interval="200 milliseconds"
    ) as service:
        start_election(service, store, *input_streams)
        for query in service.queries:
            query.processAllAvailable()
        service.stop()
    assert_matches_sql(read_standings(store), sample_dir, "election_end_to_end")
    unknown_voter_ballots = (
        store.quarantine("ballots", BALLOTS_SCHEMA)
        .read()
        .filter("reason = 'unknown_voter'")
    )
    assert unknown_voter_ballots.join(store.roll.read(), "voter_id").isEmpty()


@pytest.mark.parametrize(
    ("job", "table", "quarantine", "schema"),
    [
        (start_registration, "voter_profiles", "registration", RESPONSES_SCHEMA),
        (start_voter_casting, "voter_messages", "casting", MESSAGES_SCHEMA),
        (start_ballot_recording, "ballots", "ballots", BALLOTS_SCHEMA),
    ],
)
def test_rejected_rows_are_quarantined_unchanged(
    spark, sample_dir, job, table, quarantine, schema
):
    quarantined = tuples(
        run_backfill(spark, sample_dir, job, table)
        .quarantine(quarantine, schema)
        .read(),
        *schema.names,
    )
    assert len(set(quarantined)) == len(quarantined) > 0
    assert set(quarantined) <= set(tuples(scan_table(spark, sample_dir, table)))


@pytest.mark.usefixtures("large_table_plans")
def test_large_batch_does_not_shuffle_roll_or_ledger(
    spark, sample_dir, store, inbox, run, written_plans
):
    store.import_tables(
        {name: scan_table(spark, sample_dir, name) for name in store.tables}
    )
    ballots = inbox(BALLOTS_SCHEMA)
    ballots.land(*read_rows(sample_dir, "ballots"))
    run(start_ballot_recording, ballots)

    # A join's left child is printed directly below it, so this captures the operators from each bucketed scan up to its join.
    plan_fragments = re.findall(
        r"(\w+Join .*\n(?:(?!.*Join).*\n)*?).*FileScan .*Bucketed: true",
        "".join(written_plans),
    )
    assert len(plan_fragments) >= 3 and all(
        "LeftSemi" in fragment and "Exchange" not in fragment
        for fragment in plan_fragments
    )
    assert (
        "Bucketed: false" not in "".join(written_plans)
        and spark.catalog.listTables(pattern="hustings_*") == []
    )
    assert_matches_sql(store.ledger.read(), sample_dir, "record_and_publish_ballots")


def test_conversion_prunes_partitions_to_dates_around_batch(inbox, run, written_plans):
    voters = inbox(MESSAGES_SCHEMA)
    votes = inbox(MESSAGES_SCHEMA)
    for day in (0, 10):
        voters.land(message(day, voter("v1"), at(days=day)))
        run(start_conversion, voters, votes)
    assert re.search(
        r"PartitionFilters: .*>= 2024-03-21.*<= 2024-03-23", "".join(written_plans)
    )


def test_pre_epoch_messages_in_first_batch_are_counted(store, inbox, run):
    votes = inbox(MESSAGES_SCHEMA)
    event_times = ["0001-01-01 00:00:30", "1969-12-31 23:59:59", "2024-03-12 00:00:00"]
    votes.land(
        *(
            message(seq, vote("v1", "c0", voting_time=event_time))
            for seq, event_time in enumerate(event_times)
        )
    )
    run(start_closed_minutes, votes)
    closed_windows = (
        closed_minutes(store)
        .read()
        .selectExpr("unix_seconds(minute_start)", "messages")
    )
    assert tuples(closed_windows) == [(-62_135_596_800, 1), (-60, 1)]
