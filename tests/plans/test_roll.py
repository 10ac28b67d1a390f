import json
import re

import pytest
from pyspark.sql.functions import col

from hustings.plans.audits.ledger import void_votes, voided_votes
from hustings.plans.provisioning.roster import top_up_roster
from hustings.plans.roll.by_name import delete_by_name, update_by_name
from hustings.plans.roll.changes import apply_changes, maintain_roll
from hustings.plans.roll.exports import (
    export_states,
    publish_voter_roll,
    read_state_roll,
)
from hustings.schemas import (
    BOUNDED_TEXT_COLUMNS,
    CANDIDATES_SCHEMA,
    PARTIES,
    RESPONSES_SCHEMA,
    ROLL_CHANGES_SCHEMA,
    MAX_TEXT_LENGTH,
    VOTERS_SCHEMA,
    VOTES_SCHEMA,
)
from hustings.sources.change_log import late_changes_table
from hustings.sources.datasets import scan_table
from hustings.sources.store import ElectionStore
from tests.builders import (
    candidate,
    change,
    make_dataframe,
    read_rows,
    response,
    vote,
    voter,
)
from tests.comparison import physical_plan, records, tuples


def apply_changes_sequentially(voters, changes):
    roll = {row["voter_id"]: row for row in voters}
    rejected = []
    for row in sorted(changes, key=lambda row: row["seq"]):
        id_, kind, details = (
            row["voter_id"],
            row["change_kind"],
            {name: row[name] for name in VOTERS_SCHEMA.names},
        )
        if id_ is None:
            rejected.append((row["seq"], "missing_id"))
        elif kind not in ("insert", "update", "delete"):
            rejected.append((row["seq"], "unknown_kind"))
        elif any(
            len(row.get(name) or "") > MAX_TEXT_LENGTH for name in BOUNDED_TEXT_COLUMNS
        ):
            rejected.append((row["seq"], "too_long"))
        elif (kind == "insert") == (id_ in roll):
            rejected.append(
                (row["seq"], "already_present" if id_ in roll else "absent")
            )
        elif kind == "insert":
            roll[id_] = details
        elif kind == "update":
            roll[id_] |= {
                name: value for name, value in details.items() if value is not None
            }
        else:
            del roll[id_]
    return roll, rejected


def test_incremental_and_replayed_change_log_matches_sequential_application(
    spark, unruly_dir
):
    store = ElectionStore.scratch(spark, unruly_dir)
    changes = scan_table(spark, unruly_dir, "roll_changes")
    for change_log in (changes.filter("seq < -100"), changes, changes):
        maintain_roll(store, change_log)

    roll, rejected = apply_changes_sequentially(
        read_rows(unruly_dir, "voters"), read_rows(unruly_dir, "roll_changes")
    )
    assert tuples(store.roll.read(), *VOTERS_SCHEMA.names) == tuples(
        make_dataframe(spark, VOTERS_SCHEMA, roll.values())
    )
    assert (
        tuples(
            store.quarantine("roll_changes", ROLL_CHANGES_SCHEMA).read(),
            "seq",
            "reason",
        )
        == rejected
    )
    assert len(store.roll.labels()) == 2


def test_small_change_log_does_not_shuffle_large_roll(spark):
    roll = spark.range(10**6).select(col("id").cast("string").alias("voter_id"))
    roll = roll.unionByName(
        make_dataframe(spark, VOTERS_SCHEMA, []), allowMissingColumns=True
    )
    change_log = [
        change(1, "delete", "7"),
        change(2, "update", "8", email="changed"),
        change(3, "insert", "new", email="new"),
    ]
    updated = apply_changes(
        roll, make_dataframe(spark, ROLL_CHANGES_SCHEMA, change_log)
    )
    assert (
        "BroadcastHashJoin LeftAnti" in physical_plan(updated)
        and updated.count() == 10**6
    )
    assert tuples(
        updated.filter("email IS NOT NULL OR voter_id = '7'"), "voter_id"
    ) == [("8",), ("new",)]


def test_run_failing_before_snapshot_is_recovered_first_without_duplicate_rejections(
    spark, store, monkeypatch
):
    def fail_replace(*_, after):
        after()
        raise OSError("disk full")

    store.roll.append(make_dataframe(spark, VOTERS_SCHEMA, [voter("v1")]), "roll")
    change_log = [
        change(1, "delete", "v1"),
        change(2, "delete", "v1"),
        change(3, "insert", "v2"),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(store.roll, "replace", fail_replace)
        maintain_roll(store, make_dataframe(spark, ROLL_CHANGES_SCHEMA, change_log[:2]))
    assert tuples(store.roll.read(), "voter_id") == [("v1",)]

    maintain_roll(store, make_dataframe(spark, ROLL_CHANGES_SCHEMA, change_log))
    assert tuples(store.roll.read(), "voter_id") == [("v2",)]
    assert tuples(
        store.quarantine("roll_changes", ROLL_CHANGES_SCHEMA).read(), "seq", "reason"
    ) == [(2, "absent")]


@pytest.mark.parametrize(
    ("job", "name"), [(maintain_roll, "changes"), (void_votes, "voided")]
)
def test_out_of_order_change_is_reported_once_with_all_columns(spark, store, job, name):
    store.roll.append(
        make_dataframe(spark, VOTERS_SCHEMA, [voter("v1"), voter("v2")]), "roll"
    )
    applied = change(9, "delete", "v1")
    late = change(3, "delete", "v2", email="kept")
    for change_log in ([applied], [applied, late], [applied, late]):
        job(store, make_dataframe(spark, ROLL_CHANGES_SCHEMA, change_log))
    assert ("v2",) in tuples(store.roll.read(), "voter_id")
    (reported,) = records(late_changes_table(store, name).read())
    assert reported == dict.fromkeys(ROLL_CHANGES_SCHEMA.names) | late | {
        "reason": "out_of_order"
    }


def test_requests_by_name_are_idempotent(spark, store):
    store.roll.append(
        make_dataframe(
            spark,
            VOTERS_SCHEMA,
            [voter(id_, voter_name="Ann", email=id_) for id_ in "cabd"],
        ),
        "roll",
    )
    requests = [change(seq, "delete", None, voter_name="Ann") for seq in (1, 2)]
    requests += [
        change(seq, "update", None, voter_name="Ann", registered_age=seq)
        for seq in (4, 3)
    ]
    for job in (delete_by_name, update_by_name) * 2:
        job(store, make_dataframe(spark, ROLL_CHANGES_SCHEMA, requests))
    assert tuples(store.roll.read(), "voter_id", "email", "registered_age") == [
        ("c", "c", 4),
        ("d", "d", None),
    ]


def test_void_votes_is_idempotent_and_skips_reinserted_voters(spark, store):
    store.ledger.append(
        make_dataframe(spark, VOTES_SCHEMA, [vote("gone", "c0"), vote("back", "c0")]),
        "ledger",
    )
    change_log = [
        change(1, "delete", "gone"),
        change(2, "delete", "gone"),
        change(3, "delete", "back"),
    ]
    for _ in range(2):
        void_votes(
            store,
            make_dataframe(
                spark, ROLL_CHANGES_SCHEMA, [*change_log, change(4, "insert", "back")]
            ),
        )
    assert tuples(store.ledger.read(), "voter_id") == [("back",)]
    assert tuples(voided_votes(store).read(), "voter_id") == [("gone",)]


@pytest.mark.parametrize(
    ("present", "added"), [(0, ["c0", "p1", "p2"]), (1, ["p1", "p2"]), (3, []), (4, [])]
)
def test_roster_is_filled_to_three_candidates_in_arrival_order(
    spark, store, present, added
):
    store.roster.append(
        make_dataframe(
            spark, CANDIDATES_SCHEMA, [candidate(f"c{i}") for i in range(present)]
        ),
        "roster",
    )
    responses = [
        response(9, "p0"),
        response(1, "c0"),
        response(2, "p1"),
        response(3, "p1"),
        response(4, "p2"),
    ]
    for _ in range(2):
        top_up_roster(
            store.roster,
            make_dataframe(
                spark,
                RESPONSES_SCHEMA,
                [*responses, response(0, "failed", status_code=500)],
            ),
        )
    roster = tuples(store.roster.read(), "candidate_id", "party_affiliation")
    assert [id_ for id_, party in roster if party in PARTIES] == added
    assert len(roster) == present + len(added)


def test_each_state_reads_only_its_voters_from_its_own_partition(
    spark, store, tmp_path
):
    states = [
        "Kent",
        "kent",
        "Kent ",
        "../Fife/Isles",
        "É",
        "È",
        "\U0001f5f3" * 255,
        "no_state",
        "007",
        "",
        None,
    ]
    store.roll.append(
        make_dataframe(
            spark,
            VOTERS_SCHEMA,
            [voter(repr(state), address_state=state) for state in states],
        ),
        "roll",
    )
    export_dir = tmp_path / "store" / "state_rolls"
    export_states(store)
    partition_dirs = sorted(export_dir.rglob("state_folder=*"))
    export_states(store)

    for state in states:
        assert tuples(read_state_roll(store, state), "voter_id", "address_state") == [
            (repr(state), state)
        ]
    assert sorted(export_dir.rglob("state_folder=*")) == partition_dirs
    assert (
        len({path.name.lower() for path in partition_dirs})
        == len(partition_dirs)
        == len(states)
    )
    assert tuples(spark.read.parquet(str(export_dir)), *VOTERS_SCHEMA.names) == tuples(
        store.roll.read(), *VOTERS_SCHEMA.names
    )
    (partition_filter,) = re.findall(
        "PartitionFilters: .*", physical_plan(read_state_roll(store, "Kent"))
    )
    assert "= Kent-" in partition_filter


@pytest.mark.parametrize("tables", ["sample_dir", "unruly_dir"])
def test_published_roll_preserves_all_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    voters = {row["voter_id"]: row for row in read_rows(data_dir, "voters")}
    messages = records(publish_voter_roll(spark, data_dir))
    assert sorted(row["msg_key"] for row in messages) == sorted(voters)
    for row in messages:
        stored = voters[row.pop("msg_key")]
        assert json.loads(row.pop("payload")) == json.loads(
            json.dumps(stored, default=str)
        )
        assert row.items() <= stored.items()
