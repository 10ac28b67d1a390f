"""Check the physical plan properties that determine performance on large tables."""

import re

import pytest

from hustings.queries import all_queries
from tests.comparison import physical_plan

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: physical_plan(all_queries()[name](spark, sample_dir))


def get_scanned_columns(plan, table):
    scans = re.findall(
        rf"/{table}\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan
    )
    return {column for scan in scans for column in re.findall(r"(\w+):", scan)}


def get_shuffle_columns(plan):
    """Return the input columns and partitioning keys of each shuffle."""
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan
    )
    return [
        tuple(re.findall(r"(\w+)#", text) for text in exchange)
        for exchange in exchanges
    ]


@pytest.mark.parametrize(
    ("query", "table", "columns"),
    [
        ("recount_from_ledger", "votes", {"candidate_id", "vote"}),
        ("state_winners", "voters", {"voter_id", "address_state"}),
        ("ballot_verdicts", "voters", {"voter_id"}),
        ("ballot_verdicts", "ballots", {"seq", "voter_id", "candidate_id"}),
        ("provisional_votes_per_candidate", "voters", {"voter_id"}),
        ("results_dashboard", "tally_messages", {"seq", "payload"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, query, table, columns):
    assert get_scanned_columns(plan_of(query), table) == columns


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*IsNull\(voter_id\)", plan_of("find_first_voter_by_name")
    )


@pytest.mark.parametrize(
    "query",
    [
        "enrich_ballots",
        "ballot_verdicts",
        "ledger_integrity_audit",
        "party_results_by_state",
    ],
)
def test_shuffles_do_not_partition_by_candidate_or_include_candidate_text(
    plan_of, query
):
    shuffles = get_shuffle_columns(plan_of(query))
    assert shuffles and all(
        keys != ["candidate_id"] and "promises" not in columns
        for columns, keys in shuffles
    )


@pytest.mark.parametrize("query", ["enrich_ballots", "ballot_verdicts"])
def test_skewed_voter_id_key_is_salted(plan_of, query):
    assert ["voter_id", "_salt"] in [
        keys for _, keys in get_shuffle_columns(plan_of(query))
    ]


@pytest.mark.parametrize(
    "query",
    [
        "ledger_topic_reconciliation",
        "latest_candidate_totals",
        "approx_voters_by_state",
    ],
)
def test_payloads_are_parsed_before_any_shuffle(plan_of, query):
    shuffles = get_shuffle_columns(plan_of(query))
    assert shuffles and all("payload" not in columns for columns, _ in shuffles)


def test_audit_sample_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of("audit_sample_by_state"))


def test_leading_candidate_query_avoids_global_sort(plan_of):
    plan = plan_of("results_dashboard")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
