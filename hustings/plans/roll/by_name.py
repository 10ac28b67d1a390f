"""Lookups, updates and deletes by voter name. When voters share a name, the lowest id is the first match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from hustings.operators.edits import delete_rows, filter_rows, update_rows
from hustings.operators.joins import prefilter_for_join, salted_join
from hustings.operators.ordered import OrderedGroups
from hustings.operators.ranking import last_per_key
from hustings.schemas import BIGINT, INT, TEXT, struct
from hustings.sources.change_log import iter_pending_changes
from hustings.sources.datasets import scan_table, scan_tables
from hustings.sources.scratch import materialize
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table

_NAME_KEY = ["voter_name"]


def _filter_requests_by_name(changes: DataFrame, **filters: str) -> DataFrame:
    return filter_rows(changes, voter_id=None, **filters).dropna(subset=_NAME_KEY)


def match_requests_by_name(changes: DataFrame, voters: DataFrame) -> DataFrame:
    """Return each name-based request with its match count and first matching voter."""
    requests = _filter_requests_by_name(changes).select("seq", "voter_name")
    detail_columns = ["voter_id", "date_of_birth", "registered_age"]
    prefiltered_voters = prefilter_for_join(
        voters.select("voter_name", *detail_columns), requests, _NAME_KEY
    )
    matches = prefiltered_voters.groupBy(_NAME_KEY).agg(
        count("*").alias("matches"), F.min(F.struct(*detail_columns)).alias("first")
    )
    joined = salted_join(requests, matches, _NAME_KEY, "left")
    return joined.select(
        "seq", "voter_name", zeroifnull("matches").alias("match_count"), "first.*"
    )


def corrections_table(store: ElectionStore) -> Table:
    """Return the audit table that records which name-based request set each voter's ``registered_age``."""
    return store.table(
        "corrections_by_name",
        struct(voter_id=TEXT, registered_age=INT, applied_seq=BIGINT),
    )


def update_by_name(store: ElectionStore, changes: DataFrame) -> None:
    """Rewrite the roll, setting ``registered_age`` on each name's first match from the latest request for that name."""
    requests = _filter_requests_by_name(changes, change_kind="update").dropna(
        subset=["registered_age"]
    )
    for pending, label in iter_pending_changes(
        store, requests, "updates-by-name", store.roll
    ):
        voters = store.roll.read()
        age_requests = pending.select(
            col("seq").alias("applied_seq"), "voter_name", "registered_age"
        )
        latest_requests = last_per_key(age_requests, _NAME_KEY, "applied_seq")
        prefiltered_voters = prefilter_for_join(
            voters.select("voter_name", "voter_id"), pending, _NAME_KEY
        )
        first_matches = prefiltered_voters.groupBy(_NAME_KEY).agg(
            F.min("voter_id").alias("voter_id")
        )
        corrections_table(store).append(
            latest_requests.join(first_matches, _NAME_KEY), label
        )
        updates = corrections_table(store).written(label).drop("applied_seq")
        store.roll.replace(update_rows(voters, updates, ["voter_id"]), label)


def delete_by_name(store: ElectionStore, changes: DataFrame) -> None:
    """Rewrite the roll, deleting one voter per request: k requests for a name delete its k lowest ids."""
    requests = _filter_requests_by_name(changes, change_kind="delete")
    for pending, label in iter_pending_changes(
        store, requests, "deletes-by-name", store.roll
    ):
        voters = store.roll.read()
        request_counts = pending.groupBy(_NAME_KEY).agg(count("*").alias("requests"))
        matched_voters = salted_join(
            voters.select("voter_name", "voter_id"),
            request_counts,
            _NAME_KEY,
            spread_by="voter_id",
        )
        ranked = (
            OrderedGroups(materialize(matched_voters), _NAME_KEY, "voter_id")
            .count_before("lower_ids")
            .rows()
        )
        store.roll.replace(
            delete_rows(voters, ranked.filter("lower_ids < requests"), ["voter_id"]),
            label,
        )


def find_first_voter_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching voter for each name-based request, and the number of voters with that name."""
    return match_requests_by_name(
        *scan_tables(spark, data_dir, "roll_changes", "voters")
    )


def update_first_voter_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply name-based updates and return each voter's ``registered_age`` with the request that set it."""
    store = ElectionStore.scratch(spark, data_dir)
    update_by_name(store, scan_table(spark, data_dir, "roll_changes"))
    voters = store.roll.read().select("voter_id", "voter_name", "registered_age")
    return voters.join(
        corrections_table(store).read().drop("registered_age"), "voter_id", "left"
    )


def delete_first_voter_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply name-based deletes and return the remaining voters."""
    store = ElectionStore.scratch(spark, data_dir)
    delete_by_name(store, scan_table(spark, data_dir, "roll_changes"))
    return store.roll.read().select("voter_id", "voter_name", "address_state")
