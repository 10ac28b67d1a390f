"""Ledger audits: detect anomalies, sample votes for a hand count, and void the votes of deleted voters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    when,
)

from hustings.functions.draws import PUBLIC_SEED, lottery_ticket
from hustings.functions.times import age_in_years, utc_date
from hustings.functions.votes import VOTING_AGE, sum_or_zero
from hustings.operators.ballots import with_voters
from hustings.operators.edits import delete_rows
from hustings.operators.joins import (
    broadcast_if_small,
    flag_existing_keys,
    null_safe_join,
)
from hustings.operators.ranking import top_per_group
from hustings.sources.change_log import iter_pending_changes
from hustings.sources.datasets import scan_table, scan_tables
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table


def find_ledger_anomalies(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one row per vote and failed data quality check, for issues the ledger's key constraints allow."""
    birth_dates = voters.select("voter_id", "date_of_birth", lit(True).alias("on_roll"))
    flagged = flag_existing_keys(
        votes, broadcast_if_small(candidates), "candidate_id", "on_roster"
    )
    checks = {
        "unknown_voter": col("on_roll").isNull(),
        "unknown_candidate": ~col("on_roster"),
        "odd_vote": ~col("vote").eqNullSafe(1),
        "no_time": col("voting_time").isNull(),
        "under_age": age_in_years("date_of_birth", utc_date("voting_time"))
        < VOTING_AGE,
    }
    findings = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    checked = flagged.join(birth_dates, "voter_id", "left").select(
        "voter_id", findings.alias("finding"), "candidate_id"
    )
    return checked.dropna(subset=["finding"])


def draw_audit_sample(
    votes: DataFrame, voters: DataFrame, sample_size: int = 20, seed: int = PUBLIC_SEED
) -> DataFrame:
    """Draw a stratified sample: the ``sample_size`` votes with the lowest pseudorandom ``ticket`` in each state.

    The sample is reproducible from the seed, and a larger sample is a superset of a smaller one.
    """
    state_keys = ["address_state"]
    votes_with_state = with_voters(
        votes.select("voter_id", "candidate_id"), voters, *state_keys
    )
    randomized = votes_with_state.withColumn("ticket", lottery_ticket("voter_id", seed))
    sample = top_per_group(randomized, state_keys, ["ticket", "voter_id"], sample_size)
    state_counts = votes_with_state.groupBy(state_keys).agg(
        count("*").alias("state_rows")
    )
    return null_safe_join(sample, state_counts, state_keys).select(
        "voter_id",
        *state_keys,
        col("place").alias("draw"),
        "ticket",
        "candidate_id",
        "state_rows"
    )


def voided_votes(store: ElectionStore) -> Table:
    """Return the audit table of votes removed from the ledger."""
    return store.table("voided_votes", store.ledger.schema)


def void_votes(store: ElectionStore, changes: DataFrame) -> None:
    """Move a voter's votes from the ledger to ``voided_votes`` if their latest insert or delete is a delete."""
    change_kind = col("change_kind")
    inserts_and_deletes = changes.filter(change_kind.isin("insert", "delete"))
    for pending, label in iter_pending_changes(
        store, inserts_and_deletes, "voided", store.ledger
    ):
        latest = pending.groupBy("voter_id").agg(
            max_by(change_kind == "delete", "seq").alias("struck_off")
        )
        ledger = store.ledger.read()
        voided_votes(store).append(
            ledger.join(latest.filter("struck_off"), "voter_id", "left_semi"), label
        )
        store.ledger.replace(
            delete_rows(ledger, voided_votes(store).written(label), ["voter_id"]), label
        )


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recorded votes with unknown ids, unexpected values, a missing timestamp or an underage voter."""
    return find_ledger_anomalies(
        *scan_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def audit_sample_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 recorded votes per state for a manual audit."""
    return draw_audit_sample(*scan_tables(spark, data_dir, "votes", "voters"))


def void_votes_of_deleted_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate's total before and after voiding the votes of deleted voters."""
    store = ElectionStore.scratch(spark, data_dir)
    void_votes(store, scan_table(spark, data_dir, "roll_changes"))
    retained = store.ledger.read().withColumn("voided", lit(False))
    voided = voided_votes(store).read().withColumn("voided", lit(True))
    return (
        retained.unionByName(voided)
        .groupBy("candidate_id")
        .agg(
            sum_or_zero("vote").alias("votes_before"),
            count_if("voided").alias("voided_rows"),
            sum_or_zero(when(~col("voided"), col("vote"))).alias("votes_after"),
        )
    )
