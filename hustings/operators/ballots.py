"""Ballot validation and conversion of ballots to votes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    row_number,
    when,
)

from hustings.functions.draws import PUBLIC_SEED, uniform_index
from hustings.functions.times import SECOND, floor_time
from hustings.operators.integrity import (
    check_ids_not_null,
    check_lengths,
    default_vote,
    recorded_votes,
    apply_rejection_rules,
)
from hustings.operators.joins import (
    broadcast_if_small,
    flag_existing_keys,
    prefilter_for_join,
    salted_join,
)
from hustings.operators.messages import encode_messages
from hustings.schemas import (
    CANDIDATES_SCHEMA,
    VOTE_EVENT_SCHEMA,
    VOTERS_SCHEMA,
    VOTES_SCHEMA,
)


def validate_ballots(
    ballots: DataFrame, voters: DataFrame, candidates: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Deduplicate ballots and add a rejection ``reason``, which is null for accepted ballots.

    Unknown ids are rejected before enforcing one vote per voter, so an invalid ballot does not block a later valid one.
    ``standing_seq`` is the ``seq`` of the voter's accepted ballot, set on that ballot and on every ``second_vote``.
    """
    voters, ledger = (
        prefilter_for_join(table.select("voter_id"), ballots, ["voter_id"])
        for table in (voters, ledger)
    )
    return apply_ballot_rules(
        ballots, look_up_voter_status(ballots, voters, candidates, ledger), candidates
    )


def look_up_voter_status(
    ballots: DataFrame, voters: DataFrame, candidates: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return one row per registered voter in ``ballots``.

    Each row has ``first_seq`` (the voter's first valid ballot), ``has_voted`` and ``recorded_seq``.
    """
    valid_seq = when(col("on_roster"), col("seq"))
    flagged = flag_existing_keys(
        ballots, broadcast_if_small(candidates), "candidate_id", "on_roster"
    )
    first_seqs = flagged.groupBy("voter_id").agg(F.min(valid_seq).alias("first_seq"))
    recorded = recorded_votes(ledger).withColumn("has_voted", lit(True))
    registered = first_seqs.join(voters.select("voter_id"), "voter_id")
    return registered.join(recorded, "voter_id", "left").fillna({"has_voted": False})


def apply_ballot_rules(
    ballots: DataFrame, voter_status: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Apply the rules of ``validate_ballots`` using a precomputed ``voter_status``.

    A late-arriving ballot that precedes the voter's recorded vote in ``seq`` order is rejected as ``out_of_order``.
    """
    deduplicated = flag_existing_keys(
        ballots.distinct(), broadcast_if_small(candidates), "candidate_id", "on_roster"
    )
    with_status = salted_join(
        deduplicated, voter_status, ["voter_id"], "left", sample_from=ballots
    )
    validated = apply_rejection_rules(
        check_lengths(check_ids_not_null(with_status, "voter_id", "candidate_id")),
        unknown_voter=col("has_voted").isNull(),
        unknown_candidate=~col("on_roster"),
        out_of_order=col("seq") < col("recorded_seq"),
        already_voted=col("has_voted"),
    ).withColumn("standing_seq", when(col("reason").isNull(), col("first_seq")))
    validated = apply_rejection_rules(
        validated, second_vote=col("seq") != col("standing_seq")
    )
    return validated.select(*ballots.columns, "standing_seq", "reason")


def stamp_votes(df: DataFrame, time: Column | str | None = None) -> DataFrame:
    """Set ``vote`` to 1 and ``voting_time`` to ``time`` (default: now), truncated to the second."""
    timestamp = current_timestamp() if time is None else time
    return df.withColumns(
        {"voting_time": floor_time(timestamp, SECOND), "vote": lit(1)}
    )


def normalize_ballots(ballots: DataFrame) -> DataFrame:
    """Default ``vote`` to 1 and ``voting_time`` to ``received_at``, truncating times to the second for the ledger."""
    voting_time = floor_time(coalesce("voting_time", "received_at"), SECOND)
    return (
        default_vote(ballots).withColumn("voting_time", voting_time).drop("received_at")
    )


def project_ledger(events: DataFrame) -> DataFrame:
    """Select the ledger columns from vote events."""
    return events.select(*VOTES_SCHEMA.names, "seq")


def assign_uniform(
    df: DataFrame, key: str, choices: DataFrame, seed: int = PUBLIC_SEED
) -> DataFrame:
    """Join each row to a uniformly sampled row of ``choices``, determined by ``key`` and ``seed``.

    ``choices`` is a small table, such as the roster, keyed by its first column.
    """
    choice_index = row_number().over(Window.orderBy(choices.columns[0])) - 1
    indexed_choices = broadcast_if_small(choices.withColumn("_choice", choice_index))
    assigned = df.withColumn("_choice", uniform_index(key, choices.count(), seed))
    return assigned.join(indexed_choices, "_choice").drop("_choice")


def with_candidates(
    votes: DataFrame, candidates: DataFrame, *columns: str
) -> DataFrame:
    """Add the given candidate ``columns`` to votes, dropping votes for unknown candidates."""
    return votes.join(
        broadcast_if_small(candidates.select("candidate_id", *columns)), "candidate_id"
    )


def with_voters(votes: DataFrame, voters: DataFrame, *columns: str) -> DataFrame:
    """Add the given voter ``columns`` to ledger rows, dropping rows for unknown voters."""
    return votes.join(voters.select("voter_id", *columns), "voter_id")


def flag_voted(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Add a ``voted`` column indicating whether the ledger has a row for the voter."""
    return flag_existing_keys(voters, votes, "voter_id", "voted")


def enrich_votes(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add all voter and candidate columns, dropping votes with an unknown id.

    The candidate's long text columns are joined last to keep them out of the shuffle.
    """
    roster_votes = with_candidates(votes, candidates)
    events = salted_join(
        roster_votes,
        voters.select(VOTERS_SCHEMA.names),
        ["voter_id"],
        sample_from=sample_from,
    )
    return with_candidates(events, candidates, *CANDIDATES_SCHEMA.names[1:])


def encode_votes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Serialize votes as vote topic messages keyed by voter. ``votes`` must already include the voter columns."""
    events = with_candidates(votes, candidates, *CANDIDATES_SCHEMA.names[1:])
    return encode_messages(events, "voter_id", VOTE_EVENT_SCHEMA.names)


def ledger_messages(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build vote topic messages from ledger rows."""
    filtered_voters = prefilter_for_join(voters, votes, ["voter_id"])
    return encode_votes(
        with_voters(votes, filtered_voters, *VOTERS_SCHEMA.names[1:]), candidates
    )
