"""Integrity constraints for the election tables, which Parquet cannot enforce by itself.

Rules never drop rows. Each sets the row's ``reason`` unless an earlier rule already has. ``accepted`` and
``filter_rejected`` then split the result, so every input row ends up in exactly one of the two.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, octet_length, when

from hustings.operators.joins import prefilter_for_join, salted_join
from hustings.schemas import BOUNDED_TEXT_COLUMNS, MAX_TEXT_LENGTH

# Minimum number of candidates required to start voting.
MIN_CANDIDATES = 2


class NotEnoughCandidatesError(RuntimeError):
    """Raised when the roster has too few candidates for voting to start."""


def apply_rejection_rules(rows: DataFrame, **rules: Column) -> DataFrame:
    """Set ``reason`` to the name of the first matching rule, preserving any existing reason."""
    existing_reason = [col("reason")] if "reason" in rows.columns else []
    reasons = [when(condition, reason) for reason, condition in rules.items()]
    return rows.withColumn("reason", coalesce(*existing_reason, *reasons))


def accepted(rows: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return rows.filter(col("reason").isNull()).drop("reason")


def filter_rejected(rows: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reason``."""
    return rows.filter(col("reason").isNotNull())


def nullify_unless_rejected(rows: DataFrame, column: str) -> DataFrame:
    """Set a large raw ``column`` to null on accepted rows. Call this after the last rule."""
    return rows.withColumn(column, when(col("reason").isNotNull(), col(column)))


def check_ids_not_null(rows: DataFrame, *id_cols: str) -> DataFrame:
    """Reject rows as ``missing_id`` if any of ``id_cols`` is null."""
    return apply_rejection_rules(
        rows, missing_id=reduce(or_, (col(name).isNull() for name in id_cols))
    )


def check_lengths(
    rows: DataFrame,
    columns: Sequence[str] = BOUNDED_TEXT_COLUMNS,
    limit: int = MAX_TEXT_LENGTH,
) -> DataFrame:
    """Reject rows as ``too_long`` if any of ``columns`` exceeds ``limit`` characters."""
    # Check the byte length first: it is cheap and short-circuits the character count for nearly every value.
    too_long = [
        (octet_length(name) > limit) & (length(name) > limit)
        for name in rows.columns
        if name in columns
    ]
    return apply_rejection_rules(rows, too_long=reduce(or_, too_long, lit(False)))


def claim_keys(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key of the non-rejected rows with its ``first_seq`` and ``is_taken`` (true if it is in ``existing``).

    Any other columns of ``existing`` are included.
    """
    claims = (
        accepted(check_ids_not_null(rows, *keys))
        .groupBy(*keys)
        .agg(F.min("seq").alias("first_seq"))
    )
    return claims.join(existing.withColumn("is_taken", lit(True)), list(keys), "left")


def resolve_claims(
    rows: DataFrame,
    claims: DataFrame,
    keys: Sequence[str],
    taken: str,
    repeated: str,
    **priority_rules: Column,
) -> DataFrame:
    """Accept the first row by ``seq`` for each new key, using the ``claims`` from ``claim_keys``.

    Other rows are rejected as ``missing_id`` if a key is null, with the ``taken`` reason if the key already exists, or
    with the ``repeated`` reason if an earlier row has the same key. ``priority_rules`` run before the last two checks.
    """
    joined = salted_join(check_ids_not_null(rows, *keys), claims, keys, "left")
    rules = priority_rules | {
        taken: col("is_taken"),
        repeated: col("seq") != col("first_seq"),
    }
    return apply_rejection_rules(joined, **rules).drop(
        *(name for name in claims.columns if name not in keys)
    )


def enforce_primary_key(
    rows: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    taken: str = "already_stored",
    repeated: str = "duplicate",
) -> DataFrame:
    """Reject rows whose key is null, already stored or a duplicate. Previously rejected rows do not reserve a key."""
    claims = claim_keys(
        rows, prefilter_for_join(existing.select(*keys), rows, keys), keys
    )
    return resolve_claims(rows, claims, keys, taken, repeated)


def claim_votes(votes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Run ``claim_keys`` on ``voter_id``, including ``recorded_seq`` for voters already in the ledger."""
    return claim_keys(votes, recorded_votes(ledger), ["voter_id"])


def recorded_votes(ledger: DataFrame) -> DataFrame:
    """Return each ``voter_id`` in the ledger with its ``recorded_seq``, which is null if unknown."""
    seq = col("seq") if "seq" in ledger.columns else lit(None).cast("bigint")
    return ledger.select("voter_id", seq.alias("recorded_seq"))


def enforce_one_vote_per_voter(votes: DataFrame, claims: DataFrame) -> DataFrame:
    """Accept only each voter's first vote by ``seq``, regardless of voting time or candidate.

    Recorded votes are immutable. A late-arriving vote with a lower ``seq`` is rejected as ``out_of_order``.
    """
    is_late = col("seq") < col("recorded_seq")
    return resolve_claims(
        votes,
        claims,
        ["voter_id"],
        "already_voted",
        "second_vote",
        out_of_order=is_late,
    )


def default_vote(votes: DataFrame) -> DataFrame:
    """Default a null ``vote`` weight to 1."""
    return votes.withColumn("vote", coalesce("vote", lit(1)))


def require_candidates(candidates: DataFrame, minimum: int = MIN_CANDIDATES) -> None:
    """Raise ``NotEnoughCandidates`` if the roster has fewer than ``minimum``."""
    count = candidates.count()
    if count < minimum:
        raise NotEnoughCandidatesError(
            f"Voting needs at least {minimum} candidates, but the roster has {count}"
        )
