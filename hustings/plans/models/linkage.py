"""Unsupervised record linkage to find records that refer to the same person.

Implements probabilistic record linkage following Fellegi and Sunter (1969). Candidate pairs from the blocking rules are
compared field by field, and a mixture model is fitted to the agreement pattern counts. Besides matches and non-matches,
the model has a household class, since a shared surname, address and contact details would cause false positives.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substring_index,
    when,
    xxhash64,
)

from hustings.functions.text import fold_name, fold_text, phone_digits
from hustings.operators.blocking import BlockingRule, find_candidate_pairs
from hustings.operators.components import connected_components
from hustings.operators.integrity import accepted
from hustings.operators.joins import salted_join
from hustings.operators.profiles import flatten_voters
from hustings.operators.ranking import first_per_key
from hustings.sources.datasets import scan_tables
from hustings.sources.scratch import materialize

_AGREEMENT_LEVELS = ["different", "close", "same", "missing"]
_DIFFERENT, _CLOSE, _SAME, _MISSING = range(len(_AGREEMENT_LEVELS))
_ONE_PERSON, _HOUSEHOLD, _STRANGERS = range(3)

# EM priors and initial values: probabilities of (different, close, same) for a match, a household and a non-match.
_AGREEMENT_PRIORS = {
    "given_name": [(0.04, 0.16, 0.80), (0.97, 0.02, 0.01), (0.98, 0.01, 0.01)],
    "surname": [(0.08, 0.12, 0.80), (0.40, 0.02, 0.58), (0.98, 0.01, 0.01)],
    "birth_date": [(0.03, 0.07, 0.90), (0.98, 0.01, 0.01), (0.98, 0.01, 0.01)],
    "address": [(0.20, 0.10, 0.70), (0.30, 0.10, 0.60), (0.98, 0.01, 0.01)],
    "email": [(0.40, 0.10, 0.50), (0.85, 0.03, 0.12), (0.98, 0.01, 0.01)],
    "phone": [(0.40, 0.05, 0.55), (0.39, 0.01, 0.60), (0.98, 0.01, 0.01)],
}
_FIELDS = list(_AGREEMENT_PRIORS)
_PRIOR_WEIGHT_IN_PAIRS = 20
_EM_ITERATIONS = 200

# Maximum Levenshtein distance at which two values of a field count as close.
_MAX_EDIT_DISTANCES = {
    "given_name": 2,
    "surname": 2,
    "birth_date": 1,
    "address": 2,
    "email": 1,
    "phone": 1,
}

# Two records form a candidate pair if any rule matches. Each rule combines at least two fields, since a single field
# produces very large blocks. Most rules omit the address so that voters who have moved still match.
_BLOCKING_RULES = [
    *(
        BlockingRule([field], close="name")
        for field in ("birth_date", "address", "email", "phone")
    ),
    *(
        BlockingRule(["birth_date", field], close=field)
        for field in ("address", "email", "phone")
    ),
    BlockingRule(["address", "phone"], close="given_name"),
    BlockingRule(["address", "surname"], close="email"),
]


def _normalise(voters: DataFrame, source: str, *passthrough_cols: str) -> DataFrame:
    name = fold_name("voter_name")
    return voters.select(
        *passthrough_cols,
        "voter_id",
        lit(source).alias("source"),
        name.alias("name"),
        regexp_replace(name, " [^ ]*$", "").alias("given_name"),
        substring_index(name, " ", -1).alias("surname"),
        col("date_of_birth").cast("string").alias("birth_date"),
        concat(
            fold_name("address_street"), lit(", "), fold_text("address_postcode")
        ).alias("address"),
        fold_text("email").alias("email"),
        phone_digits("phone_number").alias("phone"),
    )


def _build_linkage_records(voters: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the voter roll with the valid new applications, and assign each record a unique ``id``."""
    applications = _normalise(accepted(flatten_voters(responses)), "application", "seq")
    new_applications = (
        first_per_key(applications, ["voter_id"])
        .join(voters, "voter_id", "left_anti")
        .drop("seq")
    )
    return materialize(
        _normalise(voters, "roll")
        .unionByName(new_applications)
        .withColumn("id", monotonically_increasing_id())
    )


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Pair exact duplicates with their canonical record (lowest ``voter_id``), and run blocking after deduplication."""
    members = records.select(
        struct(*_FIELDS).alias("fields"), col("id").alias("b"), "voter_id"
    )
    groups = members.groupBy("fields").agg(
        min_by("b", "voter_id").alias("a"), F.count("*").alias("size")
    )
    duplicate_groups = materialize(groups.filter(col("size") > 1))
    duplicate_pairs = materialize(
        salted_join(members, duplicate_groups, ["fields"], spread_by="b")
        .filter("a != b")
        .select("a", "b")
    )
    deduplicated = records.join(
        duplicate_pairs.select(col("b").alias("id")), "id", "left_anti"
    )
    return find_candidate_pairs(deduplicated, _BLOCKING_RULES).union(duplicate_pairs)


def _compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each pair's ``lower`` and ``higher`` voter by id, and its ``pattern`` of per-field agreement levels."""

    def records_for_side(side: str) -> DataFrame:
        return records.select(
            col("id").alias(side), struct("*").alias(f"record_{side}")
        )

    def agreement_level(field: str) -> Column:
        a = col(f"record_a.{field}")
        b = col(f"record_b.{field}")
        non_null_level = (
            when(a == b, _SAME)
            .when(levenshtein(a, b, _MAX_EDIT_DISTANCES[field]) >= 0, _CLOSE)
            .when(a != b, _DIFFERENT)
        )
        return non_null_level.otherwise(_MISSING)

    voter_keys = [
        struct(f"record_{side}.voter_id", f"record_{side}.source") for side in "ab"
    ]
    return (
        pairs.join(records_for_side("a"), "a")
        .join(records_for_side("b"), "b")
        .select(
            least(*voter_keys).alias("lower"),
            greatest(*voter_keys).alias("higher"),
            array(*map(agreement_level, _FIELDS)).alias("pattern"),
        )
    )


def _compute_random_agreement_rates(records: DataFrame) -> np.ndarray:
    """Estimate each field's u-probability: the probability that two random records have the same value."""
    value_counts = (
        records.unpivot([], _FIELDS, "field", "value")
        .dropna()
        .groupBy("field", xxhash64("value"))
        .count()
    )
    count = col("count").cast("double")
    rate = (F.sum(count * (count - 1)) + 1) / (F.sum(count) * F.sum(count) + 1)
    rates = dict(value_counts.groupBy("field").agg(rate).collect())
    return np.array([rates.get(field, 0.5) for field in _FIELDS])


def fit_match_probabilities(
    patterns: np.ndarray,
    pair_counts: np.ndarray,
    random_agreement_rates: np.ndarray,
    num_records: int,
) -> np.ndarray:
    """Estimate the match probability of each agreement pattern by expectation maximisation (EM).

    Blocking only selects pairs that agree on some field, so they are a biased sample of non-matches. The non-match
    class is therefore sized to all pairs of ``num_records`` records, and its exact agreement rates are fixed at
    ``random_agreement_rates``.
    """
    priors = np.array(list(_AGREEMENT_PRIORS.values()))
    observed = (patterns[:, :, None] == np.arange(_MISSING)).astype(float)
    level_counts = priors
    class_sizes = np.full(priors.shape[1], pair_counts.sum() / 2 + 1)
    for _ in range(_EM_ITERATIONS):
        level_probs = level_counts / level_counts.sum(axis=2, keepdims=True)
        non_match_probs = level_probs[:, _STRANGERS]
        non_match_probs *= (
            (1 - random_agreement_rates) / (1 - non_match_probs[:, _SAME])
        )[:, None]
        non_match_probs[:, _SAME] = random_agreement_rates
        class_sizes[_STRANGERS] = num_records * num_records / 2

        likelihood = class_sizes * np.exp(
            np.einsum("pfl,fcl->pc", observed, np.log(level_probs))
        )
        posteriors = likelihood / likelihood.sum(axis=1, keepdims=True)
        level_counts = (
            np.einsum("p,pc,pfl->fcl", pair_counts, posteriors, observed)
            + _PRIOR_WEIGHT_IN_PAIRS * priors
        )
        class_sizes = pair_counts @ posteriors + 1
    return posteriors[:, _ONE_PERSON]


def match_records(
    voters: DataFrame, responses: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return the record pairs whose estimated match probability is at least ``threshold``.

    Exact duplicates are paired only with the lowest voter id in their group. ``person_id`` captures transitive matches:
    it is the lowest id in the connected component, so records with the same ``person_id`` refer to the same person.
    """
    records = _build_linkage_records(voters, responses)
    comparisons = materialize(
        _compare_pairs(_generate_candidate_pairs(records), records)
    )

    # Safe to collect: six fields with four levels give at most 4,096 patterns, regardless of the number of pairs.
    pattern_counts = comparisons.groupBy("pattern").count().orderBy("pattern").toArrow()
    patterns = np.array(pattern_counts["pattern"].to_pylist()).reshape(-1, len(_FIELDS))
    match_probs = fit_match_probabilities(
        patterns,
        pattern_counts["count"].to_numpy(),
        _compute_random_agreement_rates(records),
        records.count(),
    )
    scored_patterns = voters.sparkSession.createDataFrame(
        pattern_counts.append_column("match_probability", [match_probs])
    )

    matches = comparisons.join(
        broadcast(scored_patterns.filter(col("match_probability") >= threshold)),
        "pattern",
    ).select(
        col("lower.voter_id").alias("voter_id_a"),
        col("lower.source").alias("source_a"),
        col("higher.voter_id").alias("voter_id_b"),
        col("higher.source").alias("source_b"),
        "match_probability",
        *(
            get(lit(_AGREEMENT_LEVELS), col("pattern")[index]).alias(field)
            for index, field in enumerate(_FIELDS)
        ),
    )
    person_ids = connected_components(matches, "voter_id_a", "voter_id_b").toDF(
        "voter_id_b", "person_id"
    )
    return matches.join(person_ids, "voter_id_b").select("person_id", *matches.columns)


def same_person_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicates among registrations and new applications, with per-field agreement levels."""
    return match_records(*scan_tables(spark, data_dir, "voters", "voter_profiles"))
