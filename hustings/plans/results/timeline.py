"""Election results over time.

To avoid a global sort, votes are first aggregated into 15-minute slots. The aggregates identify the few slots in which
the lead could change or a state could be decided, and only those are evaluated at one-second granularity.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    map_from_entries,
    max_by,
    row_number,
    struct,
    timestamp_add,
    try_element_at,
    when,
    zeroifnull,
)

from hustings.functions.times import QUARTER_HOUR, floor_time
from hustings.functions.votes import sum_or_zero
from hustings.operators.ballots import with_candidates, with_voters
from hustings.operators.joins import broadcast_if_small, null_safe_join
from hustings.operators.periods import forward_fill
from hustings.operators.tallies import candidate_rank_order
from hustings.sources.datasets import scan_tables
from hustings.sources.scratch import materialize


def _assign_time_slots(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    timestamped_votes = with_candidates(
        votes.dropna(subset=["voting_time"]), candidates
    )
    return timestamped_votes.withColumn(
        "slot_start", floor_time("voting_time", QUARTER_HOUR)
    )


def _compute_slot_totals(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute ``gains``, ``losses`` and ``running_total`` for every candidate in every non-empty slot."""
    vote = col("vote")
    slot_deltas = materialize(
        _assign_time_slots(votes, candidates)
        .groupBy("slot_start", "candidate_id")
        .agg(
            F.sum(when(vote > 0, vote)).alias("gains"),
            F.sum(when(vote < 0, vote)).alias("losses"),
        )
    )
    first_slot = slot_deltas.agg(F.min("slot_start")).scalar()
    initial_rows = candidates.select(
        first_slot.alias("slot_start"), "candidate_id"
    ).dropna()
    series = slot_deltas.join(initial_rows, ["slot_start", "candidate_id"], "full")
    zero_filled_deltas = {
        name: zeroifnull(when(~col("carried"), col(name)))
        for name in ("gains", "losses")
    }
    running_window = Window.partitionBy("candidate_id").orderBy("slot_start")
    return (
        forward_fill(series, "candidate_id", "slot_start")
        .withColumns(zero_filled_deltas)
        .withColumn(
            "running_total", F.sum(col("gains") + col("losses")).over(running_window)
        )
        .withColumn("is_first_slot", row_number().over(running_window) == 1)
    )


def compute_running_standings(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return every candidate's votes, running total and rank in each non-empty 15-minute slot."""
    rank = row_number().over(
        Window.partitionBy("slot_start").orderBy(*candidate_rank_order("running_total"))
    )
    slot_votes = col("gains") + col("losses")
    return _compute_slot_totals(votes, candidates).select(
        "slot_start",
        "candidate_id",
        slot_votes.alias("slot_votes"),
        "running_total",
        rank.alias("place"),
    )


def _find_lead_contenders(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the possible leaders and their ``opening`` totals for each slot in which the lead could change.

    A candidate is pruned if their upper bound (all gains applied first) is below another candidate's lower bound.
    """
    slot_window = Window.partitionBy("slot_start")
    closing_total = col("running_total")
    gains = col("gains")
    losses = col("losses")
    return (
        _compute_slot_totals(votes, candidates)
        .withColumn("bar", F.max(closing_total - gains).over(slot_window))
        .filter(closing_total - losses >= col("bar"))
        .withColumn("contenders", count("*").over(slot_window))
        .filter((col("contenders") > 1) | col("is_first_slot"))
        .select(
            "slot_start",
            "is_first_slot",
            "candidate_id",
            (closing_total - gains - losses).alias("opening"),
        )
    )


def find_lead_changes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the leader at the first vote timestamp and at every subsequent lead change."""
    contenders = broadcast_if_small(
        materialize(_find_lead_contenders(votes, candidates))
    )
    votes_by_time = (
        _assign_time_slots(votes, candidates)
        .join(contenders, "slot_start", "left_semi")
        .groupBy("slot_start", "voting_time", "candidate_id")
        .agg(sum_or_zero("vote").alias("vote"))
        .groupBy("slot_start", "voting_time")
        .agg(
            map_from_entries(collect_list(struct("candidate_id", "vote"))).alias(
                "vote_by_candidate"
            )
        )
    )
    vote_delta = zeroifnull(try_element_at("vote_by_candidate", "candidate_id"))
    running_window = Window.partitionBy("slot_start", "candidate_id").orderBy(
        "voting_time"
    )
    totals = votes_by_time.join(contenders, "slot_start").withColumn("step", vote_delta)
    totals = totals.withColumns(
        {
            "total": col("opening") + F.sum("step").over(running_window),
            "is_start": col("is_first_slot") & (row_number().over(running_window) == 1),
        }
    )

    def leader_by(total: Column) -> Column:
        return F.min(struct(-total, "candidate_id"))["candidate_id"]

    leaders = totals.groupBy("voting_time").agg(
        leader_by(col("total")).alias("leader_id"),
        F.max("total").alias("leader_votes"),
        when(~bool_or("is_start"), leader_by(col("total") - col("step"))).alias(
            "previous_leader_id"
        ),
    )
    return leaders.filter(~col("leader_id").eqNullSafe(col("previous_leader_id")))


def find_decided_times(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Find the earliest time in each state at which the leader's margin exceeded the remaining votes.

    Once decided, a state stays decided, so the search takes two passes. The first finds the deciding 15-minute slot.
    The second searches within it, with all earlier votes clamped to one timestamp and all later votes to another.
    """
    votes_with_state = with_voters(
        _assign_time_slots(votes, candidates), voters, "address_state"
    )
    counts = materialize(
        votes_with_state.groupBy("address_state", "candidate_id", "voting_time").count()
    )
    coarse_times = _find_first_decided_time(
        counts, floor_time("voting_time", QUARTER_HOUR)
    )
    deciding_slots = materialize(
        coarse_times.select("address_state", col("decided_at").alias("slot_start"))
    )

    slot_start = col("slot_start")
    before_slot = timestamp_add("SECOND", lit(-1), slot_start)
    slot_end = timestamp_add("SECOND", lit(QUARTER_HOUR), slot_start)
    clamped_time = when(
        slot_start.isNotNull(), least(greatest("voting_time", before_slot), slot_end)
    )
    return _find_first_decided_time(
        null_safe_join(counts, broadcast_if_small(deciding_slots), ["address_state"]),
        clamped_time,
    )


def _find_first_decided_time(counts: DataFrame, event_time: Column) -> DataFrame:
    """Find the earliest time at which each state is decided, using ``event_time`` as the vote timestamp."""
    timeline = counts.groupBy(
        "address_state", "candidate_id", event_time.alias("moment")
    ).agg(F.sum("count").alias("n"))
    state_window = Window.partitionBy("address_state")
    candidate_window = Window.partitionBy("address_state", "candidate_id")
    running_window = state_window.orderBy("moment")
    timeline = (
        timeline.withColumns(
            {
                "total_votes": F.sum("n").over(state_window),
                "counted": F.sum("n").over(running_window),
            }
        )
        .withColumns(
            {
                "final": F.sum("n").over(candidate_window),
                "running": F.sum("n").over(candidate_window.orderBy("moment")),
            }
        )
        .withColumn("winner_id", max_by("candidate_id", "final").over(state_window))
    )

    # Running counts never decrease, so the running maximum is the highest current count among matching candidates.
    def max_running_count(condition: Column) -> Column:
        return zeroifnull(F.max(when(condition, col("running"))).over(running_window))

    is_winner = col("candidate_id") == col("winner_id")
    timeline = timeline.withColumn(
        "decided",
        max_running_count(is_winner)
        > max_running_count(~is_winner) + col("total_votes") - col("counted"),
    )

    def min_when_decided(column: str) -> Column:
        return F.min(when(col("decided"), col(column)))

    return timeline.groupBy("address_state", "total_votes").agg(
        min_when_decided("moment").alias("decided_at"),
        min_when_decided("winner_id").alias("winner_id"),
        min_when_decided("counted").alias("counted_votes"),
    )


def race_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals and ranks throughout the election, by 15-minute slot."""
    return compute_running_standings(
        *scan_tables(spark, data_dir, "votes", "candidates")
    )


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every timestamp at which the overall leader changed."""
    return find_lead_changes(*scan_tables(spark, data_dir, "votes", "candidates"))


def state_decided_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest time at which each state's winner could no longer change."""
    return find_decided_times(
        *scan_tables(spark, data_dir, "votes", "voters", "candidates")
    )
