"""Exact duplicates, with the most copied texts taken out of the shuffle.

Misra-Gries summaries name the few digests that may be frequent. An exact count verifies them and finds the row that
stays for each. That short list is broadcast, so the copies of a frequent text are settled in the task that reads them.
Every other group is too small to overload a task, and is shuffled by its digest. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from hustings.llm.columns import text_or_empty
from hustings.sources.scratch import materialize

COUNTERS = 4096
_SUMMARIES_PER_MERGE = 32


def mark_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """For every row: ``doc_id``, the ``keep_id`` that stays for its text, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal only if identical, and null is the empty text. The largest ``doc_id`` stays; a null id stays only
    if its group has no other. Of repeated rows all are returned and counted, and one at most is ``kept``. Other
    columns are ignored, and an empty table gives no rows. At most ``counters`` rows are broadcast.
    """
    digests = _materialize_digests(docs)
    winners = broadcast(_find_heavy_hitters(digests, counters))
    group = Window.partitionBy("digest")
    frequent = digests.join(winners, "digest")
    others = digests.join(winners, "digest", "left_anti").withColumns(
        {
            "winner": F.max(_dedup_sort_key()).over(group),
            "group_size": count("*").over(group),
        }
    )
    return frequent.unionByName(others).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("winner.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The rows that ``mark_copies`` keeps, one for each text, with all their columns whatever these are called."""
    winners = broadcast(_find_heavy_hitters(_materialize_digests(docs), counters))
    rows = docs.select(
        "doc_id", _digest().alias("digest"), struct("*").alias("columns")
    )
    may_stay = col("winner").isNull() | col("doc_id").eqNullSafe(col("winner.doc_id"))
    place = row_number().over(Window.partitionBy("digest").orderBy(desc("doc_id")))
    placed = (
        rows.join(winners, "digest", "left").filter(may_stay).withColumn("place", place)
    )
    return placed.filter(col("place") == 1).select("columns.*")


def misra_gries(keys: DataFrame, total: int, counters: int) -> DataFrame:
    """At most ``counters`` values of ``key``, among them all that fill more than ``total / (counters + 1)`` rows.

    ``keys`` has ``total`` rows, numbered in ``row``. Stretches of rows are summarised on their own and the summaries
    are merged in a tree (Agarwal et al., "Mergeable Summaries", 2012), so no task sees more than a few of them.
    """
    stretch = 4 * counters
    stretches = keys.groupBy(expr(f"row div {stretch}").alias("summary")).agg(
        collect_list("key").alias("keys")
    )
    entries = stretches.select(
        "summary", explode("keys").alias("key"), lit(1).alias("weight")
    )
    summaries = _merge_summaries(entries, counters)
    remaining = total // stretch + 1
    while remaining:
        remaining //= _SUMMARIES_PER_MERGE
        merged = summaries.withColumn(
            "summary", pmod(xxhash64("summary"), lit(remaining + 1))
        )
        summaries = _merge_summaries(merged.repartition("summary"), counters)
    return summaries.select("key", "weight")


def _merge_summaries(entries: DataFrame, counters: int) -> DataFrame:
    """Add up each summary's weights by key, then lower all alike until at most ``counters`` are above zero."""
    weights = entries.groupBy("summary", "key").agg(F.sum("weight").alias("weight"))
    heaviest_first = Window.partitionBy("summary").orderBy(desc("weight"))
    whole_summary = heaviest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    excess = zeroifnull(nth_value("weight", counters + 1).over(whole_summary))
    return weights.withColumn("weight", col("weight") - excess).filter(
        col("weight") > 0
    )


def _find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """The ``winner`` and exact ``group_size`` of each ``digest`` that really is frequent."""
    total = digests.count()
    keyed = digests.withColumn("key", xxhash64("digest"))
    suspects = keyed.join(
        broadcast(misra_gries(keyed, total, counters)), "key", "left_semi"
    )
    groups = suspects.groupBy("digest").agg(
        F.max(_dedup_sort_key()).alias("winner"), count("*").alias("group_size")
    )
    return materialize(
        groups.filter(col("group_size") > max(1, total // (counters + 1)))
    )


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select(
            "doc_id",
            _digest().alias("digest"),
            monotonically_increasing_id().alias("row"),
        )
    )


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _dedup_sort_key() -> Column:
    return struct("doc_id", "row")
