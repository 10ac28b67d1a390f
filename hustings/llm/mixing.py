"""Sample sources to target sizes using hash thresholds, without sorting documents.

Each document gets a deterministic hash. A source is repeated for as many full epochs as fit in its target, and the
remainder is filled by documents whose hash is below a threshold. The threshold comes from a histogram of word counts by
source and hash bucket: only the bucket that exhausts the budget is subdivided, until it holds a single document. All
budgets use the same hash, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hustings.llm.columns import text_or_empty
from hustings.llm.words import WORD_PATTERN
from hustings.operators.joins import salted_join
from hustings.operators.ordered import OrderedGroups
from hustings.sources.scratch import materialize

_HASH_BITS = 60
_BUCKET_BITS = 12


class SourceMix:
    """Sampling plan that sets each document's copy count for one or more ``budgets``.

    A budget is a multiple of the corpus word count and is split across sources by weight. ``weights`` are assigned
    round-robin to sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed. A source's sampled word count is within half a document of its target.

    Null or empty texts have size 0, long texts are not truncated, and null is treated as a separate source. Ids may be
    null or duplicated: rows with the same id and text share a hash and are sampled together as one document. Other
    columns do not affect sampling, and empty input returns no rows. The result depends only on the rows and ``seed``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[float] = (3, 1, 2),
        budgets: Sequence[float] = (1.5,),
        max_epochs: int = 2,
        seed: int = 0,
    ):
        if min(weights) <= 0 or min(budgets) < 0:
            raise ValueError(
                "Weights must be positive, and budgets must not be negative"
            )
        self._rows = docs.select(
            "doc_id",
            _source_key().alias("source_key"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
            shiftrightunsigned(
                xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - _HASH_BITS
            ).alias("hash"),
            struct("*").alias("columns"),
        )
        self._sizes = materialize(self._rows.drop("columns"))
        sources = _weighted_sources(self._sizes, weights)
        self._budgets = list(dict.fromkeys(map(float, budgets)))
        targets = reduce(
            DataFrame.unionByName,
            (_allocate_budget(sources, budget, max_epochs) for budget in self._budgets),
        )
        self._thresholds = _thresholds(self._sizes, targets)

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words) per row and ``budget``."""
        sampled_words = (col("size") * _copy_count()).alias("taken")
        joined = _join_by_source(self._sizes, self._thresholds, self._sizes)
        return joined.select(
            "doc_id", "size", "source_size", "target", sampled_words, "budget"
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the sampled documents for ``budget`` (default: the first), one row per copy, with all columns."""
        budget = self._budgets[0] if budget is None else budget
        if budget not in self._budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self._budgets}, not for {budget}"
            )
        joined = _join_by_source(
            self._rows, self._thresholds.filter(col("budget") == budget), self._sizes
        )
        return joined.select(
            "columns", explode(array_repeat(lit(0), _copy_count()))
        ).select("columns.*")


def _source_key() -> Column:
    """Build a non-null string key that preserves source order, with nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _copy_count() -> Column:
    return col("epochs") + (col("hash") < col("threshold")).cast("int")


def _join_by_source(
    df: DataFrame, source_lookup: DataFrame, doc_sizes: DataFrame
) -> DataFrame:
    """Join by source. The lookup is materialized, so Spark broadcasts it if small; otherwise hot keys are salted."""
    return salted_join(
        df, source_lookup, ["source_key"], spread_by="hash", sample_from=doc_sizes
    )


def _weighted_sources(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    sources = materialize(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    ranked = OrderedGroups(sources, [], "source_key").count_before("rank").rows()
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("rank") % len(weights)).cast("int"),
    )
    return materialize(
        ranked.select("source_key", "source_size", weight.alias("weight"))
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        remaining_budget = F.sum("source_size") * budget - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        (next_level,) = sources.select(
            remaining_budget / F.sum(when(~is_capped, col("weight")))
        ).first()
        if next_level is None or next_level <= level:
            target = least(cap, col("weight") * level)
            return sources.select(
                "source_key",
                "source_size",
                lit(budget).alias("budget"),
                target.alias("target"),
            )
        level = next_level


def _thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's full ``epochs`` and the hash ``threshold`` below which documents get one extra copy."""
    epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    unspent = col("target") - epochs * col("source_size")
    initial_columns = {
        "epochs": epochs,
        "threshold": lit(0).cast("long"),
        "unspent": unspent,
    }
    state = materialize(targets.withColumns(initial_columns))
    for bits in range(_HASH_BITS, 0, -_BUCKET_BITS):
        if state.filter(col("unspent") > 0).isEmpty():
            break
        state = materialize(
            state.filter(col("unspent") <= 0).unionByName(
                _refine_thresholds(doc_sizes, state, bits)
            )
        )
    return state


def _refine_thresholds(doc_sizes: DataFrame, state: DataFrame, bits: int) -> DataFrame:
    """Advance each unresolved threshold to the bucket, among its next ``2 ** bits`` hashes, that exhausts its budget."""
    candidates = _join_by_source(doc_sizes, state.filter(col("unspent") > 0), doc_sizes)
    in_range = candidates.filter(
        shiftright("hash", bits) == shiftright("threshold", bits)
    )
    histogram = in_range.groupBy(
        *state.columns, shiftright("hash", bits - _BUCKET_BITS).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        (F.min("hash") == F.max("hash")).alias("indivisible"),
    )
    running_total = F.sum("words").over(
        Window.partitionBy("source_key", "budget").orderBy("bucket")
    )
    unspent, words = col("unspent"), col("words")
    boundary = histogram.withColumn(
        "unspent", unspent - (running_total - words)
    ).filter((unspent > 0) & (unspent <= words))
    should_round_up = col("indivisible") & (2 * unspent >= words)
    return boundary.withColumns(
        {
            "threshold": shiftleft(
                col("bucket") + should_round_up.cast("long"), bits - _BUCKET_BITS
            ),
            "unspent": when(col("indivisible"), 0.0).otherwise(unspent),
        }
    ).select(*state.columns)
