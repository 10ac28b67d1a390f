"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, dropping other columns to avoid collisions with intermediate ones."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it on each use in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling. Appending one sum at a time would take quadratic time."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    def inclusive_scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(numbers, inclusive_scan)
