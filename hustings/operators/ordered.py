"""Running aggregates over groups that may be too large for one task.

A window function processes each group in a single task. This module range-partitions skewed groups by their order
column instead. Each range gets its own window, and the aggregate of the preceding ranges is joined in from a small
summary table. Groups that are not skewed are not split and incur no extra cost.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, when, zeroifnull

from hustings.operators.joins import null_safe_join
from hustings.operators.skew import (
    SAMPLES_PER_SPLIT,
    group_hash,
    find_skewed_groups,
    range_bucket_index,
    sample_rows,
)

_RANGE_COLUMN = "_range"
_MAX_BROADCAST_ROWS = 200_000


class OrderedGroups:
    """Builder for running aggregates over rows grouped by ``keys`` and sorted by ``order``, ascending.

    ``order`` must be a numeric or string column that is non-null and unique within each group. If ``keys`` is empty,
    all rows form one group. ``rows`` is scanned more than once, so it should be materialized.

    Each aggregate method adds a column computed over the group's preceding rows; call ``rows()`` to get the result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: str):
        sample = sample_rows(rows, group_hash(keys), order)
        skewed_groups = find_skewed_groups(group for group, _ in sample)
        order_values = sorted(
            order_value for group, order_value in sample if group in skewed_groups
        )
        boundaries = sorted(set(order_values[SAMPLES_PER_SPLIT::SAMPLES_PER_SPLIT]))

        self._keys = list(keys)
        self._order = order
        self._is_hot = group_hash(keys).isin(*skewed_groups)
        self._summary_rows = len(skewed_groups) * (len(boundaries) + 1)
        range_index = when(
            self._is_hot, range_bucket_index(col(order), boundaries)
        ).otherwise(0)
        self._rows = rows.withColumn(_RANGE_COLUMN, range_index)

    def max_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the maximum ``value`` over the preceding rows, or null if they have no non-null value."""
        return self._scan(name, value, F.max, greatest)

    def sum_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of ``value`` over the preceding rows, or 0 if there are none."""
        return self._scan(
            name,
            value,
            F.sum,
            lambda partial, carry: zeroifnull(partial) + zeroifnull(carry),
        )

    def count_before(self, name: str) -> "OrderedGroups":
        """Add the number of preceding rows."""
        return self.sum_before(name, lit(1))

    def rows(self) -> DataFrame:
        """Return the rows with the added aggregate columns."""
        return self._rows.drop(_RANGE_COLUMN)

    def _scan(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        range_keys = [*self._keys, _RANGE_COLUMN]
        row_window = Window.partitionBy(*range_keys).orderBy(self._order)
        rows = self._rows.withColumn(
            name, aggregate(value).over(_preceding_rows(row_window))
        )
        if self._summary_rows:
            summary_window = Window.partitionBy(*self._keys).orderBy(_RANGE_COLUMN)
            carry = aggregate(aggregate(value)).over(_preceding_rows(summary_window))
            summary = (
                self._rows.filter(self._is_hot)
                .groupBy(*range_keys)
                .agg(carry.alias("_carry"))
            )
            if self._summary_rows <= _MAX_BROADCAST_ROWS:
                summary = broadcast(summary)
            rows = null_safe_join(rows, summary, range_keys, "left")
        else:
            rows = rows.withColumn("_carry", lit(None))
        self._rows = rows.withColumn(name, combine(col(name), col("_carry"))).drop(
            "_carry"
        )
        return self


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
