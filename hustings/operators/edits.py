"""Bulk filter, update and delete operations on table rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct


def filter_rows(rows: DataFrame, **filters: object) -> DataFrame:
    """Return the rows where each named column equals the given value. ``None`` matches nulls."""
    for name, value in filters.items():
        rows = rows.filter(col(name).eqNullSafe(value))
    return rows


def update_rows(rows: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite columns of ``rows`` with the non-null values in ``updates``, which must have one row per key."""
    update_cols = [name for name in updates.columns if name not in keys]
    joined = rows.join(
        updates.select(*keys, struct(*update_cols).alias("_new")), list(keys), "left"
    )
    return joined.withColumns(
        {name: coalesce(f"_new.{name}", name) for name in update_cols}
    ).select(rows.columns)


def delete_rows(rows: DataFrame, deletes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the rows whose keys appear in ``deletes``."""
    return rows.join(deletes.select(*keys), list(keys), "left_anti").select(
        rows.columns
    )
