"""Helpers for comparing query results as multisets of rows."""

import math
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hustings.sql_text import load_sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def records(rows: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, with nulls last."""
    return _sorted_rows((rows.select(*columns) if columns else rows).toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)}, expected {_get_column_types(expected)}"
    left = _sorted_rows(_cast_times_to_numbers(actual))
    right = _sorted_rows(_cast_times_to_numbers(expected))
    if len(left) != len(right) or not all(
        all(map(_values_match, *pair)) for pair in zip(left, right)
    ):
        extra = Counter(left) - Counter(right)
        missing = Counter(right) - Counter(left)
        raise AssertionError(
            f"{len(left)} rows, expected {len(right)}; extra {list(extra)[:3]}; missing {list(missing)[:3]}"
        )


def assert_matches_sql(rows: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that ``rows`` matches the result of the library's ``<query_name>.sql``."""
    assert_same_table(rows.toArrow(), run_sql(data_dir, load_sql(query_name)))


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    rows.collect()
    return count_shuffle_records(
        rows._jdf.queryExecution().executedPlan().executedPlan()
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _cast_times_to_numbers(table: pa.Table) -> pa.Table:
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
