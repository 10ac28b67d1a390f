"""Validate each query against its reference SQL, where available."""

import pyarrow as pa
import pytest

from hustings.operators.integrity import NotEnoughCandidatesError
from hustings.queries import all_queries
from hustings.sql_text import has_sql
from tests.comparison import assert_matches_sql, assert_same_table, physical_plan

QUERIES = all_queries()
CASTING_QUERIES = [
    "cast_votes_from_voter_topic",
    "record_and_publish_ballots",
    "election_end_to_end",
]
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    plan = physical_plan(result_df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    if has_sql(name):
        assert_matches_sql(result_df, data_dir, name)
    else:
        assert result_df.toArrow().column_names == result_df.columns
    assert spark.streams.active == []


@pytest.mark.parametrize("name", CASTING_QUERIES)
def test_casting_queries_raise_without_candidates(spark, empty_dir, name):
    with pytest.raises(NotEnoughCandidatesError):
        QUERIES[name](spark, empty_dir)


@pytest.mark.parametrize(
    "other", [{"a": [1, 2]}, {"a": [1, 2, 2]}, {"a": [1, 1, None]}, {"b": [1, 1, 2]}]
)
def test_assert_same_table_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"a": [1, 1, 2]}), pa.table(other))
