import uuid

import pytest
from pyspark.sql.functions import raise_error

from hustings.plans.provisioning import databases
from hustings.plans.provisioning.databases import (
    load_catalog,
    provision_election_tables,
)
from hustings.plans.results.standings import winners
from hustings.schemas import VOTERS_SCHEMA, VOTES_SCHEMA
from hustings.sources import catalog
from hustings.sources.store import ElectionStore
from tests.builders import at, make_dataframe, vote, voter
from tests.comparison import assert_matches_sql, physical_plan, tuples


def test_embedded_database_accepts_file_uri_and_rejects_remote_path(
    spark, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(databases, "scratch_folder", lambda _: tmp_path.as_uri())
    assert tuples(databases.database_load_and_read(spark, empty_dir)) == []
    monkeypatch.setattr(databases, "scratch_folder", lambda _: "hdfs:///shared")
    with pytest.raises(RuntimeError, match=databases.DATABASE_URL_SETTING):
        databases.database_load_and_read(spark, empty_dir)


def test_catalog_tables_can_be_created_and_dropped_repeatedly(spark, tmp_path):
    db_name = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, db_name, str(tmp_path / "it's here"))
    with catalog.use_database(spark, db_name) as previous_db:
        catalog.drop_tables(spark)
        catalog.create_tables(spark)
        catalog.append_table(
            make_dataframe(spark, VOTES_SCHEMA, [vote("v1", "c0")]).select(
                *reversed(VOTES_SCHEMA.names)
            ),
            "votes",
        )
        catalog.create_tables(spark)
        assert tuples(catalog.read_table(spark, "votes")) == [("v1", "c0", at(), 1)]
        catalog.drop_tables(spark)
        assert spark.catalog.listTables() == []
        assert list(
            (tmp_path / "it's here").rglob("*.parquet")
        ), "dropping a table must not delete its files"
        catalog.create_tables(spark)
        assert tuples(catalog.read_table(spark, "votes")) == []
    assert spark.catalog.currentDatabase() == previous_db


@pytest.mark.usefixtures("large_table_plans")
def test_reports_join_bucketed_tables_without_shuffle(spark, unruly_dir, tmp_path):
    db_name = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, db_name, str(tmp_path))
    with catalog.use_database(spark, db_name):
        for _ in range(2):
            load_catalog(ElectionStore.scratch(spark, unruly_dir), buckets=4)
        result = winners(
            *(
                catalog.read_table(spark, table)
                for table in ("votes", "voters", "candidates")
            )
        )
    assert "hashpartitioning(voter_id" not in physical_plan(result)
    assert_matches_sql(result, unruly_dir, "state_winners")


def test_load_and_drop_reject_unowned_tables(spark, store, tmp_path):
    db_name = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, db_name, str(tmp_path / "database"))
    with catalog.use_database(spark, db_name):
        spark.range(2).write.saveAsTable("votes")
        for operation in (
            lambda: load_catalog(store),
            lambda: catalog.drop_tables(spark),
        ):
            with pytest.raises(catalog.TableOwnershipError):
                operation()
        assert [table.name for table in spark.catalog.listTables()] == ["votes"]
        assert tuples(spark.table("votes")) == [(0,), (1,)]


def test_failed_load_preserves_existing_tables(spark, tmp_path):
    db_name = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, db_name, str(tmp_path))
    voters = make_dataframe(spark, VOTERS_SCHEMA, [voter("v1")])
    votes = make_dataframe(spark, VOTES_SCHEMA, [vote("v1", "c0")])
    with catalog.use_database(spark, db_name):
        catalog.replace_tables(spark, {"voters": voters, "votes": votes})
        failing_df = votes.withColumn("vote", raise_error("disk full"))
        with pytest.raises(Exception, match="disk full"):
            catalog.replace_tables(
                spark, {"voters": voters.limit(0), "votes": failing_df}
            )
        assert [table.name for table in spark.catalog.listTables()] == [
            "voters",
            "votes",
        ]
        assert tuples(catalog.read_table(spark, "voters")) == tuples(voters)


def test_provisioning_restores_catalog_state_on_failure(spark, tmp_path):
    initial_state = spark.catalog.currentDatabase(), spark.catalog.listDatabases()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        provision_election_tables(spark, str(tmp_path))
    assert (
        spark.catalog.currentDatabase(),
        spark.catalog.listDatabases(),
    ) == initial_state
