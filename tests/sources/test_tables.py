from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, raise_error

from hustings.schemas import BIGINT, TEXT, struct
from hustings.sources.datasets import scan_tables
from hustings.sources.folders import Folder, TemporaryFolder
from hustings.sources.scratch import IterationCheckpointer, materialize, scratch_folder
from hustings.sources.tables import ConcurrentWriteError, Table
from tests.builders import make_dataframe
from tests.comparison import tuples

SCHEMA = struct(key=TEXT, value=TEXT, seq=BIGINT)


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(
        spark, SCHEMA, [dict(zip(SCHEMA.names, row)) for row in values]
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    initial_df = rows(("a", "opening")).drop("seq")
    return Table(
        spark,
        str(tmp_path / "a table"),
        SCHEMA,
        initial_df,
        keys=["key"],
        version=["seq"],
    )


def test_write_with_existing_label_is_skipped(table, rows):
    table.append(rows(("b", "first")), "batch-1")
    table.append(rows(("b", "again")), "batch-1")
    table.append(rows(("c", "other")), "1")
    assert tuples(table.read(), "value") == [("first",), ("opening",), ("other",)]
    assert tuples(table.written("1"), "value") == [("other",)]
    assert table.labels() == ["batch-1", "1"]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("b", "good")), "first")
    failing_df = rows(("c", "fine"), ("d", None)).repartition(2)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            failing_df.withColumn("value", coalesce("value", raise_error("disk full"))),
            "second",
        )
    assert tuples(table.read(), "value") == [("good",)]
    assert not table.has("second")


def test_dataframe_reads_original_snapshot_after_replace(table, rows):
    table.replace(rows(("b", "old")), "first")
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", lit("new")), "second")
    assert (tuples(snapshot_df, "value"), tuples(table.read(), "value")) == (
        [("old",)],
        [("new",)],
    )


def test_upsert_keeps_highest_version_regardless_of_write_order_or_compaction(
    table, rows
):
    table.upsert(rows(("a", "newest", 9), (None, "null key", 1)), "first")
    table.upsert(rows(("a", "stale", 2), ("b", "added", 3)), "second")
    table.compact()
    table.upsert(
        rows(("a", "also stale", 5), (None, "same version, later", 1)), "third"
    )
    assert tuples(table.read()) == [
        ("a", "newest", 9),
        ("b", "added", 3),
        (None, "same version, later", 1),
    ]


def test_incremental_compaction_merges_parts_and_preserves_rows_and_labels(
    spark, table, rows
):
    for i in range(18):
        table.append(rows((f"k{i}", "added")), f"batch-{i}")
        table.fold()
    reopened = Table(spark, table.path, SCHEMA, table.opening, keys=["key"])
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) == 4
    assert tuples(reopened.read(), "key") == sorted(
        [("a",), *((f"k{i}",) for i in range(18))]
    )
    assert len(tuples(reopened.written())) == 18 and tuples(
        reopened.written("batch-3"), "key"
    ) == [("k3",)]
    assert ("k3",) in tuples(reopened.matching(rows(("k3",))), "key")


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.materialize(spark.range(3))
    second_df = checkpointer.materialize(first_df.select((col("id") + 1).alias("id")))
    assert (
        tuples(second_df) == [(1,), (2,), (3,)]
        and not Folder(spark, first_df.inputFiles()[0]).exists()
    )


def test_compaction_fails_instead_of_overwriting_concurrent_write(
    table, rows, monkeypatch
):
    def save_with_concurrent_append(writer, *args, **kwargs):
        monkeypatch.undo()
        writer.saveAsTable(*args, **kwargs)
        table.append(rows(("b", "overtaking")), "other job")

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_with_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.compact()
    assert tuples(table.read(), "value") == [("opening",), ("overtaking",)]


def test_import_tables_is_idempotent_and_requires_unused_store(
    spark, store, unruly_dir
):
    candidates, votes = scan_tables(spark, unruly_dir, "candidates", "votes")
    for _ in range(2):
        store.import_tables({"candidates": candidates})
    assert tuples(store.roster.read()) == tuples(candidates)
    store.ledger.append(votes, "cast")
    with pytest.raises(ValueError, match="in use"):
        store.import_tables({"votes": votes})


def test_upsert_requires_keys(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="no keys"):
        Table(spark, str(tmp_path), SCHEMA).upsert(rows(), "first")


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with TemporaryFolder(spark, str(tmp_path)) as folder:
        folder.child("inner").create()
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_folder_rename_fails_if_destination_exists(spark, tmp_path):
    with pytest.raises(OSError, match="Could not rename"):
        Folder(spark, scratch_folder(spark)).rename(Folder(spark, str(tmp_path)))


def test_materialized_rows_are_computed_only_once(spark):
    materialized_df = materialize(
        spark.range(3).select(current_timestamp().alias("now"))
    )
    assert tuples(materialized_df) == tuples(materialized_df.select("now"))


def make_stub_session(spark, master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_folders_are_unique_paths_under_checkpoint_dir(spark, tmp_path):
    cluster_session = make_stub_session(
        spark, "yarn", {"spark.checkpoint.dir": str(tmp_path)}
    )
    first = Path(scratch_folder(cluster_session))
    second = Path(scratch_folder(cluster_session))
    assert first.parent == second.parent == tmp_path and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session(spark, master, {}))
