import json
import uuid

import pytest

from hustings import cli
from hustings.schemas import BALLOTS_SCHEMA, ROLL_CHANGES_SCHEMA
from tests.builders import FileStreamSource, ballot, change, response
from tests.comparison import assert_matches_sql


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def write_json_responses(directory, rows):
    directory.mkdir()
    (directory / "landed.json").write_text(
        "".join(f"{json.dumps(row, default=str)}\n" for row in rows)
    )
    return ["--responses", directory, "--format", "json"]


def test_cli_runs_election_end_to_end(spark, command, tmp_path, capsys):
    store_args = ["--store", tmp_path / "store", "--topics", tmp_path / "topics"]
    ballots = FileStreamSource(spark, tmp_path / "ballots", BALLOTS_SCHEMA)
    changes = FileStreamSource(spark, tmp_path / "changes", ROLL_CHANGES_SCHEMA)
    ballots.land(
        ballot(1, "v1", "c2"),
        ballot(2, "v2", "c2"),
        ballot(3, "v3", "c1"),
        ballot(4, "v4", "c3"),
    )
    changes.land(change(1, "delete", "v4"))

    candidate_args = write_json_responses(
        tmp_path / "candidates", [response(seq, f"c{seq}") for seq in (1, 2, 3)]
    )
    command("register-candidates", *store_args, *candidate_args, "--target", 2)
    command(
        "register-voters",
        *store_args,
        *write_json_responses(
            tmp_path / "voters", [response(seq, f"v{seq}") for seq in range(5)]
        ),
    )
    command(
        "record-ballots",
        *store_args,
        "--ballots",
        ballots.folder,
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    command("maintain-roll", *store_args, "--changes", changes.folder)
    command("compact", *store_args)
    command("republish-votes", *store_args)
    command("tally", *store_args)
    command("dashboard", *store_args)

    metrics = json.loads(capsys.readouterr().out)
    assert (
        metrics.items()
        >= {
            "total_voters": 4,
            "total_candidates": 2,
            "candidate_id": "c2",
            "total_votes": 2,
        }.items()
    )


def test_jdbc_round_trip_preserves_election_results(
    spark, command, sample_dir, tmp_path
):
    source_args, target_args = (
        ["--store", tmp_path / name] for name in ("first", "second")
    )
    jdbc_args = ["--url", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"]
    command("import-tables", *source_args, "--data", sample_dir)
    command("load-database", *source_args, *jdbc_args)
    command("import-tables", *target_args, *jdbc_args)
    command("export-tables", *target_args, "--data", tmp_path / "tables")
    command(
        "query",
        "state_winners",
        "--data",
        tmp_path / "tables",
        "--output",
        tmp_path / "winners",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "winners")), sample_dir, "state_winners"
    )


def test_record_ballots_without_candidates_suggests_register_candidates(
    spark, command, tmp_path
):
    ballots = FileStreamSource(spark, tmp_path / "ballots", BALLOTS_SCHEMA)
    with pytest.raises(SystemExit, match="register-candidates"):
        command(
            "record-ballots", "--store", tmp_path / "store", "--ballots", ballots.folder
        )


def test_missing_path_argument_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["record-ballots", "--store", "somewhere"])
    assert "--ballots" in capsys.readouterr().err
