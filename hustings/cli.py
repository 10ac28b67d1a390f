"""Command-line interface with one subcommand per job, taking its input, store, topic and checkpoint locations."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hustings.operators.integrity import NotEnoughCandidatesError
from hustings.plans.audits.ledger import void_votes
from hustings.plans.estimates.ballot_traffic import summarise_voted
from hustings.plans.estimates.distinct_voters import sketch_senders
from hustings.plans.provisioning.databases import load_catalog, load_database
from hustings.plans.provisioning.roster import TARGET_ROSTER_SIZE, top_up_roster
from hustings.plans.roll.by_name import delete_by_name, update_by_name
from hustings.plans.roll.changes import maintain_roll
from hustings.plans.roll.exports import export_states, publish_roll
from hustings.plans.topics.published_totals import dashboard
from hustings.plans.topics.repair import rebuild_ledger, republish_votes
from hustings.queries import all_queries
from hustings.schemas import (
    BALLOTS_SCHEMA,
    ELECTION_TABLE_SCHEMAS,
    RESPONSES_SCHEMA,
    ROLL_CHANGES_SCHEMA,
)
from hustings.session import build_session
from hustings.sources import catalog
from hustings.sources.database import Database
from hustings.sources.datasets import scan_folder, scan_table, stream_folder
from hustings.sources.store import TALLY_TOPIC, VOTE_TOPIC, VOTER_TOPIC, ElectionStore
from hustings.streaming.activity import start_ballot_bursts, start_state_silences
from hustings.streaming.archive import start_archive
from hustings.streaming.casting import start_ballot_recording, start_voter_casting
from hustings.streaming.conversion import start_conversion
from hustings.streaming.election import start_election
from hustings.streaming.first_votes import start_conflict_alerts, start_first_vote_tally
from hustings.streaming.leaders import start_state_leaders
from hustings.streaming.milestones import start_turnout_milestones
from hustings.streaming.registration import start_registration, start_roll_sync
from hustings.streaming.service import run_job
from hustings.streaming.tallies import (
    start_candidate_tally,
    start_tallies,
    start_turnout_tally,
)
from hustings.streaming.windows import (
    start_closed_minutes,
    start_sliding_turnout,
    start_votes_per_minute,
)

PASSWORD_VARIABLE = "HUSTINGS_DATABASE_PASSWORD"

_DATA_HELP = "folder with a <table>.parquet for each table"
_USER_HELP = f"login name; the password is read from {PASSWORD_VARIABLE}"

# A job input is either one of these landing directories, passed as a CLI option, or a topic in the store.
_INPUT_SCHEMAS = {
    "responses": RESPONSES_SCHEMA,
    "ballots": BALLOTS_SCHEMA,
    "changes": ROLL_CHANGES_SCHEMA,
}

_STREAMING_JOBS = {
    "election": (start_election, ["responses", "ballots"]),
    "register-voters": (start_registration, ["responses"]),
    "record-ballots": (start_ballot_recording, ["ballots"]),
    "cast-votes": (start_voter_casting, [VOTER_TOPIC]),
    "tally": (start_tallies, [VOTE_TOPIC]),
    "tally-candidates": (start_candidate_tally, [VOTE_TOPIC]),
    "tally-turnout": (start_turnout_tally, [VOTE_TOPIC]),
    "sync-roll": (start_roll_sync, [VOTER_TOPIC]),
    "tally-first-votes": (start_first_vote_tally, [VOTE_TOPIC]),
    "state-leaders": (start_state_leaders, [VOTE_TOPIC]),
    "votes-per-minute": (start_votes_per_minute, [VOTE_TOPIC]),
    "closed-minutes": (start_closed_minutes, [VOTE_TOPIC]),
    "sliding-turnout": (start_sliding_turnout, [VOTE_TOPIC]),
    "turnout-milestones": (start_turnout_milestones, [VOTE_TOPIC]),
    "conflict-alerts": (start_conflict_alerts, [VOTE_TOPIC]),
    "ballot-bursts": (start_ballot_bursts, ["ballots"]),
    "state-silences": (start_state_silences, [VOTE_TOPIC]),
    "conversion": (start_conversion, [VOTER_TOPIC, VOTE_TOPIC]),
    "archive": (start_archive, [VOTE_TOPIC]),
}
_BATCH_JOBS = {
    "maintain-roll": (maintain_roll, ["changes"]),
    "update-by-name": (update_by_name, ["changes"]),
    "delete-by-name": (delete_by_name, ["changes"]),
    "void-votes": (void_votes, ["changes"]),
    "export-states": (export_states, []),
    "publish-roll": (publish_roll, []),
    "republish-votes": (republish_votes, [VOTE_TOPIC]),
    "rebuild-ledger": (rebuild_ledger, [VOTE_TOPIC]),
    "summarise-voted": (summarise_voted, []),
    "sketch-senders": (sketch_senders, ["ballots"]),
    "compact": (ElectionStore.compact, []),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(build_session(), options)
    except NotEnoughCandidatesError as error:
        raise SystemExit(f"{error}. Run register-candidates first.") from None


def _create_store(spark: SparkSession, options: argparse.Namespace) -> ElectionStore:
    return ElectionStore(
        spark, options.store, topics=options.topics, topic_options=dict(options.option)
    )


def _create_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    return Database(
        spark, options.url, {key: value for key, value in credentials.items() if value}
    )


def _run_streaming_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job, inputs = _STREAMING_JOBS[options.command]
    store = _create_store(spark, options)

    def read_input_stream(name: str) -> DataFrame:
        if name in _INPUT_SCHEMAS:
            return stream_folder(
                spark,
                getattr(options, name),
                _INPUT_SCHEMAS[name],
                options.format,
                **dict(options.option),
            )
        return store.topic(name).stream()

    checkpoint_dir = options.checkpoint or f"{options.store}/checkpoints"
    run_job(
        job,
        store,
        [read_input_stream(name) for name in inputs],
        checkpoint_dir,
        options.interval,
    )


def _run_batch_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job, inputs = _BATCH_JOBS[options.command]
    store = _create_store(spark, options)

    def read_input(name: str) -> DataFrame:
        if name in _INPUT_SCHEMAS:
            return scan_folder(
                spark, getattr(options, name), _INPUT_SCHEMAS[name], options.format
            )
        return store.topic(name).read()

    job(store, *map(read_input, inputs))


def _import_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialise a new store from existing candidates, voters and votes in a folder or a relational database."""
    read_table = (
        _create_database(spark, options).read
        if options.url
        else partial(scan_table, spark, options.data)
    )
    _create_store(spark, options).import_tables(
        {name: read_table(name) for name in options.tables}
    )


def _export_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the store's tables and topics to a new folder for querying."""
    _create_store(spark, options).export_tables(options.data)


def _register_candidates(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fill the candidate roster to its target size from landed profile responses."""
    responses = scan_folder(spark, options.responses, RESPONSES_SCHEMA, options.format)
    top_up_roster(_create_store(spark, options).roster, responses, options.target)


def _print_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the voter count, candidate count and current leader as JSON."""
    store = _create_store(spark, options)
    metrics = dashboard(
        store.roll.read(), store.roster.read(), store.topic(TALLY_TOPIC).read()
    )
    print(json.dumps(metrics.first().asDict()))


def _load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the candidate roster, voter roll and vote ledger into a relational database."""
    load_database(_create_store(spark, options), _create_database(spark, options))


def _load_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the candidate roster, voter roll and vote ledger into a Spark catalog database."""
    catalog.create_database(spark, options.database, options.location)
    with catalog.use_database(spark, options.database):
        load_catalog(_create_store(spark, options), options.buckets)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query over a folder of election tables."""
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hustings", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, job: Callable | None = None
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_docstring_summary(job or handler),
            description=inspect.getdoc(job or handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=handler)
        return command

    for name, (job, inputs) in _STREAMING_JOBS.items():
        command = _add_location_arguments(
            add_command(name, _run_streaming_job, job), inputs
        )
        command.add_argument(
            "--checkpoint",
            help="folder of the checkpoints (default: STORE/checkpoints)",
        )
        command.add_argument(
            "--interval",
            help="keep running, with a batch every so often, such as '5 seconds'",
        )
    for name, (job, inputs) in _BATCH_JOBS.items():
        _add_location_arguments(add_command(name, _run_batch_job, job), inputs)

    command = _add_location_arguments(
        add_command("register-candidates", _register_candidates), ["responses"]
    )
    command.add_argument(
        "--target",
        type=int,
        default=TARGET_ROSTER_SIZE,
        help="size of the roster (default: %(default)s)",
    )

    _add_location_arguments(add_command("dashboard", _print_dashboard))

    command = _add_location_arguments(add_command("import-tables", _import_tables))
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=_DATA_HELP)
    source_group.add_argument("--url", help="JDBC address")
    command.add_argument("--user", help=_USER_HELP)
    command.add_argument(
        "--tables",
        nargs="+",
        choices=ELECTION_TABLE_SCHEMAS,
        default=list(ELECTION_TABLE_SCHEMAS),
    )

    command = _add_location_arguments(add_command("export-tables", _export_tables))
    command.add_argument("--data", required=True, help=f"new {_DATA_HELP}")

    command = _add_location_arguments(add_command("load-database", _load_database))
    command.add_argument("--url", required=True, help="JDBC address")
    command.add_argument("--user", help=_USER_HELP)

    command = _add_location_arguments(add_command("load-catalog", _load_catalog))
    command.add_argument(
        "--database", required=True, help="name of the catalog database"
    )
    command.add_argument(
        "--location", required=True, help="its folder, if it has to be created"
    )
    command.add_argument(
        "--buckets",
        type=int,
        help="bucket roll and ledger by voter, for joins without a shuffle",
    )

    queries, command = all_queries(), add_command("query", _run_query)
    command.epilog = "\n".join(
        f"{name}\n    {_docstring_summary(query)}" for name, query in queries.items()
    )
    command.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    command.add_argument("--data", required=True, help=_DATA_HELP)
    command.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    return parser


def _add_location_arguments(
    command: argparse.ArgumentParser, inputs: Sequence[str] = ()
) -> argparse.ArgumentParser:
    """Add options for the locations of the store, its topics and any file-based ``inputs``."""
    command.add_argument(
        "--store", required=True, help="folder of the election's tables"
    )
    command.add_argument(
        "--topics",
        help="folder of the topics, or kafka://host:port (default: STORE/topics)",
    )
    command.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="an option of Spark's Kafka connector or file source, such as maxOffsetsPerTrigger",
    )
    file_inputs = [name for name in inputs if name in _INPUT_SCHEMAS]
    for name in file_inputs:
        command.add_argument(
            f"--{name}", required=True, help=f"folder in which the {name} are landed"
        )
    if file_inputs:
        command.add_argument(
            "--format",
            default="parquet",
            help="format of the landed files (default: parquet)",
        )
    return command
