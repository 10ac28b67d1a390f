"""The tables and topics of one election, which are the only state shared between jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hustings.schemas import (
    BIGINT,
    CANDIDATES_SCHEMA,
    ELECTION_TABLE_SCHEMAS,
    TEXT,
    VOTERS_SCHEMA,
    VOTES_SCHEMA,
    struct,
)
from hustings.session import run_concurrently
from hustings.sources.datasets import scan_table
from hustings.sources.scratch import scratch_folder
from hustings.sources.tables import Table
from hustings.sources.topics import FolderTopic, KafkaTopic, Topic

KAFKA_SCHEME = "kafka://"
_IMPORT = "import"

# Names of the four main topics, as used by producers and consumers.
VOTER_TOPIC = "voter_topic"
VOTE_TOPIC = "votes_topic"
TALLY_TOPIC = "aggregated_votes_per_candidates"
TURNOUT_TOPIC = "aggregated_turnout_by_location"

_STORED_TOPICS = {
    "voter_messages": VOTER_TOPIC,
    "vote_messages": VOTE_TOPIC,
    "tally_messages": TALLY_TOPIC,
    "turnout_messages": TURNOUT_TOPIC,
}


@dataclass
class ElectionStore:
    """Storage for an election's tables and topics.

    Attributes:
        root: Root directory of the tables.
        opening_dir: Directory of initial candidates, voters and votes, read in place rather than copied. Suitable
            for a trial run on existing data; a permanent store should load them with ``import_tables``.
        topics: Directory of the topics, or ``kafka://host:port``. Defaults to a subdirectory of ``root``.
        topic_options: Options for Spark's Kafka connector or file source.
    """

    spark: SparkSession
    root: str
    opening_dir: str | None = None
    topics: str | None = None
    topic_options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession, opening_dir: str | None = None) -> Self:
        """Create a temporary store that lasts until application exit."""
        return cls(spark, scratch_folder(spark), opening_dir)

    @cached_property
    def roster(self) -> Table:
        """The candidates table."""
        return self.table(
            "candidates", CANDIDATES_SCHEMA, opening=self._opening("candidates")
        )

    @cached_property
    def roll(self) -> Table:
        """The voters table. Each row has its source voter message's ``seq`` or source response's ``profile_seq``."""
        schema = struct(VOTERS_SCHEMA, seq=BIGINT, profile_seq=BIGINT)
        return self.table(
            "voters",
            schema,
            opening=self._opening("voters"),
            keys=["voter_id"],
            version=["seq"],
        )

    @cached_property
    def ledger(self) -> Table:
        """The votes table, with one vote per voter. ``seq`` identifies the source ballot or message, if known."""
        return self.table(
            "votes",
            struct(VOTES_SCHEMA, seq=BIGINT),
            opening=self._opening("votes"),
            keys=["voter_id"],
        )

    @property
    def tables(self) -> dict[str, Table]:
        """The candidates, voters and votes tables, keyed by table name."""
        return {"candidates": self.roster, "voters": self.roll, "votes": self.ledger}

    def create_tables(self) -> None:
        """Create the candidates, voters and votes tables if they do not exist."""
        for table in self.tables.values():
            table.create()

    def import_tables(self, sources: Mapping[str, DataFrame]) -> None:
        """Run the initial load of each table named in ``sources``. Repeating the import is a no-op."""
        for name in sources:
            if self.tables[name].labels()[:1] not in ([], [_IMPORT]):
                raise ValueError(
                    f"The table {name} is in use already, and an import could repeat its keys"
                )
        run_concurrently(
            self.spark,
            *(
                partial(self.tables[name].load, df, _IMPORT)
                for name, df in sources.items()
            ),
        )

    def export_tables(self, data_dir: str) -> None:
        """Export the three tables and the four main topics to a new directory as input for the queries."""
        for name, table in self.tables.items():
            table.read().select(ELECTION_TABLE_SCHEMAS[name].names).write.parquet(
                f"{data_dir}/{name}.parquet"
            )
        for name, topic in _STORED_TOPICS.items():
            self.topic(topic).read().write.parquet(f"{data_dir}/{name}.parquet")

    def compact(self) -> None:
        """Compact voters and votes into one bucketed snapshot each. Jobs that write to them must be stopped first."""
        self.roll.compact()
        self.ledger.compact()

    def table(
        self,
        name: str,
        schema: StructType,
        *,
        opening: DataFrame | None = None,
        keys: Sequence[str] = (),
        version: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return the named table. See ``Table`` for the options."""
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            opening,
            keys,
            version,
            partition_by,
        )

    def quarantine(self, job: str, schema: StructType) -> Table:
        """Return a job's quarantine table, which holds rejected input rows unchanged, plus a ``reason`` column."""
        return self.table(f"quarantine/{job}", struct(schema, reason=TEXT))

    def topic(self, name: str) -> Topic:
        """Return the named topic."""
        location = self.topics or f"{self.root}/topics"
        if location.startswith(KAFKA_SCHEME):
            return KafkaTopic(
                self.spark,
                location.removeprefix(KAFKA_SCHEME),
                name,
                self.topic_options,
            )
        return FolderTopic(self.spark, f"{location}/{name}", self.topic_options)

    def _opening(self, name: str) -> DataFrame | None:
        return (
            scan_table(self.spark, self.opening_dir, name) if self.opening_dir else None
        )
