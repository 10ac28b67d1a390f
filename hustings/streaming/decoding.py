"""Decode the vote topic into typed Parquet once, for reuse by downstream consumers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from hustings.operators.integrity import nullify_unless_rejected
from hustings.operators.messages import decode_messages
from hustings.schemas import MESSAGES_SCHEMA, TEXT, VOTE_MESSAGE_SCHEMA, struct
from hustings.sources.datasets import empty_dataframe
from hustings.sources.store import ElectionStore
from hustings.streaming.service import StreamingService

_STATUS_READABLE = "readable"
_STATUS_QUARANTINED = "quarantined"
_RAW_COLUMNS = ["seq", "published_at", "payload", "reason"]


@dataclass
class DecodedVotes:
    """A table of decoded vote messages, in the folders ``status=readable`` and ``status=quarantined``.

    One file sink writes both, so every message is in exactly one of them, whenever the query stops.

    Attributes:
        fields: The keys to store.
        folders: Further columns to partition the readable messages by.
    """

    store: ElectionStore
    name: str
    fields: Sequence[str]
    folders: Mapping[str, Column] = field(default_factory=dict)

    def start(self, service: StreamingService, vote_messages: DataFrame) -> None:
        """Start the streaming query that populates the table."""
        decoded = nullify_unless_rejected(
            decode_messages(vote_messages, VOTE_MESSAGE_SCHEMA, *self.fields), "payload"
        )
        df = self._filed(decoded)
        partition_columns = ["status", *self.folders]
        if self.folders:
            # Rebalance so a small partition gets one file instead of one per task, while a large one is still split.
            df = df.hint("rebalance", *partition_columns)
        service.to_folders(self.name, df, self._path, partition_columns)

    def read(self) -> DataFrame:
        """Return the successfully decoded messages written so far."""
        return self._readable(
            self.store.spark.read.schema(self._schema).parquet(self._path)
        )

    def stream(self) -> DataFrame:
        """Return the successfully decoded messages as a streaming DataFrame."""
        return self._readable(
            self.store.spark.readStream.schema(self._schema).parquet(self._path)
        )

    def quarantined(self) -> DataFrame:
        """Return the malformed messages written so far, with their raw payload and rejection reason."""
        df = self.store.spark.read.schema(self._schema).parquet(self._path)
        return df.filter(col("status") == _STATUS_QUARANTINED).select(_RAW_COLUMNS)

    @property
    def _path(self) -> str:
        return f"{self.store.root}/{self.name}"

    @cached_property
    def _schema(self) -> StructType:
        return self._filed(
            empty_dataframe(
                self.store.spark,
                struct(MESSAGES_SCHEMA, VOTE_MESSAGE_SCHEMA, reason=TEXT),
            )
        ).schema

    def _filed(self, decoded: DataFrame) -> DataFrame:
        is_readable = col("reason").isNull()
        partition_columns = (
            when(is_readable, expr).alias(name) for name, expr in self.folders.items()
        )
        status = when(is_readable, _STATUS_READABLE).otherwise(_STATUS_QUARANTINED)
        return decoded.select(
            *_RAW_COLUMNS, *self.fields, status.alias("status"), *partition_columns
        )

    def _readable(self, df: DataFrame) -> DataFrame:
        return df.filter(col("status") == _STATUS_READABLE).drop(
            "payload", "reason", "status"
        )
