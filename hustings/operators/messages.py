"""Serialization between typed rows and JSON topic messages. All functions also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from hustings.functions.times import format_vote_time
from hustings.operators.documents import parse_documents
from hustings.schemas import ADDRESS_COLUMNS, TEXT, TIMESTAMP, VOTE_MESSAGE_SCHEMA


def decode_payload(payload_col: str = "payload") -> Column:
    """Decode the payload as UTF-8, returning null if the bytes are invalid."""
    return try_validate_utf8(col(payload_col).cast("string"))


def decode_messages(messages: DataFrame, schema: StructType, *fields: str) -> DataFrame:
    """Add the payload's ``fields`` to every message, plus a ``reason`` that is set if the message is malformed.

    The reasons are ``empty``, ``bad_encoding``, ``not_json_object`` and ``wrong_type``. Unless ``address`` itself is
    requested, each address column uses the nested value if present and falls back to the flat one.
    """
    reason = (
        when(col("payload").isNull() | (length("payload") == 0), "empty")
        .when(decode_payload().isNull(), "bad_encoding")
        .otherwise(col("fault"))
    )
    parsed = _parse_payloads(messages, schema, fields)
    return parsed.select(
        *messages.columns,
        *fields,
        when(col("fault").isNotNull(), reason).alias("reason")
    )


def parse_messages(messages: DataFrame, schema: StructType, *fields: str) -> DataFrame:
    """Return ``seq``, ``published_at`` and the payload's ``fields``, dropping malformed messages."""
    valid_messages = _parse_payloads(messages, schema, fields).filter(
        col("fault").isNull()
    )
    return valid_messages.select("seq", "published_at", *fields)


def parse_votes(messages: DataFrame, *fields: str) -> DataFrame:
    """Run ``parse_messages`` with the vote topic's schema."""
    return parse_messages(messages, VOTE_MESSAGE_SCHEMA, *fields)


def unreadable_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the malformed messages that ``parse_messages`` drops, with their raw payload and ``reason``."""
    return decode_messages(messages, schema).filter(col("reason").isNotNull())


def encode_messages(
    df: DataFrame, key: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Serialize each row as a ``msg_key`` and a UTF-8 JSON ``payload`` that includes null fields."""
    values = [
        (
            format_vote_time(name).alias(name)
            if df.schema[name].dataType == TIMESTAMP
            else col(name)
        )
        for name in fields or df.columns
    ]
    payload = to_json(struct(*values), {"ignoreNullFields": "false"})
    return df.select(col(key).alias("msg_key"), payload.cast("binary").alias("payload"))


def _parse_payloads(
    messages: DataFrame, schema: StructType, fields: Sequence[str]
) -> DataFrame:
    """Parse payloads, pruning unrequested string fields from the schema since they cannot fail type validation."""
    pruned_schema = StructType(
        [field for field in schema if field.name in fields or field.dataType != TEXT]
    )
    address_cols = (
        ADDRESS_COLUMNS if "address" in schema.names and "address" not in fields else ()
    )
    values = (
        (
            coalesce(name.replace("_", "."), name).alias(name)
            if name in address_cols
            else name
        )
        for name in fields
    )
    return parse_documents(messages, decode_payload(), pruned_schema).select(
        *messages.columns, *values, "fault"
    )
