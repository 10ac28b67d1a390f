"""Builders for test rows and tables. All people, addresses and contact details are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hustings.schemas import DATASET_SCHEMAS
from hustings.sources.datasets import stream_folder

POLLS_OPEN = datetime(2024, 3, 12, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``POLLS_OPEN``."""
    return POLLS_OPEN + timedelta(**offset)


def voter(voter_id: str, **columns: object) -> dict:
    return {"voter_id": voter_id, **columns}


def candidate(candidate_id: str, **columns: object) -> dict:
    return {
        "candidate_id": candidate_id,
        "candidate_name": f"Name of {candidate_id}",
        **columns,
    }


def vote(voter_id: str | None, candidate_id: str | None, **columns: object) -> dict:
    return {
        "voter_id": voter_id,
        "candidate_id": candidate_id,
        "voting_time": POLLS_OPEN,
        "vote": 1,
        **columns,
    }


def ballot(
    seq: int, voter_id: str | None, candidate_id: str | None, **columns: object
) -> dict:
    return {
        "seq": seq,
        "received_at": POLLS_OPEN,
        **vote(voter_id, candidate_id, **columns),
    }


def change(seq: int, kind: str | None, voter_id: str | None, **columns: object) -> dict:
    return {
        "seq": seq,
        "change_kind": kind,
        "voter_id": voter_id,
        "requested_at": POLLS_OPEN,
        **columns,
    }


def message(
    seq: int, content: dict | bytes | None, published_at: datetime = POLLS_OPEN
) -> dict:
    """Build a message row whose payload is raw bytes or a JSON-encoded dictionary."""
    payload = (
        json.dumps(content, default=_serialise_value).encode()
        if isinstance(content, dict)
        else content
    )
    return {"seq": seq, "payload": payload, "published_at": published_at}


def response(
    seq: int, login: str | None, status_code: int | None = 200, **profile: object
) -> dict:
    body = json.dumps({"results": [{"login": {"uuid": login}, **profile}]})
    return {
        "seq": seq,
        "status_code": status_code,
        "body": body,
        "fetched_at": POLLS_OPEN,
    }


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows``, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every election table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


class FileStreamSource:
    """A landing directory for Parquet files and the streaming DataFrame that reads it."""

    def __init__(self, spark: SparkSession, landing_dir: Path, schema: StructType):
        landing_dir.mkdir()
        self.folder, self._schema = landing_dir, schema
        self.stream = stream_folder(spark, str(landing_dir), schema)

    def land(self, *rows: dict) -> Path:
        filename = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            make_arrow_table(self._schema, rows), self.folder / f"_{filename}"
        )
        return (self.folder / f"_{filename}").rename(self.folder / filename)


def _serialise_value(value: object) -> str:
    return (
        value.strftime("%Y-%m-%d %H:%M:%S")
        if isinstance(value, datetime)
        else str(value)
    )
