"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None, str | None]

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row digest columns winner place block text_hash size hash score label ids identity spans tie".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random synthetic words. Texts from different seeds overlap only by chance."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "ch",
        "do",
        "é",
        "fu",
        "gri",
        "ß",
        "ka",
        "lo",
        "mi",
        "nu",
        "or",
        "st",
        "ti",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words in ``text`` with words unique to ``seed``."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Return rows covering nulls in every column; empty, blank and very long texts; and duplicate texts, rows and IDs."""
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n", None),
        (4, passage, "b"),
        (5, passage, None),
        (5, passage, None),
        (6, "one", "b"),
        (6, "two words", "b"),
        (7, "ONE", ""),
        (None, passage, "a"),
        (None, generate_text(3, 40), None),
        (None, None, None),
        (-8, "漢字かな 😀😀 it's    we'll\n\n\tgo\x00 12 345,6  ", "é"),
        (9, long_text, "a"),
        (2**62, f"{long_text} {passage}", "b"),
    ]


def table(
    spark: SparkSession,
    schema: pa.Schema,
    rows: Iterable[Sequence],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame with ``num_partitions`` partitions, padding short rows with trailing nulls."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    return table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort ``rows`` with nulls last, matching the order of ``tests.comparison.tuples``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
