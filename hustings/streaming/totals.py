"""Running totals maintained by a micro-batch handler, for streams on which Spark allows no further aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.types import StructType

from hustings.operators.messages import encode_messages
from hustings.schemas import BOOLEAN, struct
from hustings.sources.tables import Table
from hustings.sources.topics import Topic


class RunningTotals:
    """Maintain sums by ``keys`` in a snapshot at ``path``. Key cardinality should not grow with the voter count."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        topic: Topic,
    ):
        self._table = Table(spark, path, struct(schema, changed=BOOLEAN))
        self._names = schema.names
        self._keys = list(keys)
        self._topic = topic

    def add(self, increments_df: DataFrame, batch_label: str) -> None:
        """Add a batch's increments idempotently and publish the updated groups, keyed by the first key column."""
        previous_df = self._table.read().withColumn("changed", lit(False))
        combined_df = previous_df.unionByName(
            increments_df.withColumn("changed", lit(True))
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in self._names if name not in self._keys
        ]
        self._table.replace(
            combined_df.groupBy(self._keys).agg(
                *sum_exprs, bool_or("changed").alias("changed")
            ),
            batch_label,
        )
        changed_df = self._table.written(batch_label).filter("changed")
        self._topic.publish(
            encode_messages(changed_df, self._keys[0], self._names), batch_label
        )
