from unittest.mock import MagicMock

import pytest

from hustings.schemas import BIGINT, BYTES, INT, MESSAGES_SCHEMA, TIMESTAMP, struct
from hustings.sources.store import ElectionStore
from hustings.sources.topics import KafkaTopic, from_kafka_records
from tests.builders import at, make_dataframe
from tests.comparison import tuples


def test_folder_topic_assigns_unique_sequence_numbers_in_publish_order(spark, store):
    topic = store.topic("any")
    assert tuples(topic.read()) == []
    for label in ["first", "second", "first"]:
        rows = [{"msg_key": f"k{i}", "payload": label.encode()} for i in range(20)]
        topic.publish(
            make_dataframe(spark, MESSAGES_SCHEMA, rows)
            .select("msg_key", "payload")
            .repartition(3),
            label,
        )
    messages = tuples(topic.read(), "seq", "payload")
    assert [payload for _, payload in messages] == [b"first"] * 20 + [b"second"] * 20
    assert len({seq for seq, _ in messages}) == 40


def test_publish_fails_on_per_task_sequence_overflow(spark, store, monkeypatch):
    monkeypatch.setattr("hustings.sources.topics._ROW_BITS", 2)
    messages = spark.range(5, numPartitions=1).selectExpr(
        "string(id) AS msg_key", "binary('') AS payload"
    )
    store.topic("any").publish(messages.limit(4), "fits")
    with pytest.raises(Exception, match="at most 4 messages"):
        store.topic("any").publish(messages, "overflows")
    assert tuples(store.topic("any").read(), "seq") == [(0,), (1,), (2,), (3,)]


def test_from_kafka_records_preserves_order_within_partition(spark):
    schema = struct(
        key=BYTES, value=BYTES, partition=INT, offset=BIGINT, timestamp=TIMESTAMP
    )
    rows = [
        (b"a", b"later", 1, 2**40, at()),
        (b"a", b"earlier", 1, 0, at()),
        (None, None, 0, 0, at()),
    ]
    messages = from_kafka_records(
        make_dataframe(spark, schema, [dict(zip(schema.names, row)) for row in rows])
    )
    assert messages.dtypes == make_dataframe(spark, MESSAGES_SCHEMA, []).dtypes
    assert [row[1:3] for row in tuples(messages)] == [
        (None, None),
        ("a", b"earlier"),
        ("a", b"later"),
    ]


@pytest.mark.usefixtures("spark")
def test_kafka_topic_reads_from_earliest_offset_and_writes_to_named_topic():
    """Check the options passed to Spark's Kafka connector, using mocks and a dummy address instead of a broker."""
    mock_spark = MagicMock()
    mock_messages = MagicMock()
    topic = ElectionStore(
        mock_spark, "unused", topics="kafka://broker.example:9092"
    ).topic("votes")
    assert isinstance(topic, KafkaTopic) and not topic.exactly_once
    kafka_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
    }

    topic.read()
    topic.stream()
    topic.publish(mock_messages, "label")
    for reader in (mock_spark.read, mock_spark.readStream):
        reader.load.assert_called_once_with(
            subscribe="votes", startingOffsets="earliest", **kafka_options
        )
    mock_messages.select().write.save.assert_called_once_with(
        mode="append", topic="votes", **kafka_options
    )
