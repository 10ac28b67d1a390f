"""Tests for quotation linking and reply ordering. All messages are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hustings.llm.quotations import format_chats, link_quotations
from hustings.llm.threads import reply_order
from hustings.sources.scratch import IterationCheckpointer
from tests.comparison import physical_plan, records, tuples
from tests.llm.corpus import generate_text, table

MESSAGES_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def test_links_replies_to_quoted_messages(spark):
    messages = [
        (1, 0, "user", "Shall we meet\non Monday?\n\nAnd where?"),
        (
            1,
            1,
            "assistant",
            "Ann wrote:\n> shall we   MEET on\n> monday?\n\nMonday is fine.",
        ),
        (1, 2, "user", ">And where?\r\nAt the station, since 3 > 2."),
        (
            1,
            3,
            "user",
            "> > Shall we meet on Monday?\n> Monday is fine.\nGood.\n> never said by anyone\nSee you.",
        ),
        (1, 4, "assistant", "Bye."),
        (2, 0, "user", "> Monday is fine.\nAnother thread."),
    ]
    linked_df = link_quotations(table(spark, MESSAGES_SCHEMA, messages))
    assert tuples(
        linked_df, "conv_id", "position", "depth", "turn", "reply_to", "text"
    ) == [
        (1, 0, 0, 0, None, "Shall we meet\non Monday?\n\nAnd where?"),
        (1, 1, 1, 1, 0, "Monday is fine."),
        (1, 2, 2, 3, 1, "Good.\nSee you."),
        (1, 3, 3, 4, None, "Bye."),
        (1, 4, 1, 2, 0, "At the station, since 3 > 2."),
        (2, 0, 0, 0, None, "Another thread."),
    ]
    (nested_reply,) = records(linked_df.filter("turn = 3"))
    assert nested_reply["quotes"] == [
        {"level": 1, "turn": 1, "characters": 15},
        {"level": 2, "turn": 0, "characters": 24},
    ]

    chats_df = format_chats(linked_df, messages_per_part=3)
    assert "Python" not in physical_plan(chats_df)
    assert tuples(chats_df.drop("chat")) == [
        (1, 0, 3, 2, [0, 1, 3]),
        (1, 1, 2, 1, [4, 2]),
        (2, 0, 1, 0, [0]),
    ]
    assert tuples(chats_df.filter("part = 1"), "chat") == [
        ("<|assistant|>\nBye.\n<|user|>\nAt the station, since 3 > 2.",)
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_text(seed, 8) for seed in range(3000))
    messages = [
        (None, None, None, None),
        (None, -1, "user", "same"),
        (None, -1, "user", "same"),
        (None, 5, "user", "same"),
        (None, 6, None, "> same"),
        (1, 0, "user", "> later\n"),
        (1, 1, "user", f"later\n{long_text}"),
        (1, 2, "user", "between"),
        (1, 3, "user", f"> {generate_text(2999, 8)}\nfirst"),
        (1, 3, "user", f"> {generate_text(2999, 8)}\nsecond"),
    ]
    linked_df = link_quotations(
        table(spark, MESSAGES_SCHEMA, messages).withColumns(
            {"thread": lit(1), "level": lit(1)}
        )
    )
    assert tuples(linked_df, "conv_id", "turn", "text", "reply_to") == [
        (1, 0, "", None),
        (1, 1, f"later\n{long_text}", None),
        (1, 2, "between", None),
        (1, 3, "first", 1),
        (1, 3, "second", 1),
        (None, -1, "same", None),
        (None, 5, "same", None),
        (None, 6, "", -1),
        (None, None, "", None),
    ]
    assert tuples(format_chats(linked_df), "conv_id", "turns") == [
        (1, [0, 1, 2, 3, 3]),
        (None, [None, -1, 5, 6]),
    ]


def test_handles_empty_input(spark):
    assert (
        tuples(format_chats(link_quotations(table(spark, MESSAGES_SCHEMA, [])))) == []
    )


@pytest.mark.usefixtures("large_table_plans")
def test_reply_order_is_depth_first_for_chains_stars_and_random_trees(spark):
    rng = random.Random(0)
    topologies = {
        "chain": lambda node: node - 1,
        "star": lambda node: 0,
        "random": rng.randrange,
    }
    replies = [
        (name, n, get_parent(n) if n else None)
        for name, get_parent in topologies.items()
        for n in range(120)
    ]
    children = defaultdict(list)
    for name, node, parent in replies:
        children[name, parent].append(node)

    def traverse_preorder(name, node, depth):
        yield node, depth
        for child in children[name, node]:
            yield from traverse_preorder(name, child, depth + 1)

    expected = [
        (name, n, position, depth)
        for name in topologies
        for position, (n, depth) in enumerate(traverse_preorder(name, 0, 0))
    ]
    schema = pa.schema(
        {"thread": pa.string(), "message": pa.int64(), "parent": pa.int64()}
    )
    assert tuples(reply_order(table(spark, schema, replies))) == sorted(expected)


def test_converged_threads_are_excluded_from_later_iterations(spark, monkeypatch):
    threads_per_iteration = []
    original_materialize = IterationCheckpointer.materialize

    def materialize_and_count(checkpointer, df):
        materialized_df = original_materialize(checkpointer, df)
        threads_per_iteration.append(len(set(tuples(materialized_df, "thread"))))
        return materialized_df

    monkeypatch.setattr(IterationCheckpointer, "materialize", materialize_and_count)
    thread_lengths = {"long": 17} | {f"short {i}": 2 for i in range(20)}
    replies = [
        (name, n, n - 1 if n else None)
        for name, length in thread_lengths.items()
        for n in range(length)
    ]
    schema = pa.schema(
        {"thread": pa.string(), "message": pa.int64(), "parent": pa.int64()}
    )
    assert tuples(reply_order(table(spark, schema, replies))) == sorted(
        (name, n, n, n) for name, n, _ in replies
    )
    assert threads_per_iteration == [21, 21, 21, 1, 1, 1, 1]
