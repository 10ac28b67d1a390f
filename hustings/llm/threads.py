"""Compute the preorder of reply trees of any size and depth, without collecting a tree into one task.

An Euler tour enters and exits every message once, and each step's predecessor depends only on an adjacent message.
Pointer jumping then ranks the steps, in a number of iterations logarithmic in the length of the longest thread.
Shorter threads drop out as they finish, so each needs only a logarithmic number of iterations in its own length.
Every join is one-to-one, so no message can become a hot key.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, shiftright, struct

from hustings.operators.ordered import OrderedGroups
from hustings.sources.scratch import IterationCheckpointer, materialize


def reply_order(replies: DataFrame) -> DataFrame:
    """Return the zero-based preorder ``position`` and the ``depth`` of each message in its thread.

    ``replies`` must have a non-null ``thread``, a ``message`` number counting from 0 in each thread, and the lower
    number of its ``parent`` (null for message 0). Siblings are ordered by message number.
    """
    checkpointer = IterationCheckpointer()
    ranked_dfs = []
    steps = checkpointer.materialize(
        _build_euler_tour(materialize(replies.select("thread", "message", "parent")))
    )
    while True:
        ranked_dfs.append(materialize(_newly_ranked_messages(steps)))
        pending = steps.filter(col("previous").isNotNull())
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, ranked_dfs)
        steps = checkpointer.materialize(_jump_pointers(pending, steps))


def _step(
    step_id: Column,
    previous: Column,
    enter_count: Column,
    exit_count: Column,
    is_new: bool = True,
) -> Column:
    """Build a tour step struct with the counts of messages entered and exited since the ``previous`` step."""
    fields = {
        "step": step_id,
        "previous": previous,
        "entered": enter_count,
        "left": exit_count,
    }
    return struct(
        *(value.cast("long").alias(name) for name, value in fields.items()),
        lit(is_new).alias("is_new")
    )


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build the tour as a list linked by ``previous``: step ``2m`` enters message ``m`` and ``2m + 1`` exits it."""
    message = col("message")
    siblings = (
        OrderedGroups(replies, ["thread", "parent"], "message")
        .max_before("elder", message)
        .rows()
    )
    last_children = (
        replies.groupBy("thread", "parent")
        .agg(F.max("message"))
        .toDF("thread", "message", "youngest")
    )
    enter_step = _step(
        2 * message, coalesce(2 * col("elder") + 1, 2 * col("parent")), lit(1), lit(0)
    )
    exit_step = _step(
        2 * message + 1, coalesce(2 * col("youngest") + 1, 2 * message), lit(0), lit(1)
    )
    return siblings.join(last_children, ["thread", "message"], "left").select(
        "thread", inline(array(enter_step, exit_step))
    )


def _jump_pointers(pending: DataFrame, steps: DataFrame) -> DataFrame:
    """Double each pending step's pointer distance, accumulating the counts of the skipped steps.

    A finished step is retained only if it was a jump target: if no step is this far after it, none is twice as far.
    """
    targets = steps.select(
        "thread", "step", struct("previous", "entered", "left")
    ).toDF("thread", "previous", "far")
    target = col("far")
    updated_step = _step(
        col("step"),
        target["previous"],
        col("entered") + target["entered"],
        col("left") + target["left"],
    )
    target_step = _step(
        col("previous"),
        target["previous"],
        target["entered"],
        target["left"],
        is_new=False,
    )
    next_steps = pending.join(targets, ["thread", "previous"]).select(
        "thread", inline(array(updated_step, target_step))
    )
    return next_steps.filter(col("is_new") | col("previous").isNull())


def _newly_ranked_messages(steps: DataFrame) -> DataFrame:
    """Return the messages whose enter step was resolved back to the start of its tour in this iteration."""
    return steps.filter(
        col("is_new") & col("previous").isNull() & (col("step") % 2 == 0)
    ).select(
        "thread",
        shiftright("step", 1).alias("message"),
        (col("entered") - 1).alias("position"),
        (col("entered") - col("left") - 1).alias("depth"),
    )
