"""Apply an ordered change log of inserts, updates and deletes to the voter roll.

The result is equivalent to applying the changes sequentially, without a per-voter fold. A voter always exists after an
insert, even one rejected as a duplicate, and never exists after a delete. Validating a change therefore needs only the
latest preceding insert or delete, and the new roll needs only the latest accepted value of each column.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from hustings.operators.integrity import (
    accepted,
    check_ids_not_null,
    check_lengths,
    apply_rejection_rules,
    filter_rejected,
)
from hustings.operators.joins import (
    prefilter_for_join,
    salted_join,
    split_by_batch_keys,
)
from hustings.operators.ordered import OrderedGroups
from hustings.schemas import ROLL_CHANGES_SCHEMA, VOTERS_SCHEMA
from hustings.sources.change_log import iter_pending_changes
from hustings.sources.datasets import scan_table
from hustings.sources.scratch import counted
from hustings.sources.store import ElectionStore

_DETAIL_COLUMNS = VOTERS_SCHEMA.names[1:]


def validate_changes(changes: DataFrame, voters: DataFrame) -> DataFrame:
    """Validate changes in log order, adding a rejection ``reason`` that is null for valid changes."""
    kind = col("change_kind")
    is_known_kind = coalesce(kind.isin("insert", "update", "delete"), lit(False))
    checked = check_lengths(
        apply_rejection_rules(
            check_ids_not_null(changes, "voter_id"), unknown_kind=~is_known_kind
        )
    )

    is_valid_insert_or_delete = col("reason").isNull() & (kind != "update")
    existence_state = when(
        is_valid_insert_or_delete, struct("seq", (kind == "insert").alias("present"))
    )
    with_previous = (
        OrderedGroups(checked, ["voter_id"], "seq")
        .max_before("previous", existence_state)
        .rows()
    )
    existing_voters = prefilter_for_join(
        voters.select("voter_id", lit(True).alias("on_roll")), changes, ["voter_id"]
    )
    joined = salted_join(
        with_previous, existing_voters, ["voter_id"], "left", sample_from=changes
    )

    voter_exists = coalesce("previous.present", "on_roll", lit(False))
    validated = apply_rejection_rules(
        joined,
        already_present=(kind == "insert") & voter_exists,
        absent=(kind != "insert") & ~voter_exists,
    )
    return validated.select(*changes.columns, "reason")


def apply_changes(voters: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the roll with ``changes`` merged in. All changes must have passed ``validate_changes``."""
    kind, seq = col("change_kind"), col("seq")
    net_changes = changes.groupBy("voter_id").agg(
        F.max(when(kind != "update", seq)).alias("reset_seq"),
        max_by(kind == "delete", seq).alias("deleted"),
        *(
            F.max(
                when(col(name).isNotNull(), struct(seq, col(name).alias("value")))
            ).alias(f"new_{name}")
            for name in _DETAIL_COLUMNS
        ),
    )

    def merge_column(name: str) -> Column:
        latest = col(f"new_{name}")
        reset_seq = col("reset_seq")
        return when(reset_seq.isNull(), coalesce(latest["value"], name)).when(
            latest["seq"] >= reset_seq, latest["value"]
        )

    affected, unaffected = split_by_batch_keys(voters, changes, ["voter_id"])
    remaining = affected.join(net_changes, "voter_id", "full").filter(
        ~col("deleted").eqNullSafe(True)
    )
    upserted = remaining.withColumns(
        {name: merge_column(name) for name in _DETAIL_COLUMNS}
    )
    return upserted.select(voters.columns).unionByName(unaffected)


def maintain_roll(store: ElectionStore, changes: DataFrame) -> None:
    """Apply pending changes to the stored roll, writing rejected ones to the ``roll_changes`` quarantine table."""
    quarantine = store.quarantine("roll_changes", ROLL_CHANGES_SCHEMA)
    for pending, label in iter_pending_changes(store, changes, "changes", store.roll):
        voters = store.roll.read()
        with counted(validate_changes(pending, voters)) as validated:
            quarantine_rejected = partial(
                quarantine.append, filter_rejected(validated), label
            )
            store.roll.replace(
                apply_changes(voters, accepted(validated)),
                label,
                after=quarantine_rejected,
            )


def maintain_voter_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change log and return the stored roll."""
    store = ElectionStore.scratch(spark, data_dir)
    maintain_roll(store, scan_table(spark, data_dir, "roll_changes"))
    return store.roll.read().select(VOTERS_SCHEMA.names)
