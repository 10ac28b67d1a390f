"""Read a change log incrementally, resuming from a job's last recorded position."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hustings.schemas import BIGINT, ROLL_CHANGES_SCHEMA, struct
from hustings.sources.store import ElectionStore
from hustings.sources.tables import Table, new_label


def late_changes_table(store: ElectionStore, job: str) -> Table:
    """Return the quarantine table for ``out_of_order`` changes, which arrived after ``job`` applied a later one."""
    return store.quarantine(f"late-{job}", ROLL_CHANGES_SCHEMA)


def iter_pending_changes(
    store: ElectionStore, changes: DataFrame, job: str, target: Table
) -> Iterator[tuple[DataFrame, str]]:
    """Yield each batch of changes that ``job`` has not yet applied to ``target``, along with its write label.

    The label contains the batch's highest ``seq``, so a snapshot and its log position are committed atomically. Each
    batch's ``seq`` values are recorded before it is applied. A failed run is therefore retried with exactly the same
    changes, and a new change within an earlier batch's range is detected as late.
    """
    prefix, seq = f"{job}-through-", col("seq")
    progress = store.table(f"progress/{job}", struct(seq=BIGINT))
    if labels := progress.labels():
        high_watermark = int(labels[-1].removeprefix(prefix))
        late_df = changes.filter(seq <= high_watermark).join(
            progress.read(), "seq", "left_anti"
        )
        new_late_df = late_df.join(
            late_changes_table(store, job).read(), "seq", "left_anti"
        )
        if not new_late_df.isEmpty():
            late_changes_table(store, job).append(
                new_late_df.withColumn("reason", lit("out_of_order")), new_label()
            )
        if not target.has(labels[-1]):
            yield changes.join(
                progress.written(labels[-1]), "seq", "left_semi"
            ), labels[-1]
        changes = changes.filter(seq > high_watermark)
    (max_seq,) = changes.agg(F.max(seq)).first()
    if max_seq is not None:
        progress.append(changes, f"{prefix}{max_seq}")
        yield changes, f"{prefix}{max_seq}"
