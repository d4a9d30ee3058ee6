"""Replicate the store to an external SQL database using the change log.

Each row is sent as its final state rather than a delta, and is upserted or deleted by key. Each
table is updated in one transaction and progress is saved last. An interrupted or repeated
replication therefore never loses or duplicates rows, even if the store has changed in between.
"""

import hashlib
import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.operators.keyed import last_per_key
from bidtrail.plans import publish
from bidtrail.schemas import INT, STRING, columns
from bidtrail.session import run_concurrently
from bidtrail.sources.database import Database
from bidtrail.sources.layout import Layout
from bidtrail.sources.store import MAIN_TABLES, Store
from bidtrail.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# The last replicated step per database and table. Database addresses are stored as hashes.
PROGRESS = Layout(
    "replica_progress",
    columns(target=STRING, table_name=STRING, step=INT),
    ["target", "table_name"],
)


def replicate(store: Store, database: Database, fill: bool = True) -> dict[str, int]:
    """Replicate pending changes and return the number of rows upserted or deleted per table.

    The first call creates the target tables, loads a full snapshot and enables the store's change
    log. Later calls read only the pending steps of that log. With ``fill=False`` the first call
    replays the log from its start instead, for a database that already has the earlier rows or
    doesn't need them. A table is fully reloaded if it was dropped or needs trimmed steps.
    """
    change_log = store.start_change_log()
    progress = store.table(PROGRESS)
    target_id = _get_target_id(database)
    target_progress = progress.read().filter(F.col("target") == target_id)
    replicated_steps = dict(target_progress.select("table_name", "step").collect())
    latest_steps = {name: change_log.last_step(name) for name in change_log.tables}
    database.create_schema_if_missing()

    def replicate_table(name: str) -> int:
        table = change_log.tables[name]
        try_incremental = (
            database.has_table(table.layout.name)
            if name in replicated_steps
            else not fill
        )
        pending = (
            change_log.since(name, replicated_steps.get(name, 0))
            if try_incremental
            else None
        )
        if pending is None:
            return publish.mirror_table(database, table.layout, table.published())
        return publish.send_rows(
            database, table.layout, _final_states(pending, table.layout)
        )

    counts = run_concurrently(
        store.spark, *(partial(replicate_table, name) for name in latest_steps)
    )
    if latest_steps != replicated_steps:
        rows = [(target_id, *table_step) for table_step in latest_steps.items()]
        progress.upsert(store.spark.createDataFrame(rows, PROGRESS.schema))
    sent_counts = {
        table.layout.name: count
        for table, count in zip(change_log.tables.values(), counts)
    }
    log.info("rows sent to the database: %s", sent_counts)
    return sent_counts


def publish_changes(store: Store, database: Database) -> dict[str, int]:
    """Replicate only the changes made by runs and repairs since the change feed was enabled."""
    return replicate(store, database, fill=False)


def replica_drift(store: Store, database: Database) -> DataFrame:
    """Return every row that differs between the database and the store, including pending changes.

    The change log covers only the store's writes. This scans both sides in full, so it also detects
    rows edited in the database or lost in a restore from backup. The database is not modified.
    """
    table_diffs = (
        publish.differences(database, spec, store.table(spec).published()).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in MAIN_TABLES
    )
    return reduce(DataFrame.union, table_diffs)


def reconcile(store: Store, database: Database) -> DataFrame:
    """Replicate, then repair any remaining drift. Returns the drift found before the repair."""
    replicate(store, database)
    drift = checkpoint(replica_drift(store, database))

    def repair_table(spec: Layout) -> None:
        if not (
            table_drift := drift.filter(F.col("table_name") == spec.name)
        ).isEmpty():
            publish.mend_table(
                database, spec, store.table(spec).published(), table_drift
            )

    run_concurrently(
        store.spark, *(partial(repair_table, spec) for spec in MAIN_TABLES)
    )
    return drift


def trim_change_log(store: Store) -> None:
    """Drop the steps that every known replica has received, or all steps if there are no replicas."""
    if (change_log := store.change_log()) is None:
        return
    min_steps = store.table(PROGRESS).read().groupBy("table_name").agg(F.min("step"))
    change_log.trim(
        {name: change_log.last_step(name) for name in change_log.tables}
        | dict(min_steps.collect())
    )


def _final_states(entries: DataFrame, spec: Layout) -> DataFrame:
    """Return the final state of each replica row the entries affect; ``is_gone`` flags deletes."""
    column_names = spec.schema.names
    if spec.key:
        latest = last_per_key(entries, spec.key, "step", "delta")
        return latest.select(*column_names, F.expr("delta < 0 AS is_gone"))
    # Duplicate rows are numbered, and only copies between the minimum and maximum count can change.
    copy_ranges = entries.groupBy(*column_names).agg(
        F.expr("min(least(copies, copies - delta)) AS fewest"),
        F.expr("max(greatest(copies, copies - delta)) AS most"),
        F.expr("max_by(copies, step) AS final"),
    )
    copies = publish.numbered_copies(copy_ranges, F.col("fewest") + 1, F.col("most"))
    return copies.select(*column_names, "copy", F.expr("copy > final AS is_gone"))


def _get_target_id(database: Database) -> str:
    settings = database.settings
    address = repr((settings.url, settings.catalog, settings.schema))
    return hashlib.sha256(address.encode()).hexdigest()
