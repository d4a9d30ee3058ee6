"""Change data capture: an ordered log of the full rows added to or removed from each main table.

``delta`` is the number of copies of a row that a step inserts, or deletes if negative. An updated
lot is logged as its old row with -1 and its new row with 1, and an identical rewrite is not logged.
Applying the deltas up to any step to the tables as they were when the log began reproduces the
tables after that step.

A step contains at most one write per table. Its entries are stored just before that write commits,
and become visible only after it has, so a job that fails in between exposes nothing to readers.
"""

import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.times import timestamp_literal
from bidtrail.operators.extent import compute_key_extent
from bidtrail.schemas import MAIN_TABLES_UNION_SCHEMA, INT, LONG, STRING, columns
from bidtrail.sources.layout import Layout
from bidtrail.sources.tables import Table
from bidtrail.sources.workspace import checkpoint

# ``copies`` counts the identical rows in the table after the step. Only prices can have duplicates.
CHANGE_LOG = Layout(
    "change_log",
    columns(
        columns(step=INT, table_name=STRING, delta=LONG, copies=LONG),
        MAIN_TABLES_UNION_SCHEMA,
    ),
    order=["step", "table_name", "auction_id"],
    cluster="auction_id",
)


class ChangeLog:
    """Change log for a set of named tables, which may be written concurrently."""

    def __init__(self, entries: Table, tables: Mapping[str, Table]):
        self._entries, self.tables = entries, tables
        self._writing = threading.Lock()

    def read(self) -> DataFrame:
        """Return the entries of all committed writes."""
        committed_filters = (
            f"table_name = '{name}' AND step <= {self.last_step(name)}"
            for name in self.tables
        )
        return self._entries.read().filter(" OR ".join(committed_filters))

    def since(self, table_name: str, step: int) -> DataFrame | None:
        """Return a table's entries after ``step``, in its own columns, or None if any were trimmed."""
        if step < self._mark(f"{table_name}_trimmed"):
            return None
        new_entries = self.read().filter(
            f"table_name = '{table_name}' AND step > {step}"
        )
        return new_entries.select(
            "step", "delta", "copies", *self.tables[table_name].layout.schema.names
        )

    def last_step(self, table_name: str) -> int:
        """Return the step up to which a table's entries are committed."""
        return self._mark(f"{table_name}_step") - self._broke_off(table_name)

    def begin_step(self) -> None:
        """Start a new step for subsequent writes. Its number is consumed even if none follow."""
        self._entries.mark(step=self._mark("step") + 1)

    def record(
        self,
        table_name: str,
        old_rows: DataFrame,
        new_rows: DataFrame,
        replaces_all_copies: bool,
    ) -> None:
        """Log a write before it is committed to the table.

        If ``replaces_all_copies`` is true, the write replaces every copy of the affected rows. Only
        the new rows remain, so copies can be counted without reading the table.
        """
        table = self.tables[table_name]
        changes = _compute_net_changes(old_rows, new_rows, table.layout.schema.names)
        if table.layout.key:
            changes = changes.withColumn("copies", F.greatest("delta", F.lit(0)))
        elif not replaces_all_copies:
            changes = _with_copies(changes.drop("copies"), table)
        with self._writing:
            previous_step = self._mark(f"{table_name}_step")
            if self._broke_off(table_name):
                self._entries.delete(
                    table.spark.sql(
                        f"SELECT {previous_step} step, '{table_name}' table_name"
                    )
                )
            step = max(self._mark("step"), previous_step + 1)
            write_intent = {
                "step": step,
                f"{table_name}_step": step,
                f"{table_name}_change": table.change + 1,
            }
            self._entries.mark(**write_intent)
            metadata_exprs = f"{step} AS step", f"'{table_name}' AS table_name"
            null_exprs = (
                f"NULL AS {name}"
                for name in MAIN_TABLES_UNION_SCHEMA.names
                if name not in changes.columns
            )
            self._entries.append(changes.selectExpr("*", *metadata_exprs, *null_exprs))

    def trim(self, cutoff_steps: Mapping[str, int]) -> None:
        """Delete each table's entries up to and including its cutoff step."""
        new_cutoffs = {
            name: step
            for name, step in cutoff_steps.items()
            if step > self._mark(f"{name}_trimmed")
        }
        self._entries.mark(
            **{f"{name}_trimmed": step for name, step in new_cutoffs.items()}
        )
        retention_filter = " OR ".join(
            f"table_name = '{name}' AND step > {self._mark(f'{name}_trimmed')}"
            for name in self.tables
        )
        if not self._entries.read().filter(f"NOT ({retention_filter})").isEmpty():
            self._entries.replace(self.read().filter(retention_filter))

    def _mark(self, key: str) -> int:
        return self._entries.marks.get(key, 0)

    def _broke_off(self, table_name: str) -> bool:
        return self._mark(f"{table_name}_change") > self.tables[table_name].change


def _compute_net_changes(
    old_rows: DataFrame, new_rows: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    deltas = old_rows.selectExpr(*column_names, "-1L delta").union(
        new_rows.selectExpr(*column_names, "1L")
    )
    agg_exprs = F.expr("sum(delta) AS delta"), F.expr("count_if(delta > 0) AS copies")
    return deltas.groupBy(*column_names).agg(*agg_exprs).filter("delta != 0")


def _with_copies(changes: DataFrame, table: Table) -> DataFrame:
    changes = checkpoint(changes)
    column_names = table.layout.schema.names
    min_scraped_at = changes.agg(F.min("scraped_at")).first()[0]
    # Most changes are new rows, in which case this filter skips all historical data.
    is_recent = (
        F.lit(False)
        if min_scraped_at is None
        else F.col("scraped_at") >= timestamp_literal(min_scraped_at)
    )
    existing_rows = (
        table.read()
        .filter(is_recent & compute_key_extent(changes).covers())
        .select(*column_names)
    )
    grouped = changes.unionByName(existing_rows, allowMissingColumns=True).groupBy(
        *column_names
    )
    agg_exprs = F.expr("sum(delta) AS delta"), F.expr(
        "sum(coalesce(delta, 1)) AS copies"
    )
    return grouped.agg(*agg_exprs).filter("delta IS NOT NULL")
