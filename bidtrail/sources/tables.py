"""Merge-on-read Parquet tables in the Spark catalog, with incremental upserts and deletes by key.

Parquet has no UPDATE or DELETE, so each table is a pair of catalog objects:

* ``<name>_data`` gets one partition, a *delta*, per write, containing only that write's rows.
* ``<name>`` is the view that readers query: all rows except those superseded by a later delta. It
  anti-joins against the deltas' keys, which are few, so the older rows are not shuffled.

A delta is written before it is committed to the view, so changes are atomic for readers, and a
job that fails mid-write leaves the table unchanged. Concurrent writers are not supported.
"""

import json
import logging
import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidtrail import schemas
from bidtrail.operators.extent import KeyExtent, compute_key_extent
from bidtrail.sources.layout import Layout

log = logging.getLogger(__name__)

# Retention period for superseded deltas, so in-flight queries can finish reading them.
GRACE_SETTING = "spark.bidtrail.versionGraceSeconds"
DEFAULT_GRACE_SECONDS = 3_600
# At this many deltas, the newer ones are compacted before the next write.
MAX_DELTAS = 16
# Key lookups skip data by row group and page, so both are smaller than Parquet's defaults.
_FILE_OPTIONS = """OPTIONS (
    'parquet.block.size' 16777216, 'parquet.page.row.count.limit' 2000,
    'parquet.bloom.filter.enabled#{cluster}' true, 'parquet.bloom.filter.adaptive.enabled' true)"""
_STATE_PROPERTY = "bidtrail.state"
_EXPORT_VERSION = 0
# Versions written by this process, per data table. It never drops any others.
_written_here: defaultdict[str, set[int]] = defaultdict(set)

WriteListener = Callable[[DataFrame, DataFrame, bool], None]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def build_location_clause(path: str) -> str:
    return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


class _Delta(NamedTuple):
    """Metadata for one partition, whose rows supersede older rows matching on ``replaces``."""

    version: int
    change: int
    rows: int
    replaces: Sequence[str]
    written_at: float
    last_run: int | None = None


class Table:
    """A table in the store, created on open if it does not exist.

    A new table can be bootstrapped from the Parquet files at ``export`` without copying them.
    Those files are treated as read-only.

    ``change`` is the table's change sequence number. A derived table records in ``marks`` the last
    change it processed from each source. ``listener_factory`` may return a listener to call just
    before each change is committed, with the replaced rows, the written rows, and whether the
    replaced rows include every stored row equal to a row in either set.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        layout: Layout,
        export: str | None = None,
        listener_factory: Callable[[], WriteListener | None] = lambda: None,
    ):
        self.spark = spark
        self.layout = layout
        self._witness = listener_factory
        self.name, self._data, self._export = (
            f"{namespace}.{quoted(layout.name + suffix)}"
            for suffix in ("", "_data", "_export")
        )
        self._stored = schemas.columns(layout.schema, layout.bookkeeping)
        if spark.catalog.tableExists(self.name):
            self._deltas, self.marks = self._saved_state()
        else:
            self._create(export)

    @property
    def change(self) -> int:
        return self._deltas[-1].change if self._deltas else 0

    @property
    def last_run(self) -> int | None:
        """Upper bound on the table's run_id, taken from delta metadata without a scan."""
        return max(
            (d.last_run for d in self._deltas if d.last_run is not None), default=None
        )

    def published(self) -> DataFrame:
        """Return the current reader-facing view, including writes from other processes."""
        self.spark.catalog.refreshTable(self._data)
        return self.spark.table(self.name)

    def read(self) -> DataFrame:
        """Return a snapshot that includes bookkeeping columns and is unaffected by later writes."""
        return self.spark.sql(self._query(self._stored, self._deltas))

    def on_disk(self) -> DataFrame:
        """Return every row in the table's own files, including superseded and deleted rows."""
        return self.spark.table(self._data)

    def within(self, extent: KeyExtent) -> DataFrame:
        """Return a superset of the rows for an extent's keys, using data skipping."""
        return self.read().filter(extent.covers())

    def near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match ``df`` on the clustering column.

        An export is unsorted, so if it is the only data, scanning ``df`` for keys isn't worthwhile.
        """
        cluster_col = self.layout.clustered_by
        can_skip = cluster_col in df.columns and any(
            d.version != _EXPORT_VERSION for d in self._deltas
        )
        return (
            self.within(compute_key_extent(df.select(cluster_col), cluster_col))
            if can_skip
            else self.read()
        )

    def around(self, df: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows that match ``df`` on ``key_cols`` (default: the table's key)."""
        keys_df = df.select(*(key_cols or self.layout.key))
        return self.near(keys_df).join(keys_df.distinct(), keys_df.columns, "left_semi")

    def written_since(
        self, change: int | None, key_cols: Sequence[str]
    ) -> DataFrame | None:
        """Return a superset of the rows and tombstones (``is_removal``) written after ``change``.

        Only the newer deltas are read. Returns None if an incremental read is not possible: the
        table was rewritten, or rows were deleted by a key that lacks some of ``key_cols``.
        """
        newer = [delta for delta in self._deltas if delta.change > (change or 0)]
        has_partial_key = any(
            d.replaces and not set(key_cols) <= set(d.replaces) for d in newer
        )
        if change is None or has_partial_key or (newer and newer == self._deltas):
            return None
        return self._raw(newer)

    def only_grew_since(self, change: int) -> bool:
        return not any(
            delta.replaces for delta in self._deltas if delta.change > change
        )

    def mark(self, **changes: int) -> None:
        """Record the last change processed from each named source table."""
        if self.marks | changes != self.marks:
            self._commit(self._deltas, self.marks | changes)

    def append(self, df: DataFrame) -> int:
        """Append rows and return the number written."""
        return self._add(self._conform(df), ())

    def append_missing(self, df: DataFrame) -> int:
        """Append rows whose key is not already in the table and return the number written."""
        if self._deltas:
            join_condition = " AND ".join(
                f"given.{name} <=> stored.{name}" for name in self.layout.key
            )
            stored_df = self.near(df).alias("stored")
            df = df.alias("given").join(stored_df, F.expr(join_condition), "left_anti")
        return self.append(df)

    def upsert(self, df: DataFrame) -> int:
        """Upsert rows, which must be unique by key, and return the number written."""
        return self._add(self._conform(df), self.layout.key)

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> int:
        """Upsert ``combine`` applied to ``df`` plus its matching stored rows; return the row count."""
        return self.upsert(
            combine(self.around(df).unionByName(df, allowMissingColumns=True))
        )

    def swap(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Atomically write ``df``, replacing rows that match either input on ``keys_df.columns``."""
        self._add(
            self._removals(keys_df).unionByName(self._conform(df)), keys_df.columns
        )

    def delete(self, keys_df: DataFrame) -> int:
        """Soft-delete rows that match ``keys_df`` on all its columns and return their count."""
        delete_count = self.around(keys_df, keys_df.columns).count()
        if delete_count:
            self._add(self._removals(keys_df), keys_df.columns)
        return delete_count

    def replace(self, df: DataFrame, in_ranges: bool = False) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        partition_fn = self._in_ranges if in_ranges else self._clustered
        delta = self._insert(partition_fn(self._conform(df)), (), self.change + 1)
        if listener := self._witness():
            listener(self.read(), self._raw([delta]), True)
        self._commit([delta], self.marks)
        return delta.rows

    def vacuum(self, grace_seconds: float | None = None) -> list[str]:
        """Compact away superseded and deleted rows, and drop partitions unused for the grace period.

        Only partitions written by this process are dropped. Returns the DROP PARTITION statements
        for the others. Export files are never modified.
        """
        self._drop_unused(grace_seconds)
        if any(delta.replaces for delta in self._deltas[1:]):
            self._merge_deltas(0)
        return self._drop_unused(grace_seconds)

    def _add(self, df: DataFrame, replace_keys: Sequence[str]) -> int:
        if len(self._deltas) >= MAX_DELTAS:
            self._merge_deltas(self._first_small_delta())
            self._drop_unused(None)
        delta = self._insert(self._clustered(df), replace_keys, self.change + 1)
        if delta.rows:
            if listener := self._witness():
                written_df = self._raw([delta])
                replaced_df = (
                    self.around(written_df, replace_keys)
                    if replace_keys
                    else written_df.limit(0)
                )
                keys_in_schema = bool(replace_keys) and set(replace_keys) <= set(
                    self.layout.schema.names
                )
                listener(
                    replaced_df, written_df.filter("NOT is_removal"), keys_in_schema
                )
            self._commit([*self._deltas, delta], self.marks)
        log.info("%d rows written to %s", delta.rows, self.name)
        return delta.rows

    def _first_small_delta(self) -> int:
        """Return the index of the first delta to compact.

        To limit write amplification, a delta in the older half is rewritten only once later deltas
        total at least half its row count.
        """
        start_index = len(self._deltas) // 2
        for delta in reversed(self._deltas[:start_index]):
            later_row_count = sum(later.rows for later in self._deltas[start_index:])
            if delta.version == _EXPORT_VERSION or delta.rows > 2 * later_row_count:
                break
            start_index -= 1
        return start_index

    def _merge_deltas(self, start_index: int) -> None:
        """Compact the deltas from ``start_index`` onward into tombstones and live rows."""
        older = self._deltas[:start_index]
        newer = self._deltas[start_index:]
        tombstone_deltas = []
        for key_cols, group in _group_by_replace_keys(newer if older else []).items():
            tombstones_df = self._removals(self._raw(group).select(*key_cols))
            tombstone_deltas.append(
                self._insert(self._clustered(tombstones_df), key_cols, self.change)
            )
        live_df = self._in_ranges(
            self._conform(self.spark.sql(self._query(self._stored, newer)))
        )
        self._commit(
            [*older, *tombstone_deltas, self._insert(live_df, (), self.change)],
            self.marks,
        )

    def _drop_unused(self, grace_seconds: float | None) -> list[str]:
        if grace_seconds is None:
            grace_seconds = float(
                self.spark.conf.get(GRACE_SETTING, str(DEFAULT_GRACE_SECONDS))
            )
        # A partition became unused no later than when the next active delta was written.
        versions_past_grace = [
            d.version
            for d in self._deltas
            if d.written_at + grace_seconds <= time.time()
        ]
        active_versions = {delta.version for delta in self._deltas}
        skipped_drops = []
        for [partition] in self.spark.sql(f"SHOW PARTITIONS {self._data}").collect():
            version = int(partition.removeprefix("version="))
            if version not in active_versions and version < max(
                versions_past_grace, default=0
            ):
                statement = (
                    f"ALTER TABLE {self._data} DROP PARTITION (version = {version})"
                )
                if version in _written_here[self._data]:
                    self.spark.sql(statement)
                else:
                    skipped_drops.append(statement)
        return skipped_drops

    def _create(self, export: str | None) -> None:
        self._deltas, self.marks = (
            [_Delta(_EXPORT_VERSION, 1, 0, [], 0)] if export else []
        ), {}
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._data} ({self._stored.toDDL()}, is_removal BOOLEAN) "
            f"USING parquet {_FILE_OPTIONS.format(cluster=self.layout.clustered_by)} "
            f"PARTITIONED BY (version BIGINT) {_build_state_clause(self._deltas, {})}"
        )
        if export:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._export} ({self.layout.schema.toDDL()}) "
                f"USING parquet OPTIONS (recursiveFileLookup true) {build_location_clause(export)}"
            )
        self._show("CREATE", self._deltas)

    def _saved_state(self) -> tuple[list[_Delta], dict[str, int]]:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._data}").collect())
        deltas, marks = json.loads(properties[_STATE_PROPERTY])
        return [_Delta(*delta) for delta in deltas], marks

    def _commit(self, deltas: list[_Delta], marks: dict[str, int]) -> None:
        if self._saved_state()[0] != self._deltas:
            raise RuntimeError(
                f"another job has written to {self.name}; start this one again"
            )
        # Save the state last, so a job that fails between the two steps reapplies its change.
        if deltas != self._deltas:
            self._show("ALTER", deltas)
        self.spark.sql(
            f"ALTER TABLE {self._data} SET {_build_state_clause(deltas, marks)}"
        )
        self._deltas, self.marks = deltas, marks

    def _show(self, ddl_command: str, deltas: list[_Delta]) -> None:
        self.spark.sql(
            f"{ddl_command} VIEW {self.name} AS {self._query(self.layout.schema, deltas)}"
        )

    def _raw(self, deltas: Sequence[_Delta]) -> DataFrame:
        return self.on_disk().filter(_build_version_filter(deltas))

    def _query(self, schema: StructType, deltas: Sequence[_Delta]) -> str:
        stored_cols, output_cols = (
            ", ".join(map(quoted, s.names)) for s in (self._stored, schema)
        )
        row_filter = f"{_build_version_filter(deltas)} AND NOT is_removal"
        base_query = (
            f"SELECT {stored_cols}, version FROM {self._data} WHERE {row_filter}"
        )
        if deltas and deltas[0].version == _EXPORT_VERSION:
            export_cols = ", ".join(self._filled(()))
            base_query += f" UNION ALL SELECT {export_cols}, {_EXPORT_VERSION} FROM {self._export}"
        query = f"SELECT {output_cols} FROM ({base_query}) AS stored"
        for key_cols, group in _group_by_replace_keys(deltas[1:]).items():
            join_condition = " AND ".join(
                f"later.{name} = stored.{name}" for name in map(quoted, key_cols)
            )
            query += (
                f" ANTI JOIN (SELECT * FROM {self._data} WHERE {_build_version_filter(group)}) AS later"
                f" ON {join_condition} AND later.version > stored.version"
            )
        return query

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self._filled(df.columns), "false AS is_removal")

    def _filled(self, input_cols: Sequence[str]) -> list[str]:
        """Return select expressions for the stored columns, in schema order.

        Generated bookkeeping columns are computed; the rest are null unless in ``input_cols``.
        """
        projection = _build_null_padded_projection(
            self._stored, [*self.layout.schema.names, *input_cols]
        )
        generated_exprs = {
            name: f"{sql} AS {name}" for name, sql in self.layout.generated.items()
        }
        return [
            generated_exprs.get(name, expr)
            for name, expr in zip(self._stored.names, projection)
        ]

    def _removals(self, keys_df: DataFrame) -> DataFrame:
        projection = _build_null_padded_projection(self._stored, keys_df.columns)
        return keys_df.distinct().selectExpr(*projection, "true AS is_removal")

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort into evenly sized files that lookups can skip by Bloom filter."""
        if not (sort_cols := self.layout.sorted_by):
            return df
        rebalanced_df = df.hint("rebalance", self.layout.clustered_by or sort_cols[0])
        return rebalanced_df.sortWithinPartitions(*sort_cols)

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort into non-overlapping files.

        This requires a sampling pass, so it is intended for data that is already materialised.
        """
        sort_cols = self.layout.sorted_by
        return (
            df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
            if sort_cols
            else df
        )

    def _insert(
        self, df: DataFrame, replace_keys: Sequence[str], change: int
    ) -> _Delta:
        """Write a new partition."""
        used_versions = [
            0,
            *_written_here[self._data],
            *(delta.version for delta in self._deltas),
        ]
        version = max(time.time_ns() // 1_000, max(used_versions) + 1)
        _written_here[self._data].add(version)
        observation = Observation()
        run_expr = "run_id" if "run_id" in self._stored.names else "bigint(NULL)"
        observed_df = df.observe(
            observation, F.expr("count(*) AS rows"), F.expr(f"max({run_expr}) AS run")
        )
        observed_df.selectExpr("*", f"{version} AS version").write.insertInto(
            self._data
        )
        self.spark.catalog.refreshTable(self._data)
        metrics = observation.get
        return _Delta(
            version,
            change,
            metrics["rows"],
            list(replace_keys),
            time.time(),
            metrics["run"],
        )


def _group_by_replace_keys(
    deltas: Sequence[_Delta],
) -> dict[tuple[str, ...], list[_Delta]]:
    groups = defaultdict(list)
    for delta in deltas:
        if delta.replaces:
            groups[tuple(sorted(delta.replaces))].append(delta)
    return groups


def _build_version_filter(deltas: Sequence[_Delta]) -> str:
    return (
        f"version IN ({', '.join(str(d.version) for d in deltas)})"
        if deltas
        else "false"
    )


def _build_null_padded_projection(
    schema: StructType, input_cols: Sequence[str]
) -> list[str]:
    return [
        (
            quoted(field.name)
            if field.name in input_cols
            else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )
        for field in schema
    ]


def _build_state_clause(deltas: list[_Delta], marks: dict[str, int]) -> str:
    return f"TBLPROPERTIES ('{_STATE_PROPERTY}' = '{json.dumps([deltas, marks])}')"
