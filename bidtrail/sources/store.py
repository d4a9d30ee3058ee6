"""The store: a catalog schema holding the sale, lot and price tables plus job-specific tables."""

import threading
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from bidtrail import schemas
from bidtrail.operators.lots import DETAILS_MASK_SQL
from bidtrail.schemas import INT, LONG, LOT_KEY, columns
from bidtrail.session import run_concurrently
from bidtrail.sources.change_log import CHANGE_LOG, ChangeLog
from bidtrail.sources.folders import Dataset
from bidtrail.sources.layout import Layout
from bidtrail.sources.tables import Table, WriteListener, build_location_clause, quoted
from bidtrail.sources.workspace import new_temp_path, qualify_path

DEFAULT_SCHEMA = "public"


def _build_lineage_schema(
    row_schema: StructType, key: Sequence[str], **audit_columns: DataType
) -> StructType:
    origin_schema = columns(
        StructType([field for field in row_schema if field.name not in key]),
        **audit_columns,
    )
    return columns(**audit_columns, base_run=LONG, origin=origin_schema)


# run_id identifies the run that wrote a row and first_run_id the run that inserted a lot. They make
# replaying a run idempotent. Both are null in rows loaded from other sources.
# Rows written by a sync have base_run set: the row is the result of applying runs from base_run
# onward to origin, the previous row (if any). This allows a rollback when pages arrive late.
SALES = Layout(
    "sales",
    schemas.SALES,
    ["auction_id"],
    _build_lineage_schema(schemas.SALES, ["auction_id"], run_id=LONG),
)
# Sort incomplete lots first in each file so scans for them skip the large text values of other lots.
LOTS = Layout(
    "lots",
    schemas.LOTS,
    LOT_KEY,
    columns(
        _build_lineage_schema(schemas.LOTS, LOT_KEY, run_id=LONG, first_run_id=LONG),
        details_held=INT,
    ),
    order=["details_held", "auction_id", "lot_id"],
    generated={"details_held": DETAILS_MASK_SQL},
)
PRICES = Layout(
    "lot_prices",
    schemas.LOT_PRICES,
    bookkeeping=columns(run_id=LONG),
    order=["auction_id", "lot_id"],
    cluster="auction_id",
)
MAIN_TABLES = (LOTS, PRICES, SALES)
# Main table name -> its name in an export.
_EXPORT_NAMES = {
    SALES.name: "stored_sales",
    LOTS.name: "lots",
    PRICES.name: "lot_prices",
}
_CHANGE_LOG_NAMES = dict(
    zip((SALES.name, LOTS.name, PRICES.name), schemas.MAIN_TABLE_SCHEMAS)
)


class Store:
    """Provides access to a catalog schema, creating the schema and its tables if they don't exist.

    ``location`` is the schema's storage path; by default the catalog picks one. ``export`` provides
    the initial rows for the three main tables. Both apply only to a new store.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str = DEFAULT_SCHEMA,
        catalog: str | None = None,
        location: str | None = None,
        export: Dataset | None = None,
    ):
        self.spark = spark
        self.namespace = ".".join(quoted(part) for part in (catalog, schema) if part)
        location_clause = (
            build_location_clause(qualify_path(spark, location)) if location else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.namespace} {location_clause}")

        self._tables: dict[str, Table] = {}
        self._change_log: ChangeLog | None = None
        self._opening = threading.RLock()
        self._export = export

    @classmethod
    def scratch(cls, spark: SparkSession, export: Dataset | None = None) -> "Store":
        """Create a temporary store in the shared working folder."""
        schema = f"bidtrail_{uuid.uuid4().hex}"
        return cls(spark, schema, location=new_temp_path(spark, "store"), export=export)

    @property
    def sales(self) -> Table:
        return self.table(SALES)

    @property
    def lots(self) -> Table:
        return self.table(LOTS)

    @property
    def prices(self) -> Table:
        return self.table(PRICES)

    def create_main_tables(self) -> None:
        """Ensure all three main tables exist for readers, even those that a job doesn't write."""
        for spec in MAIN_TABLES:
            self.table(spec)

    def table(self, spec: Layout) -> Table:
        """Open a table in this store, creating it if it doesn't exist."""
        with self._opening:
            if spec.name not in self._tables:
                export_path = self._export_of(spec)
                listener_factory = partial(self._witness, spec)
                table = Table(
                    self.spark, self.namespace, spec, export_path, listener_factory
                )
                self._tables[spec.name] = table
            return self._tables[spec.name]

    def reopen(self) -> None:
        """Invalidate cached table state. Required after a failure or an external write."""
        with self._opening:
            self._tables.clear()
            self._change_log = None

    def has(self, spec: Layout) -> bool:
        qualified_name = f"{self.namespace}.{quoted(spec.name)}"
        return spec.name in self._tables or self.spark.catalog.tableExists(
            qualified_name
        )

    def start_change_log(self) -> ChangeLog:
        """Enable logging of all future changes to the main tables, from any job or process."""
        with self._opening:
            if self._change_log is None:
                tables = dict(
                    zip(
                        schemas.MAIN_TABLE_SCHEMAS, (self.sales, self.lots, self.prices)
                    )
                )
                self._change_log = ChangeLog(self.table(CHANGE_LOG), tables)
            return self._change_log

    def change_log(self) -> ChangeLog | None:
        """Return the change log, or None if it has not been enabled."""
        return self.start_change_log() if self.has(CHANGE_LOG) else None

    def begin_step(self) -> None:
        """Group the next write to each main table into a single change log step."""
        if change_log := self.change_log():
            change_log.begin_step()

    def load(
        self,
        sales: DataFrame | None = None,
        lots: DataFrame | None = None,
        prices: DataFrame | None = None,
    ) -> None:
        """Overwrite each main table for which a DataFrame is provided with a copy of its rows."""
        table_inputs = [(self.sales, sales), (self.lots, lots), (self.prices, prices)]
        tasks = [
            partial(table.replace, df, in_ranges=True)
            for table, df in table_inputs
            if df is not None
        ]
        run_concurrently(self.spark, *tasks)

    def _witness(self, spec: Layout) -> WriteListener | None:
        change_log = self.change_log() if spec.name in _CHANGE_LOG_NAMES else None
        return change_log and partial(change_log.record, _CHANGE_LOG_NAMES[spec.name])

    def _export_of(self, spec: Layout) -> str | None:
        if self._export is None or spec.name not in _EXPORT_NAMES:
            return None
        return qualify_path(self.spark, self._export.path(_EXPORT_NAMES[spec.name]))
