"""Batch and streaming readers for Parquet input with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidtrail import schemas


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or recursively read a folder of Parquet files."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read a landing folder as a stream.

    By default, a micro-batch includes all new files, so a run that lands as a single file or a
    renamed folder is never split across micro-batches. With ``max_files`` or ``max_bytes`` set, a
    micro-batch includes only the oldest files (at least one), so a run may be split.
    """
    rate_limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": max_bytes}
    options = {name: limit for name, limit in rate_limits.items() if limit is not None}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw crawled pages under ``path``."""
    return read_folder(spark, path, schemas.RAW_PAGES)


def _table_property(name: str, schema: StructType) -> property:
    def read_table(dataset: "Dataset") -> DataFrame:
        reader = stream_folder if dataset.streaming else read_folder
        return reader(dataset.spark, dataset.path(name), schema)

    return property(read_table)


@dataclass(frozen=True)
class Dataset:
    """A folder of landed input and exported store tables, each saved as ``<name>.parquet``."""

    spark: SparkSession
    folder: str
    streaming: bool = False

    pages = _table_property("raw_pages", schemas.RAW_PAGES)
    sale_sightings = _table_property("sale_sightings", schemas.SALE_SIGHTINGS)
    lot_sightings = _table_property("lot_sightings", schemas.LOT_SIGHTINGS)
    detail_sightings = _table_property("detail_sightings", schemas.DETAIL_SIGHTINGS)
    sales = _table_property("stored_sales", schemas.SALES)
    lots = _table_property("lots", schemas.LOTS)
    prices = _table_property("lot_prices", schemas.LOT_PRICES)
    site_pages = _table_property("site_pages", schemas.SITE_PAGES)
    chosen_sales = _table_property("chosen_sales", schemas.CHOSEN_SALES)
    lot_dumps = _table_property("lot_dumps", schemas.LOT_DUMPS)
    legacy_export = _table_property("legacy_export", schemas.LEGACY_EXPORT)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def stored(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The exported sales, lots and prices."""
        return self.sales, self.lots, self.prices

    @property
    def pages_path(self) -> str:
        return self.path("raw_pages")

    def sale_ids(self, list_name: str) -> DataFrame:
        """Return the auction IDs on a user-maintained list, such as 'watch' or 'purge'."""
        return self.chosen_sales.filter(F.col("list_name") == list_name).select(
            "auction_id"
        )
