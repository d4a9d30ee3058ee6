"""Parse lot snapshots from a legacy store that returns every value as a string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.parsing import (
    lenient_flag,
    strict_double,
    parse_strict_timestamp,
)
from bidtrail.schemas import LEGACY_EXPORT, LOT_ID_COLUMNS, LOT_KEY


def _cast_to_strings(legacy_export: DataFrame) -> DataFrame:
    """Cast all export columns to strings, since some stores return booleans and numbers."""
    return legacy_export.select(
        *(F.col(name).cast("string") for name in LEGACY_EXPORT.names)
    )


def detail_state(legacy_export: DataFrame) -> DataFrame:
    """Return, per lot, whether any snapshot had a description and whether any had images.

    Unparseable flags are treated as false and counted in ``unreadable_flags``.
    """
    flags = {
        name: lenient_flag(F.col(name)) for name in ("has_description", "has_images")
    }
    invalid_flag_count = sum(F.col(name).isNull().cast("int") for name in flags)
    states = (
        _cast_to_strings(legacy_export)
        .dropna(subset=LOT_ID_COLUMNS)
        .withColumns(flags)
        .groupBy(*LOT_KEY)
        .agg(
            *((F.count_if(name) > 0).alias(name) for name in flags),
            F.sum(invalid_flag_count).alias("unreadable_flags"),
        )
    )
    needs_detail = ~(F.col("has_description") & F.col("has_images"))
    return states.select(
        *LOT_ID_COLUMNS, *flags, needs_detail.alias("needs_detail"), "unreadable_flags"
    )


def parse_legacy_prices(legacy_export: DataFrame) -> DataFrame:
    """Parse each snapshot into a price row with its ``original`` strings and any ``reject_reason``."""
    prices = _cast_to_strings(legacy_export).select(
        *LOT_ID_COLUMNS,
        strict_double(F.col("bid")).alias("bid"),
        parse_strict_timestamp(F.col("scraped_at")).alias("scraped_at"),
        F.struct("*").alias("original"),
    )
    reason = (
        F.when(F.coalesce("auctioneer", F.lit("")) == "", "no_seller")
        .when(F.col("auction_id").isNull() | F.col("lot_id").isNull(), "no_id")
        .when(F.col("scraped_at").isNull(), "bad_time")
    )
    return prices.withColumn("reject_reason", reason)
