"""Window functions over partitions that may be too large for one task.

A regular window sends all rows of a key to one task. :func:`with_chunked_windows` splits each
key's rows into chunks, evaluates the window within each chunk and again over one summary row per
chunk, then combines the two. The result matches that of a regular window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Limit on the distinct values of an ordering column in one band (quantile bucket).
BAND_SETTING = "spark.bidtrail.valuesPerBand"
DEFAULT_VALUES_PER_BAND = 20_000


@dataclass(frozen=True)
class WindowStep:
    """A window function split into the three operations needed for chunked evaluation."""

    value: Column
    # Aggregates a chunk's values, given their sort keys, into one value of the same type.
    summarise: Callable[[Column, Column], Column]
    # The window function, applied both to a chunk's rows and to a key's chunk summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Merges the within-chunk result with the cross-chunk result.
    combine: Callable[[Column, Column], Column]


def lag_struct(*columns: str) -> WindowStep:
    """Build a step that returns the previous row's columns as a struct; null for the first row."""
    return WindowStep(
        F.struct(*columns),
        F.max_by,
        lambda value, window: F.lag(value).over(window),
        F.coalesce,
    )


def lead_struct(*columns: str) -> WindowStep:
    """Build a step that returns the next row's columns as a struct; null for the last row."""
    return WindowStep(
        F.struct(*columns),
        F.min_by,
        lambda value, window: F.lead(value).over(window),
        F.coalesce,
    )


def max_before(value: Column) -> WindowStep:
    """Build a step that returns the maximum value over the preceding rows."""
    return WindowStep(
        value, lambda value, _: F.max(value), _over_preceding_rows(F.max), F.greatest
    )


def min_before(value: Column) -> WindowStep:
    """Build a step that returns the minimum value over the preceding rows."""
    return WindowStep(
        value, lambda value, _: F.min(value), _over_preceding_rows(F.min), F.least
    )


def sum_before(amount: Column) -> WindowStep:
    """Build a step that sums an integer column, or counts true values, over the preceding rows."""
    return WindowStep(
        amount.cast("bigint"),
        lambda value, _: F.sum(value),
        lambda value, window: F.coalesce(
            _over_preceding_rows(F.sum)(value, window), F.lit(0)
        ),
        lambda within_chunk, preceding_chunks: within_chunk + preceding_chunks,
    )


def position() -> WindowStep:
    """Build a step that returns the zero-based row number."""
    return sum_before(F.lit(1))


def total(amount: Column) -> WindowStep:
    """Build a step that sums an integer column over all rows of the key."""
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return WindowStep(
        amount.cast("bigint"),
        lambda value, _: F.sum(value),
        lambda value, window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        lambda _, all_chunks: all_chunks,
    )


def _over_preceding_rows(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    preceding_frame = Window.unboundedPreceding, -1
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(*preceding_frame)
    )


def with_chunked_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column | None,
    **steps: WindowStep,
) -> DataFrame:
    """Add one column per step, computed over each key's rows in ascending ``order``.

    Keys must be non-null and ``order`` must be unique within a key. ``chunk`` must be non-null and
    non-decreasing in ``order``. Pass None to skip chunking if every key is known to have few rows.

    The rows and their summaries share one shuffle if the steps use all columns of ``rows``.
    """
    if chunk is None:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        window_columns = {
            name: s.over(s.value, key_window) for name, s in steps.items()
        }
        return rows.dropna(subset=list(keys)).withColumns(window_columns)

    chunk_key = [*keys, "chunk"]
    chunked = rows.withColumn("chunk", chunk).repartition(*chunk_key)
    chunk_window = Window.partitionBy(*chunk_key).orderBy(*order)
    cross_chunk_window = Window.partitionBy(*keys).orderBy("chunk")
    cross_chunk_names = {name: f"{name}_outside" for name in steps}

    summaries = chunked.groupBy(*chunk_key).agg(
        *(
            s.summarise(s.value, F.struct(*order)).alias(name)
            for name, s in steps.items()
        )
    )
    cross_chunk_results = summaries.select(
        *chunk_key,
        *(
            s.over(F.col(name), cross_chunk_window).alias(cross_chunk_names[name])
            for name, s in steps.items()
        ),
    )
    combined = {
        name: s.combine(F.col(name), F.col(cross_chunk_names[name]))
        for name, s in steps.items()
    }
    return (
        chunked.withColumns(
            {name: s.over(s.value, chunk_window) for name, s in steps.items()}
        )
        # The rows are already partitioned and sorted as a sort-merge join requires.
        .join(cross_chunk_results.hint("merge"), chunk_key)
        .withColumns(combined)
        .drop("chunk", *cross_chunk_names.values())
    )


def get_values_per_band(spark: SparkSession) -> int:
    return int(spark.conf.get(BAND_SETTING, str(DEFAULT_VALUES_PER_BAND)))


def bands(rows: DataFrame, column: str) -> Column:
    """Return a quantile bucket index for chunking a numeric column of unknown distribution.

    Each band holds roughly the same number of distinct values. This bounds the rows per band for
    a key with one row per value, such as one sighting per run. The column is scanned eagerly.
    """
    values_per_band = get_values_per_band(rows.sparkSession)
    distinct_count = rows.agg(F.approx_count_distinct(column)).first()[0]
    num_bands = max(math.ceil(distinct_count / values_per_band), 1)
    probabilities = [band / num_bands for band in range(1, num_bands)]
    quantiles = F.percentile_approx(column, probabilities, 10_000 + 10 * num_bands)
    split_points = (
        rows.select(column).distinct().agg(quantiles).first()[0]
        if probabilities
        else []
    )
    boundaries = F.lit(split_points).cast(ArrayType(rows.schema[column].dataType))

    def binary_search_step(band: Column, stride: Column) -> Column:
        is_above_boundary = F.try_element_at(boundaries, band + stride) < F.col(column)
        return F.when(is_above_boundary, band + stride).otherwise(band)

    strides = [2**bit for bit in reversed(range(num_bands.bit_length()))]
    # The coalesce marks the band as non-nullable, so the optimizer does not add a null filter.
    return F.coalesce(
        F.aggregate(F.lit(strides), F.lit(0), binary_search_step), F.lit(0)
    )


def build_scd2_versions(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    chunk: Column,
    tracked_columns: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal tracked columns into SCD Type 2 versions.

    Keeps the first row of each version and adds ``version`` (starting at 1), ``length`` (its row
    count), ``valid_from`` (the row's ``timestamp_col``) and ``valid_to`` (the next version's
    ``valid_from``, null for the last).
    """
    indexed = with_chunked_windows(
        rows,
        keys,
        [order],
        chunk,
        before=lag_struct(*tracked_columns),
        at=position(),
        end=total(F.lit(1)),
    )
    version_starts = indexed.filter(
        ~F.col("before").eqNullSafe(F.struct(*tracked_columns))
    ).drop("before")
    lead_step = lead_struct(*version_starts.drop(*keys).columns)
    with_next = with_chunked_windows(
        version_starts, keys, [order], chunk, version=position(), after=lead_step
    )
    return with_next.select(
        *rows.columns,
        (F.col("version") + 1).cast("int").alias("version"),
        (F.coalesce("after.at", "end") - F.col("at")).alias("length"),
        F.col(timestamp_col).alias("valid_from"),
        F.col("after")[timestamp_col].alias("valid_to"),
    )
