"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in the memory of one task. This module
instead builds a histogram with cumulative counts and filters it for the middle ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.operators.keyed import salted_join
from bidtrail.operators.sequences import with_chunked_windows, sum_before, total
from bidtrail.sources.workspace import checkpoint

_MIN_RANKS_PER_BLOCK = 64
_MAX_BLOCKS_PER_GROUP = 1_000_000


def build_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    chunk: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per key and value with its frequency and cumulative count.

    ``count`` is the frequency, ``below`` the number of smaller values and ``total`` the number of
    non-null values for the key. Nulls get a row but are not ranked. ``chunk`` buckets the values
    as in :func:`with_chunked_windows`, and ``extra_aggs`` are also computed for each row.
    """
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("count")).otherwise(0)
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("count"), *extra_aggs)
    return with_chunked_windows(
        counts,
        keys,
        [value_col],
        chunk,
        below=sum_before(non_null_count),
        total=total(non_null_count),
    )


def _middle_ranks(size: Column) -> tuple[Column, Column]:
    """Return the zero-based ranks of the two middle values, which are equal for an odd size."""
    return F.shiftright(size - 1, 1), F.shiftright(size, 1)


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("count"))


def median(value_col: str) -> Column:
    """Return an aggregate that computes a key's median from :func:`build_histogram` rows."""
    low, high = (
        F.max(F.when(_contains_rank(r), F.col(value_col)))
        for r in _middle_ranks(F.col("total"))
    )
    return (low + high) / 2


def compute_leave_one_out_medians(
    df: DataFrame,
    targets: DataFrame,
    group_col: str,
    subgroup_col: str,
    value_col: str,
    chunk: Column,
) -> DataFrame:
    """Return the ``size`` and ``median`` of each target's group, excluding its own subgroup.

    Values must not be null. To avoid a pairwise join, each middle rank among the remaining values
    is offset by the number of excluded values below it, then looked up in the group's histogram.
    """
    group_histogram = checkpoint(build_histogram(df, [group_col], value_col, chunk))
    subgroup_histogram = build_histogram(
        df, [group_col, subgroup_col], value_col, chunk
    )
    group_ranks = group_histogram.select(
        group_col, value_col, F.col("below").alias("all_below")
    )
    subgroup_histogram = salted_join(
        subgroup_histogram, group_ranks, [group_col, value_col], [subgroup_col], salts=2
    ).select(
        group_col,
        subgroup_col,
        F.col("count").alias("own_count"),
        F.col("total").alias("own_total"),
        (F.col("all_below") - F.col("below")).alias("rest_below"),
    )

    totals = group_histogram.filter(F.col("below") == 0).select(group_col, "total")
    target_totals = salted_join(
        targets.select(group_col, subgroup_col).distinct(),
        totals,
        [group_col],
        [subgroup_col],
        salts=2,
    )
    size = F.col("total") - F.coalesce("own_total", F.lit(0))
    with_size = (
        target_totals.join(subgroup_histogram, [group_col, subgroup_col], "left")
        .withColumn("size", size)
        .filter("size > 0")
    )

    def to_group_rank(rank: Column) -> Column:
        return rank + F.sum(
            F.when(F.col("rest_below") <= rank, F.col("own_count")).otherwise(0)
        )

    ranks = F.array(*map(to_group_rank, _middle_ranks(F.col("size"))))
    target_ranks = with_size.groupBy(group_col, subgroup_col, "size", "total").agg(
        ranks.alias("ranks")
    )
    middle_values = _lookup_values_at_ranks(
        target_ranks.withColumn("rank", F.explode("ranks")),
        group_histogram,
        group_col,
        subgroup_col,
    )
    return middle_values.groupBy(group_col, subgroup_col, "size").agg(
        F.avg(value_col).alias("median")
    )


def _lookup_values_at_ranks(
    target_ranks: DataFrame, histogram: DataFrame, group_col: str, salt_col: str
) -> DataFrame:
    """Join each ``rank`` to the histogram row containing it, using an equi-join on rank blocks."""

    def block_index(rank: Column) -> Column:
        width = F.ceil(F.col("total") / _MAX_BLOCKS_PER_GROUP)
        return F.call_function(
            "div", rank, F.greatest(width, F.lit(_MIN_RANKS_PER_BLOCK))
        )

    block_range = F.sequence(
        block_index(F.col("below")), block_index(F.col("below") + F.col("count") - 1)
    )
    histogram_blocks = histogram.withColumn("block", F.explode(block_range)).drop(
        "total"
    )
    target_blocks = target_ranks.withColumn("block", block_index(F.col("rank")))
    joined = salted_join(
        target_blocks, histogram_blocks, [group_col, "block"], [salt_col], salts=2
    )
    return joined.filter(_contains_rank(F.col("rank")))
