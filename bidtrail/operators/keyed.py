"""Skew-tolerant ranking, joins and aggregations by key."""

import struct
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum bitmap size for :func:`build_bitmap_filter`, in 64-bit words (1 MiB).
_FILTER_WORDS = 2**17


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies the per-key limit to each input partition before the shuffle, so a hot key
    sends only a few rows to its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key, treating null as smallest."""
    return top_n_per_key(
        df, keys, [F.desc_nulls_last(name) for name in order_by], 1
    ).drop("place")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
    salts: int = 8,
) -> DataFrame:
    """Join ``df`` to a lookup aggregated by ``on``, salting each key across ``salts`` tasks.

    Adaptive query execution (AQE) splits a skewed join only if no upstream or downstream operator
    shares its partitioning, which an aggregation on the join key does. Salting gives the join its
    own partitioning, so AQE can split a hot key further.
    """
    salted = df.withColumn("salt", F.pmod(F.hash(*salt_cols), F.lit(salts)))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted.join(replicated_lookup, [*on, "salt"], how).drop("salt")


def build_bitmap_filter(col_name: str, df: DataFrame) -> Column:
    """Build an approximate membership filter for a column's values, avoiding a join.

    There are no false negatives. The bitmap size is capped, so the false positive rate rises beyond
    roughly a million values.
    """
    # A binary literal is much cheaper in a plan than an array. Use 7 bits per byte to keep it valid ASCII.
    byte_sql = f"shiftrightunsigned(xxhash64({col_name}), 8)"
    bit_sql = f"int(xxhash64({col_name}) & 255) % 7"
    word = F.expr(f"{byte_sql} div 8")
    mask = F.expr(f"shiftleft(1L, int({byte_sql} % 8) * 8 + {bit_sql})")
    word_masks = df.groupBy(word % _FILTER_WORDS).agg(F.bit_or(mask)).collect()
    words = [0] * min(2 ** len(word_masks).bit_length(), _FILTER_WORDS)
    for idx, bits in word_masks:
        words[idx % len(words)] |= bits
    bitmap = struct.pack(f"<{len(words)}q", *words)
    bitmap_byte = F.substring(
        F.lit(bitmap), F.expr(f"int({byte_sql} % {len(bitmap)}) + 1"), 1
    )
    return F.getbit(F.ascii(bitmap_byte.cast("string")), F.expr(bit_sql)) == 1


def aggregate_with_subtotals(
    df: DataFrame, labels: Mapping[str, str], *aggs: Column
) -> DataFrame:
    """Aggregate over a cube of two columns, labelling each row's grouping set in ``level``.

    ``labels`` maps the two columns to the names used in ``level``. The grand total row ('all') is
    always returned, even for empty input.
    """
    first, second = labels.values()
    level = F.lit([f"{first}_{second}", first, second, "all"])[
        F.grouping_id().cast("int")
    ]
    cubed = df.cube(*labels).agg(
        level.alias("level"), *aggs, F.lit(True).alias("found")
    )
    fallback_total = df.filter("false").agg(F.lit("all").alias("level"), *aggs)
    combined = cubed.unionByName(fallback_total, allowMissingColumns=True)
    deduplicated = last_per_key(combined, ["level", *labels], "found")
    return deduplicated.select("level", *labels, *fallback_total.drop("level").columns)
