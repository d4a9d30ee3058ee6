"""MinHash signatures and exact Jaccard similarity of lines, using only built-in Spark functions.

See Broder, "On the Resemblance and Containment of Documents" (1997), and Li et al., "One
Permutation Hashing" (2012). A line is identified by its position: the ``place`` struct of
``doc_id`` and ``line_no``.

Shingles are exploded and re-aggregated within one task. Unlike the higher-order array functions,
this supports code generation and is several times faster.
"""

import random
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.frames import StageFn, broadcast_if_small
from bidtrail.llm.text import has_word, lines
from bidtrail.session import settings

LINE_KEY = ["doc_id", "line_no"]
SKETCH_COLUMNS = [f"bits_{word_index}" for word_index in range(32)]
_DIGEST_COLUMNS = ["digest_0", "digest_1"]
_LONG_BYTES, _ONE_BYTE_EACH = 8, "ISO-8859-1"
# A bin's minimum hash is almost always among the lowest few hashes of the line.
_CANDIDATES_PER_BIN = 3
# At this partition size, the bins of all lines in a task fit in the aggregation's fast hash map.
_SIGNATURE_SPARK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
    # Buckets are nearly all distinct, so dictionary encoding doesn't help.
    "parquet.enable.dictionary": "false",
}


class SimilarityConfig(NamedTuple):
    """Parameters for near-duplicate line detection.

    Two lines match if the Jaccard similarity of their sets of ``shingle``-character substrings is
    at least ``threshold``. They are compared if any of ``bands`` bands of ``rows`` MinHash values
    matches. The defaults give 97% recall just above the threshold, and more for closer pairs.
    """

    threshold: float = 0.8
    shingle: int = 8
    bands: int = 8
    rows: int = 4


def place() -> Column:
    return F.struct(*LINE_KEY).alias("place")


def extract_lines_at(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Extract the ``line`` at each of a document's ``places``. Only listed documents are split."""
    split_docs = (
        docs.select("doc_id", "text")
        .join(positions, "doc_id")
        .withColumn("lines", lines("text"))
    )
    selected_lines = F.transform(
        "places", lambda pos: pos.withField("line", F.col("lines")[pos.line_no])
    )
    # Also referencing the lines in a condition stops Spark from splitting the text per position.
    return split_docs.select(
        "doc_id", F.inline(F.when(F.size("lines") > 0, selected_lines))
    )


def collect_positions_by_document(positions: DataFrame) -> DataFrame:
    """Group line positions by doc_id, collecting the other columns into a ``places`` array."""
    position = F.struct(*positions.drop("doc_id").columns)
    return positions.groupBy("doc_id").agg(F.collect_list(position).alias("places"))


def compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, stage: StageFn
) -> DataFrame:
    """Return the first position, ``copies`` and LSH ``buckets`` of each distinct non-blank line.

    Only hashes below a cutoff are aggregated, with the cutoff set so that a line of that length
    should fill its bins. Repetitive lines have too few distinct shingles for this, so their
    signatures are recomputed from all hashes.
    """
    # Group by a 128-bit digest of the line so that both aggregations share one shuffle.
    digest = [
        F.xxhash64(F.lit(seed), "line").alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]
    all_lines = docs.select(
        "doc_id", F.posexplode(lines("text")).alias("line_no", "line")
    )
    non_blank_lines = all_lines.filter(has_word(F.col("line")))
    distinct_lines = non_blank_lines.groupBy(*digest).agg(
        F.min(F.struct(*LINE_KEY, "line")).alias("first"), F.count("*").alias("copies")
    )
    first_occurrences = distinct_lines.select(*_DIGEST_COLUMNS, "copies", "first.*")
    with settings(docs.sparkSession, _SIGNATURE_SPARK_CONF):
        signatures = stage(
            _aggregate_minhashes(
                first_occurrences, _DIGEST_COLUMNS, similarity, _CANDIDATES_PER_BIN
            )
        )
        sparse = broadcast_if_small(
            collect_positions_by_document(
                signatures.filter("sparse").select(*LINE_KEY, "copies")
            )
        )
        recomputed = stage(
            _aggregate_minhashes(
                extract_lines_at(docs, sparse), LINE_KEY, similarity, float("inf")
            )
        )
    return signatures.filter("NOT sparse").unionByName(recomputed).drop("sparse")


def _aggregate_minhashes(
    df: DataFrame,
    key_columns: list[str],
    similarity: SimilarityConfig,
    candidates_per_bin: float,
) -> DataFrame:
    """Aggregate each line's shingle hashes into one LSH bucket per band.

    A shingle's hash selects a signature row, its top bits select a bin in that row, and the
    remaining bits are its value. XORing the top bits makes a given bin sort first, or its nearest
    neighbour if it is empty. Each shingle is thus aggregated into only one row, and each band takes
    one bin from every row. ``key_columns`` identify a line. The grouping key is hashed once per
    shingle, so other columns are kept out of it.
    """
    columns = df.drop("line").columns
    n_bins = similarity.bands * similarity.rows
    passthrough_columns = [
        name for name in [*columns, "ceiling"] if name not in key_columns
    ]
    value_bits = 63 - (similarity.bands - 1).bit_length()
    # With two bytes per character, a shingle can be sliced without scanning from the start. Code
    # points above U+FFFF, such as emoji, count as two characters here but one during verification.
    shingle_bytes = 2 * similarity.shingle
    last_start = F.greatest(F.length("wide") - shingle_bytes + 1, F.lit(1))
    hash_cutoff = (
        F.least(2.0 * candidates_per_bin * n_bins / last_start, F.lit(1.0))
        * 2**value_bits
    )
    shingle = F.substring("wide", F.col("at"), shingle_bytes)
    hashed = (
        df.select(*columns, F.encode("line", "UTF-16LE").alias("wide"))
        .withColumn("ceiling", hash_cutoff.cast("long"))
        .withColumn("at", F.explode(F.sequence(F.lit(1), last_start, F.lit(2))))
        .withColumn("hash", F.shiftrightunsigned(F.xxhash64(shingle), 1))
        .filter(f"(hash & {2**value_bits - 1}L) < ceiling OR at = 1")
    )

    bands = range(similarity.bands)
    min_hashes = hashed.groupBy(
        *key_columns, F.expr(f"int(hash % {similarity.rows}) AS row")
    ).agg(
        *(
            F.expr(f"min(hash ^ {band << value_bits}L) AS least_{band}")
            for band in bands
        ),
        *(
            F.expr(f"min({name}) FILTER (WHERE at = 1) AS {name}")
            for name in passthrough_columns
        ),
    )
    buckets = ", ".join(
        f"xxhash64(bit_xor({_band_value_sql(band, similarity)}), {band})"
        for band in bands
    )
    filled_bins = " + ".join(f"int(least_{band} < {2**value_bits}L)" for band in bands)
    is_filtered = f"min(ceiling) < {2**value_bits}L"
    return (
        min_hashes.groupBy(*key_columns)
        .agg(
            F.expr(f"array({buckets}) AS buckets"),
            F.expr(f"{is_filtered} AND sum({filled_bins}) < {0.75 * n_bins} AS sparse"),
            *(F.min(name).alias(name) for name in passthrough_columns),
        )
        .select(*LINE_KEY, "copies", "buckets", "sparse")
    )


def _band_value_sql(band: int, similarity: SimilarityConfig) -> str:
    """Build the SQL expression for a band's value in the current signature ``row``.

    In a short line, one shingle fills several neighbouring bins. Each row permutes its bins
    differently; otherwise two differing shingles would often cause a mismatch in every band.
    """
    permutations = (
        random.Random(row).sample(range(similarity.bands), similarity.bands)
        for row in range(similarity.rows)
    )
    cases = " ".join(
        f"WHEN {row} THEN least_{order[band]}" for row, order in enumerate(permutations)
    )
    return f"CASE row {cases} END"


def compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, stage: StageFn
) -> DataFrame:
    """Return each line's distinct shingle count and a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    The bitmap is stored in ``SKETCH_COLUMNS``, which are non-nullable to keep the generated
    comparison code small enough for the JVM to compile.
    """
    word_expr = f"pmod(shiftright(shingle, 6), {len(SKETCH_COLUMNS)}) AS word"
    bitmap_aggs = (
        F.expr(f"bit_xor(if(word = {n}, bit, 0L)) AS {name}")
        for n, name in enumerate(SKETCH_COLUMNS)
    )
    shingle = F.explode(_hash_distinct_shingles("line", similarity)).alias("shingle")
    sketches = stage(
        texts.select("place.*", shingle)
        .selectExpr(*LINE_KEY, word_expr, "shiftleft(1L, int(shingle & 63)) AS bit")
        .groupBy(*LINE_KEY, "word")
        .agg(F.count("*").alias("size"), F.bit_xor("bit").alias("bit"))
        .groupBy(*LINE_KEY)
        .agg(F.sum("size").alias("size"), *bitmap_aggs)
    )
    return sketches.select(
        place(), "size", *(F.zeroifnull(name).alias(name) for name in SKETCH_COLUMNS)
    )


def _hash_distinct_shingles(line: str, similarity: SimilarityConfig) -> Column:
    """Hash a line's distinct shingles. A hash is the same whether or not the line is packable."""

    def hash_shingle(shingle: Column) -> Column:
        latin1_bytes = F.when(
            _is_packable(shingle, similarity), F.encode(shingle, _ONE_BYTE_EACH)
        )
        return F.xxhash64(latin1_bytes.otherwise(shingle.cast("binary")))

    packed = F.when(
        _is_packable(line, similarity), F.array_distinct(_pack_shingles(line))
    )
    return packed.otherwise(
        F.transform(F.array_distinct(_extract_shingles(line, similarity)), hash_shingle)
    )


def verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig, stage: StageFn
) -> DataFrame:
    """Return the position pairs (one, other) whose exact Jaccard similarity meets the threshold."""
    pair_texts = pairs.join(texts.toDF("other", "b"), "other").join(
        texts.toDF("one", "a"), "one"
    )
    packable = _is_packable("a", similarity) & _is_packable("b", similarity)
    pair_texts = pair_texts.withColumn("packable", packable)
    packed_shingles = (F.when(F.col("packable"), _pack_shingles(side)) for side in "ab")
    string_shingles = (
        F.when(~F.col("packable"), _extract_shingles(side, similarity)) for side in "ab"
    )
    sentinel = F.lit("\n" * similarity.shingle)
    pair_texts = _with_similarity_flag(
        pair_texts, "by_numbers", *packed_shingles, F.xxhash64(sentinel), similarity
    )
    pair_texts = _with_similarity_flag(
        pair_texts, "by_strings", *string_shingles, sentinel, similarity
    )
    is_similar = F.expr("if(packable, by_numbers, by_strings) AS alike")
    # Materialize the flags before filtering, or the filter would recompute the shingles.
    return (
        stage(pair_texts.select(*pairs.columns, is_similar))
        .filter("alike")
        .drop("alike")
    )


def _with_similarity_flag(
    pairs: DataFrame,
    name: str,
    shingles_a: Column,
    shingles_b: Column,
    sentinel: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Flag whether two shingle sets meet the Jaccard threshold. ``sentinel`` must be in neither."""
    with_shingles = pairs.withColumns({"of_a": shingles_a, "of_b": shingles_b})
    # array_distinct preserves order, so the sentinel's position gives the size of the first set.
    with_union = with_shingles.withColumn(
        "either", F.array_distinct(F.concat("of_a", F.array(sentinel), "of_b"))
    )
    size_a = F.array_position("either", sentinel) - 1
    union_size = F.size("either") - 1

    def meets_threshold(size_b: Column) -> Column:
        return (
            F.try_divide(size_a + size_b - union_size, union_size)
            >= similarity.threshold
        )

    # Counting duplicates gives an upper bound on similarity, so failing pairs skip the exact check.
    is_similar = meets_threshold(F.size("of_b")) & meets_threshold(
        F.size(F.array_distinct("of_b"))
    )
    return with_union.select(*pairs.columns, is_similar.alias(name))


def _is_packable(line: Column | str, similarity: SimilarityConfig) -> Column:
    """Check that the line has shingles and each exactly fills a long when encoded as Latin-1."""
    has_latin1_shingles = F.rlike(line, F.lit(rf"\A[\x00-\xFF]{{{_LONG_BYTES},}}+\z"))
    return F.lit(similarity.shingle == _LONG_BYTES) & has_latin1_shingles


def _pack_shingles(line: str) -> Column:
    """Encode shingles as longs, which are much cheaper than strings in set operations.

    XXH64 is injective on eight-byte inputs, so there are no collisions.
    """

    def hash_shingles(latin1_bytes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(latin1_bytes) - _LONG_BYTES + 1)
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.substring(latin1_bytes, start, _LONG_BYTES)),
        )

    # Bind the bytes as a lambda argument to compute them once. A column would be copied per shingle.
    return F.transform(F.array(F.encode(line, _ONE_BYTE_EACH)), hash_shingles)[0]


def _extract_shingles(line: str, similarity: SimilarityConfig) -> Column:
    # Consume a character: an empty match advances one UTF-16 unit, splitting surrogate pairs.
    shingle_pattern = F.lit(f"(?s)(?=({'.' * similarity.shingle})).")
    return F.regexp_extract_all(line, shingle_pattern, 1)
