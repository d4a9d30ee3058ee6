"""Removing lines that nearly repeat another line. Built-in functions only.

Equal lines are merged first. Distinct lines meet in a bucket if a band of their MinHash signatures
agrees. Each member of a bucket is verified against the bucket's most frequent line, which joins
most near copies with one comparison each. Those that this leaves apart try a few promising
partners, and then every promising member that is still in another group. So the groups are exactly
those of verifying all pairs in every bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.llm import minhash
from bidtrail.llm.frames import (
    StageFn,
    deduplicate_by_doc_id,
    select_id_and_text,
    working_tables,
)
from bidtrail.llm.minhash import LINE_KEY, SKETCH_COLUMNS, SimilarityConfig, place
from bidtrail.llm.text import has_word, lines, empty_if_null
from bidtrail.llm.union_find import union_find
from bidtrail.operators.keyed import salted_join
from bidtrail.sources.workspace import checkpoint

# In a crowded bucket, a task holds about this many strays against this many members.
_MEMBERS_PER_TILE = 256
# Up to so many pairs per member of a bucket are cheaper to verify than to make moot.
_PAIRS_PER_MEMBER = 2
_INITIAL_CANDIDATES = 3


def dedup_lines(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the first line, by doc_id and line number, of each group of linked lines.

    Returns per document: doc_id, n_lines, ``removed`` (line numbers from 0) and the remaining
    ``text``. Lines end at \\n and are compared whole, as they are. Blank lines always stay, and a
    line shorter than a shingle only matches its copies. A null text stays null, and like an empty
    one has no lines. Rows without a doc_id are left out, and of rows that share one the greatest
    text counts. An empty table gives no rows.
    """
    cleaned = _with_deduplicated_text(select_id_and_text(docs), similarity)
    n_lines = F.when(F.col("row.text") != "", F.size("lines")).otherwise(0)
    return cleaned.select(
        "doc_id", n_lines.cast("long").alias("n_lines"), "removed", "text"
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The documents with all their columns and the remaining text. Those that lose all words go."""
    return (
        _with_deduplicated_text(docs, similarity)
        .filter((F.size("kept") > 0) | ~has_word(empty_if_null("row.text")))
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def _with_deduplicated_text(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Each document as a ``row``, beside its ``lines``, the ``removed`` ones and the new text."""
    docs = deduplicate_by_doc_id(docs)
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    # Line numbers are small beside their texts, so hashing them spares sorting the documents.
    kept = _find_retained_lines(docs, similarity).hint("shuffle_hash")
    split = packed.join(kept, "doc_id", "left").withColumns(
        {"lines": lines("row.text"), "kept": F.coalesce("kept", F.array())}
    )
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    removed = F.filter(
        F.array_except(numbers, "kept"), lambda n: has_word(F.col("lines")[n])
    )
    staying = F.transform(
        F.array_except(numbers, "removed"), lambda n: F.col("lines")[n]
    )
    text = F.when(F.size("removed") > 0, F.array_join(staying, "\n")).otherwise(
        F.col("row.text")
    )
    return split.withColumn("removed", removed).withColumn("text", text)


def _find_retained_lines(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Per document, the numbers of its lines that are the first of their groups."""
    with working_tables(docs.sparkSession) as stage:
        signed = minhash.compute_signatures(docs, similarity, stage)
        members = stage(_get_bucket_members(signed, stage))
        wanted = minhash.collect_positions_by_document(
            members.select("place.*").distinct()
        )
        texts = minhash.extract_lines_at(docs, wanted).select(place(), "line")
        links = _find_similar_links(members, stage(texts), similarity, stage)
        losers = union_find(links, stage).select("node.*")
        kept = signed.join(losers, LINE_KEY, "left_anti").repartition("doc_id")
        return checkpoint(
            kept.groupBy("doc_id").agg(F.collect_list("line_no").alias("kept"))
        )


def _get_bucket_members(signed: DataFrame, stage: StageFn) -> DataFrame:
    """The lines of the buckets that hold more than one. The least ``standing`` is the best."""
    banded = signed.withColumn("bucket", F.explode("buckets"))
    shared = stage(
        banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    standing = F.struct((-F.col("copies")).alias("rarity"), place()).alias("standing")
    # Shared buckets are few and distinct, so hashing them is safe and spares sorting all bands.
    members = banded.join(shared.hint("shuffle_hash"), "bucket", "left_semi")
    return members.select("bucket", place(), standing)


def _find_similar_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, stage: StageFn
) -> DataFrame:
    """Verified links (one, other) that connect every two alike lines of a bucket."""
    pivots = members.groupBy("bucket").agg(
        F.min("standing").alias("centre"), F.count("*").alias("members")
    )
    spokes = salted_join(members, pivots, ["bucket"], ["place"], salts=2)
    spokes = stage(spokes.filter("standing != centre"))
    to_centres = spokes.selectExpr(
        "place AS one", "centre.place AS other", "centre"
    ).distinct()
    first = minhash.verified(to_centres, texts, similarity, stage)

    # Lines that are linked to the same centre are connected already.
    hubs = first.groupBy(F.col("one").alias("place")).agg(
        F.min("centre")["place"].alias("hub")
    )
    labelled = (
        spokes.filter("members > 2")
        .join(hubs, "place", "left")
        .select("bucket", "place", F.coalesce("hub", "place").alias("hub"))
    )
    divided = _find_multi_hub_buckets(stage(labelled), texts, similarity, stage)
    return _add_outlier_links(first.drop("centre"), divided, texts, similarity, stage)


def _add_outlier_links(
    links: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    stage: StageFn,
) -> DataFrame:
    """The links, with enough verified pairs of strays to connect all that those pairs connect.

    In a crowd of near copies such pairs far outnumber the lines. A few random ones per stray then
    join up the crowd first, which makes nearly all its other pairs moot.
    """
    drawn = stage(
        _sample_candidate_pairs(
            _find_candidate_pairs(members.filter("stray"), members, similarity)
        )
    )
    unfinished = drawn.filter("has_others")
    due = drawn.select("one", "other")
    others = unfinished.agg(F.zeroifnull(F.sum("pairs"))).first()[0]
    if others > _PAIRS_PER_MEMBER * members.count():
        tried = minhash.verified(_deduplicate_pairs(due), texts, similarity, stage)
        united = union_find(links.unionByName(tried), stage)
        relabelled = members.join(united.toDF("hub", "root"), "hub", "left")
        members = stage(relabelled.withColumn("hub", F.coalesce("root", "hub")))
        links = united.toDF("one", "other")
        due = due.limit(0)
    if others:
        strays = members.filter("stray").join(
            unfinished.selectExpr("one AS place"), "place", "semi"
        )
        due = due.union(_find_candidate_pairs(strays, members, similarity))
    return links.unionByName(
        minhash.verified(_deduplicate_pairs(due), texts, similarity, stage)
    )


def _find_multi_hub_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, stage: StageFn
) -> DataFrame:
    """The members of buckets with several hubs, sketched. Those outside the largest are strays."""
    hubs = members.groupBy("bucket", "hub").count()
    divided = hubs.groupBy("bucket").agg(
        F.max(F.struct("count", "hub"))["hub"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / _MEMBERS_PER_TILE).alias(
            "tile_rows"
        ),
        F.ceil(F.sum("count") / _MEMBERS_PER_TILE).alias("tile_columns"),
    )
    divided = divided.filter("tile_rows > 0")
    members = stage(salted_join(members, divided, ["bucket"], ["place"], salts=2))
    sketches = minhash.compute_sketches(
        texts.join(members, "place", "left_semi"), similarity, stage
    )
    return members.join(sketches, "place").withColumn("stray", F.expr("hub != largest"))


def _find_candidate_pairs(
    strays: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Each stray, ``one``, with the ``other`` members of its buckets that have another hub.

    Sketches are compared inside the join, so pairs that provably aren't alike never become rows.
    """

    def dealt(rows: DataFrame, one_of: str, all_of: str) -> DataFrame:
        own = f"pmod(xxhash64(place), {one_of}s) AS {one_of}"
        tiles = rows.selectExpr(
            "*", own, f"explode(sequence(0L, {all_of}s - 1)) AS {all_of}"
        )
        return tiles.repartition("bucket", "tile_row", "tile_column")

    differing = " + ".join(f"bit_count(a.{bits} ^ b.{bits})" for bits in SKETCH_COLUMNS)
    share = (1 - similarity.threshold) / (1 + similarity.threshold)
    promising = f"""
        a.bucket = b.bucket AND a.tile_row = b.tile_row AND a.tile_column = b.tile_column
        AND a.hub != b.hub AND (NOT b.stray OR a.place < b.place)
        AND {differing} < {share}D * (a.size + b.size) + 1"""
    return (
        dealt(strays, "tile_row", "tile_column")
        .alias("a")
        .join(dealt(members, "tile_column", "tile_row").alias("b"), F.expr(promising))
        .selectExpr("a.place AS one", "b.place AS other")
    )


def _sample_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """A few pairs per stray, drawn by hash as they leave the join, and if it ``has_others``."""
    drawn = pairs.withColumn("draw", F.xxhash64("one", "other"))
    return drawn.groupBy(
        "one", F.pmod("draw", F.lit(_INITIAL_CANDIDATES)).alias("lot")
    ).agg(
        F.struct(
            *(F.min_by(f"other.{name}", "draw").alias(name) for name in LINE_KEY)
        ).alias("other"),
        F.expr("min(draw) != max(draw) AS has_others"),
        F.count("*").alias("pairs"),
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    ).distinct()
