"""Mine each language's collocations: the phrases whose words are most strongly associated.

The score is the minimum symmetric conditional probability over a phrase's two-part splits. See
da Silva and Lopes, "A Local Maxima Method and a Fair Dispersion Normalization" (1999).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.frames import broadcast_if_small, working_tables
from bidtrail.llm.ngram_counts import count_ngrams
from bidtrail.operators.keyed import top_n_per_key
from bidtrail.session import settings
from bidtrail.sources.workspace import checkpoint

SCORE_SCALE = 1_000_000
# Rank a language's phrases within this many hash buckets first, so no single task sorts them all.
_PRESELECTION_GROUPS = 16
_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int | None = 2000,
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in a lang.

    Returns lang, phrase, its ``count``, the counts of its ``first_part`` and ``last_part`` at the
    lowest-scoring split (the earliest on ties), that ``score`` in millionths, rounded down, and
    the lang's total number of ``words``. ``left_extension`` and ``right_extension`` are the counts
    of the most frequent candidates with one more word on that side, or 0. A phrase is dropped as a
    fragment if either accounts for at least ``nested_percent`` percent of its occurrences.

    If ``top`` is set, only that many phrases are kept per lang, with a 1-based ``rank`` ordered by
    score, then count, then the phrase's bytes. As in ``ngram_counts.count_ngrams``, texts are not
    truncated, duplicate rows count each time, and null is treated as empty. Input with no frequent
    phrases returns no rows.
    """
    spark = docs.sparkSession
    with working_tables(spark) as stage:
        # A subphrase occurs at least as often as its phrase, so all subphrases pass min_count too.
        counts = stage(count_ngrams(docs, max_words, min_count))
        scored = score_phrases(counts, nested_percent)
        if top is not None:
            order = [F.desc("score"), F.desc("count"), "phrase"]
            bucketed = scored.withColumn(
                "heat", F.pmod(F.hash("phrase"), F.lit(_PRESELECTION_GROUPS))
            )
            top_per_bucket = top_n_per_key(bucketed, ["lang", "heat"], order, top).drop(
                "heat"
            )
            scored = top_n_per_key(
                top_per_bucket, ["lang"], order, top
            ).withColumnRenamed("place", "rank")
        word_counts = counts.filter("phrase = ''").selectExpr("lang", "count AS words")
        # For limits up to this threshold, Spark keeps only each partition's top rows before shuffling.
        with settings(
            spark, {"spark.sql.optimizer.windowGroupLimitThreshold": str(top or -1)}
        ):
            return checkpoint(scored.join(broadcast_if_small(word_counts), "lang"))


def score_phrases(counts: DataFrame, nested_percent: int) -> DataFrame:
    """Score each multi-word phrase in ``counts`` (lang, phrase, count) and drop fragments.

    Common words appear in many phrases, which skews the subphrase joins. No subsequent step uses
    the same join key, so adaptive query execution can split the skewed partitions.
    """
    phrases = counts.withColumn("words", F.split("phrase", " ")).filter(
        "size(words) > 1"
    )
    num_words = F.size("words")
    split_pos = F.col("cut")
    splits = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), num_words - 1)))
    for name, subphrase in {
        "first_part": _subphrase(1, split_pos),
        "last_part": _subphrase(split_pos + 1, num_words),
    }.items():
        part_counts = counts.selectExpr("lang", "phrase AS part", f"count AS {name}")
        splits = splits.withColumn("part", subphrase).join(
            part_counts, ["lang", "part"]
        )
    to_decimal = "CAST({} AS DECIMAL(38, 0))".format
    score_expr = f"{to_decimal('count')} * count * {SCORE_SCALE} div ({to_decimal('first_part')} * last_part) AS score"
    split_expr = f"struct({score_expr}, cut, first_part, last_part) AS cut"
    scored = splits.selectExpr(*_PHRASE_KEY, "count", split_expr)

    # One-word extensions suffice: a longer containing phrase is at most as frequent as one of them.
    for name, base_phrase in {
        "left": _subphrase(2, num_words),
        "right": _subphrase(1, num_words - 1),
    }.items():
        extensions = phrases.select(
            "lang", base_phrase.alias("phrase"), F.col("count").alias(name)
        )
        scored = scored.unionByName(extensions, allowMissingColumns=True)
    return (
        scored.groupBy(*_PHRASE_KEY)
        .agg(
            F.max("count").alias("count"),
            F.min("cut").alias("weakest"),
            *(
                F.zeroifnull(F.max(side)).alias(f"{side}_extension")
                for side in ("left", "right")
            ),
        )
        .withColumn(
            "nested", F.nullifzero(F.greatest("left_extension", "right_extension"))
        )
        .filter(
            f"count IS NOT NULL AND (100 * nested >= {nested_percent} * count) IS NOT TRUE"
        )
        .select(*_PHRASE_KEY, "count", "weakest.*", "left_extension", "right_extension")
        .drop("cut")
    )


def _subphrase(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")
