"""Quality rules: two fixed limits, then outliers among a document's peers. Built-in functions only.

Peers are the documents of one language and source. What is usual among them is estimated robustly
(see ``robust``), so that junk can't hide by widening the spread that it is measured against.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.frames import broadcast_if_small
from bidtrail.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    fit_mcd_with_prior,
    compute_stddevs,
    with_mahalanobis_distance,
)
from bidtrail.llm.text import has_word, lines, empty_if_null, words
from bidtrail.session import repartition_small_input
from bidtrail.sources.workspace import checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30

# Distinct words are counted in equal stretches of at most so many, because any vocabulary runs out
# and a long document is no worse than a short one.
VOCABULARY_CHUNK_SIZE = 1_000

# The statistics, made roughly normal: lengths on a log scale and shares under the arcsine root.
FEATURE_EXPRESSIONS = [
    "ln(word_chars / n_words)",
    "asin(sqrt(n_symbols / word_chars))",
    "asin(sqrt(n_capitals / word_chars))",
    "ln(n_distinct_words / n_stretches) / ln(n_words / n_stretches)",
]


def compute_text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """The ``carried`` columns and counts over each whole text, without a shuffle. Null is empty.

    Words are split at ASCII white space. ``word_chars`` counts their code points, ``n_lines`` the
    lines with a word, ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the
    words inside eight consecutive words that the text holds more than once.
    """
    text = empty_if_null("text")
    split = docs.select(
        *carried,
        "text",
        words(text).alias("words"),
        F.filter(lines(text), has_word).alias("lines"),
    )
    count = F.greatest(F.size("words") - REPEAT_WINDOW + 1, F.lit(0))
    shifted = [F.slice("words", first + 1, count) for first in range(REPEAT_WINDOW)]
    # Words hold no spaces, so the printed form of a window is unambiguous.
    windowed = split.withColumn("windows", F.arrays_zip(*shifted).cast("array<string>"))
    stretches = F.greatest(F.ceil(F.size("words") / VOCABULARY_CHUNK_SIZE), F.lit(1))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stretches": stretches,
        "n_distinct_words": _count_distinct_words(stretches),
    }
    return windowed.select(
        *carried, *(n.cast("long").alias(name) for name, n in counts.items())
    )


def apply_quality_rules(
    docs: DataFrame,
    false_alarms: float = 1e-3,
    support: float = 0.75,
    prior_rows: float = 100,
) -> DataFrame:
    """Per row: doc_id, lang, source, its statistics, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has under 20 words or over 30% of them in repeats. The others
    are fitted, and kept unless their squared Mahalanobis ``distance`` is one that only the share
    ``false_alarms`` of normal vectors reach. Up to ``1 - support`` of the peers may be junk. The
    statistics of a short text are noisier, so it is allowed more scatter.

    Each document is judged by the fit of its own language and source. That fit counts its
    language's as ``prior_rows`` more documents, which in turn counts that of the whole corpus.

    Null is a language or source like any other and a null text is empty. Texts count whole. Every
    row counts, repeated ones and those without an id too, equal rows get equal verdicts, and an
    empty table gives no rows.
    """
    named = ["doc_id", "lang", "source"]
    counted = compute_text_statistics(
        repartition_small_input(docs.select(*named, "text")), *named
    )
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    counted = checkpoint(counted).withColumn("base_failed", F.expr(failed))
    # In a text of the usual length, chance and the text's own nature count as equally large causes.
    usual = (
        counted.filter("NOT base_failed")
        .agg(F.expr("exp(avg(ln(n_words)))"))
        .first()[0]
        or 1
    )
    vectors = counted.selectExpr(
        "*",
        f"if(base_failed, NULL, array({', '.join(FEATURE_EXPRESSIONS)})) AS x",
        f"n_words / (n_words + {usual}D) AS weight",
    )

    def points(*alike_in: str) -> DataFrame:
        circles = {
            "peers": _peer_group_key(*alike_in),
            "parent": _peer_group_key(*alike_in[:-1]),
        }
        return (
            vectors.filter("NOT base_failed")
            .withColumns(circles)
            .select(*circles, "x", "weight")
        )

    floors = compute_stddevs(points(), len(FEATURE_EXPRESSIONS))
    fits = fit_mcd(points(), floors, support)
    for alike_in in (["lang"], ["lang", "source"]):
        fits = fit_mcd_with_prior(points(*alike_in), fits, floors, prior_rows, support)
    own_fit = broadcast_if_small(fits.select("peers", "centre", "factor"))
    placed = vectors.withColumn("peers", _peer_group_key("lang", "source")).join(
        own_fit, "peers", "left"
    )
    within = F.col("distance") <= chi_square_quantile(
        1 - false_alarms, len(FEATURE_EXPRESSIONS)
    )
    kept = (~F.col("base_failed") & within).alias("kept")
    return with_mahalanobis_distance(placed, len(FEATURE_EXPRESSIONS)).select(
        *counted.columns, "distance", kept
    )


def _count_distinct_words(stretches: Column) -> Column:
    length = F.ceil(F.size("words") / stretches)

    def add(total: Column, stretch: Column) -> Column:
        return total + F.size(
            F.array_distinct(F.slice("words", stretch * length + 1, length))
        )

    return F.aggregate(F.sequence(F.lit(0), stretches - 1), F.lit(0), add)


def _count_repeated_words(windows: Column) -> Column:
    """The number of words in windows that occur twice. Only a text that has some is sorted."""
    places = F.sequence(F.lit(0), F.size(windows) - 1)
    entries = F.arrays_zip(windows, places).cast(
        "array<struct<words: string, place: int>>"
    )

    def repeated_places(ordered: Column) -> Column:
        def has_twin(entry: Column, n: Column) -> Column:
            return entry.words.isin(
                F.get(ordered, n - 1).words, F.get(ordered, n + 1).words
            )

        return F.sort_array(F.filter(ordered, has_twin).place)

    def covered(starts: Column) -> Column:
        # A window adds the words up to the next one, and the last adds all of its own.
        whole = F.lit(REPEAT_WINDOW)
        added = F.transform(
            starts, lambda at, n: F.least(F.get(starts, n + 1) - at, whole)
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    starts = _evaluate_once(F.sort_array(entries), repeated_places)
    any_twice = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(any_twice, _evaluate_once(starts, covered)).otherwise(0)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even where ``use`` reads it in a loop."""
    return F.transform(F.array(value), use)[0]


def _peer_group_key(*columns: str) -> Column:
    """A name for the documents that agree in these columns."""
    # The whole corpus is named by an empty column. A join on a literal would become a cross join.
    everyone = F.expr("left(string(base_failed), 0)")
    return F.to_json(
        F.array(everyone, *(F.col(name).cast("string") for name in columns))
    )
