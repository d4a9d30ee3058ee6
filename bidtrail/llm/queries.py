"""Queries that run each operator with production settings on the tables in a corpus folder.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``pages``, each as ``<name>.parquet``.
Texts and token ids are mostly reported as counts and digests, so that two runs are cheap to
compare. The ``*_SQL`` constants are equivalent DuckDB queries, used as references in tests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm import packing, sentence_pieces, urls
from bidtrail.llm.chat import ChatTemplate, expand_replies_by_length
from bidtrail.llm.classifier import fit_quality_model, predict_quality_score
from bidtrail.llm.collocations import mine_collocations
from bidtrail.llm.decontamination import find_contamination
from bidtrail.llm.frames import repartition_texts
from bidtrail.llm.lines import dedup_lines
from bidtrail.llm.prefix_trie import build_prefix_trie, compute_ending_digests
from bidtrail.llm.rules import apply_quality_rules
from bidtrail.llm.simhash import find_near_duplicate_groups
from bidtrail.llm.substrings import remove_repeated_passages
from bidtrail.llm.suffixes import remove_repeated_bytes
from bidtrail.llm.text import words

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
SITE_RULES = urls.build_site_rules(
    [
        (urls.ALLOW, "org", "/"),
        (urls.BLOCK, "example.org", "/es/"),
        (urls.BLOCK, "example.org", "/en/1"),
        (urls.ALLOW, "com", "/fr/"),
        (urls.BLOCK, "com", "/de/"),
    ]
)
# Fallback blocklist for URLs that match no site rule: gambling and adult hosts, and non-text files.
GENERAL_RULES = [
    urls.Rule("gambling", urls.BLOCK, ("*casino**", "*poker**", "*betting**")),
    urls.Rule("adult", urls.BLOCK, ("*porn**", "*xxx**", "adult-**", "*.adult-**")),
    urls.Rule("download", urls.BLOCK, ("*/**.exe", "*/**.zip", "*/**.mp?", "*/**.jpg")),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_token_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenise documents into pieces and add ``ids_crc32``. The folder defaults to ``TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.tokenize_into_pieces(docs, tokenizer_path).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's sequence and offset."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_pieces(
        build_token_pieces(docs).drop("ids"), packing.estimate_stream_count(docs)
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a model on the training split's ``quality`` labels and return a column scoring ``text``."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return predict_quality_score(
        docs.sparkSession, fit_quality_model(docs, train_labels), "text"
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``QUALITY_THRESHOLD``."""
    docs = read_table(spark, folder, "documents")
    score = fit_and_score_quality(docs, read_table(spark, folder, "labels")).alias(
        "score"
    )
    scored = repartition_texts(docs).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


BENCHMARK_DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS place
          FROM passages JOIN windows USING (size, phrase))
    GROUP BY id
), postings AS (
    SELECT id, unnest(words) AS term, generate_subscripts(words, 1) AS place
    FROM texts WHERE NOT is_item
), probes AS (
    SELECT phrase, size, unnest(string_split(phrase, ' ')) AS term, unnest(range(size)) AS shift
    FROM (SELECT DISTINCT phrase, size FROM windows)
), rarest AS (
    SELECT phrase, term, shift
    FROM probes JOIN (SELECT term, count(*) AS frequency FROM postings GROUP BY term) USING (term)
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY frequency, shift) = 1
), near AS (
    SELECT id, phrase, start, size
    FROM (SELECT phrase, id, place - shift AS start FROM rarest JOIN postings USING (term))
    JOIN probes USING (phrase) JOIN postings USING (id, term)
    WHERE abs(place - start - shift) <= 1
    GROUP BY ALL HAVING count(DISTINCT shift) = size
), near_hits AS (
    SELECT id, count(DISTINCT place) AS n_near_hit, count(DISTINCT item_id) AS n_near_items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS place
          FROM near JOIN windows USING (size, phrase))
    SEMI JOIN postings USING (id, place)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.id IS NOT NULL AS contaminated,
       coalesce(n_near_hit, 0) AS n_near_hit, coalesce(n_near_items, 0) AS n_near_items
FROM texts LEFT JOIN hits USING (id) LEFT JOIN near_hits USING (id) WHERE NOT is_item
"""


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item.

    The ``n_near`` counts also include matches with words up to one position off, such as after an
    insertion or a transposition. These are for review and don't mark a document as contaminated.
    """
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables, window=10, slop=1).select(
        "doc_id",
        "n_words",
        _size("hits").alias("n_hit"),
        _size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        _size("near_hits").alias("n_near_hit"),
        _size("near_item_ids").alias("n_near_items"),
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group (Hamming distance <= 2)."""
    docs = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
                 unnest([md5(array_to_string(words[i:i + 34], ' '))
                         FOR i IN range(1, len(words) - 33)]) AS passage
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY passage) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 35)) AS place FROM repeated)
    USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 35-word passages that occur more than once."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=35
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2(F.array_join(words("text"), " "), 256).alias("kept_sha256"),
    )


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the conversations, then parse their turns and loss spans back from the output.

    The digests match those of the input if and only if formatting is lossless and unambiguous.
    """
    short, long = expand_replies_by_length(
        turns, template, keep_unanswered=True, train_on_turn_end=False
    )
    return _parse_formatted_examples(short, template).unionByName(
        _parse_formatted_examples(long, template)
    )


def _parse_formatted_examples(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    loss_text = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    parsed = examples.select(
        "conv_id",
        F.length("text").alias("chars"),
        F.struct("n_turns", template.unescape(loss_text).alias("text")).alias("reply"),
        F.when(F.col("is_last"), template.read_turns(F.col("text"))).alias("turns"),
    )
    turn_strings = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    with_digests = parsed.withColumns(
        {
            "n_turns": F.array_size("turns"),
            "digest": F.sha2(F.array_join(turn_strings, ""), 256),
        }
    )
    totals = with_digests.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus."""
    deduped = dedup_lines(read_table(spark, folder, "documents"))
    return deduped.select(
        "doc_id", "n_lines", _size("removed").alias("n_removed"), "text"
    )


URL_FILTERS_SQL = r"""
WITH rules(site, folder, decision) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), ruled AS (
    SELECT page_id, host, path, site || folder AS rule, decision,
           CASE WHEN site IS NOT NULL THEN NULL
                WHEN regexp_matches(host, 'casino|poker|betting') THEN 'gambling'
                WHEN regexp_matches(host, 'porn|xxx|(^|\.)adult-') THEN 'adult'
                WHEN regexp_matches(path, '\.(exe|zip|mp[^/]|jpg)$') THEN 'download' END AS category
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || folder) DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(decision, if(category IS NULL, 'allow', 'block')) AS verdict, category
FROM ruled
"""


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its longest matching site ``rule``, else by a general ``category``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return urls.apply_url_rules(pages, [*SITE_RULES, *GENERAL_RULES]).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("category"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that have an earlier occurrence."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        _size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and outlier check."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        *["base_failed", "kept", "distance"],
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations with at least 10 occurrences.

    ``a`` is the phrase count, ``l`` and ``r`` count its two parts, and ``n`` is the language's word count.
    """
    docs = read_table(spark, folder, "documents")
    collocations = mine_collocations(
        docs, max_words=3, min_count=10, nested_percent=50, top=2000
    )
    count_exprs = "count AS a", "first_part AS l", "last_part AS r", "words AS n"
    return collocations.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_exprs, "score"
    )


def prefix_trie_report(
    turns: DataFrame, branches: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the conversations that end there.

    Text bytes are used as a proxy for token counts.
    """
    trie = build_prefix_trie(turns, branches)
    return trie.nodes.join(
        compute_ending_digests(trie.endings), ["conv_id", "depth"], "left"
    ).selectExpr(
        *["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"],
        "saved_bytes AS saved_tokens",
        "coalesce(digest, sha2('', 256)) AS ends_sha256",
    )


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text.

    The model's folder defaults to ``TOKENIZER_DIR``.
    """
    model_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE
    )
    vocabulary = sentence_pieces.load_vocabulary(model_path)
    encoded = sentence_pieces.encode_texts(
        read_table(spark, folder, "documents"), vocabulary
    )
    return sentence_pieces.decode_ids(encoded, vocabulary).select(
        "doc_id",
        _size("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _size(array_col: str) -> Column:
    return F.size(array_col).cast("long")


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
