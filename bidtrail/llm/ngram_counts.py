"""Exact word n-gram counts, computed with an FM-index per shard and summed across shards.

Most n-grams occur once, so they outnumber the words, and shuffling them as rows would move several
times the size of the corpus. They are shuffled as compressed blocks instead, one per shard and
bucket. A shard writes at most a few hundred blocks: if the corpus needs more buckets, each bucket
is partially aggregated and split again, as in a radix sort. As a result, no task holds more than
about two shards' n-grams, and even the most frequent phrase reaches its final task as a few hundred
partial counts.
"""

import math
import string
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.buffers import (
    BatchIterator,
    as_bytes,
    is_run_start,
    build_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
    hash_ngrams,
    concat_binary_groups,
    mix_bits,
)
from bidtrail.llm.fm_index import BidirectionalIndex
from bidtrail.session import repartition_small_input

UNDETERMINED_LANG = "und"
# Both delimit words. STOPS also mark boundaries that a phrase cannot span.
SPACES, STOPS = b" \t", b".,;:!?\n\x0b\x0c\r"
_IS_SPACE, _IS_STOP = (
    np.isin(np.arange(256), list(delimiters)) for delimiters in (SPACES, STOPS)
)
_LOWERCASE_TABLE = np.frombuffer(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()),
    np.uint8,
)
# Key format: space-terminated words, this separator (never part of a word), then the language.
_LANG_SEPARATOR = b"\n"
_SHARDS_PER_BUCKET = 2
_BLOCK_SCHEMA = "bucket long, block binary"
_BLOCK_COLUMNS = ["keys", "lengths", "buckets", "counts"]


class _NgramCounts(NamedTuple):
    """Distinct n-gram keys with their final bucket ids and counts."""

    keys: pa.Array
    buckets: np.ndarray
    counts: np.ndarray


def count_ngrams(
    docs: DataFrame,
    max_words: int,
    min_count: int = 1,
    shard_bytes: int = 2 * 2**20,
    fan_out: int = 512,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times per lang.

    Returns ``lang``, ``phrase`` and ``count``. ASCII letters are lowercased. Phrases may overlap,
    but don't span punctuation or line breaks. The empty phrase holds the total word count. A null
    lang becomes 'und' and null text is treated as empty. Rows are not deduplicated. Texts are never
    split, so one larger than ``shard_bytes`` gets its own shard.
    """
    if max_words < 1 or fan_out < 2:
        raise ValueError(
            "a phrase has at least one word, and a bucket splits in two at least"
        )
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG))
    texts = docs.select(lang.cast("binary").alias("lang"), F.col("text").cast("string"))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(math.ceil(total_bytes / shard_bytes / _SHARDS_PER_BUCKET), 1)
    # Number of final buckets covered by each bucket of the current pass.
    width = 1
    while n_buckets > width * fan_out:
        width *= fan_out

    def count_partition(batches: BatchIterator, width: int) -> BatchIterator:
        for shard in rebatch_by_text_size(batches, shard_bytes):
            yield from _serialize_blocks(
                _count_shard_ngrams(shard, max_words, n_buckets), width
            ).to_batches()

    def merge_counts(batches: BatchIterator) -> BatchIterator:
        if partition_blocks := [block for batch in batches for block in batch["block"]]:
            keys, _, counts = _sum_blocks(partition_blocks)
            yield pa.record_batch({"key": keys, "count": counts}).filter(
                counts >= min_count
            )

    blocks = repartition_small_input(texts).mapInArrow(
        partial(count_partition, width=width), _BLOCK_SCHEMA
    )
    while width > 1:
        blocks, width = (
            _split_buckets(blocks, width, width // fan_out),
            width // fan_out,
        )
    blocks_by_bucket = blocks.repartitionById(n_buckets, F.col("bucket").cast("int"))
    totals = blocks_by_bucket.mapInArrow(merge_counts, "key binary, count long")
    key_parts = F.split(F.col("key").cast("string"), _LANG_SEPARATOR.decode(), 2)
    return totals.select(
        key_parts[1].alias("lang"), F.rtrim(key_parts[0]).alias("phrase"), "count"
    )


def _split_buckets(blocks: DataFrame, width: int, next_width: int) -> DataFrame:
    """Pre-aggregate each bucket in groups the size of a final bucket, then split to ``next_width``."""

    def aggregate_and_split(group: pa.Table) -> pa.Table:
        return _serialize_blocks(_sum_blocks(group["block"]), next_width)

    salted_blocks = blocks.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(width)))
    return salted_blocks.groupBy("bucket", "part").applyInArrow(
        aggregate_and_split, _BLOCK_SCHEMA
    )


def _count_shard_ngrams(
    shard: pa.RecordBatch, max_words: int, n_buckets: int
) -> _NgramCounts:
    langs = shard["lang"].cast(pa.binary()).dictionary_encode()
    lang_suffixes = pc.binary_join_element_wise(_LANG_SEPARATOR, langs.dictionary, b"")
    word_ids, vocabulary, word_langs = _encode_word_ids(
        shard["text"], langs.indices.to_numpy()
    )
    # Lookup table for building keys: the words by id, followed by one suffix per language.
    key_parts = pa.concat_arrays([vocabulary, lang_suffixes])
    suffix_ids = word_langs + len(vocabulary)
    part_hashes = hash_ngrams(*as_bytes(key_parts)[:2], 1)

    def build_counts(part_ids: np.ndarray, counts: np.ndarray) -> _NgramCounts:
        hashes = np.zeros(len(counts), np.uint64)
        for row in part_ids:
            hashes = mix_bits(hashes + part_hashes[row])
        keys = concat_binary_groups(
            key_parts.take(part_ids.T.ravel()),
            np.arange(len(counts) + 1) * len(part_ids),
        )
        return _NgramCounts(keys, (hashes >> 16).view(np.int64) % n_buckets, counts)

    words_per_lang = np.bincount(
        word_langs[word_ids[word_ids > 0]], minlength=len(lang_suffixes)
    )
    levels = [
        build_counts(
            np.arange(len(vocabulary), len(key_parts))[np.newaxis], words_per_lang
        )
    ]
    for ngrams in BidirectionalIndex(word_ids, max_words).levels():
        levels.append(
            build_counts(
                np.vstack([ngrams.words, suffix_ids[ngrams.words[0]]]), ngrams.counts
            )
        )
    keys, *numeric_fields = zip(*levels)
    return _NgramCounts(pa.concat_arrays(keys), *map(np.concatenate, numeric_fields))


def _encode_word_ids(
    texts: pa.Array, lang_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Tokenize the texts into a single sequence of word ids and separators.

    Returns the sequence, the vocabulary and the language of each word id. The same word gets a
    different id in each language, so one index covers all languages.
    """
    source = as_bytes(texts)
    data = np.insert(_LOWERCASE_TABLE[source.data], source.bounds, STOPS[0])
    is_stop = _IS_STOP[data]
    is_delimiter = is_stop | _IS_SPACE[data]
    word_bounds = np.flatnonzero(is_delimiter[:-1] != is_delimiter[1:]) + 1
    starts, ends = word_bounds[::2], word_bounds[1::2]
    data[ends], is_delimiter[ends] = SPACES[0], False
    words = build_binary_array(
        data[~is_delimiter], lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()

    words_per_text = np.diff(
        np.searchsorted(starts, source.bounds + np.arange(len(source.bounds)))
    )
    lang_word_keys = (
        np.repeat(lang_ids.astype(np.int64), words_per_text) << 32
        | words.indices.to_numpy()
    )
    encoded = pa.array(lang_word_keys).dictionary_encode()
    word_langs, word_indices = np.divmod(encoded.dictionary.to_numpy(), 2**32)
    separator_indices = np.searchsorted(starts, np.flatnonzero(is_stop))
    word_ids = np.insert(
        encoded.indices.to_numpy() + 1,
        separator_indices[is_run_start(separator_indices)],
        0,
    )
    vocabulary = pa.concat_arrays(
        [pa.array([STOPS[:1]]), words.dictionary.take(word_indices)]
    )
    return word_ids, vocabulary, np.append(0, word_langs).astype(np.int32)


def _serialize_blocks(counts: _NgramCounts, width: int) -> pa.Table:
    """Serialize the counts into one compressed block per range of ``width`` final buckets."""
    order = np.sort(counts.buckets // width << 32 | np.arange(len(counts.keys))) % 2**32
    keys = as_bytes(counts.keys.take(order))
    buckets = counts.buckets[order]
    offsets = np.append(
        np.flatnonzero(is_run_start(buckets // width)), len(order)
    ).astype(np.int32)

    def downcast_to_lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            offsets, values.astype(np.min_scalar_type(values.max()))
        )

    # Store key lengths, which compress much better than the offsets of a binary column.
    list_arrays = map(
        downcast_to_lists, (np.diff(keys.bounds), buckets, counts.counts[order])
    )
    batch = pa.record_batch(
        [build_binary_array(keys.data, keys.bounds[offsets]), *list_arrays],
        _BLOCK_COLUMNS,
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    blocks = []
    for row in range(len(batch)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch.slice(row, 1))
        blocks.append(sink.getvalue().to_pybytes())
    return pa.table({"bucket": buckets[offsets[:-1]] // width, "block": blocks})


def _sum_blocks(blocks: Iterable[pa.Scalar]) -> _NgramCounts:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batches = [
        pa.ipc.open_stream(b.as_buffer(), options=options).read_next_batch()
        for b in blocks
    ]
    data = np.concatenate(
        [np.frombuffer(batch[0][0].as_buffer(), np.uint8) for batch in batches]
    )
    lengths, buckets, counts = (
        np.concatenate(
            [batch[name].values.to_numpy() for batch in batches],
            dtype=int,
            casting="unsafe",
        )
        for name in _BLOCK_COLUMNS[1:]
    )
    keys = build_binary_array(data, lengths_to_offsets(lengths)).dictionary_encode()
    totals = _NgramCounts(
        keys.dictionary, *np.zeros((2, len(keys.dictionary)), np.int64)
    )
    totals.buckets[keys.indices.to_numpy()] = buckets
    np.add.at(totals.counts, keys.indices.to_numpy(), counts)
    return totals
