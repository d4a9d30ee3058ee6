"""Packing tokenised documents into training sequences, by bounded-space online best fit.

See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001), and
Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
import os
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from bidtrail.llm.buffers import (
    BatchIterator,
    BoundedCache,
    as_bytes,
    build_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
    concat_binary_groups,
    lengths_to_row_indices,
    ranges,
)
from bidtrail.llm.frames import select_id_and_text, repartition_texts

TOKEN_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TEXT_BYTES_PER_BATCH = 2 * 2**20
_TEXT_BYTES_PER_TOKEN = 4


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns doc_id, piece (zero-based), start (token offset in the document), length, and ids as
    little-endian uint32 values. All rows are processed, including duplicates and null ids. A null
    or empty text yields one piece containing only ``eos_id``, and an empty table yields no pieces.
    ``tokenizer_file`` is in ``tokenizers`` format and is broadcast, so executors need no copy.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: BatchIterator) -> BatchIterator:
        encoder = None
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            encoder = encoder or _Encoder(Tokenizer.from_str(tokenizer_json.value))
            ids, offsets = encoder.encode(batch["text"].cast(pa.string()).fill_null(""))
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_idx = lengths_to_row_indices(piece_counts)
            piece_idx = ranges(0, piece_counts)
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": build_binary_array(
                        ids_with_eos, lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize
                    ),
                }
            )

    return repartition_texts(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def estimate_stream_count(docs: DataFrame, tokens_per_stream: int = 2**23) -> int:
    """Estimate the number of parallel packing streams from data size, regardless of cluster size.

    The token count is estimated from total text bytes plus one EOS token per document, so stream
    length is similar for a few long documents and many short ones. Returns 1 for an empty table.
    """
    estimated_tokens = F.zeroifnull(F.octet_length("text")) / _TEXT_BYTES_PER_TOKEN + 1
    total_tokens = select_id_and_text(docs).agg(F.sum(estimated_tokens)).first()[0] or 0
    return max(1, math.ceil(total_tokens / tokens_per_stream))


def pack_pieces(
    pieces: DataFrame, streams: int, capacity: int = 2048, open_bins: int = 1024
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Requires doc_id, piece and a length from 1 to ``capacity``. Input columns are preserved, except
    that existing sequence_id and offset columns are replaced. Pieces are hash-partitioned into
    streams, so very long documents don't cause skew. Order within a stream depends only on its
    rows, so task retries produce the same sequences. Ties go to the most recently used sequence.
    """
    piece_hash = F.xxhash64("doc_id", "piece", "length")
    with_stream = pieces.drop("sequence_id", "offset").select(
        F.pmod(piece_hash, F.lit(streams)).cast("int").alias("stream"),
        piece_hash.alias("turn"),
        F.struct("*").alias("row"),
    )
    sorted_pieces = with_stream.repartitionById(streams, "stream").sortWithinPartitions(
        "stream", "turn"
    )

    def pack_batches(batches: BatchIterator) -> BatchIterator:
        current_stream, bins = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            items = zip(
                batch["stream"].to_pylist(), batch["row"].field("length").to_pylist()
            )
            for row_idx, (stream, length) in enumerate(items):
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                assignments[:, row_idx] = bin_id * streams + stream, offset
            yield pa.record_batch(
                [batch["row"], *assignments], ["row", "sequence_id", "offset"]
            )

    schema = (
        StructType([sorted_pieces.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        sorted_pieces.drop("turn")
        .mapInArrow(pack_batches, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and ordered ``pieces`` for the attention mask."""
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id"))).alias(
            "pieces"
        ),
    )


class OpenBins:
    """Best-fit bin packer that keeps at most ``limit`` bins open.

    Bit ``n`` of a bitset is set when some bin has ``n`` free slots, so the best fit for an item is
    the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free_space: defaultdict[int, list[int]] = defaultdict(list)
        self._bitset = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fitting bin and return the bin id and the item's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if self._bitset >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take_fullest(0)
            bin_id, free_space = self._started, self._capacity
            self._started += 1
        if remaining := free_space - length:
            self._by_free_space[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_free_space: int) -> tuple[int, int]:
        candidate_bits = self._bitset >> min_free_space
        free_space = (
            min_free_space + (candidate_bits & -candidate_bits).bit_length() - 1
        )
        bin_id = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


class _Encoder:
    """Tokenises texts. If the tokenizer drops whitespace, each distinct word is encoded once."""

    # Per-word encoding is enabled only if it matches full-text encoding on this sample.
    _PROBE = " It's  two\twords,\n\nor 3.5\r\nlines\x0bof\x0cté \u0301xt. (x.) NO!? b;#$%&*+-/:\" "
    _DIVIDER, _WORDS_PER_CALL = "~", 512

    def __init__(self, tokenizer: Tokenizer):
        # Each task has one core, so extra threads would only add contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._divider = self._ids(self._DIVIDER)
        self._remembered = BoundedCache(self._in_bulk)
        probe = pa.array([self._PROBE])
        self._is_wordwise = len(self._divider) == 1 and self._wordwise(
            probe
        ) == self._whole(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encoded = as_bytes(
            self._wordwise(texts) if self._is_wordwise else self._whole(texts)
        )
        return encoded.data.view(TOKEN_DTYPE), encoded.bounds // TOKEN_DTYPE.itemsize

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_DTYPE)

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _wordwise(self, texts: pa.Array) -> pa.Array:
        def encode_words(words: pa.Array) -> pa.Array:
            # Splitting off trailing punctuation greatly reduces the number of distinct words.
            separated = pc.replace_substring_regex(
                words, r"([A-Za-z])([!-&(-/:;?]+)$", r"\1 \2"
            )
            return _encode_by_distinct_words(separated, self._remembered)

        return _encode_by_distinct_words(texts, encode_words)

    def _in_bulk(self, words: pa.Array) -> pa.Array:
        """Encode words in delimiter-joined batches, then split the ids on the delimiter token."""
        chunks = [pa.array([], pa.binary())]
        delimited = as_bytes(
            pc.binary_join_element_wise(words, "", f" {self._DIVIDER} ")
        )
        for start in range(0, len(words), self._WORDS_PER_CALL):
            batch = words.slice(start, self._WORDS_PER_CALL)
            byte_start, byte_end = delimited.bounds[[start, start + len(batch)]]
            ids = self._ids(delimited.data[byte_start:byte_end].tobytes().decode())
            is_delimiter = ids == self._divider[0]
            end_offsets = np.flatnonzero(is_delimiter) - np.arange(is_delimiter.sum())
            encoded = build_binary_array(
                ids[~is_delimiter], np.append(0, end_offsets) * TOKEN_DTYPE.itemsize
            )
            chunks.append(encoded if len(encoded) == len(batch) else self._whole(batch))
        return pa.concat_arrays(chunks)


def _encode_by_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once, then concatenate the word encodings for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    offsets = word_lists.offsets.to_numpy()
    words = word_lists.flatten().dictionary_encode()
    # The word lists use more memory than the texts, and only the dictionary encoding is needed now.
    del word_lists
    return concat_binary_groups(encode(words.dictionary).take(words.indices), offsets)
