"""SentencePiece encoding and decoding, using a backtracking BPE tokenizer.

See Kudo and Richardson, "SentencePiece" (2018), and Berglund and van der Merwe, "Formalizing BPE
Tokenization" (2023). A token sequence is a valid BPE encoding if and only if every adjacent pair
re-encodes to the same two tokens. The encoder therefore picks the longest piece compatible with the
previous token, and backtracks if there is none. Only one valid sequence can end at any position, so
failed positions are never retried and encoding runs in linear time.

The ``sentencepiece`` package is only used to load the model file. Executors need neither.
"""

import codecs
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from math import inf
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from bidtrail.llm.buffers import (
    BatchIterator,
    BoundedCache,
    as_bytes,
    build_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
    concat_binary_groups,
    slice_by_lengths,
)
from bidtrail.llm.frames import repartition_texts

# The model file's symbol for a space. It is also treated as a space in input text.
SPACE_MARK = "▁"
_ID_DTYPE = np.dtype("<i4")
_TEXT_BYTES_AT_ONCE = 2 * 2**20
_IDS_AT_ONCE = 2**19
_PAIR_CACHE_SIZE = 2**17
# Models that normalize text or lack byte fallback encode this string differently from plain BPE.
_PROBE = "  Two  spaces,\ta ﬁne Ａ é \U0010fffd\r\n12 unbelievably "


class Vocabulary(NamedTuple):
    """A model's mergeable pieces with their ids and scores, and the surface form of each id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a BPE model that adds a leading space, applies no other normalization, and uses byte
    fallback for unknown characters. Raise ValueError for any other model."""
    model = SentencePieceProcessor(model_file=model_file)
    ids, scores, byte_ids, surfaces = vocabulary = Vocabulary(
        {}, {}, [model.unk_id()] * 256, []
    )
    for token_id in range(model.vocab_size()):
        piece = model.id_to_piece(token_id).replace(SPACE_MARK, " ")
        if model.is_byte(token_id):
            surfaces.append(bytes.fromhex(piece.removeprefix("<0x").removesuffix(">")))
            byte_ids[ord(surfaces[-1])] = token_id
        elif model.is_control(token_id) or model.is_unknown(token_id):
            surfaces.append(model.decode([token_id]).encode())
        else:
            surfaces.append(piece.encode())
            ids[piece], scores[piece] = token_id, model.get_score(token_id)
    # User-defined symbols are never merged and always have a score of 0.
    probes = [_PROBE, *(f"a{piece}a" for piece, score in scores.items() if score == 0)]
    if Encoder(vocabulary).encode(pa.array(probes)).to_pylist() != model.encode(probes):
        raise ValueError(
            f"{model_file} is not a BPE model with byte pieces and no normalisation"
        )
    return vocabulary


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's doc_id and the token ``ids`` of its full text, without BOS or EOS tokens.

    Null or empty text produces no ids. All rows are encoded, even duplicates and rows with a null
    doc_id. Empty input returns no rows. Merges with equal scores are applied leftmost first.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode(batches: BatchIterator) -> BatchIterator:
        encoder = None
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_AT_ONCE):
            encoder = encoder or Encoder(Vocabulary(*broadcast_vocab.value))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )

    sanitized = repartition_texts(docs).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    return sanitized.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's doc_id, token ``ids`` and decoded ``text``.

    Control ids, nulls and out-of-vocabulary ids are skipped, and a null list decodes to an empty
    string. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def decode(batches: BatchIterator) -> BatchIterator:
        decoder = Decoder(Vocabulary(*broadcast_vocab.value))
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in slice_by_lengths(lengths, _IDS_AT_ONCE):
                yield batch[row_slice].append_column(
                    "text", decoder.decode(batch["ids"][row_slice])
                )

    typed_ids = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return typed_ids.mapInArrow(decode, "doc_id long, ids array<int>, text string")


class Encoder:
    """BPE encoder. A token can't span a byte pair that appears in no piece, so texts are split
    into segments at those pairs and the encoding of each distinct segment is cached."""

    def __init__(self, vocabulary: Vocabulary):
        self._ids, self._scores, self._byte_ids, _ = vocabulary
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._shorter = {piece: next(self._prefixes(piece), "") for piece in self._ids}

        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for byte_pair in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            self._joinable[byte_pair] = True
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)
        self._remembered = BoundedCache(self._encode_segments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(unescaped, ""), "", pc.binary_join_element_wise(" ", unescaped, "")
        )
        data, text_offsets, *_ = as_bytes(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        ids = as_bytes(self._remembered(build_binary_array(data, segment_offsets)))
        list_offsets = (
            ids.bounds[np.searchsorted(segment_offsets, text_offsets)]
            // _ID_DTYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), ids.data.view(_ID_DTYPE)
        )

    def tokens(self, segment: str) -> list[str]:
        """Tokenize a segment. Each out-of-vocabulary character becomes its own token."""
        longest_match = [*segment, ""]
        # Matches are ordered by end position, so the last match for each start is the longest.
        for last_index, piece in self._automaton.iter(segment):
            longest_match[last_index + 1 - len(piece)] = piece
        failed_bitmap = bytearray(len(segment) // 8 + 1)
        stack, pos, token = [""], 0, longest_match[0]
        while pos < len(segment):
            end = pos + len(token)
            if not token:
                failed_bitmap[pos >> 3] |= 1 << (pos & 7)
                token = stack.pop()
                pos -= len(token)
            elif not failed_bitmap[end >> 3] >> (end & 7) & 1 and self._compatible(
                stack[-1], token
            ):
                stack.append(token)
                pos, token = end, longest_match[end]
            else:
                token = self._shorter.get(token, "")
        return stack[1:]

    def _prefixes(self, piece: str) -> Iterator[str]:
        """Return the tokens that are proper prefixes of ``piece``, longest first."""
        prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
        return (
            prefix for prefix in prefixes if prefix in self._ids or len(prefix) == 1
        )

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` yields the same tokens. ``left`` may be empty."""
        parts = [*left, *right]
        get_score = self._scores.get
        merge_scores = [get_score(a + b, -inf) for a, b in pairwise(parts)]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            pos = merge_scores.index(best_score)
            parts[pos] += parts.pop(pos + 1)
            del merge_scores[pos]
            if pos:
                merge_scores[pos - 1] = get_score(parts[pos - 1] + parts[pos], -inf)
            if pos < len(merge_scores):
                merge_scores[pos] = get_score(parts[pos] + parts[pos + 1], -inf)
        return parts == ([left, right] if left else [right])

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for segment in segments.cast(pa.string()).to_pylist():
            for token in self.tokens(segment):
                if token in self._ids:
                    ids.append(self._ids[token])
                else:
                    ids += (self._byte_ids[byte] for byte in token.encode())
            offsets.append(len(ids))
        return build_binary_array(
            np.array(ids, _ID_DTYPE), np.array(offsets) * _ID_DTYPE.itemsize
        )


class Decoder:
    """Concatenates token surface forms, stripping the leading space added during encoding."""

    def __init__(self, vocabulary: Vocabulary):
        surfaces = vocabulary.surfaces
        piece_ids = set(vocabulary.ids.values())
        leading_surfaces = (
            text.removeprefix(b" ") if token_id in piece_ids else text
            for token_id, text in enumerate(surfaces)
        )
        self._surfaces = pa.array(chain(surfaces, leading_surfaces), pa.binary())
        self._is_shown = np.array([*map(bool, surfaces), False])
        self._size = len(surfaces)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().clip(-1, self._size)
        has_surface = self._is_shown[ids]
        offsets = lengths_to_offsets(has_surface)[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        ids = ids[has_surface]
        ids[offsets[:-1][np.diff(offsets) > 0]] += self._size
        texts = concat_binary_groups(self._surfaces.take(ids), offsets)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            codecs.register_error("each_byte", lambda error: ("�", error.start + 1))
            return pa.array(
                [text.decode(errors="each_byte") for text in texts.to_pylist()]
            )
