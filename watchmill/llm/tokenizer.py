"""Tokenize text inside Spark tasks using a `tokenizers` library file.

Byte-level BPE never merges whitespace or punctuation with the preceding word. Texts are therefore
split at these boundaries, each distinct piece is encoded once, and Arrow reassembles the token IDs.
This matches the library's output and is several times faster. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from watchmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    split_batches_by_text_size,
)
from watchmill.llm.cluster import Batches, map_batches, repartition_small_input
from watchmill.llm.text import select_id_and_text

ID_TYPE = np.dtype("<u4")

_MAX_TEXT_BATCH_BYTES = 2 << 20
# Piece cache capacity. A full cache uses about 12 MB per worker.
_REMEMBERED_PIECES = 280_000
_MAX_CACHED_PIECE_LENGTH = 40
_PIECE_BATCH_SIZE = 256


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SEPARATORS = _build_byte_mask(b" \n")
_PUNCTUATION = _build_byte_mask(string.punctuation.encode())
_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
# First and penultimate UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_FIRST_BYTE = _build_byte_mask(b"\xc2\xe1\xe2\xe3")
_UNICODE_SPACE_PENULTIMATE_BYTE = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")


class Vocabulary:
    """A tokenizer definition, read once from a local file and broadcast to the executors.

    With `special_as_text`, special tokens that appear in the input are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str, special_as_text: bool = True
    ) -> None:
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._special_as_text = special_as_text

    def encoder(self) -> Encoder:
        """Return the worker's cached encoder, for use inside a task."""
        return _get_encoder(self._definition.value, self._special_as_text)

    def encode_batches(
        self, batches: Batches, end_id: int | None = None
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield small batches with their flattened token IDs and per-text offsets, inside a task."""
        encoder = self.encoder()
        for batch in split_batches_by_text_size(batches, _MAX_TEXT_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield batch, ids, offsets

    def encode(self, docs: DataFrame, end_id: int | None = None) -> DataFrame:
        """Return doc_id and token `ids` for each row, appending `end_id` if provided."""

        def encode_partition(batches: Batches) -> Batches:
            for batch, ids, offsets in self.encode_batches(batches, end_id):
                id_lists = to_list_array(ids.astype(np.int32), offsets)
                yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})

        return map_batches(
            repartition_small_input(select_id_and_text(docs)),
            encode_partition,
            "doc_id long, ids array<int>",
        )

    def lengths(self, docs: DataFrame, end_id: int | None = None) -> DataFrame:
        """Return doc_id and `n_tokens`, the number of IDs that `encode` produces, for each row."""

        def count_tokens(batches: Batches) -> Batches:
            for batch, _, offsets in self.encode_batches(batches, end_id):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}
                )

        return map_batches(
            repartition_small_input(select_id_and_text(docs)),
            count_tokens,
            "doc_id long, n_tokens long",
        )


class Encoder:
    """A loaded tokenizer with a bounded cache of token IDs per piece."""

    def __init__(self, definition: str, special_as_text: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._token_bytes = _token_bytes(json.loads(definition))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = "|".join(
            re.escape(token.content) for token in added_tokens
        )
        # Cache in Arrow arrays: Python objects would use several times the memory and fragment the heap.
        self._known_pieces = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the offsets that delimit each text."""
        texts = texts.fill_null("").cast(pa.large_string())
        if self._token_bytes is None or self._hold_added_token(texts):
            return self._encode_whole(texts.to_pylist(), is_pretokenized=False)
        pieces, piece_offsets = _pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        data, offsets = _get_bytes_and_offsets(
            self._ids_of_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return data.view(ID_TYPE), offsets[piece_offsets] // ID_TYPE.itemsize

    def _hold_added_token(self, texts: pa.Array) -> bool:
        """Check for added tokens, which the library matches first and pre-tokenization could split."""
        pattern = self._added_tokens
        return bool(pattern) and pc.match_substring_regex(texts, pattern).true_count > 0

    def _encode_whole(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        options = {"is_pretokenized": is_pretokenized, "add_special_tokens": False}
        id_lists = [
            self._tokenizer.encode_batch_fast([item], **options)[0].ids
            for item in inputs
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            list(map(len, id_lists))
        )

    def _ids_of_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return token IDs as bytes for each of the distinct `pieces`, encoding any cache misses."""
        # This argument order makes Arrow build its hash table on the smaller side.
        piece_indices = (
            pc.index_in(self._known_pieces, pieces).fill_null(len(pieces)).to_numpy()
        )
        cache_indices = np.full(len(pieces) + 1, -1)
        cache_indices[piece_indices] = np.arange(len(piece_indices))
        is_miss = cache_indices[:-1] < 0
        cached_ids = self._known_ids.take(pa.array(cache_indices[:-1], mask=is_miss))
        return pc.replace_with_mask(
            cached_ids, is_miss, self._learn(pieces.filter(is_miss))
        )

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces with the library, cache the short ones, and return token IDs as bytes."""
        piece_list = pieces.to_numpy(zero_copy_only=False).tolist()
        chunks = [
            piece_list[i : i + _PIECE_BATCH_SIZE]
            for i in range(0, len(piece_list), _PIECE_BATCH_SIZE)
        ]
        ids, _ = self._encode_whole(chunks, is_pretokenized=True)
        _, text_offsets = _get_bytes_and_offsets(pieces)
        id_byte_offsets = (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), text_offsets)
            * ID_TYPE.itemsize
        )
        buffers = [None, pa.py_buffer(id_byte_offsets), pa.py_buffer(ids)]
        encoded = pa.Array.from_buffers(pa.large_binary(), len(pieces), buffers)
        # The cache never evicts, because frequent pieces tend to appear early.
        if (free_slots := _REMEMBERED_PIECES - len(self._known_pieces)) > 0:
            indices_to_cache = np.flatnonzero(
                np.diff(text_offsets) <= _MAX_CACHED_PIECE_LENGTH
            )[:free_slots]
            self._known_pieces = pa.concat_arrays(
                [self._known_pieces, pieces.take(indices_to_cache)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, encoded.take(indices_to_cache)]
            )
        return encoded


@lru_cache(maxsize=1)
def _get_encoder(definition: str, special_as_text: bool) -> Encoder:
    """Return the encoder shared by a worker's tasks, single-threaded by default as it has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, special_as_text)


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by ID, or None if the model is not plain byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_bpe = (
        definition.get("normalizer") is None
        and (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based value offsets of a large_string or large_binary array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where the bytes alone guarantee a token boundary; return pieces and per-text offsets."""
    data, offsets = _get_bytes_and_offsets(texts)
    candidates = np.flatnonzero((_SEPARATORS | _PUNCTUATION).take(data[2:-1])) + 2
    after_visible = (
        data[candidates - 1] > ord(" ")
    ) & ~_UNICODE_SPACE_PENULTIMATE_BYTE[data[candidates - 2]]
    ends_word = np.where(
        _SEPARATORS[data[candidates]],
        after_visible,
        _ALPHANUMERIC[data[candidates - 1]],
    )
    line_starts = candidates[after_visible & (data[candidates] == ord("\n"))] + 1
    is_visible = (data[line_starts] > ord(" ")) & ~_UNICODE_SPACE_FIRST_BYTE[
        data[line_starts]
    ]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[ends_word]] = is_boundary[line_starts[is_visible]] = (
        is_boundary[offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)
