"""Moving batches of texts and numbers between Arrow and NumPy inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """One list for each pair of neighbouring bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_batch_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch that weigh less than `limit` without their last row."""
    parts = lengths_to_offsets(weights)[:-1] // limit
    for first, stop in pairwise(
        [*np.flatnonzero(np.diff(parts, prepend=-1)), len(batch)]
    ):
        yield batch.slice(first, stop - first)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about so much in their column `text`, to bound memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from split_batch_by_weight(batch, sizes + 1, text_bytes)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points end to end, each text between two spaces, and the texts' bounds."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets([len(text) for text in padded])


@cache
def folding_table(digits: bool) -> np.ndarray:
    """By code point: the lower case of a letter, and perhaps of a digit; zero for all else."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = table.copy().view("<U1")
    for point in np.flatnonzero(np.char.isupper(characters)):
        table[point] = ord(chr(point).lower()[0])
    return table * (np.char.isalnum if digits else np.char.isalpha)(characters)
