"""Vectorized Arrow batch utilities for Spark tasks that avoid creating a Python object per word."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed per slice. Intermediate arrays are tens of times larger than the input.
MAX_SLICE_BYTES = 2 << 20


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to ``PYTHONPATH`` so that local Python workers can import it."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this package importable on local workers."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_slices(values: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of ``values``, each at most ``max_bytes`` excluding its first value."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(values)]))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into smaller ones by the byte size of ``column``, using :func:`iter_slices`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column])
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a data buffer and byte offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the ``values`` between each pair of consecutive offsets into a single value."""
    data, byte_offsets = flatten_bytes(values)
    return unflatten_bytes(data, byte_offsets[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


class PieceCache:
    """Cache of encoded text pieces, limited to approximately ``capacity`` bytes.

    When full, it evicts the newest quarter of its contents, because frequent pieces tend to be cached first.
    """

    _ENTRY_BYTES = 130

    def __init__(
        self, encode: Callable[[list], Sequence[bytes]], capacity: int = 80 << 20
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str | bytes, bytes] = {}
        self._size = 0

    def encode_runs(self, pieces: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
        """Encode ``pieces`` and concatenate the encodings between each pair of consecutive offsets."""
        if self._size > self._capacity:
            while self._size > 0.75 * self._capacity:
                piece, encoding = self._known.popitem()
                self._size -= len(piece) + len(encoding) + self._ENTRY_BYTES
        dict_array = pieces.dictionary_encode()
        unique_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encodings = np.fromiter(
            map(self._known.get, unique_pieces), object, len(unique_pieces)
        )
        is_miss = np.equal(encodings, None)
        if misses := unique_pieces[is_miss].tolist():
            encodings[is_miss] = new_encodings = np.fromiter(
                self._encode(misses), object, len(misses)
            )
            self._known.update(zip(misses, new_encodings))
            self._size += (
                sum(map(len, misses))
                + sum(map(len, new_encodings))
                + len(misses) * self._ENTRY_BYTES
            )
        return concat_by_offsets(
            pa.array(encodings, pa.binary()).take(dict_array.indices), offsets
        )
