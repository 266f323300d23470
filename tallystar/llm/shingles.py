"""Build hashed word shingle sets from text, and compute their MinHash sketches and exact overlaps."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallystar.llm.batches import lengths_to_offsets, split_words

# Number of MinHash functions per sketch. Each contributes one bit to every 64-bit signature word.
SKETCH_SIZE = 64
SIGNATURE_WORDS = 8

_MATRIX_CELLS = 4 << 20


def _generate_odd_hashes(salt: str, count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(f"{salt} {index}".encode()) | 1 for index in range(count)],
        np.uint64,
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words, including an empty one, produces a single shingle.
    """
    words, offsets = split_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(offsets[1:], width), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position, multiplier in enumerate(_generate_odd_hashes("place", width)):
        hashes += padded[position : position + len(hashes)]
        hashes *= multiplier
        hashes ^= hashes >> np.uint64(32)
    sets = []
    for start, word_count in zip(
        offsets[:-1] + width * np.arange(len(texts)), np.diff(offsets)
    ):
        sorted_hashes = np.sort(hashes[start : start + max(word_count - width + 1, 1)])
        sets.append(
            sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
        )
    return sets


def sketches(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's MinHash tokens and its signature, where word ``k`` packs bit ``k`` of every token.

    The probability that two sets have the same token at a given position equals their Jaccard similarity.
    """
    shingles = np.concatenate(sets)
    starts = lengths_to_offsets(list(map(len, sets)))[:-1]
    min_hashes = [
        np.minimum.reduceat(shingles * coeff, starts)
        for coeff in _generate_odd_hashes("order", SKETCH_SIZE)
    ]
    tokens = np.stack(min_hashes, axis=1).astype(np.int32)
    bit_planes = [
        np.packbits(tokens >> bit & 1, axis=1).view(np.int64)
        for bit in range(SIGNATURE_WORDS)
    ]
    return tokens, np.hstack(bit_planes)


def count_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)))
    block_width = max(_MATRIX_CELLS // len(sets), 1)
    for block_start in range(0, columns.max(initial=-1) + 1, block_width):
        low, high = np.searchsorted(columns, [block_start, block_start + block_width])
        incidence = np.zeros(
            (len(sets), columns[high - 1] + 1 - block_start), np.float32
        )
        incidence[set_ids[low:high], columns[low:high] - block_start] = 1
        counts += incidence @ incidence.T
    return counts
