"""Compute exact Jaccard similarity between documents' shingle sets, one bounded-size tile at a time.

A tile compares the block of sets on ``side`` -1 with the block on side 1, or a single block on side 0 with itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallystar.llm.batches import Batches, map_batches, slices
from tallystar.llm.shingles import count_pairwise_overlaps, build_shingle_sets


class TileMember(NamedTuple):
    """A shingle set in a tile. Pairs of members that share a value in ``earlier`` are handled elsewhere."""

    tile: int
    node: int
    doc_id: int
    copies: int
    side: int
    earlier: np.ndarray
    shingles: np.ndarray


def map_tiles(
    texts: DataFrame,
    members: DataFrame,
    width: int,
    report: Callable[[list[TileMember]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Join members to their texts, apply ``report`` to each tile and return the resulting rows."""
    column_names = StructType.fromDDL(schema).names

    def iter_members(batches: Batches) -> Iterator[TileMember]:
        for batch in slices(batches):
            columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in TileMember._fields[:-1]
            )
            yield from map(
                TileMember, *columns, build_shingle_sets(batch["text"], width)
            )

    def process_partition(batches: Batches) -> Batches:
        rows = (
            row
            for _, tile in groupby(iter_members(batches), attrgetter("tile"))
            for row in report(list(tile))
        )
        while batch_rows := list(islice(rows, 10_000)):
            yield pa.record_batch(
                dict(zip(column_names, map(np.array, zip(*batch_rows))))
            )

    tiles = (
        texts.join(members.hint("shuffle_hash"), ["doc_id", "fingerprint"])
        .dropDuplicates(["doc_id", "fingerprint", "tile", "side"])
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id", "fingerprint")
    )
    return map_batches(tiles, process_partition, schema)


def _owned_pair_similarities(tile: list[TileMember], threshold: float) -> np.ndarray:
    """Return the Jaccard similarity matrix, with 0 for pairs below ``threshold`` or not owned by this tile."""
    sizes, sides = np.array([(len(member.shingles), member.side) for member in tile]).T
    overlaps = count_pairwise_overlaps([member.shingles for member in tile])
    similarity = overlaps / (sizes[:, None] + sizes - overlaps)
    np.fill_diagonal(similarity, 0)
    is_owned = (sides[:, None] == -sides) & (
        count_pairwise_overlaps([member.earlier for member in tile]) == 0
    )
    return np.where(is_owned & (similarity >= threshold), similarity, 0)


def linked_pairs(tile: list[TileMember], threshold: float) -> Iterator[tuple]:
    """Yield both document ids and the similarity of each owned pair that meets ``threshold``."""
    similarity = _owned_pair_similarities(tile, threshold)
    for left, right in zip(*np.nonzero(np.triu(similarity))):
        yield tile[left].doc_id, tile[right].doc_id, similarity[left, right]


def linked_members(tile: list[TileMember], threshold: float) -> Iterator[tuple]:
    """Find the connected components within a tile and yield one row per linked member.

    Each row has the member's node and id, the lowest id in its component and its number of linked documents.
    """
    adjacency = _owned_pair_similarities(tile, threshold) > 0
    labels = np.arange(len(tile))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels[new_labels]
    degrees = adjacency @ np.array([member.copies for member in tile])
    for index in np.flatnonzero(degrees):
        yield tile[index].node, tile[index].doc_id, tile[labels[index]].doc_id, degrees[
            index
        ]


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap / (len(left) + len(right) - overlap)


def core_members(
    tile: list[TileMember], threshold: float, all_linked: bool
) -> Iterator[tuple]:
    """Yield the nodes on side 1 that are close to the consensus: the shingles in a majority of sets on side -1.

    With ``all_linked``, a set must be within half the allowed distance of the consensus. Jaccard distance is
    a metric, so all such sets are linked to each other. Otherwise, a set only needs to be linked to the
    side -1 set most similar to the consensus, which is enough to put them all in one connected component.
    """
    samples = [member.shingles for member in tile if member.side < 0]
    shingles, counts = np.unique(np.concatenate(samples), return_counts=True)
    consensus = shingles[2 * counts > len(samples)]
    if all_linked:
        centre, min_similarity = consensus, (1 + threshold) / 2
    else:
        centre, min_similarity = (
            max(samples, key=lambda sample: _jaccard(sample, consensus)),
            threshold,
        )
    return (
        (member.node,)
        for member in tile
        if member.side > 0 and _jaccard(member.shingles, centre) >= min_similarity
    )
