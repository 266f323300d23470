"""Jaccard similarity self-join on word shingles using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018):

1. Identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. Each run starts with all sets in one bucket. A bucket samples a few MinHash positions and assigns its sets
   to child buckets by their tokens at those positions. Similar sets share tokens and stay together.
3. Splitting stops when a bucket is small, or when its sets are too similar for a split to save comparisons.
4. The target recall determines the number of independent runs. Spark processes all runs together.
5. Leaf buckets are compared by brute force: first by signature, then exactly on the full text.
   Large buckets are partitioned into tiles of two blocks, so no task holds more than two blocks.

A pair of sets may share many buckets, but is compared only in the first. Pairs therefore need
no deduplication, and :func:`assign_similarity_classes` never shuffles pairs.

A very large group of near duplicates would still take quadratic time, so its sets are first compared with
the group's consensus. Those close to it form a *core*, whose links are known without pairwise comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallystar.llm.batches import Batches, map_batches, slices
from tallystar.llm.documents import drop_null_doc_ids, only, sanitized_text
from tallystar.llm.shingles import (
    SIGNATURE_WORDS,
    SKETCH_SIZE,
    build_shingle_sets,
    sketches,
)
from tallystar.llm.tiles import core_members, linked_members, linked_pairs, map_tiles
from tallystar.operators.graph import components
from tallystar.operators.keys import union_all, with_group_totals
from tallystar.sources.storage import materialize, materialize_and_count

# Split a bucket only if the expected fraction of comparisons remaining is below this threshold.
_SPLIT_COST_THRESHOLD = 0.8

# Beyond this many runs, adding a branch per split is the cheaper way to increase recall.
_MAX_RUNS = 10

# Number of sets sampled from an oversized group to compute its consensus.
_CONSENSUS_SAMPLE_SIZE = 9


def _binomial_pmf(n: int, p: float) -> np.ndarray:
    return np.array([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])


@dataclass(frozen=True)
class ChosenPath:
    """Configuration for linking texts whose ``width``-word shingles have Jaccard similarity >= ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar pairs with
    higher probability. There are no false positives. ``block_sets`` and ``block_shingles`` set the size of a small
    bucket, which bounds task memory. Core detection runs on buckets with more than ``huge_blocks`` blocks.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    block_sets: int = 500
    block_shingles: int = 1_000_000
    huge_blocks: int = 16

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.width > 0):
            raise ValueError(f"threshold, recall or width out of range: {self}")

    def _reaches_recall(self, branches: int, runs: int) -> bool:
        """Return whether splitting to any depth uses at most half of the false-negative budget.

        The paths shared by two sets form a branching process in which a branch survives if their sketches
        match at the sampled position. A pair is missed if the process goes extinct in every run.
        """
        match_prob = np.linspace(0, 1, SKETCH_SIZE + 1)
        extinction_prob = np.zeros_like(match_prob)
        for _ in range(1000):
            extinction_prob = (
                1 - match_prob + match_prob * extinction_prob
            ) ** branches
        return (
            _binomial_pmf(SKETCH_SIZE, self.threshold) @ extinction_prob**runs
            <= (1 - self.recall) / 2
        )

    @cached_property
    def branches(self) -> int:
        """Minimum number of sketch positions per split to reach the target recall within ``_MAX_RUNS`` runs."""
        for branches in range(1, SKETCH_SIZE):
            if self._reaches_recall(branches, _MAX_RUNS):
                return branches
        raise ValueError(
            f"sketches of {SKETCH_SIZE} tokens cannot reach this recall: {self}"
        )

    @cached_property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall."""
        return next(
            runs for runs in count(1) if self._reaches_recall(self.branches, runs)
        )

    @cached_property
    def max_distance(self) -> int:
        """Signature Hamming distance cutoff, which uses at most the other half of the false-negative budget."""
        token_distance_pmf = (1 - self.threshold) * _binomial_pmf(SIGNATURE_WORDS, 0.5)
        token_distance_pmf[0] += self.threshold
        distance_pmf = np.polynomial.polynomial.polypow(
            token_distance_pmf, SKETCH_SIZE, None
        )
        return int(np.searchsorted(np.cumsum(distance_pmf), (1 + self.recall) / 2))


def _fingerprint_texts(docs: DataFrame) -> DataFrame:
    """Select non-null IDs and sanitized text, with a ``fingerprint`` to distinguish rows that share an ID."""
    return drop_null_doc_ids(docs).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("fingerprint"),
        sanitized_text(),
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, config: ChosenPath
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set ``digest``, and one ``node`` per distinct set with its sketch and first document."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slices(batches):
            shingle_sets = build_shingle_sets(batch["text"], config.width)
            tokens, signatures = sketches(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": batch["fingerprint"],
                    "digest": list(map(xxh3_128_digest, shingle_sets)),
                    "size": list(map(len, shingle_sets)),
                    "tokens": list(tokens),
                    "signature": list(signatures),
                }
            )

    schema = "doc_id long, fingerprint long, digest binary, size long, tokens array<int>, signature array<long>"
    doc_sketches = materialize(
        map_batches(_fingerprint_texts(docs), sketch_batches, schema), "sketches"
    )
    shingle_sets = doc_sketches.groupBy("digest").agg(
        F.min(struct("*")).alias("first"), F.count("*").alias("copies")
    )
    shingle_sets = shingle_sets.select(
        monotonically_increasing_id().alias("node"), "first.*", "copies"
    )
    return doc_sketches.select("doc_id", "digest"), materialize(shingle_sets, "sets")


def _split_buckets(buckets: DataFrame, config: ChosenPath) -> DataFrame:
    """Assign each set to child buckets. Seeding by ``path`` makes all sets in a bucket sample the same positions."""
    seeds = (xxhash64("path", lit(branch)) for branch in range(config.branches))
    paths = (
        xxhash64(seed, col("tokens")[pmod(seed, lit(SKETCH_SIZE))]) for seed in seeds
    )
    return buckets.withColumn("path", explode(array(*paths)))


def _aggregate_by_bucket(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate by ``path`` in a way that lets Spark split skewed buckets when the result is joined back."""
    return (
        df.groupBy(col("path").alias("key"))
        .agg(*map(expr, ("min(path) AS path", *agg_exprs)))
        .drop("key")
    )


def _block_count_sql(config: ChosenPath) -> str:
    """Return a SQL expression for a bucket's block count, based on its ``members`` and ``shingles`` counts."""
    return f"int(least(members, ceil(greatest(members / {config.block_sets}, shingles / {config.block_shingles}))))"


def _build_leaf_buckets(shingle_sets: DataFrame, config: ChosenPath) -> DataFrame:
    """Split buckets iteratively and return ``node``, ``path`` and the ``blocks`` count for each leaf bucket member."""
    # Two sets match on a signature bit with probability (1 + similarity) / 2, so the mean squared bias of the
    # bits estimates the mean pairwise similarity within a bucket.
    squared_biases = (
        f"pow(2 * avg(getbit(bits, {bit})) - 1, 2)" for bit in range(SKETCH_SIZE)
    )
    should_split = f"({' + '.join(squared_biases)}) / {SKETCH_SIZE} * {config.branches} < {_SPLIT_COST_THRESHOLD} AS splits"
    is_large = f"members > {config.block_sets}"

    root_paths = f"explode(sequence(1L, {config.runs}L)) AS path"
    # Most sets land in singleton buckets after the first split, so drop the tokens and rejoin them only where needed.
    members = _split_buckets(
        shingle_sets.selectExpr(
            "node", "size", "signature[0] AS bits", "tokens", root_paths
        ),
        config,
    ).drop("tokens")
    leaves = []
    for depth in count():
        bucket_sizes = _aggregate_by_bucket(
            members, "count(*) AS members", "sum(size) AS shingles"
        ).filter("members > 1")
        buckets, n_large_rows = materialize_and_count(
            members.join(bucket_sizes, "path"), "buckets", is_large
        )
        if n_large_rows:
            buckets_to_split = _aggregate_by_bucket(
                buckets.filter(is_large), should_split
            ).filter("splits")
            buckets_to_split, n_to_split = materialize_and_count(
                buckets_to_split, "splitting"
            )
        if not (n_large_rows and n_to_split):
            leaves.append(buckets)
            break
        leaves.append(buckets.join(buckets_to_split, "path", "left_anti"))
        members = (
            buckets.filter(is_large)
            .join(buckets_to_split, "path", "left_semi")
            .drop("members", "shingles")
        )
        if depth == 0:
            members = materialize(
                members.join(shingle_sets.select("node", "tokens"), "node"), "crowded"
            )
        members = _split_buckets(members, config)
    return union_all(
        df.selectExpr("node", "path", f"{_block_count_sql(config)} AS blocks")
        for df in leaves
    )


def _assign_blocks(buckets: DataFrame, cores: DataFrame | None) -> DataFrame:
    """Assign each set a block (``own``) per bucket, to be compared with that bucket's first ``rivals`` blocks.

    A bucket's largest core gets dedicated blocks, which are numbered last and compared only with the other blocks.
    """
    if cores is None:
        return buckets.selectExpr(
            "*",
            "pmod(hash(node), blocks) AS own",
            "blocks AS rivals",
            "bigint(NULL) AS core",
        )
    members = buckets.join(cores.select("node", "core"), "node", "left")
    largest_cores = _aggregate_by_bucket(
        members.groupBy("path", "core").count(),
        "max(struct(count, core)) FILTER (WHERE core IS NOT NULL) AS largest",
        "sum(count) AS members",
    )
    return members.join(largest_cores, "path").selectExpr(
        "*",
        "int(ceil(blocks * zeroifnull(largest.count) / members)) AS core_blocks",
        "int(ceil(blocks * (members - zeroifnull(largest.count)) / members)) AS loose_blocks",
        "if(core = largest.core, loose_blocks + pmod(hash(node), core_blocks), pmod(hash(node), loose_blocks)) AS own",
        "if(core = largest.core, loose_blocks, loose_blocks + core_blocks) AS rivals",
    )


def _assign_tiles(
    shingle_sets: DataFrame, blocks: DataFrame, config: ChosenPath
) -> DataFrame:
    """Return the sets to compare in each tile.

    A set is assigned only to tiles responsible for one of its candidate pairs (pairs with close signatures).
    The ``earlier`` column lists its core and preceding buckets, so pairs already covered there are skipped.
    """
    sorted_buckets = sort_array(collect_set(struct("path", "own", "rivals"))).alias(
        "buckets"
    )
    members = (
        blocks.filter("rivals > 0")
        .groupBy("node")
        .agg(sorted_buckets, collect_set("core").alias("cores"))
        .join(
            shingle_sets.select("node", "doc_id", "fingerprint", "copies", "signature"),
            "node",
        )
        .selectExpr("*", "posexplode(buckets) AS (place, bucket)")
        .selectExpr(
            "*", "bucket.own", "explode(sequence(0, bucket.rivals - 1)) AS other"
        )
        .selectExpr(
            "xxhash64(bucket.path, least(own, other), greatest(own, other)) AS tile",
            "int(sign(own - other)) AS side",
            "concat(cores, slice(buckets.path, 1, place)) AS earlier",
            *("node", "doc_id", "fingerprint", "copies", "signature"),
        )
    )
    members = materialize(members, "tile-members")
    hamming_distance = " + ".join(
        f"bit_count(a.signature[{word}] ^ b.signature[{word}])"
        for word in range(SIGNATURE_WORDS)
    )
    is_candidate = expr(
        "a.tile = b.tile AND a.side = -b.side AND a.node <> b.node"
        f" AND {hamming_distance} <= {config.max_distance} AND NOT arrays_overlap(a.earlier, b.earlier)"
    )
    return (
        members.alias("a")
        .join(members.alias("b"), is_candidate, "left_semi")
        .drop("signature")
    )


def _find_cores(
    docs: DataFrame,
    shingle_sets: DataFrame,
    oversized_buckets: DataFrame,
    config: ChosenPath,
    all_linked: bool,
) -> DataFrame:
    """Return the sets in oversized buckets that are close to their group's consensus, with the group ID as ``core``.

    Buckets are grouped by their representative: the member that appears in the most oversized buckets.
    """
    bucket_counts = with_group_totals(
        oversized_buckets, ["node"], F.count("*").alias("standing")
    )
    labeled_buckets = oversized_buckets.join(
        _aggregate_by_bucket(bucket_counts, "max(struct(standing, node)) AS foremost"),
        "path",
    )
    set_metadata = shingle_sets.select(
        "node", "doc_id", "fingerprint", "copies", "size"
    )
    grouped_sets = labeled_buckets.groupBy("node").agg(
        F.max("foremost")["node"].alias("core"), F.count("*").alias("standing")
    )
    grouped_sets = materialize(grouped_sets.join(set_metadata, "node"), "groups")

    sample_nodes = array(
        *(
            max_by("node", struct("standing", F.hash("node", lit(seed))))
            for seed in range(_CONSENSUS_SAMPLE_SIZE)
        )
    )
    size_aggs = F.count("*").alias("members"), F.sum("size").alias("shingles")
    tiled_sets = with_group_totals(
        grouped_sets, ["core"], sample_nodes.alias("voters"), *size_aggs
    ).selectExpr(
        "*", f"xxhash64(core, pmod(hash(node), {_block_count_sql(config)})) AS tile"
    )
    consensus_samples = (
        tiled_sets.select("tile", explode("voters").alias("node"))
        .distinct()
        .join(set_metadata, "node")
    )
    members = union_all(
        df.selectExpr(
            *set_metadata.columns,
            "tile",
            f"{side} AS side",
            "CAST(array() AS array<bigint>) AS earlier",
        )
        for df, side in ((consensus_samples, -1), (tiled_sets, 1))
    )
    tile_func = partial(core_members, threshold=config.threshold, all_linked=all_linked)
    return materialize(
        grouped_sets.join(
            map_tiles(
                _fingerprint_texts(docs), members, config.width, tile_func, "node long"
            ),
            "node",
        ),
        "cores",
    )


def _compute_similarity_classes(
    docs: DataFrame, config: ChosenPath, count_links: bool
) -> DataFrame:
    """Implement :func:`assign_similarity_classes`. ``count_links=False`` omits ``n_links`` and allows larger cores."""
    doc_digests, shingle_sets = _deduplicate_shingle_sets(docs, config)
    buckets = _build_leaf_buckets(shingle_sets, config)
    cores = None
    link_dfs = []
    oversized_buckets = buckets.filter(col("blocks") > config.huge_blocks)
    if not oversized_buckets.isEmpty():
        cores = _find_cores(
            docs, shingle_sets, oversized_buckets, config, all_linked=count_links
        )
        core_totals = with_group_totals(
            cores,
            ["core"],
            F.min("doc_id").alias("reached"),
            F.sum("copies").alias("documents"),
        )
        link_dfs.append(
            core_totals.selectExpr(
                "node", "doc_id", "reached", "documents - copies AS links"
            )
        )
    members = _assign_tiles(shingle_sets, _assign_blocks(buckets, cores), config)
    tile_func = partial(linked_members, threshold=config.threshold)
    schema = "node long, doc_id long, reached long, links long"
    link_dfs.append(
        map_tiles(_fingerprint_texts(docs), members, config.width, tile_func, schema)
    )
    links = materialize(union_all(link_dfs), "links")
    roots = components(links.select("doc_id", "reached")).withColumnRenamed(
        "node", "doc_id"
    )
    classes = (
        shingle_sets.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(roots, "doc_id", "left")
        .selectExpr(
            "digest",
            "nvl(root, doc_id) AS class_id",
            "zeroifnull(links) + copies - 1 AS n_links",
        )
    )
    return doc_digests.join(
        classes if count_links else classes.drop("n_links"), "digest"
    ).drop("digest")


def find_similar_pairs(
    docs: DataFrame, config: ChosenPath = ChosenPath()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct shingle sets, and a mapping from each document to its set.

    A set is represented by its lowest ``doc_id``. The first DataFrame has ``doc_a``, ``doc_b`` and ``jaccard``;
    the second has ``doc_id`` and ``representative``. A group of ``n`` near duplicates produces up to
    ``n * (n - 1) / 2`` pairs, so prefer :func:`assign_similarity_classes`, which also documents the edge cases.
    """
    doc_digests, shingle_sets = _deduplicate_shingle_sets(docs, config)
    members = _assign_tiles(
        shingle_sets,
        _assign_blocks(_build_leaf_buckets(shingle_sets, config), None),
        config,
    )
    tile_func = partial(linked_pairs, threshold=config.threshold)
    pairs = map_tiles(
        _fingerprint_texts(docs),
        members,
        config.width,
        tile_func,
        "doc_a long, doc_b long, jaccard double",
    )
    return pairs, doc_digests.join(
        shingle_sets.selectExpr("digest", "doc_id AS representative"), "digest"
    ).drop("digest")


def assign_similarity_classes(
    docs: DataFrame, config: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_links`` to other rows and ``class_id`` (lowest ID in its connected component).

    Words are compared without normalization. A text shorter than one shingle matches only texts with the same
    words, so null, empty and blank texts form one class. Duplicate rows are linked to each other, rows that
    share an ID share a class, and rows with a null ID are dropped.
    """
    return _compute_similarity_classes(docs, config, count_links=True)


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep the document with the lowest ID in each class, with all its columns. Duplicate rows are kept once.

    Rows that share that ID but have different text are all kept.
    """
    return only(
        docs,
        _compute_similarity_classes(docs, config, count_links=False).filter(
            "doc_id = class_id"
        ),
    )
