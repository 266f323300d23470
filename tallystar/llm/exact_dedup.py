"""Exact text deduplication using byte-for-byte comparison in Patricia tries.

Each input task first combines its own duplicates in a trie, so a text that makes up a third of the corpus
is shuffled once per trie rather than once per row. The combined rows are partitioned by length and content
hash and inserted into one trie per partition, whose terminal nodes keep the smallest identifier.

A trie that exceeds its memory budget spills whole subtrees to the task's output, which is stored in the
shared checkpoint folder. Another pass deduplicates them across more partitions. Memory is therefore bounded
regardless of hash skew, and all executor state can be recomputed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    length,
    lit,
    lower,
    sha2,
    struct,
    xxhash64,
)

from tallystar.llm.batches import MAX_SLICE_BYTES, Batches, map_batches, slices
from tallystar.llm.documents import drop_null_doc_ids, named
from tallystar.llm.patricia import ENTRY_BYTES, Entry, PatriciaTrie
from tallystar.operators.keys import union_all
from tallystar.sources.storage import materialize_and_count

KeepStrategy = Literal["smallest", "largest"]

MAX_TRIE_BYTES = 128 << 20

# ``key`` is the text's SHA-256 for fully deduplicated (``settled``) rows, and the text itself otherwise.
_ENTRY_SCHEMA = "key binary, owner long, copies long, settled boolean"


def _read(batches: Batches) -> Iterator[Entry]:
    for batch in slices(batches, "key"):
        yield from map(
            Entry,
            *(
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in Entry._fields
            ),
        )


def _entries_to_batches(entries: Iterable[Entry], settled: bool) -> Batches:
    def to_batch(rows: list[Entry]) -> pa.RecordBatch:
        return pa.record_batch(
            dict(zip(Entry._fields, zip(*rows))) | {"settled": [settled] * len(rows)}
        )

    buffer, buffer_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffer_bytes += len(entry.key) + ENTRY_BYTES
        if buffer_bytes >= MAX_SLICE_BYTES:
            yield to_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield to_batch(buffer)


def _combine_duplicates(batches: Batches, trie_bytes: int) -> Batches:
    """Combine duplicates within one input task before the shuffle (map-side combine)."""
    trie = PatriciaTrie()
    for entry in _read(batches):
        trie.insert(*entry)
        if trie.weight > trie_bytes:
            yield from _entries_to_batches(trie, settled=False)
            trie = PatriciaTrie()
    yield from _entries_to_batches(trie, settled=False)


def _deduplicate_partition(batches: Batches, trie_bytes: int) -> Batches:
    """Deduplicate the texts of one partition that fit the memory budget, and spill the rest for the next pass."""
    trie = PatriciaTrie()

    def insert_and_spill() -> Iterator[Entry]:
        for entry in _read(batches):
            if not trie.insert(*entry):
                yield entry
            while trie.weight > trie_bytes and (subtree := trie.spill()):
                yield from subtree

    yield from _entries_to_batches(insert_and_spill(), settled=False)
    yield from _entries_to_batches(
        (entry._replace(key=hashlib.sha256(entry.key).digest()) for entry in trie),
        settled=True,
    )


def _select_dedup_keys(docs: DataFrame) -> DataFrame:
    return drop_null_doc_ids(docs).selectExpr(
        "bigint(doc_id) AS doc_id", "binary(nvl(text, '')) AS key"
    )


def text_owners(
    docs: DataFrame, keep: KeepStrategy = "smallest", trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return one row per distinct text: ``text_sha256``, the retained id ``keep_id`` and ``group_size``.

    Texts are compared byte for byte, and null is treated as empty. Rows with a null id are dropped.
    ``trie_bytes`` limits memory per task and does not affect the result.
    """
    # Bitwise NOT reverses the sort order of the ids and cannot overflow.
    sort_key = {"smallest": col, "largest": bitwise_not}[keep]
    keyed_df = _select_dedup_keys(docs).select(
        "key", sort_key("doc_id").alias("owner"), lit(1).cast("long").alias("copies")
    )
    combined_df = map_batches(
        keyed_df, partial(_combine_duplicates, trie_bytes=trie_bytes), _ENTRY_SCHEMA
    )
    partitioned_df = combined_df.repartition(length("key"), xxhash64("key"))
    deduplicated_dfs = []
    for attempt in count():
        entries_df = map_batches(
            partitioned_df,
            partial(_deduplicate_partition, trie_bytes=trie_bytes),
            _ENTRY_SCHEMA,
        )
        entries_df, num_spilled = materialize_and_count(
            entries_df, "text-owners", "NOT settled"
        )
        deduplicated_dfs.append(entries_df.filter("settled"))
        if not num_spilled:
            break
        spilled_df = entries_df.filter("NOT settled")
        spilled_bytes = spilled_df.agg(F.sum(length("key") + ENTRY_BYTES)).first()[0]
        num_partitions = min(2 * spilled_bytes // trie_bytes + 1, num_spilled)
        partitioned_df = spilled_df.repartition(
            num_partitions, length("key"), xxhash64(lit(attempt), "key")
        )
    return union_all(deduplicated_dfs).select(
        lower(F.hex("key")).alias("text_sha256"),
        sort_key("owner").alias("keep_id"),
        col("copies").alias("group_size"),
    )


def mark_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Join each row with a non-null ``doc_id`` to its :func:`text_owners` group and add a ``kept`` flag.

    Every occurrence of a duplicate row counts towards ``group_size`` and gets the same ``kept`` value.
    """
    digests_df = _select_dedup_keys(docs).select(
        "doc_id", sha2("key", 256).alias("text_sha256")
    )
    joined_df = digests_df.join(text_owners(docs, keep, trie_bytes), "text_sha256")
    return joined_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return one row per distinct text, with all its columns. Duplicate rows are reduced to one.

    Rows that share an id are each matched on their own text, so no text appears twice in the output.
    """
    keep_keys_df = text_owners(docs, keep, trie_bytes).selectExpr(
        "keep_id AS doc_id", "unhex(text_sha256) AS digest"
    )
    digest = expr("unhex(sha2(binary(nvl(text, '')), 256)) AS digest")
    return (
        docs.select(
            col("doc_id").cast("long"),
            digest,
            struct(*map(named, docs.columns)).alias("row"),
        )
        .join(keep_keys_df.hint("shuffle_hash"), ["doc_id", "digest"], "left_semi")
        .dropDuplicates(["doc_id", "digest"])
        .select("row.*")
    )
