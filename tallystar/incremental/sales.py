"""Upsert new and changed order lines into the published fact table.

The first merge partitions the table into one folder per ``sales_key`` range. Later merges read only
the partitions that incoming keys fall in, and rewrite only those with an updated line. All other
partitions are carried over to the new release unchanged.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallystar.cleaning.sales import VERSION_ORDER_COLUMNS
from tallystar.model import FACT_SALES, SOURCE_ROW
from tallystar.operators.keys import last_per_key, split_by_parent, with_parent
from tallystar.session import run_concurrently
from tallystar.sources.publication import DraftRelease, read_parts
from tallystar.sources.ranges import KeyRanges
from tallystar.sources.storage import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# About 300 MB of order lines, assuming contiguous keys.
KEYS_PER_RANGE = 10_000_000

_MERGE_KEY = FACT_SALES.key


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. ``accepted`` holds the upserted fact rows with an ``action`` column."""

    accepted: DataFrame
    unchanged: DataFrame
    touched_date_keys: DataFrame

    def with_actions(self) -> DataFrame:
        """Return the merged table with each row's merge action."""
        return self.unchanged.withColumn("action", lit(UNCHANGED)).unionByName(
            self.accepted
        )


def _filter_paths_by_folder(
    paths: Sequence[str], folders: Collection[str]
) -> list[str]:
    return [path for path in paths if path.rpartition("/")[2] in folders]


def merge_lines(
    draft: DraftRelease, cleaned_lines: DataFrame, keys_per_range: int = KEYS_PER_RANGE
) -> MergeResult:
    """Upsert cleaned lines into the base release's fact table and stage the result in ``draft``.

    The latest version of each line is inserted if its key is new. It replaces all stored rows for
    its key if it is newer than all of them and is ignored otherwise, which makes the merge
    idempotent. Lines with a null key or ``updated_at`` are also ignored.
    """
    name = FACT_SALES.name
    ranges = KeyRanges(_MERGE_KEY, keys_per_range)
    schema = dict(draft.base[name].dtypes)

    def read(paths: Sequence[str]) -> DataFrame:
        return read_parts(draft.base.spark, schema, paths)

    def stage(df: DataFrame) -> list[str]:
        return draft.stage_by(name, ranges.assign(df.select(*schema)), ranges.column)

    stored_paths = draft.base.parts[name]["paths"]
    if not all(
        path.rpartition("/")[2].startswith(f"{ranges.column}=") for path in stored_paths
    ):
        stored_paths = stage(draft.base[name])

    versions = cleaned_lines.select(*dict.fromkeys([*schema, SOURCE_ROW])).dropna(
        subset=[_MERGE_KEY, "updated_at"]
    )
    changes = materialize(
        last_per_key(versions, [_MERGE_KEY], VERSION_ORDER_COLUMNS).select(*schema),
        "changes",
    )
    candidates = read(
        _filter_paths_by_folder(stored_paths, ranges.folders_of(changes))
    ).select(_MERGE_KEY, "updated_at", "date_key")
    matched = materialize(
        split_by_parent(candidates, changes, _MERGE_KEY)[0], "stored-versions"
    )
    latest_stored = matched.groupBy(_MERGE_KEY).agg(
        F.max("updated_at").alias("stored_at"), lit(UPDATED).alias("action")
    )
    upserts = changes.join(latest_stored, _MERGE_KEY, "left").filter(
        "stored_at IS NULL OR updated_at > stored_at"
    )
    upserts = materialize(upserts.fillna(INSERTED, "action"), "winners")
    staged_paths = run_concurrently(
        draft.base.spark,
        lambda action: stage(upserts.filter(col("action") == action)),
        (INSERTED, UPDATED),
    )
    inserts, updates = (
        read(paths).withColumn("action", lit(action))
        for action, paths in staged_paths.items()
    )

    stale_paths = _filter_paths_by_folder(
        stored_paths, {path.rpartition("/")[2] for path in staged_paths[UPDATED]}
    )
    unchanged_paths = sorted(set(stored_paths).difference(stale_paths))
    if stale_paths:
        unchanged_paths += stage(
            split_by_parent(read(stale_paths), updates, _MERGE_KEY)[1]
        )
    draft.define(
        name,
        schema,
        [*unchanged_paths, *staged_paths[INSERTED], *staged_paths[UPDATED]],
    )

    accepted = inserts.unionByName(updates)
    touched_date_keys = (
        with_parent(matched, updates, _MERGE_KEY)
        .select("date_key")
        .union(accepted.select("date_key"))
    )
    return MergeResult(accepted, read(unchanged_paths), touched_date_keys.distinct())
