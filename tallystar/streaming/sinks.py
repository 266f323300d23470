"""Streaming sinks that update stored tables, applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallystar.operators.keys import union_all, with_parent
from tallystar.sources.publication import DraftRelease, Release, current_release
from tallystar.sources.ranges import KeyRanges
from tallystar.sources.storage import (
    materialize,
    move,
    list_folder,
    replacing,
    create_scratch_folder,
    scratch_scope,
)

BATCH_ID = "batch_id"

# Width of the key ranges that partition a stream's history. It must not change after a job's first run.
KEYS_PER_RANGE = 1_000_000


def publish_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, DraftRelease], None],
) -> DataStreamWriter:
    """Return a writer that runs ``process_batch`` and commits one release per batch under ``output_dir``.

    Each release records its batch ID, so a batch that Spark replays after a restart is not applied twice.
    """
    last_release_number = 0

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_release_number
        release = current_release(
            batch_df.sparkSession, output_dir, last_release_number
        )
        last_batch_id = release.notes.get(BATCH_ID, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the tables in {output_dir} are ahead of the stream's checkpoint"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be evaluated so that stateful operators commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = DraftRelease(release, {BATCH_ID: batch_id})
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, draft)
        last_release_number = draft.commit().number

    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).foreachBatch(publish_batch)


def add_to_stored_totals(
    draft: DraftRelease, table: str, keys: Sequence[str], deltas_df: DataFrame
) -> DataFrame:
    """Return a table's stored totals plus ``deltas_df``, which holds the key columns and the amounts to add."""
    dfs = (
        [deltas_df, draft.base[table].select(*deltas_df.columns)]
        if table in draft.base
        else [deltas_df]
    )
    sum_exprs = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in deltas_df.dtypes
        if name not in keys
    )
    return union_all(dfs).groupBy(*keys).agg(*sum_exprs)


def append_batch(
    draft: DraftRelease, table: str, df: DataFrame, partition_by: str | None = None
) -> list[str]:
    """Append a batch to a plain Parquet table and return the directories that gained a batch partition.

    Output left by an incomplete attempt at the same batch is moved to ``_archive``, which readers ignore.
    """
    spark = df.sparkSession
    table_path = f"{draft.base.root}/{table}"
    staging_path = f"{create_scratch_folder(spark, '_batch', table_path)}/rows"
    df.write.parquet(staging_path, partitionBy=partition_by)
    partition_suffixes = (
        [f"/{name}" for name in list_folder(spark, staging_path)]
        if partition_by
        else [""]
    )
    for suffix in partition_suffixes:
        with replacing(
            spark, f"{table_path}{suffix}/{BATCH_ID}={draft.notes[BATCH_ID]}"
        ) as target_path:
            move(spark, f"{staging_path}{suffix}", target_path)
    return [f"{table_path}{suffix}" for suffix in partition_suffixes]


def read_appended_batches(release: Release, table: str, schema: str) -> DataFrame:
    """Read the rows written by :func:`append_batch` as of a release, including their batch IDs."""
    df = release.spark.read.schema(f"{schema}, {BATCH_ID} bigint").parquet(
        f"{release.root}/{table}"
    )
    return df.filter(col(BATCH_ID) <= release.notes.get(BATCH_ID, -1))


def append_batch_and_read_history(
    draft: DraftRelease, table: str, df: DataFrame, key: str, ranges: KeyRanges
) -> tuple[DataFrame, DataFrame]:
    """Append a batch to a range-partitioned table and return the batch and the earlier rows for its keys.

    Only the partitions that the batch touches are read, and existing data is never rewritten.
    """
    if draft.base.notes.get(table, ranges.column) != ranges.column:
        raise ValueError(
            f"{table} is partitioned by {draft.base.notes[table]}, not by {ranges.column}"
        )
    draft.notes[table] = ranges.column
    batch_df = materialize(df, table)
    partition_dirs = append_batch(
        draft,
        table,
        ranges.assign(batch_df).hint("rebalance", ranges.column),
        ranges.column,
    )
    if not partition_dirs:
        return batch_df, batch_df
    table_path = f"{draft.base.root}/{table}"
    reader = df.sparkSession.read.schema(
        f"{df.schema.toDDL()}, {BATCH_ID} bigint"
    ).option("basePath", table_path)
    history_df = reader.parquet(*partition_dirs).filter(
        col(BATCH_ID) < draft.notes[BATCH_ID]
    )
    return batch_df, with_parent(history_df.select(*df.columns), batch_df, key)
