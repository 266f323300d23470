"""Write a corpus as compressed planes of token ids, and read it back.

A store is a folder of shards in the :mod:`tallystar.llm.planes` format, plus a Parquet ``manifest``
that lists them. The texts are range-partitioned by ``doc_id`` in a single shuffle. Each task encodes its
partition directly into one shard, so the ids, which are larger than the texts, never pass through Spark.
Each shard is renamed from a temporary file once complete and the manifest is written last, so a retried
task or a failed job never leaves a store that returns incorrect data.
"""

from __future__ import annotations

import uuid
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallystar.llm.batches import Batches, unflatten_bytes, map_batches, slices
from tallystar.llm.documents import drop_null_doc_ids, sanitized_text
from tallystar.llm.planes import Layout, PlaneReader, PlaneWriter
from tallystar.llm.text_encoder import TextEncoder
from tallystar.sources.storage import exists, make_folder, qualify_path

_SHARD_SCHEMA = "shard long, file string, documents long, tokens long"
_BLOCKS_PER_BATCH = 16


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    layout: Layout = Layout(),
    shards: int | None = None,
) -> None:
    """Write each text's token ids, followed by ``end_id``, in ascending order of ``doc_id``.

    ``folder`` must not already contain a store and must be accessible to PyArrow on every executor.
    If ``shards`` is omitted, Spark sizes the shards like any other shuffle partitions.

    Null or empty text is stored as just ``end_id``. Rows with duplicate ids are all written, sorted by
    text. Rows with a null id are dropped, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    # Fail early: Spark would only detect the existing manifest after the tasks had overwritten its shards.
    if exists(spark, f"{folder}/manifest"):
        raise AnalysisException(f"a token store already exists in {folder}")
    make_folder(spark, folder)
    store_uri = qualify_path(spark, folder)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_shard(batches: Batches) -> Batches:
        batch_slices = slices(batches)
        first_batch = next(batch_slices, None)
        if first_batch is None:
            return
        shard_id = TaskContext.get().partitionId()
        fs, root = FileSystem.from_uri(store_uri)
        filename = f"shard-{shard_id:07d}.planes"
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            writer = PlaneWriter(file, layout)
            for batch in chain([first_batch], batch_slices):
                ids, offsets = broadcast_encoder.value.encode(batch["text"])
                writer.append(
                    batch["doc_id"].to_numpy(),
                    np.diff(offsets) + 1,
                    np.insert(ids, offsets[1:], end_id),
                )
            n_docs, n_tokens = writer.finish()
        fs.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "file": [filename],
                "documents": [n_docs],
                "tokens": [n_tokens],
            }
        )

    texts_df = drop_null_doc_ids(docs).select(
        col("doc_id").cast("long"), sanitized_text()
    )
    partitioned_df = (
        texts_df.repartitionByRange(shards, "doc_id")
        if shards
        else texts_df.repartitionByRange("doc_id")
    )
    manifest = map_batches(
        partitioned_df.sortWithinPartitions("doc_id", "text"),
        write_shard,
        _SHARD_SCHEMA,
    )
    start_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    manifest.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian 32-bit integers. Each shard is read by a separate task.
    """
    store_uri = qualify_path(spark, folder)

    def read_shards(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(store_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{shard['file']}") as file:
                yield from _iter_document_batches(PlaneReader(file), shard["start"])

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    partitioned_df = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        partitioned_df,
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _iter_document_batches(reader: PlaneReader, shard_start: int) -> Batches:
    batch_ids = reader.starts[:-1] // (_BLOCKS_PER_BATCH * reader.layout.block_size)
    for low, high in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
    ):
        starts = reader.starts[low : high + 1]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[low:high],
                "start": shard_start + starts[:-1],
                "n_tokens": np.diff(starts),
                "ids": unflatten_bytes(
                    reader.read(starts[0], starts[-1]), 4 * (starts - starts[0])
                ),
            }
        )
