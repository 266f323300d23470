"""Utilities for metadata files and scratch directories on the cluster's shared file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import datetime
from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from tallystar.model import to_ddl, require_columns

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)
_root_lock = Lock()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that readers can resolve without Spark's configuration."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names in a directory, excluding those Spark hides, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    names = (
        (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else ()
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_parquet(
    spark: SparkSession, table_name: str, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read Parquet with a declared schema. A missing column raises :class:`SchemaError` instead of reading as null.

    Like Spark's schema inference, this checks a single file, but it reads the footer without launching a job.
    """
    df = spark.read.schema(to_ddl(types)).parquet(path)
    file_uris = df._jdf.inputFiles()
    if len(file_uris):
        input_file_cls = getattr(
            spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        input_file = input_file_cls.fromPath(
            _resolve_hadoop_path(spark, unquote(file_uris[0]))[1],
            spark._jsc.hadoopConfiguration(),
        )
        with closing(
            getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
                input_file
            )
        ) as reader:
            has_all_columns = all(
                map(reader.getFileMetaData().getSchema().containsField, types)
            )
        if not has_all_columns:
            # The missing columns may be partition columns, which only Spark's schema inference discovers.
            require_columns(
                table_name, map(str.lower, spark.read.parquet(path).columns), types
            )
    return df


def fingerprint(spark: SparkSession, tables: Iterable[DataFrame]) -> int | None:
    """Hash the paths, sizes and modification times of the tables' input files. Return None if there are no files."""
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        for df in tables
        for uri in df.inputFiles()
    ]
    if not paths:
        return None
    files_df = spark.read.format("binaryFile").load(paths)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"cannot create {target}: another run has written it")


def new_archive_path(parent_dir: str) -> str:
    """Return a unique, timestamped path under ``<parent_dir>/_archive`` for data that a job replaces."""
    return (
        f"{parent_dir}/_archive/{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an output path whose contents end up at ``path`` when the block succeeds.

    Spark's overwrite mode deletes before writing. Here the existing table stays readable until the new one is
    complete, then moves to a sibling ``_archive`` directory, so neither a failed job nor a mistyped path loses data.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        yield path
        return
    archive_path = f"{new_archive_path(fs.makeQualified(hadoop_path).getParent().toString())}/{hadoop_path.getName()}"
    yield f"{archive_path}.new"
    move(spark, path, archive_path)
    move(spark, f"{archive_path}.new", path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file on the driver."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def journal_entry_path(journal_dir: str, entry_number: int) -> str:
    """Return the path of a journal entry. A journal is a directory of numbered JSON files."""
    return f"{journal_dir}/{entry_number:012d}.json"


def read_latest_journal_entry(
    spark: SparkSession, journal_dir: str, known_number: int = 0
) -> dict[str, Any] | None:
    """Return the highest-numbered journal entry, or None if the journal is empty.

    The directory listing is skipped if ``known_number`` is still the latest entry.
    """
    known_path = journal_entry_path(journal_dir, known_number)
    next_path = journal_entry_path(journal_dir, known_number + 1)
    if known_number and exists(spark, known_path) and not exists(spark, next_path):
        return read_json(spark, known_path)
    fs, pattern = _resolve_hadoop_path(spark, f"{journal_dir}/*.json")
    sorted_statuses = fs.globStatus(pattern) or []
    return (
        read_json(spark, sorted_statuses[len(sorted_statuses) - 1].getPath().toString())
        if sorted_statuses
        else None
    )


def append_journal_entry(
    spark: SparkSession, journal_dir: str, entry: Mapping[str, Any]
) -> None:
    """Atomically append a journal entry under its ``number``, which must not already be in use."""
    temp_path = f"{journal_dir}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(entry, indent=1).encode())
    finally:
        stream.close()
    move(spark, temp_path, journal_entry_path(journal_dir, entry["number"]))


@cache
def _get_local_scratch_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tallystar-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, used for scratch data that must survive executor loss.

    Only local sessions may leave it unset. They fall back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    with _root_lock:
        return _get_local_scratch_root().name


def create_scratch_folder(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Create a scratch directory under ``parent_dir`` or :func:`get_scratch_root`.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise when the application ends.
    """
    path = f"{parent_dir or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    scratch_paths = _scoped_scratch_paths.get()
    if scratch_paths is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df``, estimated from its files, is within the session's broadcast threshold.

    Callers materialize larger DataFrames. The scratch root is required regardless of size, so that a
    misconfigured cluster fails on the first run rather than once a table outgrows the threshold.
    """
    get_scratch_root(df.sparkSession)
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_for_join(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a join input that is likely much smaller than its source, unless it is already broadcastable.

    Spark would estimate its size from the source table and start shuffling the other side. Once
    materialized, the input is broadcast if its actual size allows.
    """
    return df if fits_broadcast(df) else materialize(df, prefix)


def materialize_and_count(
    df: DataFrame, prefix: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows matching a SQL condition in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(expr(condition)).alias("rows")), prefix
    )
    return materialized_df, observation.get["rows"]
