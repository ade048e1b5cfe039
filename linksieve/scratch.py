"""Persist intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from linksieve.session import overridden
from linksieve.sources.files import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_active_workspace_folder: ContextVar[str | None] = ContextVar(
    "enclosing_folder", default=None
)


def ensure_shared_folder(spark: SparkSession) -> str:
    """Configure the ``spark.checkpoint.dir`` folder for checkpointing and return its path.

    The setting is optional only in local mode, which falls back to a temporary folder for this process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if folder is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="linksieve-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if checkpoint_dir is None or urlsplit(folder).path not in checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{_active_workspace_folder.get() or ensure_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage with a reliable checkpoint."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage by writing them to the shared folder as Parquet.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning, which matters
    for iterative jobs and tables with several access patterns. The ``partition_by`` column is moved to the end.
    """
    return _write_and_read(rows, new_folder(rows.sparkSession, purpose), partition_by)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each query deletes its shuffle files as soon as it finishes."""
    return overridden(spark, _SHUFFLE_CLEANUP_SETTING, "true")


@dataclass(frozen=True)
class Workspace:
    """Scratch storage for a multi-step job. Each step's shuffle files are deleted as soon as its table is written."""

    folder: str

    def step(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize an intermediate table that is read only by later steps of the job."""
        with eager_shuffle_cleanup(rows.sparkSession):
            return _write_and_read(
                rows, f"{self.folder}/{uuid.uuid4().hex}", partition_by
            )

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a result table that is retained after the workspace is deleted."""
        with eager_shuffle_cleanup(rows.sparkSession):
            return _write_and_read(rows, f"{self.folder}-{uuid.uuid4().hex[:8]}")


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Create a workspace folder inside the shared folder and delete only that folder on exit."""
    folder = new_folder(spark, purpose)
    fs, path = hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield Workspace(folder)
    finally:
        fs.delete(path, True)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this thread's operators stored inside the ``with`` block."""
    with workspace(spark, "results") as temp_workspace:
        token = _active_workspace_folder.set(temp_workspace.folder)
        try:
            yield
        finally:
            _active_workspace_folder.reset(token)


def _write_and_read(
    rows: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(location, partitionBy=partition_by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
