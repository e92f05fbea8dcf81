"""Intermediate tables, written to shared storage so that they survive executor loss.

Uses Parquet rather than ``DataFrame.checkpoint`` so that later steps can prune columns and the
optimizer has accurate size statistics. All scratch data is deleted when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from showlens.sources.folders import Folder, OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Writer options for tables of IDs and numbers, which compress well with delta encoding.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_roots: dict[tuple[str, str], str] = {}
_roots_lock = Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """A new path below the folder named by ``spark.checkpoint.dir``."""
    folder = OwnedFolder(_get_application_root(spark), label)
    if cleanup := _scope.get():
        cleanup.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch tables on exit, so long-running applications don't leak them."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def write_and_read(rows: DataFrame, folder: Folder, **options: str | int) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. The path must not already exist."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**options).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch table to avoid recomputation and truncate lineage."""
    return write_and_read(rows, scratch_folder(rows.sparkSession, label), **options)


def materialize_job_result(
    spark: SparkSession, label: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch tables."""
    result_folder = scratch_folder(spark, label)
    with scratch_scope():
        return write_and_read(job(), result_folder)


class LoopState:
    """Checkpoints an iterative job's state between iterations.

    Each save deletes the previous checkpoint after writing, so storage must fit two copies.
    """

    def __init__(self, label: str):
        self._label = label
        self._folder: OwnedFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, scratch_folder(
            rows.sparkSession, self._label
        )
        saved_df = write_and_read(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return saved_df


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def _get_application_root(spark: SparkSession) -> Folder:
    checkpoint_dir, app_id = key = (
        _get_checkpoint_dir(spark),
        spark.sparkContext.applicationId,
    )
    with _roots_lock:
        if key not in _roots:
            root = OwnedFolder(Folder(spark, checkpoint_dir), f"showlens-{app_id}")
            root.remove_at_exit()
            _roots[key] = root.path
    return Folder(spark, _roots[key])
