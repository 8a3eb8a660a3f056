"""Intermediate tables, stored in the cluster's shared checkpoint directory to survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from prepcast.errors import PrepcastError
from prepcast.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_owned_scratch_dirs: dict[str, str] = {}
_step_dir: ContextVar[Folder | None] = ContextVar("step_folder", default=None)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise PrepcastError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="prepcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, purpose: str) -> Folder:
    """Return a uniquely named directory under this application's scratch root in the shared directory."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _owned_scratch_dirs:
            _owned_scratch_dirs[app_id] = (
                f"{_get_shared_dir(spark).rstrip('/')}/prepcast-{uuid.uuid4().hex}"
            )
        return (
            _step_dir.get() or Folder(spark, _owned_scratch_dirs[app_id])
        ) / f"{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table so it can be reused without recomputation.

    A Parquet table truncates lineage like a checkpoint, but also gives downstream queries column pruning,
    filter pushdown and accurate size statistics for join planning.
    """
    return new_scratch_dir(rows.sparkSession, "table").write_table(rows)


def _write_and_clean_shuffles(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write a DataFrame and delete its shuffle files, which Spark would otherwise keep until garbage collection."""
    rdd = rows.rdd
    materialized = folder.write_table(
        rows.sparkSession.createDataFrame(rdd, rows.schema, verifySchema=False)
    )
    rdd.cleanShuffleDependencies(blocking=True)
    return materialized


def materialize_in_turn(spark: SparkSession, parts: Iterable[DataFrame]) -> DataFrame:
    """Write one or more parts sequentially and return their union. Only one part's shuffle files are on disk at a time."""
    folder = new_scratch_dir(spark, "table")
    paths = []
    for index, part in enumerate(parts):
        schema = _write_and_clean_shuffles(part, folder / str(index)).schema
        paths.append((folder / str(index)).path)
    return spark.read.schema(schema).parquet(*paths)


def sum_sequentially(parts: Iterable[DataFrame], key: str) -> DataFrame:
    """Like ``materialize_in_turn``, but keep only the running sums of all other columns per ``key``."""
    totals = previous_folder = None
    for part in parts:
        combined = part if totals is None else part.unionByName(totals)
        folder = new_scratch_dir(part.sparkSession, "table")
        sum_exprs = (F.sum(name).alias(name) for name in part.columns if name != key)
        totals = _write_and_clean_shuffles(
            combined.groupBy(key).agg(*sum_exprs), folder
        )
        if previous_folder is not None:
            _delete_dir(previous_folder)
        previous_folder = folder
    return totals


def stored_step[Step: Callable[..., DataFrame]](step: Step) -> Step:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args: object) -> DataFrame:
        result_dir, work_dir = (
            new_scratch_dir(rows.sparkSession, purpose) for purpose in ("table", "step")
        )
        token = _step_dir.set(work_dir)
        try:
            return result_dir.write_table(step(rows, *args))
        finally:
            _step_dir.reset(token)
            _delete_dir(work_dir)

    return wrapper


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory to truncate lineage, preserving partitions and their row order."""
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


class RollingCheckpoint(AbstractContextManager):
    """Truncate the lineage of an iterative job's state. Each checkpoint is deleted when superseded or on exit."""

    def __init__(self, spark: SparkSession):
        _get_shared_dir(spark)
        self._spark, self._written = spark, []

    def move_to(self, state: RDD) -> None:
        """Checkpoint ``state`` and delete the previous checkpoint. The RDD must not have been computed yet."""
        state.checkpoint()
        state.count()
        self._release()
        self._written.append(Folder(self._spark, state.getCheckpointFile()))

    def _release(self) -> None:
        while self._written:
            _delete_dir(self._written.pop())

    def __exit__(self, *exc_info: object) -> None:
        self._release()


def materialize_with_id(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """Add a unique row id and materialize immediately so task retries cannot change it."""
    return materialize(rows.withColumn(id_col, monotonically_increasing_id()))


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a new scratch directory and delete it on exit."""
    folder = new_scratch_dir(spark, purpose)
    try:
        yield folder
    finally:
        _delete_dir(folder)


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit. Intended for long-running jobs."""
    with temporary_folder(spark, "table") as folder:
        yield folder.write_table(rows)


def cleanup_scratch_dir(spark: SparkSession) -> None:
    """Delete this application's scratch directory, invalidating any DataFrames that read from it."""
    with _lock:
        scratch_dir = _owned_scratch_dirs.pop(spark.sparkContext.applicationId, None)
    if scratch_dir:
        _delete_dir(Folder(spark, scratch_dir))


def _delete_dir(folder: Folder) -> None:
    fs, path = folder.hadoop()
    fs.delete(path, True)
