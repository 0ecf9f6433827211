"""Store intermediate results on shared storage so that jobs tolerate executor loss.

The library only deletes paths it allocated in the current process: ``allocate_unique_path``
generates and registers unique paths, and ``discard`` ignores anything outside them.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from inspect import signature
from threading import Lock
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from wakeline.files import Files

MAX_CONCURRENT_JOBS = 8
MAX_METADATA_ROWS = 100_000
PARTITIONS_PER_NARROW_FILE = 32
SMALL_SPLIT_BYTES = 16 * 2**20
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

K = TypeVar("K")
V = TypeVar("V")
T = TypeVar("T")
P = ParamSpec("P")

_owned_paths: set[str] = set()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
_previous_split_sizes: WeakKeyDictionary[SparkSession, list[str | None]] = (
    WeakKeyDictionary()
)
_split_size_lock = Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def parallelism(spark: SparkSession) -> int:
    """Return the session's target parallelism, allowing for executors that have not started yet."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a Spark config unless the user already has. Only for configs that do not affect results."""
    spark.conf.set(key, spark.conf.get(key, value))


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size at ``SMALL_SPLIT_BYTES``.

    Contexts in different threads may exit in any order; the last to exit restores the original setting.
    """
    with _split_size_lock:
        previous_sizes = _previous_split_sizes.setdefault(spark, [])
        previous_sizes.append(spark.conf.get(SPLIT_SETTING, None))
        spark.conf.set(
            SPLIT_SETTING, min(SMALL_SPLIT_BYTES, spark._jconf.filesMaxPartitionBytes())
        )
    try:
        yield
    finally:
        with _split_size_lock:
            if (previous_size := previous_sizes.pop()) is None:
                spark.conf.unset(SPLIT_SETTING)
            else:
                spark.conf.set(SPLIT_SETTING, previous_size)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return sc.getCheckpointDir()


def allocate_unique_path(parent_dir: str, prefix: str) -> str:
    """Return a unique path under ``parent_dir`` and register it so this process can delete it later."""
    path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex[:16]}"
    _owned_paths.add(path)
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if it or an ancestor came from ``allocate_unique_path``. Return whether it was deleted."""
    parts = path.split("/")
    ancestors = (
        "/".join(parts[:depth])
        for depth in range(len(parts), 0, -1)
        if ".." not in parts[depth:]
    )
    if _owned_paths.isdisjoint(ancestors):
        return False
    Files(spark, path).remove(path)
    _owned_paths.discard(path)
    return True


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the checkpoint directory as Parquet and reading them back.

    Unlike a cached or checkpointed DataFrame, the result supports column pruning and file skipping.
    """
    spark = rows.sparkSession
    scratch_dir = allocate_unique_path(get_checkpoint_dir(spark), "scratch")
    if (scoped_dirs := _scoped_folders.get()) is not None:
        scoped_dirs.append(scratch_dir)
    rows.write.parquet(scratch_dir, partitionBy=partition_by or None)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize narrow rows, avoiding the small files produced by shuffle partitions sized for much wider rows."""
    spark = rows.sparkSession
    n_files = max(
        spark.sparkContext.defaultParallelism,
        parallelism(spark) // PARTITIONS_PER_NARROW_FILE,
    )
    return materialize(
        rows.repartition(n_files) if n_files < parallelism(spark) else rows
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Track the directories that ``materialize`` writes in this context and delete them on exit.

    Remove a directory from the yielded list to retain it.
    """
    scratch_dirs: list[str] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield scratch_dirs
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scratch_dirs:
            discard(spark, scratch_dir)


def frees_scratch(job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to delete its scratch directories on return, except those its result reads.

    The first argument of ``job`` must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        first_arg = signature(job).bind(*args, **kwargs).args[0]
        outer_scope_dirs = _scoped_folders.get()
        with scratch_scope(
            first_arg.sparkSession if isinstance(first_arg, DataFrame) else first_arg
        ) as scratch_dirs:
            result_df = job(*args, **kwargs)
            path_parts = {
                part
                for path in (result_df.inputFiles() if scratch_dirs else ())
                for part in path.split("/")
            }
            for referenced_dir in [
                path for path in scratch_dirs if path.rpartition("/")[2] in path_parts
            ]:
                scratch_dirs.remove(referenced_dir)
                if outer_scope_dirs is not None:
                    outer_scope_dirs.append(referenced_dir)
        return result_df

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist ``rows`` for reuse across writes. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_metadata(rows: DataFrame, description: str) -> list[Row]:
    """Collect metadata such as schemas or table names to the driver, raising if it exceeds ``MAX_METADATA_ROWS``."""
    collected_rows = rows.take(MAX_METADATA_ROWS + 1)
    if len(collected_rows) > MAX_METADATA_ROWS:
        raise ValueError(f"more than {MAX_METADATA_ROWS} {description}; split the job")
    return collected_rows


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], T]
) -> Future[T]:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [_submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[K, V], T], items: Mapping[K, V]
) -> dict[K, T]:
    """Call ``action(key, value)`` concurrently for each item and return the results by key."""
    return dict(
        zip(
            items,
            run_concurrently(spark, (partial(action, *item) for item in items.items())),
            strict=True,
        )
    )


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run a Spark action in a background thread and wait for it when the context exits."""
    with ThreadPoolExecutor(1) as pool:
        future = _submit(pool, spark, action)
        yield
    future.result()
