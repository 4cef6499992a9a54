"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Nothing here lives on one executor alone, so a lost executor costs a retry and never the job.
"""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill import files
from tallymill.errors import JobError
from tallymill.session import sql_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this setting, shuffle files stay on the executors until their plan is garbage collected.
_FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}

# Callbacks that delete the scratch tables of the innermost ``own_scratch`` block, or None outside any block.
_cleanup_callbacks: ContextVar[list[Callable] | None] = ContextVar(
    "removers", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results. It must be configured unless the session is local."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise JobError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="tallymill-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return files.join(shared_folder(spark), f"{label}-{uuid4().hex}")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a ``scratch_path`` registered for cleanup, with the same lifetime as a ``scratch_table``."""
    path = scratch_path(spark, label)
    _register_cleanup(files.make_cleanup_callback(spark, path))
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return it with its lineage truncated."""
    spark = df.sparkSession
    checkpoint_dir = shared_folder(spark)
    if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(
        f"{files.qualify_path(spark, checkpoint_dir)}/"
    ):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike ``checkpoint``, this drops the partitioning and gives accurate size stats.

    A checkpoint inherits the planner's size estimate. An iterative self-join squares that estimate on every
    iteration, until the number is so large that query planning stalls. Use this function in such loops.

    The table is deleted when the enclosing ``own_scratch`` block or ``releasing_scratch`` call ends, or else on exit.
    """
    path = scratch_folder(df.sparkSession, "table")
    with sql_settings(df.sparkSession, _FREE_SHUFFLE_FILES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _register_cleanup(callback: Callable) -> None:
    def try_cleanup() -> None:
        with suppress(Py4JError, OSError):
            callback()

    if (callbacks := _cleanup_callbacks.get()) is None:
        atexit.register(try_cleanup)
    else:
        callbacks.append(try_cleanup)


@contextmanager
def own_scratch() -> Iterator[list[Callable]]:
    """Delete the scratch tables created inside the block when it exits."""
    callbacks = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield callbacks
    finally:
        _cleanup_callbacks.reset(token)
        for callback in callbacks:
            callback()


def releasing_scratch(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result as a scratch table and delete its intermediate scratch tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        with own_scratch() as callbacks:
            result_df = scratch_table(compute(*args, **kwargs))
            cleanup_result = callbacks.pop()
        _register_cleanup(cleanup_result)
        return result_df

    return wrapper


def rolling_scratch() -> Callable[[], AbstractContextManager[None]]:
    """Return a context manager factory for loops. Each iteration deletes the previous one's scratch tables on exit."""
    pending_callbacks: list[Callable] = []

    @contextmanager
    def iteration_scope() -> Iterator[None]:
        with own_scratch() as callbacks:
            yield
            pending_callbacks[:], callbacks[:] = callbacks[:], pending_callbacks[:]
        for callback in pending_callbacks:
            _register_cleanup(callback)

    return iteration_scope


def save_and_measure(
    df: DataFrame,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **metrics: str,
) -> tuple[DataFrame, dict]:
    """Save ``df`` and evaluate named SQL aggregates over its rows in the same pass."""
    observation = Observation()
    saved_df = save(
        df.observe(
            observation,
            *(F.expr(f"{expr} AS `{name}`") for name, expr in metrics.items()),
        )
    )
    return saved_df, observation.get
