"""Intermediate results, stored in the shared checkpoint directory to survive executor loss.

They are retained until the application exits or the ``scratch_scope`` that created them ends.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from urllib.parse import urlparse

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from pagekin.filesystem import ManagedDirectory
from pagekin.session import temporary_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all scratch data created by this thread in the block on exit, even after an error.

    Yields a function that materializes a DataFrame in the parent scope, so it outlives the block.
    """
    materialize_in_parent = partial(copy_context().run, materialize)
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield materialize_in_parent


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each DataFrame created in the block once computed.

    Otherwise they accumulate until the driver's next garbage collection.
    """
    return temporary_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A session on one machine gets a temporary folder if the setting is missing. On a cluster no
    local folder would be shared, so the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path not in (current_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="pagekin-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """Create a shared directory that is deleted when the current scope ends, or else at exit."""
    folder = ManagedDirectory(spark, get_checkpoint_folder(spark), purpose)
    if scope := _current_scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder


def create_scoped_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Create a broadcast variable that is destroyed when the current scope, if any, ends."""
    broadcast = spark.sparkContext.broadcast(value)
    if scope := _current_scope.get():
        scope.callback(broadcast.destroy)
    return broadcast


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or else the path of a new scratch directory."""
    return (
        str(output_dir) if output_dir else create_scratch_folder(spark, "output").path
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Compute and store a DataFrame so that a plan can reuse it without recomputation."""
    if _current_scope.get():
        # Spark picks the checkpoint path itself, so a scope could not clean up an incomplete one.
        return stage(frame)
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, for use as loop state or input.

    A checkpoint retains its plan's size estimate, and in iterative joins those estimates compound
    until query planning stalls. Reading from a table gives each iteration accurate size statistics.
    """
    return _materialize_to_parquet(
        create_scratch_folder(frame.sparkSession, "stage"), frame, *partition_by
    )


class IterationCheckpointer:
    """Stages the state of each loop iteration, retaining only the latest."""

    def __init__(self):
        self._folder = None

    def advance(self, frame: DataFrame) -> DataFrame:
        """Stage the next state, then delete the previous one, which it may be computed from."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            frame.sparkSession, "loop"
        )
        staged = _materialize_to_parquet(self._folder, frame)
        if previous_folder:
            previous_folder.remove()
        return staged


def _materialize_to_parquet(
    folder: ManagedDirectory, frame: DataFrame, *partition_by: str
) -> DataFrame:
    frame.write.partitionBy(*partition_by).parquet(
        f"{folder.path}/rows", compression="zstd"
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder.path}/rows")
