"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from typing import Self

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from matchform.sources.filesystem import get_filesystem_and_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Materializes a DataFrame, either permanently (``materialize``) or temporarily
# (``Workspace.store``).
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="matchform-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not exist yet."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet to avoid recomputing them on repeated reads.

    This also gives the planner accurate size statistics, so joins broadcast only small tables.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession, "table"))


def _delete_folder(spark: SparkSession, owned_dir: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, owned_dir)
    fs.delete(hadoop_path, True)


class RollingCheckpoint:
    """Cached iteration state backed by Parquet, so executor loss only requires a reread.

    Each new state replaces this object's previous checkpoint, so at most two copies exist at
    once. The final checkpoint is deleted when the ``with`` block exits.
    """

    def __init__(self):
        self.rows: DataFrame | None = None
        self._folder: str | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._release()

    def advance(self, rows: DataFrame) -> None:
        """Replace the current state with ``rows``, which may be derived from it."""
        path = new_scratch_path(rows.sparkSession, "state")
        stored = write_parquet(rows, path)
        self._release()
        self.rows, self._folder = stored.persist(), path

    def _release(self) -> None:
        if self.rows is not None:
            self.rows.unpersist()
            _delete_folder(self.rows.sparkSession, self._folder)


class RollingObjectCheckpoint:
    """A :class:`RollingCheckpoint` for an RDD of Python objects, which needs no table format.

    Checkpointing is lazy: the next job that reads a new state also caches and checkpoints it,
    avoiding a separate pass.
    """

    def __init__(self, spark: SparkSession):
        get_checkpoint_dir(spark)
        self._spark = spark
        self._states: list[RDD] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._release(keep=0)

    def advance(self, rows: RDD, checkpoint: bool = True) -> None:
        """Replace the current state with ``rows``, which may be derived from it.

        If ``checkpoint`` is false, the state is only cached, and lost partitions are recomputed
        from the last checkpoint.
        """
        state = rows.mapPartitions(iter).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if checkpoint:
            state.checkpoint()
        self._states.append(state)

    def current(self) -> RDD:
        """Return the current state."""
        return self._states[-1]

    def settle(self) -> None:
        """Release obsolete caches and checkpoints. Call after a job has read the current state."""
        if len(self._states) > 1 and self._states[-1].isCheckpointed():
            self._release(keep=1)
        for state in self._states[:-1]:
            if state.is_cached:
                state.unpersist()

    def _release(self, keep: int) -> None:
        while len(self._states) > keep:
            state = self._states.pop(0).unpersist()
            if checkpoint_path := state.getCheckpointFile():
                _delete_folder(self._spark, checkpoint_path)


class Workspace:
    """A scratch directory for an iterative job's steps, deleted when the ``with`` block exits.

    A job of known size can set ``max_files`` to coalesce each step before writing. This avoids the
    small files problem when the session's shuffle partitions are sized for much larger jobs.
    """

    def __init__(self, spark: SparkSession, max_files: int | None = None):
        self.max_files = max_files
        self._spark = spark
        self._folder = new_scratch_path(spark, "steps")
        self._steps = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        _delete_folder(self._spark, self._folder)

    def store(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write one step's output and read it back."""
        self._steps += 1
        rows = rows.coalesce(self.max_files) if self.max_files else rows
        return write_parquet(rows, f"{self._folder}/{self._steps}", *partition_by)

    def save(
        self, rows: DataFrame, *partition_by: str, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Write one step's output, observing its ``rows`` count and ``metrics`` in the same job."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        observed = rows.observe(
            observation, count(lit(1)).alias("rows"), *metric_columns
        )
        return self.store(observed, *partition_by), observation.get
