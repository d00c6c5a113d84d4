"""Spark session configuration and materialization of intermediate tables to shared storage."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied while writing an intermediate table, unless already set on the session.
MATERIALIZATION_DEFAULTS = {
    # Shuffle files are never reused after materialization, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size, as each Arrow batch sent to Python is copied several times off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``.

    Results do not depend on the defaults, so the library also works with your own session.
    """
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("cohortflow").config(map=options).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    In local mode, fall back to a temporary directory if the setting is missing. The setting is
    required on a cluster, where a temporary directory would exist on only one node.
    """
    sc = spark.sparkContext
    if base_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None):
        return f"{base_dir.rstrip('/')}/cohortflow-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to any config keys not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _store(frame: DataFrame) -> tuple[DataFrame, str]:
    """Write a DataFrame to Parquet and return the reloaded DataFrame and its path.

    The write fails if the directory exists, so the returned path is always owned by this call.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    with unless_set(spark, MATERIALIZATION_DEFAULTS):
        frame.write.mode("errorifexists").parquet(path)
    files.remove_at_exit(spark, path)
    return spark.read.schema(frame.schema).parquet(files.literal(path)), path


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory so that it survives executor loss.

    The data is written as Parquet rather than checkpointed. A checkpoint inherits its plan's size
    estimate, which iterative joins inflate until planning takes longer than execution. The table
    is retained until the application exits; use :class:`Scratch` for earlier cleanup.
    """
    return _store(frame)[0]


class Scratch:
    """Context manager for materialized tables, deleted on exit or by :meth:`release`."""

    def __init__(self) -> None:
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._paths)

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the checkpoint directory and track it for cleanup."""
        materialized, path = _store(frame)
        self._paths[materialized] = path
        return materialized

    def keep_measured(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`keep`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        return self.keep(frame.observe(observation, *metric_cols)), observation.get

    def keep_counted(self, frame: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`keep`, but also return the row count."""
        materialized, metrics = self.keep_measured(frame, rows=F.count("*"))
        return materialized, metrics["rows"]

    def release(self, *frames: DataFrame) -> None:
        """Delete tables returned by :meth:`keep`. They must not be read afterwards."""
        for frame in frames:
            files.delete_folder(frame.sparkSession, self._paths.pop(frame))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Wait for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
