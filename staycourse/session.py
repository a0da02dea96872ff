"""SparkSession setup and session-level utilities shared by the jobs."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 8
_TASKS_PER_CORE = 4

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. On a cluster, omit `master` and let `spark-submit` set it."""
    builder = SparkSession.builder.appName("staycourse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staycourse-"))
    return spark.sparkContext.getCheckpointDir()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the full URI of this session's checkpoint subdirectory, creating it on first use."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(spark))
    return sc.getCheckpointDir()


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialise_all(*frames: DataFrame) -> list[DataFrame]:
    """Checkpoint several DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialise, frame) for frame in frames)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep all cores busy."""
    num_tasks = shuffle_partitions(spark)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "false":
        num_tasks = min(
            num_tasks, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    return num_tasks


def spread(
    frame: DataFrame, *partition_columns: str, min_partitions: int = 1
) -> DataFrame:
    """Repartition across all cores before a stage that is compute-heavy for its input size.

    Adaptive query execution sizes partitions by bytes, which would leave most cores idle in such a
    stage. Set `min_partitions` when each partition has to fit in a task's memory.
    """
    return frame.repartition(
        max(min_partitions, task_count(frame.sparkSession)), *partition_columns
    )


@contextmanager
def conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL config defaults, without overriding values that are already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class _PickleByValue:
    """Serialises a value with its class definition; a plain broadcast pickles classes by reference."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an instance of a class from this package. The caller must check its size first."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
