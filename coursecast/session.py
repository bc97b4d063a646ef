"""Spark session setup, shared working directories and concurrent execution of actions."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

MAX_CONCURRENT_ACTIONS = 12

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many outputs far exceed Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Local mode runs many short jobs, where the overhead of cluster-sized buffers dominates runtime.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.broadcast.blockSize": "512k",
    "spark.buffer.pageSize": "2m",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("coursecast").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which all executors reach.

    Only a single-machine session may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="coursecast-"))
    return checkpoint_dir or sc.getCheckpointDir()


def get_work_folder(spark: SparkSession) -> str:
    """Return this application's working directory under the shared checkpoint directory."""
    checkpoint_dir = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{checkpoint_dir}/coursecast-{spark.sparkContext.applicationId}"


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the application's working directory."""
    return f"{get_work_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    The threads inherit the caller's job group, so cancelling it cancels their jobs too.
    """
    if len(actions) == 1:
        return {key: action() for key, action in actions.items()}
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}


def run_concurrently_ordered(
    spark: SparkSession, *actions: Callable[[], Any]
) -> list[Any]:
    """Run actions with `run_concurrently` and return their results in argument order."""
    return list(run_concurrently(spark, dict(enumerate(actions))).values())
