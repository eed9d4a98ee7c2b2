"""Helpers for storing intermediate results, sizing shuffles, and running independent Spark jobs concurrently."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.schema import InputError

MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 250_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapsewatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage, for jobs run without an output directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def num_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count for ``rows`` rows that keeps per-task memory bounded as the input grows.

    Adaptive query execution coalesces shuffle partitions, but never creates more than the session's configured number.
    """
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // MIN_TASK_ROWS)
    return max(1, usable_cores, math.ceil(rows / MAX_TASK_ROWS))


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, at most ``at_once`` if set, and return their results in order.

    This lets one job use the cores left idle while another finishes its last tasks. Each action inherits the caller's
    job group and tags, so cancelling the caller's jobs cancels these too.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
